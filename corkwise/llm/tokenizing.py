"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from corkwise.llm import arrays
from corkwise.llm.corpus import select_texts
from corkwise.session import ship_package

_CHUNK_BYTES = 4 << 20
_MAX_REMEMBERED_IDS = 6_000_000
_WORDS_PER_CALL = 256
_SPACING_PROBE = " One  two's\tthree\n\nfour. 56\r\x0b\x0csept "


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Return a tokenizer file's path in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each text, append `end_id`, and split the result every `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). A null or empty text yields only `end_id`. Each input row is
    tokenized independently, including duplicates and rows with a null id. The `tokenizers` file is
    read on the driver and broadcast to the executors.
    """
    ship_package(docs.sparkSession)
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    return select_texts(docs).mapInArrow(
        partial(_cut_into_pieces, broadcast_encoder, max_length, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Text encoder that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._definition = definition
        # Cached words in insertion order, with their token ids stored in one flat array.
        self._words = pa.array([], pa.string())
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.empty(0, "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._whole(_SPACING_PROBE) != [
            *chain(*map(self._whole, _SPACING_PROBE.split()))
        ]:
            encoded = [np.array(self._whole(text), "<u4") for text in texts.to_pylist()]
            return np.concatenate(encoded), arrays.sizes_to_offsets(
                [len(ids) for ids in encoded]
            )

        words = arrays.split_words(texts)
        cache_indices = self._entries(words.vocabulary.cast(pa.string()))
        starts = self._offsets[cache_indices]
        sizes = (self._offsets[cache_indices + 1] - starts)[words.codes]
        ids = self._ids[arrays.concat_ranges(starts[words.codes], sizes)]
        return ids, arrays.sizes_to_offsets(sizes)[words.offsets]

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._ids) > _MAX_REMEMBERED_IDS:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            n_kept = (
                int(self._offsets.searchsorted(_MAX_REMEMBERED_IDS // 2, side="right"))
                - 1
            )
            self._words, self._offsets = (
                self._words[:n_kept],
                self._offsets[: n_kept + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        ids = [self._ids]
        sizes = [np.diff(self._offsets)]
        new_words = misses.to_numpy(False).tolist()
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            batch = new_words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids, self._offsets = np.concatenate(ids), arrays.sizes_to_offsets(
            np.concatenate(sizes)
        )
        return cache_indices


def _cut_into_pieces(
    shared: Broadcast, max_length: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches_by_size(batches, _CHUNK_BYTES):
        ids, offsets = shared.value.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        n_ids = np.diff(offsets) + 1
        n_pieces = -(-n_ids // max_length)
        row_indices = np.repeat(np.arange(len(n_ids)), n_pieces)
        piece_indices = arrays.concat_ranges(0 * n_pieces, n_pieces)
        lengths = np.minimum(
            n_ids[row_indices] - piece_indices * max_length, max_length
        )
        byte_offsets = arrays.sizes_to_offsets(ids.itemsize * lengths).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )
