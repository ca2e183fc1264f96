"""Split texts into n-gram windows and route each window to its shard.

Each text is padded with one leading boundary token and with trailing ones. A window starts at the
leading boundary and at each word, so every n-gram of the text is the prefix of exactly one window.

Windows are partitioned by their shortest prefix that is not a hot key (see `ShardLayout.busy`).
This avoids skew: a frequent word or bigram is distributed across all shards by the words that
follow it. Windows are deduplicated within each block of texts before they are sent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corkwise.llm import arrays
from corkwise.llm.ngram_trie import RARE_WORD_FLAG

# Id of the token that starts and ends every text. 0 is reserved to mark a rare word in a payload.
BOUNDARY = 1


@dataclass(frozen=True)
class ShardLayout:
    """Sharding settings shared by all tasks. They affect size and placement, never probabilities."""

    order: int
    shards: int
    # Sorted hashes of the most frequent words, and their compact integer ids.
    common_hashes: np.ndarray
    common_ids: np.ndarray
    # Sorted `extend_context` keys of the hot prefixes.
    busy: np.ndarray

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Replace the hashes of common words with their compact ids."""
        ids = hashes.copy()
        sort_order = np.argsort(hashes)
        positions = arrays.find_sorted(self.common_hashes, hashes[sort_order])
        ids[sort_order[positions >= 0]] = self.common_ids[positions[positions >= 0]]
        return ids

    def route(
        self, windows: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each window's shard and each proper prefix's index in `busy` (-1 if absent)."""
        keys = extend_context(np.zeros(1, np.uint64), windows[0])
        positions, rows = [], np.arange(len(keys))
        for words in windows[1:]:
            positions.append(np.full(len(keys), -1))
            positions[-1][rows] = arrays.find_sorted(self.busy, keys[rows])
            rows = np.flatnonzero(positions[-1] >= 0)
            keys[rows] = extend_context(keys[rows], words[rows])
        return (keys % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        ), positions


class Block(NamedTuple):
    """A batch of concatenated texts. Word j of window i is `ids[codes[starts[i] + j]]`."""

    ids: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, layout: ShardLayout) -> "Block":
        words = arrays.split_words(pc.ascii_lower(texts))
        hashes = (arrays.hash_strings(words.vocabulary) >> np.uint64(2)).astype(
            np.int64
        ) | RARE_WORD_FLAG
        ids, ranks = np.unique(
            np.append(layout.word_ids(hashes), BOUNDARY), return_inverse=True
        )
        n_words = np.diff(words.offsets)
        offsets = arrays.sizes_to_offsets(n_words + layout.order)
        codes = np.zeros(offsets[-1], np.int32)
        codes[arrays.concat_ranges(offsets[:-1] + 1, n_words)] = ranks[words.codes]
        return cls(
            ids, codes, arrays.concat_ranges(offsets[:-1], n_words + 1), n_words + 1
        )

    def windows(self, starts: np.ndarray, order: int) -> list[np.ndarray]:
        """Return the windows at the given `starts`, as one array of word ids per position."""
        return [self.ids[self.codes[starts + position]] for position in range(order)]

    def distinct_windows(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct windows and the inverse index mapping `starts` to them."""
        inverse = self.codes[self.starts].astype(np.int64)
        if order == 1:
            inverse = arrays.unique_with_inverse(inverse)[1]
        for position in range(1, order):
            inverse = arrays.unique_with_inverse(
                inverse * len(self.ids) + self.codes[self.starts + position]
            )[1]
        distinct_starts = np.zeros(inverse.max() + 1, np.int64)
        distinct_starts[inverse] = self.starts
        return self.windows(distinct_starts, order), inverse


def extend_context(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash keys of the contexts extended by one word. The empty context has key 0."""
    return arrays.mix_hashes(keys ^ words.astype(np.uint64))


def rows_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its row indices, both in ascending order."""
    rows = np.argsort(shards, kind="stable")
    return (
        (int(shards[rows[run.start]]), rows[run])
        for run in arrays.run_slices(shards[rows])
    )


def encode_payload(windows: Sequence[np.ndarray], *extra_columns: np.ndarray) -> bytes:
    """Compress sorted windows, delta-encoding words whose prefix matches the previous window's."""
    columns = []
    same_prefix = np.arange(len(windows[0])) > 0
    for words in windows:
        is_repeat = same_prefix & ~arrays.is_run_start(words)
        is_literal = (words >= RARE_WORD_FLAG) & ~is_repeat
        deltas = np.where(same_prefix, np.diff(words, prepend=0), words) + 1
        columns += [np.where(is_literal, 0, deltas), words[is_literal]]
        same_prefix = is_repeat
    return arrays.compress_arrays(*columns, *extra_columns)


def decode_payloads(
    payloads: Sequence[bytes], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Invert `encode_payload`, returning the concatenated arrays and each payload's row offset."""
    unpacked = [arrays.unpack(payload) for payload in payloads]
    offsets = arrays.sizes_to_offsets([len(columns[0]) for columns in unpacked])

    def pop_column() -> np.ndarray:
        return np.concatenate([columns.pop(0) for columns in unpacked])

    windows = []
    same_prefix = np.ones(offsets[-1] + 1, bool)
    same_prefix[offsets] = False
    same_prefix = same_prefix[:-1]
    for _ in range(order):
        deltas = pop_column() - 1
        is_literal = deltas < 0
        deltas[is_literal] = pop_column()
        is_absolute = is_literal | ~same_prefix
        # The cumulative sum may overflow, but its differences remain exact.
        sums = np.cumsum(deltas)
        windows.append(sums - (sums - deltas)[is_absolute][np.cumsum(is_absolute) - 1])
        same_prefix = deltas == 0
    return [*windows, *(pop_column() for _ in range(len(unpacked[0])))], offsets
