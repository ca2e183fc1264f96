"""NumPy and Arrow helpers for vectorized text processing."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text i has `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.values)
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        np.delete(codes, empty_idx),
        offsets - empty_idx.searchsorted(offsets),
        encoded.dictionary,
    )


def as_bytes(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the UTF-8 bytes of each string."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = hashes + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and their inverse indices. Keys must be non-negative."""
    shift = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + shift > 63:
        return np.unique(keys, return_inverse=True)
    # Sorting keys with row indices packed into the low bits is several times faster than `argsort`.
    packed = np.sort(keys.astype(np.int64) << shift | np.arange(len(keys)))
    is_first = is_run_start(packed >> shift)
    inverse = np.empty(len(keys), np.int64)
    inverse[packed & ((1 << shift) - 1)] = np.cumsum(is_first) - 1
    return packed[is_first] >> shift, inverse


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(sorted_values.searchsorted(targets), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` exceeds `max_bytes` by at most one row per batch."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        yield from (
            batch[row_slice] for row_slice in run_slices(byte_offsets // max_bytes)
        )


def compress_arrays(*columns: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers for a shuffle, one byte plane at a time."""
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    header = np.array([len(columns), *map(len, columns), *widths], "<u4").tobytes()
    size = len(header) + sum(
        len(column) * width for column, width in zip(columns, widths)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size)
    chunks = [compressor.compress(header)]
    for column, width in zip(columns, widths):
        for plane in range(width):
            chunks.append(compressor.compress((column >> 8 * plane).astype(np.uint8)))
            # Flush the block so that each byte plane is entropy-coded separately.
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of `compress_arrays` into int64 arrays."""
    raw = zstandard.decompress(packed)
    n_columns = int.from_bytes(raw[:4], "little")
    lengths, widths = (
        np.frombuffer(raw, "<u4", 2 * n_columns, 4).reshape(2, n_columns).tolist()
    )
    columns, offset = [], 4 + 8 * n_columns
    for length, width in zip(lengths, widths):
        value_bytes = np.zeros((length, 8), np.uint8)
        for plane in value_bytes.T[:width]:
            plane[:] = np.frombuffer(raw, np.uint8, length, offset)
            offset += length
        columns.append(value_bytes.view("<i8").ravel())
    return columns
