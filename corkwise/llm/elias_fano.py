"""Elias-Fano encoding of a non-decreasing sequence, with vectorised search on the encoded data.

Each value is split in two. The low bits are stored verbatim and the high bits in unary: value i
sets bit `high + i` of a bit vector. This takes about 2 + log2(max_value / count) bits per value.
"""

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16
# Low bits are read with one unaligned 64-bit load, which may start up to seven bits early.
_MAX_LOW_BITS = 56
# Entry [byte, r] is the position of the set bit with rank r in that byte.
_SELECT_IN_BYTE = np.argsort(
    ~(np.arange(256)[:, None] >> np.arange(8)) & 1, axis=1, kind="stable"
)


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers from 0 to 2^63 - 1."""
    values = values.astype("<i8")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    value_bytes = values.view(np.uint8).reshape(-1, 8)
    low = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
    high = np.zeros((max_value >> low_bits) + count + 1, bool)
    high[(values >> low_bits) + np.arange(count)] = True
    packed = [np.packbits(bits, bitorder="little").tobytes() for bits in (low, high)]
    return b"".join([np.array([count, low_bits], "<i8").tobytes(), *packed, bytes(8)])


class EliasFano:
    """A view of the output of `encode`, which may be memory-mapped and is never fully decoded."""

    def __init__(self, buffer):
        self._count, self._low_bits = np.frombuffer(buffer, "<i8", 2).tolist()
        low_bytes = (self._count * self._low_bits + 7) // 8
        self._low_mask = (1 << self._low_bits) - 1
        self._low = np.ndarray(
            low_bytes + 1, "<i8", buffer, _HEADER_BYTES, strides=(1,)
        )
        self._high = np.frombuffer(buffer, np.uint8, offset=_HEADER_BYTES + low_bytes)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        high = self._ones.select(positions) - positions
        return (high << self._low_bits) | self._low_at(positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it matches exactly."""
        # The zero with rank h ends the bucket whose high part is h. The last bucket is empty.
        high = np.minimum(
            targets >> self._low_bits, 8 * len(self._high) - self._count - 1
        )
        previous = np.maximum(high - 1, 0)
        left = np.where(high > 0, self._zeros.select(previous) - previous, 0)
        bucket_end = self._zeros.select(high) - high

        low = targets & self._low_mask
        right = bucket_end.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_below = self._low_at(middle) < low[active]
            left[active[is_below]] = middle[is_below] + 1
            right[active[~is_below]] = middle[~is_below]
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low_at(left) == low)

    def _low_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._low_bits
        return (self._low[bit_offsets >> 3] >> (bit_offsets & 7)) & self._low_mask

    @cached_property
    def _ones(self) -> "_SetBits":
        return _SetBits(self._high)

    @cached_property
    def _zeros(self) -> "_SetBits":
        return _SetBits(~self._high)


class _SetBits:
    """A select index that finds the n-th set bit using a prefix sum of per-byte popcounts."""

    def __init__(self, bits: np.ndarray):
        popcounts = np.bitwise_count(bits)
        self._bits = bits
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = self._before.searchsorted(ranks, side="right") - 1
        return (
            8 * byte_idx
            + _SELECT_IN_BYTE[self._bits[byte_idx], ranks - self._before[byte_idx]]
        )
