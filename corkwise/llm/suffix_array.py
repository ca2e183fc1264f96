"""Build suffix arrays with SA-IS (Nong, Zhang and Chan, 2009) and their permuted LCP arrays.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* if it is larger. An S-type
suffix that follows an L-type suffix is *leftmost S-type* (LMS). Once the LMS suffixes are sorted,
two linear scans induce the order of the rest. The same scans sort the LMS substrings, whose ranks
form a reduced text of at most half the length for the recursive step.
"""

import numpy as np

from corkwise.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_slices,
    is_run_start,
)

# Minimum average number of suffixes per bucket for using the vectorised scan.
_BULK_BUCKET = 256
_WORD_BYTES = 8


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sorted_suffixes(symbols)[1:]


def permuted_lcp(data: bytes, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each position's LCP length with its suffix array predecessor, capped at `limit`.

    If both suffixes are preceded by the same byte, the LCP is that of the previous position minus
    one. Only the remaining, irreducible values need comparisons (Kärkkäinen, Manzini and Puglisi,
    2009), and only up to the length required by the values derived from them.
    """
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    positions = np.arange(size, dtype=np.int32)
    starts = np.flatnonzero(
        is_run_start(previous - positions) | _follows_mismatch(data, previous)
    )
    run_lengths = np.diff(starts, append=size)
    max_lengths = np.minimum(
        run_lengths + limit, size - np.maximum(starts, previous[starts])
    )
    ends = starts + _common_prefix_lengths(data, starts, previous[starts], max_lengths)
    return np.minimum(np.repeat(ends, run_lengths) - positions, limit)


def _follows_mismatch(data: bytes, previous: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding position has an LCP of zero."""
    symbols = np.append(np.frombuffer(data, np.uint8), np.int16(-1))
    return np.roll(symbols[:-1] != symbols[previous], 1)


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
):
    """Compute the common prefix lengths of suffix pairs, comparing eight bytes at a time."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(_WORD_BYTES), strides=(1,))
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        diff_bits = (
            words[left[active] + lengths[active]]
            ^ words[right[active] + lengths[active]]
        )
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        )
        active = active[(diff_bits == 0) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms = np.flatnonzero(is_lms).astype(np.int32)

    initial_order = _induced_sort(text, is_s_type, lms)
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    lengths = np.diff(lms, append=lms[-1]) + 1
    is_new = _differs_from_previous(text, lms[order], lengths[order])
    if not is_new.all():
        ranks = np.empty(len(lms), np.int32)
        ranks[order] = np.cumsum(is_new) - 1
        order = _sorted_suffixes(ranks)
    return _induced_sort(text, is_s_type, lms[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Positions in a run of equal symbols have the same type."""
    run_starts = np.flatnonzero(is_run_start(text))
    is_s_type = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    return np.repeat(is_s_type, np.diff(run_starts, append=len(text)))


def _differs_from_previous(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    differs = is_run_start(lengths)
    to_compare = np.flatnonzero(~differs)
    sizes = lengths[to_compare]
    mismatches = (
        text[concat_ranges(starts[to_compare], sizes)]
        != text[concat_ranges(starts[to_compare - 1], sizes)]
    )
    differs[to_compare] = np.logical_or.reduceat(
        mismatches, sizes_to_offsets(sizes)[:-1]
    )
    return differs


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type and then the S-type suffixes from the given LMS order."""
    edges = sizes_to_offsets(np.bincount(text))
    seeds = lms[np.argsort(text[lms], kind="stable")]
    seed_edges = sizes_to_offsets(np.bincount(text[seeds], minlength=len(edges) - 1))
    # Position 0 has no predecessor to induce, so 0 can also mark an empty slot.
    suffixes = np.zeros(len(text), np.int32)
    suffixes[(edges - seed_edges)[text[seeds] + 1] + np.arange(len(seeds))] = seeds

    def get_predecessor_buckets(mask: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return np.insert(np.where(mask, symbols, -1)[:-1], 0, -1)

    scan = _scan_buckets if len(text) >= _BULK_BUCKET * len(edges) else _scan_slots
    scan(suffixes, get_predecessor_buckets(~is_s_type, text), edges)
    # The S-type pass runs right to left, so reuse the same scan on reversed inputs.
    reversed_suffixes = suffixes[::-1].copy()
    scan(
        reversed_suffixes,
        get_predecessor_buckets(is_s_type, len(edges) - 2 - text),
        len(text) - edges[::-1],
    )
    return reversed_suffixes[::-1]


def _scan_slots(suffixes: np.ndarray, buckets: np.ndarray, edges: np.ndarray) -> None:
    """Scan the slots in order, appending each suffix's predecessor to its bucket, if any."""
    slots = suffixes.data
    bucket_ids = buckets.data
    heads = edges.astype(np.int32).data
    for position in slots:
        bucket = bucket_ids[position]
        if bucket >= 0:
            head = heads[bucket]
            slots[head] = position - 1
            heads[bucket] = head + 1


def _scan_buckets(suffixes: np.ndarray, buckets: np.ndarray, edges: np.ndarray) -> None:
    """Run a vectorised `_scan_slots` that processes all finalised slots of a bucket at once."""
    heads = edges.tolist()
    for bucket, (start, end) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
        while start < end:
            stop = heads[bucket] if heads[bucket] > start else end
            positions = suffixes[start:stop]
            targets = buckets[positions]
            indices = np.flatnonzero(targets >= 0)
            indices = indices[np.argsort(targets[indices], kind="stable")]
            targets = targets[indices]
            positions = positions[indices] - 1
            for run in run_slices(targets):
                target = int(targets[run.start])
                suffixes[heads[target] : heads[target] + run.stop - run.start] = (
                    positions[run]
                )
                heads[target] += run.stop - run.start
            start = stop
