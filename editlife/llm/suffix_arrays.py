"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted longest-common-prefix (LCP) arrays
(Kärkkäinen, Manzini and Puglisi, 2009), intended for one shard of a few megabytes within a task.

Standard induced sorting scans the array one slot at a time. This implementation processes all slots up to the first
unfilled one in a single vectorized numpy step, which produces the same order.

A suffix is S-type if it is smaller than the next suffix and L-type if it is larger. An LMS (leftmost S-type) suffix
is an S-type suffix that directly follows an L-type one.
"""

import numpy as np

from editlife.llm.batches import sliding_uint64, positions_within_groups

_UNFILLED = -1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    return _sorted_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each offset in ``data``, return the LCP length of its suffix and the preceding one in ``suffixes``.

    If both suffixes follow the same byte, the value is reducible: it equals the previous value minus 1. Only
    irreducible values are computed by comparing bytes.
    """
    size = len(data)
    predecessors = np.empty(size, np.int32)
    predecessors[suffixes] = np.append(size, suffixes)[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )

    starts = np.flatnonzero(~is_reducible)
    ends = np.zeros(size, np.int32)
    words = sliding_uint64(data)
    left, right = starts, predecessors[starts]
    while len(starts):
        difference = words[left] ^ words[right]
        equal_bytes = np.minimum(
            np.bitwise_count((difference - 1) & ~difference) >> 3,
            size - np.maximum(left, right),
        )
        ends[starts] = left + equal_bytes
        matching = np.flatnonzero(equal_bytes == 8)
        starts = starts[matching]
        left = left[matching] + 8
        right = right[matching] + 8
    return np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type, counts)

    substring_order = buckets.induced(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_ranks = _rank_lms_substrings(
        text, lms_positions, substring_order[is_lms.take(substring_order)]
    )
    return buckets.induced(lms_positions[_sorted_suffixes(lms_ranks)])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A suffix's type is determined where its leading run of equal symbols ends."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """For each LMS position, return the rank of the substring from there to the next LMS position."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1])
    lengths = by_position[sorted_lms]
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    pending = np.flatnonzero(~is_new_rank)[1:]
    offset = 0
    while len(pending):
        differs = (
            text[sorted_lms[pending] + offset] != text[sorted_lms[pending - 1] + offset]
        )
        is_new_rank[pending[differs]] = True
        pending = pending[~differs & (lengths[pending] > offset)]
        offset = offset + 1
    by_position[sorted_lms] = np.cumsum(is_new_rank)
    return by_position[lms_positions]


class _Buckets:
    """Bucket layout of a suffix array: one bucket per first symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray):
        self._text, self._ends = text, np.cumsum(counts)
        self._starts = self._ends - counts
        s_counts = np.bincount(text[is_s_type], minlength=len(counts))
        type_counts = np.column_stack([counts - s_counts, s_counts]).ravel()
        self._is_smaller_slot = np.repeat(
            np.tile([False, True], len(counts)), type_counts
        )
        # Suffixes in singleton buckets do not need to be induced, which avoids many small steps.
        is_shared = (counts > 1).take(text)
        self._alone = np.flatnonzero(~is_shared)
        # For each pass (L-type, S-type), map suffix i to the bucket of suffix i - 1, or -1 if the pass skips it.
        self._larger_before, self._smaller_before = (
            np.roll(np.where(is_shared & (is_s_type == is_s_pass), text, -1), 1)
            for is_s_pass in (False, True)
        )

    def induced(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the LMS suffixes: L-type in a forward pass, then S-type in reverse."""
        # Slots that this pass does not fill hold suffix 0 as a placeholder, since it has no predecessor.
        suffixes = np.where(self._is_smaller_slot, np.int32(0), np.int32(_UNFILLED))
        lms_counts = np.bincount(self._text[sorted_lms], minlength=len(self._ends))
        suffixes[
            np.repeat(self._ends - lms_counts, lms_counts)
            + positions_within_groups(lms_counts)
        ] = sorted_lms
        singleton_slots = self._starts[self._text[self._alone]]
        suffixes[singleton_slots] = self._alone
        _induce_sort(suffixes, self._starts.copy(), self._larger_before)

        suffixes[self._is_smaller_slot] = _UNFILLED
        suffixes[singleton_slots] = self._alone
        reversed_suffixes = suffixes[::-1].copy()
        _induce_sort(
            reversed_suffixes, len(suffixes) - self._ends, self._smaller_before
        )
        return reversed_suffixes[::-1].copy()


def _induce_sort(
    suffixes: np.ndarray, bucket_heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan ``suffixes`` and, for each suffix i, write suffix i - 1 to the next free slot of its bucket, in place."""
    cursor = 0
    lookahead = 64
    indices = np.arange(len(suffixes))
    while cursor < len(suffixes):
        window = suffixes[cursor : cursor + lookahead]
        stop = window.argmin()
        filled = window[:stop] if window[stop] == _UNFILLED else window
        cursor = cursor + len(filled)
        lookahead = 2 * len(filled) + 256
        buckets = predecessor_buckets.take(filled)
        inducing = (buckets >= 0).nonzero()[0]
        if len(inducing):
            inducing = inducing.take(buckets.take(inducing).argsort(kind="stable"))
            buckets = buckets.take(inducing)
            group_starts = indices[: len(buckets)].copy()
            group_starts[1:] *= buckets[1:] != buckets[:-1]
            slots = (
                bucket_heads.take(buckets)
                + indices[: len(buckets)]
                - np.maximum.accumulate(group_starts)
            )
            suffixes.put(slots, filled.take(inducing) - 1)
            bucket_heads.put(buckets, slots + 1)
