"""NumPy routines for substring deduplication: anchors, per-shard suffix arrays and run merging."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import sliding_uint64, find_run_starts, mix64

# Two ranks and a position must fit into one signed 64-bit sort key.
MAX_TEXT_BYTES = 2**21 - 1

_POSITION_BITS = 20
_WINDOW_BATCH_SIZE = 2**15
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WindowRanges(NamedTuple):
    """Ranges of consecutive windows that share an ``anchor``.

    ``owner`` is the index of the text, and ``first`` and ``last`` are inclusive window start
    offsets. ``places`` counts the anchor's positions, which exceeds one only for periodic text.
    """

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def find_anchored_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[WindowRanges]:
    """Group each text's windows into ranges by anchor, the hash of a content-defined substring.

    The substring starts at the window's minimum-hash word, as in Schleimer et al., "Winnowing"
    (2003), so equal windows have equal anchors and adjacent windows usually share one.
    """
    words = sliding_uint64(data)
    width = max(8, window * 2 // 5)
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for begin in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        end = min(begin + _WINDOW_BATCH_SIZE, len(data) - window + 1)
        minimizers = _sliding_argmin(
            words[begin : end + window - width], window - width + 1
        )
        is_range_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_range_start[
            boundaries[slice(*boundaries.searchsorted([begin, end]))] - begin
        ] = True

        first = np.flatnonzero(is_range_start) + begin
        last = np.append(first[1:], end) - 1
        doc_idx = offsets.searchsorted(first, "right") - 1
        in_bounds = first + window <= offsets[doc_idx + 1]
        first = first[in_bounds]
        last = last[in_bounds]
        doc_idx = doc_idx[in_bounds]

        anchor = np.zeros(len(first), np.uint64)
        anchor_pos = minimizers[first - begin] + begin
        for step in range(0, width, 8):
            anchor = mix64(anchor ^ words[anchor_pos + min(step, width - 8)])
        starts = find_run_starts(anchor, doc_idx)
        counts = np.diff(starts, append=len(anchor))
        base = offsets[doc_idx[starts]]
        ends = last[starts + counts - 1]
        yield WindowRanges(
            doc_idx[starts],
            first[starts] - base,
            ends - base,
            anchor[starts].view(np.int64),
            counts,
        )


def _sliding_argmin(words: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of ``span`` words."""
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    keys = words * _HASH_FACTOR & ~position_mask | np.arange(
        len(words), dtype=np.uint64
    )
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & position_mask).view(np.int64)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets sorted by their first ``depth`` bytes, breaking ties by position.

    Uses prefix doubling as in Larsson and Sadakane, "Faster suffix sorting" (2007): a group's rank
    is its position in the array, and fully sorted groups are skipped in later rounds.
    """
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_TEXT_BYTES} bytes")
    bits = len(text).bit_length()
    indices = suffixes = np.arange(len(text))
    suffix_array = np.empty(len(text), np.int64)
    rank = np.zeros(len(text) + depth, np.int32)
    sorted_depth = min(depth, (63 - bits) // 8)
    keys = (sliding_uint64(text)[:-1].byteswap() >> 64 - 8 * sorted_depth).view(
        np.int64
    )
    while True:
        keys = keys << bits | suffixes
        keys.sort()
        suffixes = keys & (1 << bits) - 1
        suffix_array[indices] = suffixes
        if sorted_depth == depth or not len(indices):
            return suffix_array
        keys >>= bits
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(indices * is_group_start[:-1]) + 1
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        indices, suffixes = indices[tied], suffixes[tied]
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks[tied] << bits | rank[step:][suffixes]
        sorted_depth += step


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at ``depth`` bytes.

    As in Kasai et al. (2001), suffixes are visited in text order, so each reuses all but the first
    byte of the previous match. Bytes are compared only where such a chain of matches ends.
    """
    size = len(text)
    prev = np.empty(size, np.int64)
    prev[suffix_array] = np.append(size, suffix_array)[:-1]
    extends_match = (prev[1:] == prev[:-1] + 1) & (
        text[:-1] == text.take(prev[:-1], mode="clip")
    )
    chain_ends = np.flatnonzero(np.append(~extends_match, True)[:size])
    match_ends = chain_ends + _match_lengths(text, chain_ends, prev[chain_ends], depth)
    lengths = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(size)
    return np.minimum(lengths, depth).astype(np.int32)[suffix_array]


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    words = np.ascontiguousarray(sliding_uint64(text))
    limit = np.minimum(depth, len(text) - np.maximum(left, right))
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, depth, 8):
        diff_bits = words[offset:][left[active]] ^ words[offset:][right[active]]
        equal_bytes = np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
        lengths[active] += equal_bytes
        active = active[equal_bytes == 8]
        active = active[limit[active] > offset + 8]
    return np.minimum(lengths, limit)


def run_dtype(window: int) -> np.dtype:
    """Return the dtype of a run entry: the window's bytes, then its location in sort key order."""
    return np.dtype(
        [("bytes", f"S{window}"), ("doc_id", "i8"), ("doc", "i8"), ("start", "i4")]
    )


def merge_by_binary_search(
    base: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs of distinct windows by binary search of ``other`` in ``base``.

    Returns the merged run and the duplicate entries. For a window in both runs, the earlier entry
    is kept and the later one is the duplicate. Entries at the same location are not duplicates.
    """
    keys = np.ascontiguousarray(base["bytes"])
    indices = keys.searchsorted(other["bytes"])
    matched = keys.take(indices, mode="clip") == other["bytes"]
    existing = base[indices[matched]]
    incoming = other[matched]
    replaced = _is_earlier(incoming, existing)
    duplicates = np.concatenate(
        [existing[replaced], incoming[_is_earlier(existing, incoming)]]
    )
    merged = np.insert(base, indices[~matched], other[~matched])
    merged[(indices + np.cumsum(~matched))[matched][replaced]] = incoming[replaced]
    return merged, duplicates


def _is_earlier(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    earlier = left["start"] < right["start"]
    for field in ("doc", "doc_id"):
        earlier = np.where(
            left[field] == right[field], earlier, left[field] < right[field]
        )
    return earlier
