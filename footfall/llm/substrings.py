"""Substring deduplication with suffix arrays, based on Lee et al., "Deduplicating Training Data
Makes Language Models Better" (2022).

Searching every shard's suffixes in every other shard would be quadratic in the corpus size.
Instead, the corpus is sharded by content, which co-locates equal windows without missing any:

1. Each window has an anchor hash, which equal windows share. A window whose anchor occurs once is
   unique. The rest are assigned a *family*, a partition key derived from one occurrence of their
   anchor, so that a duplicated passage is shuffled as a unit.
2. Passages are sorted by family and split into shards of bounded size; a large family may span
   several. Each shard's suffix array and longest common prefix (LCP) array identify its duplicates.
3. For families that cross its boundaries, a shard emits a sorted run of its distinct windows. The
   runs are merged by binary search to find cross-shard duplicates.

Hashes are only used to co-locate candidates. Duplicates are confirmed by exact byte comparison.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import suffix_arrays
from footfall.llm.arrays import (
    iter_byte_slices,
    iter_rows,
    flatten_bytes,
    find_run_starts,
    to_batch,
)
from footfall.llm.frames import Batches, map_batches, checkpoint_and_release

# A family key identifies a document section of this size. Passages are split at section boundaries.
_SECTION_BYTES = 2**13
_WINDOWS_PER_MERGE = 100_000
_NULL_ID_SENTINEL = 2**63 - 1

_WINDOW_RANGE_SCHEMA = pa.schema(
    [
        ("doc", pa.int64()),
        ("first", pa.int32()),
        ("last", pa.int32()),
        ("anchor", pa.int64()),
        ("places", pa.int32()),
    ]
)
_SPAN_SCHEMA = pa.schema(
    [("doc_id", "int64"), ("doc", "int64"), ("start", "int32"), ("end", "int32")]
)
_SEARCH_RESULT_SCHEMA = _SPAN_SCHEMA.append(pa.field("run", pa.binary()))
_RUN_PARTITION_SCHEMA = pa.schema([("part", pa.int64()), ("run", pa.binary())])
CLEANED_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("kept", pa.binary()),
    ]
)


class _Passage(NamedTuple):
    family: int
    doc_id: int
    doc: int
    start: int
    text: bytes


def deduplicate_substrings(
    docs: DataFrame, window: int = 100, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Text is compared as UTF-8 bytes,
    null is treated as empty, and matches never cross documents. Returns one ``CLEANED_SCHEMA`` row
    per input row: its length, the maximal ``removed`` byte ranges, and the ``kept`` bytes, which
    may split a multi-byte character.

    Null ids sort last. Different texts with the same id are ordered by hash. Rows with the same id
    and text count as one document and get the same result. Other columns are ignored.
    ``shard_bytes`` limits the text size per suffix array and does not affect the result.
    """
    if not 8 <= window <= _SECTION_BYTES:
        raise ValueError(f"window must be from 8 to {_SECTION_BYTES} bytes")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("given_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc_id"
        ),
        F.xxhash64("doc_id", "text").alias("doc"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    passages = _extract_passages(
        texts, checkpoint_and_release(_find_shared_ranges(texts, window)), window
    )
    sort_keys = ["family", "doc", "start", "doc_id"]
    sorted_passages = passages.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    search = partial(_search_shards, window=window, shard_bytes=shard_bytes)
    results = checkpoint_and_release(
        map_batches(sorted_passages, search, _SEARCH_RESULT_SCHEMA)
    )

    intra_shard_spans = results.filter(F.col("run").isNull()).drop("run")
    cross_shard_spans = _find_cross_shard_duplicates(
        results.select("run").dropna(), window
    )
    spans = F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
    duplicates = (
        intra_shard_spans.union(cross_shard_spans).groupBy("doc_id", "doc").agg(spans)
    )
    joined = texts.join(duplicates, ["doc_id", "doc"], "left").select(
        "given_id", "text", "spans"
    )
    return map_batches(joined, _remove_spans, CLEANED_SCHEMA)


def _find_shared_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``doc``'s ranges of window start offsets whose anchor occurs more than once."""

    def find_ranges(batches: Batches) -> Batches:
        for docs, text_array in batches:
            for chunk in iter_byte_slices(text_array):
                results = list(
                    suffix_arrays.find_anchored_ranges(
                        *flatten_bytes(text_array[chunk]), window
                    )
                )
                if results:
                    doc_idx, *fields = map(np.concatenate, zip(*results))
                    yield pa.record_batch(
                        [docs[chunk].take(doc_idx), *fields],
                        schema=_WINDOW_RANGE_SCHEMA,
                    )

    ranges = map_batches(texts.select("doc", "text"), find_ranges, _WINDOW_RANGE_SCHEMA)
    section_hash = F.xxhash64("doc", _section_index(F.col("first")))
    # Spark only splits a skewed anchor key if it shuffles both sides for the join itself.
    families = checkpoint_and_release(
        ranges.groupBy("anchor")
        .agg(F.min(section_hash).alias("family"), F.sum("places").alias("places"))
        .filter(F.col("places") > 1)
    )
    sorted_ranges = F.sort_array(F.collect_set(F.struct("first", "last", "family")))
    per_doc = (
        ranges.join(families, "anchor")
        .groupBy("doc")
        .agg(sorted_ranges.alias("stretches"))
    )
    return per_doc.withColumn("stretches", _merge_adjacent_ranges(F.col("stretches")))


def _section_index(position: Column) -> Column:
    return F.call_function("div", position, F.lit(_SECTION_BYTES))


def _merge_adjacent_ranges(ranges: Column) -> Column:
    """Merge adjacent ranges that belong to the same family and section."""

    def is_boundary(left: Column, right: Column) -> Column:
        contiguous = (left["last"] + 1 == right["first"]) & (
            left["family"] == right["family"]
        )
        same_section = _section_index(left["first"]) == _section_index(right["first"])
        return ~F.coalesce(contiguous & same_section, F.lit(False))

    heads = F.filter(
        ranges, lambda current, i: is_boundary(F.get(ranges, i - 1), current)
    )
    tails = F.filter(
        ranges, lambda current, i: is_boundary(current, F.get(ranges, i + 1))
    )
    return F.zip_with(
        heads, tails, lambda head, tail: head.withField("last", tail["last"])
    )


def _extract_passages(texts: DataFrame, ranges: DataFrame, window: int) -> DataFrame:
    def to_passage(bounds: Column) -> Column:
        start = bounds["first"]
        length = bounds["last"] - bounds["first"] + window
        text = F.substring("text", start + 1, length)
        return F.struct(
            bounds["family"].alias("family"), start.alias("start"), text.alias("text")
        )

    passages = F.inline(F.transform("stretches", to_passage))
    return (
        texts.join(ranges, "doc")
        .select("doc_id", "doc", passages)
        .select(*_Passage._fields)
    )


def _search_shards(batches: Batches, window: int, shard_bytes: int) -> Batches:
    for shard, boundary_families in _split_into_shards(
        map(_Passage._make, iter_rows(batches)), shard_bytes
    ):
        spans, run = _search_shard(shard, boundary_families, window)
        yield pa.record_batch(
            [*spans, pa.nulls(len(spans[0]), pa.binary())], schema=_SEARCH_RESULT_SCHEMA
        )
        if len(run):
            yield to_batch(
                [(None, None, None, None, run.tobytes())], _SEARCH_RESULT_SCHEMA
            )


def _split_into_shards(
    passages: Iterable[_Passage], max_bytes: int
) -> Iterator[tuple[list[_Passage], list[int]]]:
    """Split a partition into shards, between families where possible.

    Yields each shard along with the families that may cross its boundaries.
    """
    shard, size, boundary_families = [], 0, []
    for passage in passages:
        continues_family = not shard or passage.family == shard[-1].family
        if shard and size + len(passage.text) > (
            max_bytes if continues_family else max_bytes // 2
        ):
            yield shard, boundary_families + [passage.family] * continues_family
            shard, size = [], 0
        if not shard:
            boundary_families = [passage.family] * continues_family
        shard.append(passage)
        size += len(passage.text)
    if shard:
        yield shard, [*boundary_families, shard[-1].family]


def _search_shard(
    shard: list[_Passage], boundary_families: list[int], window: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Find duplicate spans within a shard.

    Returns the spans and a sorted run of the distinct windows in ``boundary_families``.
    """
    *metadata, texts = zip(*shard)
    family, doc_id, doc, start = map(np.array, metadata)
    text = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(passage) for passage in texts])
    ends = np.cumsum(lengths)
    byte_to_passage = np.repeat(np.arange(len(shard), dtype=np.int32), lengths)
    shift = start - (ends - lengths)
    doc_keys, doc_rank = np.unique(
        np.column_stack([doc_id, doc]), axis=0, return_inverse=True
    )

    suffixes = suffix_arrays.build_suffix_array(text, window)
    group_ids = np.cumsum(
        suffix_arrays.build_lcp_array(text, suffixes, window) < window
    )
    passage = byte_to_passage[suffixes]
    valid = np.flatnonzero(suffixes + window <= ends[passage])
    suffixes, passage, group_starts = (
        suffixes[valid],
        passage[valid],
        find_run_starts(group_ids[valid]),
    )
    positions = ((doc_rank.ravel() << 32) + shift)[passage] + suffixes
    earliest = np.minimum.reduceat(positions, group_starts)

    is_duplicate = positions > np.repeat(
        earliest, np.diff(group_starts, append=len(positions))
    )
    duplicates = np.sort(suffixes[is_duplicate])
    first, last = _find_consecutive_runs(duplicates)
    idx = byte_to_passage[duplicates[first]]
    spans = [
        doc_id[idx],
        doc[idx],
        duplicates[first] + shift[idx],
        duplicates[last] + shift[idx] + window,
    ]

    on_boundary = np.logical_or.reduceat(
        np.isin(family, boundary_families)[passage], group_starts
    )
    run = np.empty(on_boundary.sum(), suffix_arrays.run_dtype(window))
    windows = sliding_window_view(text, window)[suffixes[group_starts[on_boundary]]]
    run["bytes"] = windows.view(f"S{window}").ravel()
    run["doc_id"], run["doc"] = doc_keys[earliest[on_boundary] >> 32].T
    run["start"] = earliest[on_boundary] & 0xFFFFFFFF
    return spans, run


def _find_consecutive_runs(
    positions: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return inclusive index bounds of each run of consecutive ``positions`` sharing ``keys``."""
    starts = find_run_starts(positions - np.arange(len(positions)), *keys)
    return starts, starts + np.diff(starts, append=len(positions)) - 1


def _find_cross_shard_duplicates(runs: DataFrame, window: int) -> DataFrame:
    """Hash-partition all runs by window content and merge each partition to find duplicates."""
    dtype = suffix_arrays.run_dtype(window)
    (total_bytes,) = runs.agg(F.sum(F.length("run"))).first()
    min_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min_partitions, (total_bytes or 0) // dtype.itemsize // _WINDOWS_PER_MERGE
    )

    def partition_runs(batches: Batches) -> Batches:
        for packed in (value for batch in batches for value in batch["run"]):
            run = np.frombuffer(packed.as_buffer(), dtype)
            partition_ids = (
                np.fromiter(map(zlib.crc32, run["bytes"]), np.int64) % num_partitions
            )
            order = np.argsort(partition_ids, kind="stable")
            run, partition_ids = run[order], partition_ids[order]
            bounds = pairwise([*find_run_starts(partition_ids), len(run)])
            yield to_batch(
                [(partition_ids[lo], run[lo:hi].tobytes()) for lo, hi in bounds],
                _RUN_PARTITION_SCHEMA,
            )

    def merge_runs(batches: Batches) -> Batches:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            duplicates = _find_duplicate_entries(
                np.frombuffer(packed, dtype) for _, packed in rows
            )
            doc_id, doc, start = np.unique(duplicates, axis=1)
            first, last = _find_consecutive_runs(start, doc_id, doc)
            spans = [doc_id[first], doc[first], start[first], start[last] + window]
            yield pa.record_batch(spans, schema=_SPAN_SCHEMA)

    partitioned = (
        map_batches(runs, partition_runs, _RUN_PARTITION_SCHEMA)
        .repartition("part")
        .sortWithinPartitions("part")
    )
    return map_batches(partitioned, merge_runs, _SPAN_SCHEMA)


def _find_duplicate_entries(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge similarly sized runs pairwise and return each duplicate's doc_id, doc and start."""
    stack = []
    locations = [np.empty((3, 0), np.int64)]

    def merge_top() -> None:
        merged, duplicates = suffix_arrays.merge_by_binary_search(stack[-2], stack[-1])
        stack[-2:] = [merged]
        locations.append(
            np.array([duplicates["doc_id"], duplicates["doc"], duplicates["start"]])
        )

    for run in runs:
        stack.append(run)
        while len(stack) > 1 and 2 * len(stack[-1]) >= len(stack[-2]):
            merge_top()
    while len(stack) > 1:
        merge_top()
    return np.concatenate(locations, axis=1)


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_byte_slices(batch["text"]):
            yield to_batch(
                [_clean_document(*row) for row in iter_rows([batch[chunk]])],
                CLEANED_SCHEMA,
            )


def _clean_document(
    doc_id: int | None, text: bytes, spans: list[list[int]] | None
) -> tuple:
    removed_spans, retained_parts, cursor = [], [], 0
    for start, end in spans or ():
        if removed_spans and start <= cursor:
            start = removed_spans.pop()[0]
        else:
            retained_parts.append(text[cursor:start])
        cursor = max(cursor, end)
        removed_spans.append((start, cursor))
    return doc_id, len(text), removed_spans, b"".join([*retained_parts, text[cursor:]])
