"""Near-duplicate detection: MinHash LSH candidates, Bayesian pruning, exact verification.

A bucket's pairs are never materialized, since one bucket may hold a third of the corpus.

1. Documents with the same words are collapsed into one node.
2. Each node is compared with the smallest node of each of its buckets, its *pivot*. This takes
   linear time and connects nearly all of a large duplicate cluster.
3. In a bucket that still spans several connected components, the nodes outside the largest one are
   compared with all others. The work is split into tiles of bounded size, which emit only the pairs
   that pass pruning. Every candidate pair is therefore either compared or already connected.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import iter_rows, iter_values, flatten_bytes, to_batch
from footfall.llm.frames import Batches, map_batches, checkpoint_and_release
from footfall.llm.minhash import SIGNATURE_DTYPE, MinHash, SequentialTest, Sketcher
from footfall.operators.graph import connected_components
from footfall.runtime import materialize

TILE_NODES = 512

_PAIR_BATCH_SIZE = 2**16
_SKETCH_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("signature", pa.binary()),
    ]
)
_CANDIDATE_SCHEMA = pa.schema(
    [("node", pa.int64()), ("text", pa.binary()), ("profile", pa.binary())]
)
_PAIR_SCHEMA = pa.schema([("source", pa.int64()), ("target", pa.int64())])


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Cluster documents into connected components by text similarity.

    Returns, for every row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    component) and ``kept`` (whether the row has that id). Every edge is verified on the full
    shingle sets. Rows with a null id, a null text or no words are never linked and always kept.
    Rows that share an id share a component: ids are linked if any of their texts are.
    Other columns are ignored. ``tile_nodes`` bounds a task's work and has no effect on the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(
        map_batches(texts, partial(_sketch_batches, minhash), _SKETCH_SCHEMA),
        "sketches",
    )
    nodes = materialize(
        sketches.dropna()
        .groupBy("digest", "signature")
        .agg(F.min("doc_id").alias("node"), (F.count("*") > 1).alias("has_twins")),
        "nodes",
    )
    bucket_members = checkpoint_and_release(_find_shared_buckets(nodes, minhash))
    candidates = _build_candidates(texts, bucket_members, minhash)
    profiles = candidates.select("node", "profile")
    node_texts = candidates.select("node", "text")

    exact_edges = sketches.join(nodes.filter("has_twins"), "digest").select(
        "doc_id", "node"
    )
    pivot_pairs = (
        bucket_members.filter(F.col("node") != F.col("pivot"))
        .select("pivot", "node")
        .distinct()
    )
    likely_pairs = map_batches(
        _join_pair_values(pivot_pairs, profiles),
        partial(_prune_pairs, minhash),
        _PAIR_SCHEMA,
    )
    components = connected_components(
        _verify_pairs(likely_pairs, node_texts, minhash).union(exact_edges)
    )

    tiles = _build_tiles(bucket_members, components, profiles, tile_nodes)
    remaining_pairs = map_batches(
        tiles, partial(_search_tiles, minhash), _PAIR_SCHEMA
    ).distinct()
    extra_edges = _verify_pairs(remaining_pairs, node_texts, minhash)
    components = connected_components(extra_edges.union(components))

    component_id = F.coalesce("component", "doc_id")
    return sketches.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _sketch_batches(minhash: MinHash, batches: Batches) -> Batches:
    sketcher = Sketcher(minhash)
    for doc_ids, texts in batches:
        sketches = zip(doc_ids.to_pylist(), map(sketcher.sketch, iter_values(texts)))
        yield to_batch(
            [(doc_id, *sketch) for doc_id, sketch in sketches], _SKETCH_SCHEMA
        )


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``band``, ``bucket``, ``node`` and ``pivot`` for LSH buckets with multiple nodes."""
    band_bytes = minhash.band_rows * SIGNATURE_DTYPE.itemsize
    bands = [
        F.substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(minhash.bands)
    ]
    buckets = F.posexplode(F.array(*map(F.xxhash64, bands))).alias("band", "bucket")
    banded = nodes.select(buckets, "node")
    pivots = (
        banded.groupBy("band", "bucket")
        .agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
        .filter(F.col("pivot") < F.col("last"))
    )
    # Spark only splits a skewed bucket if the join itself shuffles both sides.
    return banded.join(checkpoint_and_release(pivots.drop("last")), ["band", "bucket"])


def _build_candidates(
    texts: DataFrame, bucket_members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``text`` and ``profile`` of each ``node`` that shares a bucket."""

    def add_profiles(batches: Batches) -> Batches:
        sketcher = Sketcher(minhash)
        for nodes, text_column in batches:
            profiles = list(map(sketcher.profile, iter_values(text_column)))
            yield pa.record_batch(
                [nodes, text_column, profiles], schema=_CANDIDATE_SCHEMA
            )

    node_texts = texts.select(
        F.col("doc_id").alias("node"), F.col("text").cast("binary")
    ).dropna()
    candidate_texts = node_texts.join(
        bucket_members.select("node").distinct(), "node", "left_semi"
    ).distinct()
    return materialize(
        map_batches(candidate_texts, add_profiles, _CANDIDATE_SCHEMA), "candidates"
    )


def _join_pair_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join ``node_values`` (node, value) to both nodes of each pair, as ``left`` and ``right``."""
    return (
        pairs.toDF("source", "target")
        .join(node_values.toDF("target", "right"), "target")
        .join(node_values.toDF("source", "left"), "source")
        .select("source", "target", "left", "right")
    )


def _unpack_profiles(column: pa.Array, minhash: MinHash) -> np.ndarray:
    return flatten_bytes(column)[0].view(minhash.profile_type)


def _prune_pairs(minhash: MinHash, batches: Batches) -> Batches:
    test = SequentialTest(minhash)
    for batch in batches:
        left, right = (
            _unpack_profiles(batch[side], minhash) for side in ("left", "right")
        )
        indices = np.arange(len(batch))
        yield batch.select(_PAIR_SCHEMA.names).take(
            test.survivors(left, right, indices, indices)[0]
        )


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``pairs`` whose full shingle sets meet the similarity threshold."""

    def verify_batches(batches: Batches) -> Batches:
        # Pairs arrive grouped by source, so each source's shingles are computed only once.
        shingles = lru_cache(maxsize=2)(minhash.shingles)
        for batch in batches:
            similar_pairs = [
                (source, target)
                for source, target, left, right in iter_rows([batch])
                if minhash.is_similar(shingles(left), shingles(right))
            ]
            yield to_batch(similar_pairs, _PAIR_SCHEMA)

    return checkpoint_and_release(
        map_batches(_join_pair_values(pairs, node_texts), verify_batches, _PAIR_SCHEMA)
    )


def _build_tiles(
    bucket_members: DataFrame,
    components: DataFrame,
    profiles: DataFrame,
    tile_nodes: int,
) -> DataFrame:
    """Split each bucket's remaining comparisons into tiles, each a ``band`` and its ``nodes``.

    Nodes outside the bucket's largest component are probes, flagged ``asking``. Probes are hashed
    to the rows of a grid and all non-pivot nodes to its columns. Each cell is a tile, in which the
    probes are compared with the other nodes.
    """
    bucket_keys = ["band", "bucket"]
    labelled_members = (
        bucket_members.filter(F.col("node") != F.col("pivot"))
        .join(components, "node", "left")
        .select(
            *bucket_keys, "node", F.coalesce("component", "node").alias("component")
        )
    )
    component_sizes = labelled_members.groupBy(*bucket_keys, "component").count()
    grids = component_sizes.groupBy(*bucket_keys).agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / tile_nodes).alias("rows"),
        F.ceil(F.sum("count") / tile_nodes).alias("columns"),
    )

    def assign_cells(hash_axis: str, replica_axis: str, is_probe: bool):
        hash_index = F.pmod(F.xxhash64("node"), F.col(hash_axis))
        return F.transform(
            F.sequence(F.lit(0), F.col(replica_axis) - 1),
            lambda i: F.struct(
                F.array(*((hash_index, i) if is_probe else (i, hash_index))).alias(
                    "cell"
                ),
                F.lit(is_probe).alias("asking"),
            ),
        )

    target_cells = assign_cells("columns", "rows", False)
    probe_cells = assign_cells("rows", "columns", True)
    node_cells = F.when(F.col("component") == F.col("largest"), target_cells)
    return (
        labelled_members.join(
            checkpoint_and_release(grids.filter(F.col("rows") > 0)), bucket_keys
        )
        .join(profiles, "node")
        .select(
            "*", F.inline(node_cells.otherwise(F.concat(target_cells, probe_cells)))
        )
        .groupBy(*bucket_keys, "cell")
        .agg(
            F.collect_list(F.struct("node", "component", "asking", "profile")).alias(
                "nodes"
            )
        )
        .select("band", "nodes")
    )


def _search_tiles(minhash: MinHash, batches: Batches) -> Batches:
    test = SequentialTest(minhash)
    for bands, tiles in batches:
        for band, tile in zip(bands.to_pylist(), tiles):
            for sources, targets in _search_tile(minhash, test, band, tile.values):
                endpoints = [np.minimum(sources, targets), np.maximum(sources, targets)]
                yield pa.record_batch(endpoints, schema=_PAIR_SCHEMA)


def _search_tile(
    minhash: MinHash, test: SequentialTest, band: int, tile: pa.StructArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cross-component pairs that pass pruning, skipping those that share an earlier band."""
    node_ids, component_ids, is_probe = (
        field.to_numpy(False) for field in tile.flatten()[:3]
    )
    profiles = _unpack_profiles(tile.field("profile"), minhash)
    band_rows = minhash.band_rows
    earlier_bands = profiles["signature"][:, : band * band_rows].reshape(
        len(tile), band, band_rows
    )
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    for chunk in np.array_split(
        probes, 1 + len(probes) * len(targets) // _PAIR_BATCH_SIZE
    ):
        rows, columns = np.nonzero(component_ids[chunk, None] != component_ids[targets])
        left_idx, right_idx = test.survivors(
            profiles, profiles, chunk[rows], targets[columns]
        )
        is_first_band = (
            ~(earlier_bands[left_idx] == earlier_bands[right_idx])
            .all(axis=2)
            .any(axis=1)
        )
        if is_first_band.any():
            yield node_ids[left_idx[is_first_band]], node_ids[right_idx[is_first_band]]
