"""URL allowlist and blocklist rules, looked up in a memory-mapped array of sorted digests.

Spark hashes and sorts the rules. Each executor fetches the index files once and memory-maps them,
so its workers share one copy and a rule list of any size uses disk space but no heap. Rules are
applied map-side, without shuffling the pages.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import iter_values, flatten_bytes, find_run_starts, to_batch
from footfall.llm.frames import Batches, map_batches, unique_column_name
from footfall.runtime import scratch_folder
from footfall.sources import storage

ALLOW, BLOCK = "allow", "block"

# Lookup keys must be hashed with the same seed as Spark's xxhash64.
_SPARK_SEED = 42
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_URL_BATCH_SIZE = 2048
_SEGMENT_SCHEMA = pa.schema(
    [(name, pa.binary()) for name in ("digests", "blocks", "rules", "ends")]
)


def url_host(url: Column | str) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _lower_ascii(
        F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 1), F.lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``, or an empty string if absent."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 2), F.lit(""))


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class RuleIndex:
    """Handle to the index files, with the host and path lengths used to prune lookup keys."""

    name: str
    longest_host: int
    path_lengths: tuple[int, ...]
    digest_bits: int

    def best_rule(self, host: Column, path: Column) -> Column:
        """Return the longest matching ``rule`` and its ``blocks`` flag, both null if none match."""

        @F.arrow_udf("rule string, blocks boolean")
        def best_url_rule(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            rules = _MappedRules(self.name)
            for hosts, paths in batches:
                for start in range(0, len(hosts), _URL_BATCH_SIZE):
                    chunk = slice(start, start + _URL_BATCH_SIZE)
                    yield self._match(rules, hosts[chunk], paths[chunk])

        return best_url_rule(host, path)

    def _match(
        self, rules: "_MappedRules", hosts: pa.Array, paths: pa.Array
    ) -> pa.Array:
        keys_per_url = list(map(self._probes, iter_values(hosts), iter_values(paths)))
        lookup_keys = [key for keys in keys_per_url for key in keys]
        digests = np.array(
            [xxhash.xxh64_intdigest(key, _SPARK_SEED) for key in lookup_keys], "u8"
        )
        rule_indices = rules.find(
            digests.view(np.int64) >> 64 - self.digest_bits, lookup_keys
        )

        hits = np.flatnonzero(rule_indices >= 0)
        url_indices = np.repeat(
            np.arange(len(keys_per_url)), [len(keys) for keys in keys_per_url]
        )[hits]
        first_hits = find_run_starts(url_indices)
        best_indices = np.full(len(keys_per_url), -1)
        best_indices[url_indices[first_hits]] = rule_indices[hits[first_hits]]
        return rules.take(pa.array(best_indices, mask=best_indices < 0))

    def _probes(self, host: bytes, path: bytes) -> list[bytes]:
        """Return a URL's candidate rule keys, longest first, with ties going to the longer host."""
        labels = host[-self.longest_host - 1 :].split(b".")
        domains = [b".".join(labels[i:]) for i in range(len(labels))]
        prefixes = [
            path[:length] for length in self.path_lengths if length <= len(path)
        ]
        candidates = [
            domain + prefix
            for domain in domains
            if len(domain) <= self.longest_host
            for prefix in prefixes
        ]
        return sorted(candidates, key=len, reverse=True)


class _MappedRules:
    """An executor's memory-mapped copy of a rule index."""

    def __init__(self, name: str):
        digests, blocks, rules, offsets = (
            pa.memory_map(SparkFiles.get(f"{name}.{col}")).read_buffer()
            for col in _SEGMENT_SCHEMA.names
        )
        self._digests = np.frombuffer(digests, np.int64)
        num_rules = len(self._digests)
        self._blocks = pa.Array.from_buffers(pa.uint8(), num_rules, [None, blocks])
        buffers = [None, offsets, rules or pa.py_buffer(b"")]
        self._rules = pa.Array.from_buffers(pa.large_binary(), num_rules, buffers)

    def find(self, digests: np.ndarray, keys: list[bytes]) -> np.ndarray:
        """Return each key's rule index, or -1. Hash collisions are resolved by exact comparison."""
        key_array = pa.array(keys, pa.large_binary())
        rule_indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = np.searchsorted(self._digests, digests)
        while len(pending):
            same_digest = slots < len(self._digests)
            same_digest[same_digest] = (
                self._digests[slots[same_digest]] == digests[pending[same_digest]]
            )
            pending = pending[same_digest]
            slots = slots[same_digest]
            is_match = pc.equal(
                self._rules.take(slots), key_array.take(pending)
            ).to_numpy(False)
            rule_indices[pending[is_match]] = slots[is_match]
            pending = pending[~is_match]
            slots = slots[~is_match] + 1
        return rule_indices

    def take(self, indices: pa.Array) -> pa.Array:
        rules = self._rules.take(indices)
        blocks = self._blocks.take(indices)
        fields = [rules.cast(pa.string()), blocks.cast(pa.bool_())]
        return pa.StructArray.from_arrays(fields, ["rule", "blocks"])


def build_rule_index(rules: DataFrame, digest_bits: int = 64) -> RuleIndex:
    """Index ``rules`` (``verdict``, ``host``, ``path``) and distribute the index to all executors.

    A null path is treated as empty and matches every path. Rules that can never match (no host, or
    a path without a leading ``/``) are dropped, as are those with an unknown verdict. If duplicate
    rules conflict, block takes precedence. Lowering ``digest_bits`` causes hash collisions, which
    slow down lookups but do not change verdicts.
    """
    host = _lower_ascii("host")
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    distinct_rules = (
        rules.filter(is_valid)
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    )
    longest_host, path_lengths = distinct_rules.agg(
        F.max(F.octet_length("host")), F.collect_set(F.octet_length("path"))
    ).first()

    rule = F.concat("host", "path")
    digest = F.shiftright(F.xxhash64(rule), 64 - digest_bits)
    entries = distinct_rules.select(
        digest.alias("digest"), "blocks", rule.alias("rule")
    )
    sorted_entries = entries.orderBy("digest")
    name = _publish_segments(
        map_batches(sorted_entries, _build_segments, _SEGMENT_SCHEMA)
    )
    return RuleIndex(name, longest_host or 0, tuple(sorted(path_lengths)), digest_bits)


def _build_segments(batches: Batches) -> Batches:
    for batch in batches:
        rules, offsets = flatten_bytes(batch["rule"])
        arrays = (
            batch["digest"].to_numpy(),
            batch["blocks"].to_numpy(False),
            rules,
            offsets[1:],
        )
        yield to_batch([tuple(array.tobytes() for array in arrays)], _SEGMENT_SCHEMA)


def _publish_segments(segments: DataFrame) -> str:
    """Stream the segments, one partition at a time, into one shared file per column."""
    spark = segments.sparkSession
    base_path = scratch_folder(spark, "url-rules")
    paths = {col: f"{base_path}.{col}" for col in _SEGMENT_SCHEMA.names}
    with ExitStack() as stack:
        writers = {
            col: stack.enter_context(storage.new_file(spark, paths[col]))
            for col in paths
        }
        offset = np.zeros(1, np.int64)
        writers["ends"](offset.tobytes())
        for segment in segments.toLocalIterator():
            ends = np.frombuffer(segment.ends, np.int64) + offset
            for col, content in (segment.asDict() | {"ends": ends.tobytes()}).items():
                writers[col](content)
            offset += len(segment.rules)
    for path in paths.values():
        spark.sparkContext.addFile(storage.qualify_path(spark, path))
    return base_path.rpartition("/")[2]


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if the URL path starts with the rule's path. The
    longest rule takes precedence, with ties going to the longer host. If no rule matches (e.g. the
    URL is null or has no ``://``), ``rule`` is null and the verdict is ``default``. All rows are
    preserved, including duplicates. Existing columns with any of the four names are overwritten.
    """
    match_col = unique_column_name(pages, "best")
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    matched = parsed.withColumn(
        match_col, index.best_rule(F.col("host"), F.col("path"))
    )
    is_blocked = F.col(match_col)["blocks"]
    verdict = F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    return matched.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)
