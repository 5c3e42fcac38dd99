"""Helpers for Spark sessions, shared scratch storage, caching and materialization."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Keep AQE from coalescing a small write into one task that writes each partition's file serially.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Let repeated queries and restarted streams reuse compiled code from Spark's codegen cache.
CODEGEN_REUSE_CONF = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Results do not depend on these defaults; an externally created session gives the same output.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **CODEGEN_REUSE_CONF,
}

# Scratch folders created in the innermost ``reclaiming`` block, tracked for cleanup.
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def build_session(
    app_name: str = "footfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="footfall-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/footfall/{prefix}-{uuid.uuid4().hex}"


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone without affecting other jobs."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def with_session_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``rows`` in an isolated session, so ``settings`` apply only to that DataFrame."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        return create_isolated_session(spark, settings).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave cores idle.

    Results are returned in input order. Steps inherit the caller's job group, and all of them
    finish before any exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def materialize(
    rows: DataFrame, prefix: str, into: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, optionally ``into`` another session.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for choosing between a broadcast and a shuffle.
    """
    spark = rows.sparkSession
    location = scratch_folder(spark, prefix)
    rows.write.parquet(location)
    _scoped_scratch_folders.get([]).append(location)
    return (into or spark).read.schema(rows.schema).parquet(location)


@contextmanager
def reclaiming(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders that ``materialize`` created inside the block.

    Any action that depends on the materialized data must run inside the block.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for location in scratch_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_partitioned(
    rows: DataFrame, column: str, location: str, **options: str
) -> None:
    """Write ``rows`` partitioned by ``column``, splitting skewed partitions into multiple files."""
    rebalanced = with_session_settings(
        rows.hint("rebalance", column), _MAX_PARALLELISM_CONF
    )
    rebalanced.write.partitionBy(column).save(location, **options)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured partition count, for shuffles that AQE should not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size (file size for tables) fits the broadcast threshold."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost partitions are recomputed from lineage."""
    adaptive_cache_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with_session_settings(rows, adaptive_cache_conf).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame from literals, without needing a Python worker."""
    single_row_df = spark.range(1, numPartitions=1)
    structs = [F.struct(*[F.lit(value) for value in row]).cast(schema) for row in rows]
    if not structs:
        return single_row_df.select(F.inline(F.array(F.lit(None).cast(schema)))).limit(
            0
        )
    return single_row_df.select(F.inline(F.array(*structs)))
