"""Jobs that maintain the silver sessions table and its quarantine table.

A refresh has three stages: bronze files to events, events to session state, and session state to
validated sessions. Each commit checkpoints the input it has processed, so every stage is
incremental and the next run resumes an interrupted one.

The state is partitioned by the start date of the user's *next* session, so every user's latest
session is in the same partition. On-time clicks only touch that partition; older partitions are
read only for late-arriving clicks.
"""

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import DAY, time_bucket
from footfall.jobs.ingest import load_bronze
from footfall.operators.merge import filter_new_rows, require_unique, upsert
from footfall.operators.quality import (
    count_outcomes,
    first_violation,
    session_contract,
    split_by_contract,
    valid_sessions,
)
from footfall.operators.sessions import (
    GAP_MINUTES,
    build_sessions,
    update_session_state,
    priced_slots,
    sessions_from_state,
)
from footfall.runtime import run_concurrently, cached, materialize
from footfall.schemas import SESSION
from footfall.sources.commits import Partition, Progress, Snapshot
from footfall.sources.lake import Lake
from footfall.sources.table import StagedWrite, Table

log = logging.getLogger(__name__)


class SessionCounts(NamedTuple):
    """Counts of the valid and quarantined sessions that a run built or rebuilt."""

    valid: int
    quarantined: int


def bronze_to_silver(lake: Lake, gap_minutes: int = GAP_MINUTES) -> SessionCounts:
    """Build priced silver sessions from new bronze files, quarantining the invalid ones."""
    load_bronze(lake)
    return refresh_sessions(lake, gap_minutes)


def refresh_sessions(lake: Lake, gap_minutes: int = GAP_MINUTES) -> SessionCounts:
    """Update the sessions and quarantine tables from events, matching a full rebuild's result.

    Only sessions that new clicks extend, merge or renumber are replaced, unless the catalog or the
    session gap has changed. Obsolete session ids are deleted.
    """
    state = _refresh_state(lake, gap_minutes)

    # Both tables share a checkpoint unless an interrupted run or a rollback left one lagging.
    tables_by_checkpoint: dict[int, list[Table]] = {}
    for table in (lake.quarantine_sessions, lake.sessions):
        checkpoint_id = table.snapshot().progress.get("session_state", 0)
        if checkpoint_id < state.snapshot_id:
            tables_by_checkpoint.setdefault(checkpoint_id, []).append(table)

    counts = SessionCounts(0, 0)
    progress = {"session_state": state.snapshot_id}
    for checkpoint_id, tables in tables_by_checkpoint.items():
        # A full rebuild supersedes all rows from earlier refreshes, so they need no lookup.
        was_rebuilt = _was_rebuilt_since(
            lake.session_state.snapshot(checkpoint_id), state
        )
        overwrite = was_rebuilt and all(
            _has_only_refresh_commits(table.snapshot()) for table in tables
        )
        with cached(
            _read_changes_since(
                lake.session_state, 0 if overwrite else checkpoint_id, state
            )
        ) as changes:
            counts = _write_changes(lake, tables, changes, progress, overwrite)
    log.info("built %d valid and %d quarantined sessions", *counts)
    return counts


def _refresh_state(lake: Lake, gap_minutes: int) -> Snapshot:
    """Apply new events to the state, or rebuild it if prices, the gap or past events changed."""
    events = lake.events.snapshot()
    products = lake.products.snapshot()
    if not products.snapshot_id:
        raise LookupError(
            f"there is no catalog at {lake.products.location} to price sessions by"
        )
    build_params = {"products": products.snapshot_id, "gap_minutes": gap_minutes}
    progress = {"events": events.snapshot_id, **build_params}
    table = lake.session_state
    state = table.snapshot()
    if progress.items() <= state.progress.items():
        return state

    def build_slots(snapshot: Snapshot) -> DataFrame:
        catalog = lake.products.rows_of(products)
        return priced_slots(lake.events.rows_of(snapshot), catalog, gap_minutes)

    processed = lake.events.snapshot(state.progress.get("events", 0))
    if (
        build_params.items() <= state.progress.items()
        and not processed.without(events).parts
    ):
        with cached(build_slots(events.without(processed))) as new_slots:
            return _update_state_incrementally(table, new_slots, gap_minutes, progress)
    rebuilt = update_session_state(
        table.read(snapshot_id=0), build_slots(events), gap_minutes
    )
    return table.overwrite(rebuilt, {**progress, "built_afresh": state.snapshot_id + 1})


def _update_state_incrementally(
    table: Table, new_slots: DataFrame, gap_minutes: int, progress: Progress
) -> Snapshot:
    """Rewrite users' latest sessions and earlier ones that ``new_slots`` may change or renumber."""
    state = table.snapshot()
    earliest = new_slots.groupBy(F.col("user_id").alias("user")).agg(
        F.min("first_time").alias("since")
    )
    same_user = F.col("user_id") == F.col("user")
    is_affected = F.col("next_start") > F.col("since")

    (first_day,) = new_slots.agg(time_bucket(F.min("first_time"), DAY)).first()
    days = {
        day
        for day in state.partitions
        if None not in (day, first_day) and day >= first_day
    }
    if days:
        candidates = table.rows_of(state.only(days))
        days = table.partitions_of(
            candidates.join(earliest, same_user & is_affected, "left_semi")
        )

    # Derive reopened and unchanged sessions from the same join so they share one shuffle.
    latest = table.rows_of(state.only({None}))
    earlier = table.rows_of(state.only(days))
    joined = earlier.join(earliest, same_user, "left")
    should_reopen = is_affected.eqNullSafe(True)
    reopened, unchanged = (
        joined.filter(cond).select(*latest.columns)
        for cond in (should_reopen, ~should_reopen)
    )
    updated = update_session_state(
        latest.union(reopened), new_slots, gap_minutes
    ).union(unchanged)
    return table.replace_partitions({None, *days}, lambda _: updated, progress)


def _was_rebuilt_since(previous: Snapshot, latest: Snapshot) -> bool:
    return previous.progress.get("built_afresh") != latest.progress["built_afresh"]


def _has_only_refresh_commits(snapshot: Snapshot) -> bool:
    """Return whether every commit was a refresh, meaning all rows derive from the session state."""
    return snapshot.progress.get("refreshes", 0) == snapshot.snapshot_id


def _read_changes_since(
    table: Table, checkpoint_id: int, latest: Snapshot
) -> DataFrame:
    """Return the sessions added (``sign`` 1) or removed (``sign`` -1) since the checkpoint.

    After a full rebuild, every session is treated as added, which also repairs the target tables.
    """
    previous = table.snapshot(checkpoint_id)
    added, removed = (
        sessions_from_state(table.rows_of(left.without(right))).withColumn(
            "sign", F.lit(sign)
        )
        for left, right, sign in ((latest, previous, 1), (previous, latest, -1))
    )
    changes = added.union(removed)
    if _was_rebuilt_since(previous, latest):
        return changes
    net_changes = changes.groupBy(*SESSION.names).agg(F.sum("sign").alias("sign"))
    return net_changes.filter(F.col("sign") != 0)


def _write_changes(
    lake: Lake,
    tables: Collection[Table],
    changes: DataFrame,
    progress: Progress,
    overwrite: bool,
) -> SessionCounts:
    """Replace the partitions in which changed sessions start, or all of them if ``overwrite``.

    Writes are staged concurrently but committed sequentially, so a session is quarantined before
    it is removed from silver.
    """
    contract = session_contract()
    is_added = F.col("sign") > 0
    added_count, valid_count, *partitions = changes.agg(
        F.count_if(is_added),
        F.count_if(is_added & first_violation(contract).isNull()),
        *[F.collect_set(table.partitioning()) for table in tables],
    ).first()

    valid, rejects = split_by_contract(
        changes.filter(is_added).drop("sign"), contract, lake.clock()
    )
    # Match deletes on both id and start time, since an imported session may have the same id.
    outdated_keys = None if overwrite else changes.select("session_id", "session_start")

    def stage(
        table: Table, changed_partitions: list[Partition]
    ) -> tuple[StagedWrite, Progress]:
        target_partitions = (
            table.snapshot().partitions if overwrite else set(changed_partitions)
        )
        if table == lake.sessions:
            return _stage_valid(table, target_partitions, outdated_keys, valid)
        return _stage_rejects(table, target_partitions, outdated_keys, rejects), {}

    staged = run_concurrently(
        lake.spark, [partial(stage, *target) for target in zip(tables, partitions)]
    )
    for table, (staged_write, metadata) in zip(tables, staged):
        refresh_count = staged_write.base.progress.get("refreshes", 0) + 1
        table.publish(
            staged_write, {**progress, **metadata, "refreshes": refresh_count}
        )
    return SessionCounts(valid_count, added_count - valid_count)


def _stage_valid(
    table: Table,
    days: set[Partition],
    outdated_keys: DataFrame | None,
    added: DataFrame,
) -> tuple[StagedWrite, Progress]:
    """Stage an upsert of ``added`` by session id and return it with its commit metadata.

    Only date partitions written by other jobs are scanned for matching ids.
    """
    current = table.snapshot()
    last_refresh = table.snapshot(current.progress.get("refreshed_in", 0))
    imported_days = current.without(last_refresh).partitions.union(
        current.progress.get("imported", [])
    )
    ids = added.select("session_id")
    if imported_days - days:
        candidates = table.rows_of(current.only(imported_days - days))
        days = days | table.partitions_of(
            candidates.join(ids, "session_id", "left_semi")
        )

    def merge(existing: DataFrame) -> DataFrame:
        remaining = _drop_outdated(existing, outdated_keys)
        if imported_days & days:
            remaining = remaining.join(ids, "session_id", "left_anti")
        return added.unionByName(remaining)

    metadata = {
        "refreshed_in": current.snapshot_id + 1,
        "imported": list(imported_days),
    }
    return table.stage_partitions(days, merge), metadata


def _stage_rejects(
    table: Table,
    partitions: set[Partition],
    outdated_keys: DataFrame | None,
    added: DataFrame,
) -> StagedWrite:
    def merge(existing: DataFrame) -> DataFrame:
        return _preserve_quarantine_timestamps(added, existing).unionByName(
            _drop_outdated(existing, outdated_keys)
        )

    return table.stage_partitions(partitions, merge)


def _drop_outdated(existing: DataFrame, outdated_keys: DataFrame | None) -> DataFrame:
    """Drop sessions matching ``outdated_keys``. If it is None, drop all rows without a scan."""
    if outdated_keys is None:
        return existing.limit(0)
    return existing.join(outdated_keys, outdated_keys.columns, "left_anti")


def _preserve_quarantine_timestamps(
    rejects: DataFrame, existing: DataFrame
) -> DataFrame:
    """Keep the original ``quarantined_at`` of sessions already quarantined with the same values."""
    values = F.struct(*SESSION.names).alias("values")
    timestamps = existing.groupBy(values).agg(
        F.min("quarantined_at").alias("first_stamp")
    )
    return (
        rejects.select("*", values)
        .join(timestamps, "values", "left")
        .withColumn("quarantined_at", F.coalesce("first_stamp", "quarantined_at"))
        .select(*rejects.columns)
    )


def upsert_sessions(lake: Lake, sessions: DataFrame) -> None:
    """Upsert sessions into silver by id: replace matches, insert the rest and delete nothing.

    The date partition cannot be derived from an id, so existing ids are scanned. Only partitions
    with a match are rewritten.
    """
    table = lake.sessions
    with cached(sessions):
        require_unique(sessions, ["session_id"])
        days = table.partitions_of(
            table.read().join(sessions, "session_id", "left_semi")
        )
        table.replace_partitions(
            days, lambda existing: upsert(existing, sessions, ["session_id"])
        )


def quarantine_invalid(lake: Lake, sessions: DataFrame) -> None:
    """Quarantine sessions that violate the data contract, skipping those already quarantined."""
    _, rejects = split_by_contract(sessions, session_contract(), lake.clock())
    quarantine = lake.quarantine_sessions
    quarantine.append(filter_new_rows(rejects, quarantine.read(), SESSION.names))


def import_sessions(lake: Lake, sessions: DataFrame, name: str) -> DataFrame:
    """Validate sessions, append them to silver or quarantine, and return counts by ``outcome``.

    ``name`` is the idempotency key: an import with the same name is written only once.
    """
    splits = split_by_contract(sessions, session_contract(), lake.clock())
    for table, df in zip((lake.sessions, lake.quarantine_sessions), splits):
        if f"import {name}" not in table.snapshot().progress:
            table.append(df, {f"import {name}": 1})
    return count_outcomes(sessions, session_contract(), "sessions")


def release_quarantined(lake: Lake, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Reprice quarantined sessions with the current catalog and move the valid ones to silver.

    Returns the released sessions with their ``old_revenue``. Only clicks of quarantined sessions
    are repriced, and only affected partitions are rewritten. Silver is committed first, so a
    failure between the two commits loses no data.
    """
    quarantine = lake.quarantine_sessions
    quarantined = (
        quarantine.read().drop("category").withColumnRenamed("revenue", "old_revenue")
    )
    intervals = quarantined.select(
        F.col("user_id").alias("user"), "session_start", "session_end"
    )
    join_condition = [
        F.col("user_id") == F.col("user"),
        F.col("event_time").between(F.col("session_start"), F.col("session_end")),
    ]
    clicks = lake.events.read().join(intervals, join_condition, "left_semi")
    repriced = valid_sessions(build_sessions(clicks, lake.products.read(), gap_minutes))
    join_keys = ["user_id", "session_start", "session_end", "event_count"]
    released = materialize(
        repriced.drop("session_id")
        .join(quarantined, join_keys)
        .select(*SESSION.names, "old_revenue"),
        "released",
    )

    def drop_released(existing: DataFrame) -> DataFrame:
        return existing.join(released, ["session_id", "session_start"], "left_anti")

    days = lake.sessions.partitions_of(released)
    updates = released.drop("old_revenue")
    lake.sessions.publish(
        *_stage_valid(lake.sessions, days, updates.select("session_id"), updates)
    )
    quarantine.replace_partitions(quarantine.partitions_of(released), drop_released)
    return released
