"""Gold builds using write-audit-publish: readers see a staged build only if its checks pass."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import start_of_day
from footfall.jobs.ingest import read_clicks_from_bronze
from footfall.marts.revenue import (
    daily_revenue,
    daily_revenue_checks,
    daily_revenue_from_clicks,
)
from footfall.operators.quality import Check, run_checks
from footfall.operators.sessions import GAP_MINUTES
from footfall.runtime import create_literal_df
from footfall.sources.commits import Progress
from footfall.sources.lake import Lake
from footfall.sources.table import Table

log = logging.getLogger(__name__)


class FailedBuildError(RuntimeError):
    """Raised when a build fails its data quality checks. The table keeps its last passing build."""


@dataclass(frozen=True)
class BuildResult:
    """The rows written by a build and the number of failing rows per check."""

    rows: DataFrame
    failures: Mapping[str, int]

    @property
    def passed(self) -> bool:
        """Whether all checks passed. A build is published if and only if this is true."""
        return not any(self.failures.values())

    def require_passed(self) -> None:
        """Raise :class:`FailedBuildError` unless the build passed."""
        if not self.passed:
            failed_checks = [
                f"{name} on {count} rows"
                for name, count in self.failures.items()
                if count
            ]
            raise FailedBuildError(f"failed {', '.join(failed_checks)}")


def write_audit_publish(
    lake: Lake,
    table: Table,
    df: DataFrame,
    checks: Sequence[Check],
    progress: Progress | None = None,
) -> BuildResult:
    """Stage ``df``, run all checks and record their results, and publish only if they all pass."""
    staged = table.stage(df)
    staged_df = table.rows_of(staged.content)
    results_df = run_checks(staged_df, checks)
    results = results_df.collect()
    lake.check_results.append(
        create_literal_df(lake.spark, results, results_df.schema).select(
            F.lit(table.name).alias("table_name"),
            F.lit(staged.run).alias("build_id"),
            F.lit(lake.clock()).alias("checked_at"),
            "*",
        )
    )
    build = BuildResult(
        staged_df, {result.check_name: result.failures for result in results}
    )
    if build.passed:
        table.publish(staged, progress)
        log.info("published %s", table.name)
    else:
        log.error(
            "the build of %s failed and is not published: %s",
            table.name,
            build.failures,
        )
    return build


def publish_daily_revenue(
    lake: Lake, revenue_df: DataFrame, progress: Progress | None = None
) -> BuildResult:
    """Run data quality checks on the full revenue mart and publish it if they pass."""
    return write_audit_publish(
        lake, lake.daily_revenue, revenue_df, daily_revenue_checks(), progress
    )


def build_daily_revenue(lake: Lake) -> BuildResult:
    """Rebuild the full revenue mart from the sessions table."""
    sessions_snapshot = lake.sessions.snapshot()
    revenue_df = daily_revenue(lake.sessions.rows_of(sessions_snapshot))
    return publish_daily_revenue(
        lake, revenue_df, {"sessions": sessions_snapshot.snapshot_id}
    )


def update_daily_revenue(lake: Lake) -> BuildResult | None:
    """Incrementally update the revenue mart from sessions, or return None if it is up to date.

    Only dates whose session partitions have changed since the last build are recomputed, regardless
    of which job changed them. The mart is still written, validated and published in full.
    """
    sessions_snapshot = lake.sessions.snapshot()
    mart_snapshot = lake.daily_revenue.snapshot()
    processed_snapshot_id = mart_snapshot.progress.get("sessions")
    if processed_snapshot_id == sessions_snapshot.snapshot_id:
        return None
    if not processed_snapshot_id:
        return build_daily_revenue(lake)

    processed_snapshot = lake.sessions.snapshot(processed_snapshot_id)
    changed_days = (
        sessions_snapshot.without(processed_snapshot).partitions
        | processed_snapshot.without(sessions_snapshot).partitions
    )
    is_stale = F.unix_date("activity_date").isin(list(changed_days - {None}))
    unchanged_df = lake.daily_revenue.rows_of(mart_snapshot).filter(~is_stale)
    revenue_df = unchanged_df.unionByName(
        daily_revenue(lake.sessions.rows_of(sessions_snapshot.only(changed_days)))
    )
    return publish_daily_revenue(
        lake, revenue_df, {"sessions": sessions_snapshot.snapshot_id}
    )


def backfill_daily_revenue(
    lake: Lake, first_day: date, last_day: date, gap_minutes: int = GAP_MINUTES
) -> BuildResult:
    """Backfill a date range of the revenue mart from click events, leaving other dates unchanged.

    Bronze is reprocessed, falling back to silver events only for dates no longer in bronze. The
    read looks back just over one session gap to detect sessions that started before the range.
    It has no upper bound, because a session that starts in the range may continue for days.
    """
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    lookback_start = start_of_day(first_day) - timedelta(minutes=gap_minutes + 1)
    clicks_df = read_clicks_from_bronze(lake).filter(
        F.col("event_time") >= lookback_start
    )
    in_range = F.col("activity_date").between(first_day, last_day)
    backfilled_df = daily_revenue_from_clicks(
        clicks_df, lake.products.read(), gap_minutes
    ).filter(in_range)
    revenue_df = lake.daily_revenue.read().filter(~in_range).unionByName(backfilled_df)
    return publish_daily_revenue(lake, revenue_df)
