"""End-to-end jobs: the scheduled hourly refresh and the recovery rebuild."""

from collections.abc import Collection
from datetime import date

from footfall.jobs.gold import build_daily_revenue, update_daily_revenue
from footfall.jobs.ingest import replay_bronze
from footfall.jobs.silver import SessionCounts, bronze_to_silver, refresh_sessions
from footfall.operators.sessions import GAP_MINUTES
from footfall.sources.lake import Lake


def refresh(lake: Lake, gap_minutes: int = GAP_MINUTES) -> SessionCounts:
    """Bring silver up to date with bronze, then build, test and publish the revenue mart.

    Retries are idempotent and resume an interrupted run. If the mart fails its data quality tests,
    the run raises and readers still see the last good version.
    """
    counts = bronze_to_silver(lake, gap_minutes)
    if build := update_daily_revenue(lake):
        build.require_passed()
    return counts


def rebuild_from_bronze(
    lake: Lake,
    ingest_dates: Collection[date] | None = None,
    gap_minutes: int = GAP_MINUTES,
) -> SessionCounts:
    """Repair silver and gold after a bad load or a rollback by replaying bronze ingest dates.

    History whose raw files have expired is preserved. Repeated replays never lose or duplicate rows.
    """
    replay_bronze(lake, ingest_dates)
    counts = refresh_sessions(lake, gap_minutes)
    build_daily_revenue(lake).require_passed()
    return counts
