"""Helpers for setting up a scratch lake and splitting an extract into batches by arrival time."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import shift_timestamp
from footfall.jobs.ingest import replace_catalog
from footfall.sources.extract import Extract
from footfall.sources.lake import Lake

# Default dates for the plans. Each plan accepts arguments to override them.
FIRST_REFRESH = datetime(2025, 3, 21, tzinfo=UTC)
MONTH_END = datetime(2025, 4, 1, tzinfo=UTC)
SECOND_REFRESH = datetime(2025, 4, 11, tzinfo=UTC)
TRAINING_END = datetime(2025, 4, 17, tzinfo=UTC)
LAST_FULL_DAY = date(2025, 4, 30)
LAST_REFRESH = datetime(2025, 5, 2, tzinfo=UTC)

# Clicks delayed by more than this are late: they have missed their hourly refresh.
MAX_ARRIVAL_DELAY = timedelta(hours=1)


def create_lake_with_catalog(extract: Extract) -> Lake:
    """Create a scratch lake seeded with the extract's catalog."""
    lake = Lake.scratch(extract.spark)
    replace_catalog(lake, extract.products)
    return lake


def split_by_lateness(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clicks into on-time (received within an hour of event time) and late arrivals."""
    is_on_time = F.col("received_at") <= shift_timestamp(
        "event_time", MAX_ARRIVAL_DELAY
    )
    return clicks.filter(is_on_time), clicks.filter(~is_on_time)


def split_at(
    df: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``time_col`` is null or before ``cutoff``, and the rest."""
    is_at_or_after = F.col(time_col) >= cutoff
    return df.filter(F.col(time_col).isNull() | ~is_at_or_after), df.filter(
        is_at_or_after
    )
