"""Validation and deduplication of typed click events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.schemas import CLICK


def filter_valid_clicks(events: DataFrame) -> DataFrame:
    """Drop events with a null user or time. Empty ids and unknown types or products are kept."""
    return events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def deduplicate(clicks: DataFrame) -> DataFrame:
    """Return one row per event, with its earliest arrival time and number of copies.

    Clicks have no event id, so all five click columns form the deduplication key.
    """
    return clicks.groupBy(*CLICK.names).agg(
        F.min("received_at").alias("first_received_at"), F.count("*").alias("copies")
    )
