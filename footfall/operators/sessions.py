"""Sessionization: grouping each user's clicks into sessions separated by an inactivity gap.

Sorting a user's clicks in one task fails under skew, as when a crawler generates a third of all
traffic. Instead, time is bucketed into *slots* as long as the gap. A user's clicks within a slot
are never further apart than the gap and always share a session, so each slot is reduced to one row
with partial aggregation before the shuffle. Only these rows are sorted, and at the default gap a
user has at most 48 of them per day.

Slots can safely overlap or repeat, and a whole session can be treated as a single slot. Stored
sessions can therefore be extended and corrected incrementally from new clicks alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero, sum_columns
from footfall.functions.clicks import click_revenue, coalesce_unknown
from footfall.functions.time import shift_timestamp, time_bucket
from footfall.operators.catalog import enrich
from footfall.schemas import AMOUNT, SESSION, SESSION_STATE, TOTAL

GAP_MINUTES = 30


@dataclass(frozen=True)
class SessionRule:
    """Clicks with equal ``keys`` share a session until inactivity exceeds ``gap_minutes``.

    Timestamps are truncated to ``precision``, 'second' or 'millisecond', before they are compared.
    """

    gap_minutes: int = GAP_MINUTES
    keys: Sequence[str] = ("user_id",)
    precision: str = "second"

    def __post_init__(self) -> None:
        if self.gap_minutes < 1:
            raise ValueError(
                f"the session gap must be at least a minute: {self.gap_minutes}"
            )

    @property
    def gap(self) -> timedelta:
        """The maximum inactivity gap within a session."""
        return timedelta(minutes=self.gap_minutes)

    def slot(self) -> Column:
        """Return a click's time bucket as ``slot``."""
        return time_bucket("event_time", self.gap).alias("slot")

    def slots(self, clicks: DataFrame, *measures: Column) -> DataFrame:
        """Aggregate clicks into slots with their time range, event count and extra ``measures``."""
        return clicks.groupBy(*self.keys, self.slot()).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("event_count"),
            *measures,
        )

    def number(self, slots: DataFrame) -> DataFrame:
        """Assign each slot a 1-based ``session_number``. Also accepts slots of a shorter gap."""
        window = Window.partitionBy(*self.keys).orderBy("first_time")
        last_activity = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        expires_at = shift_timestamp(
            F.date_trunc(self.precision, last_activity), self.gap
        )
        is_same_session = F.date_trunc(self.precision, "first_time") <= expires_at
        running_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            slots.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
            .withColumn("session_number", F.sum("opens").over(running_window))
            .drop("opens")
        )

    def merge(self, slots: DataFrame, *measures: Column) -> DataFrame:
        """Merge slots into sessions with their time range, event count and extra ``measures``."""
        return (
            self.number(slots)
            .groupBy(*self.keys, "session_number")
            .agg(
                F.min("first_time").alias("session_start"),
                F.max("last_time").alias("session_end"),
                *sum_columns("event_count"),
                *measures,
            )
        )

    def over_session(self, measure: Column) -> Column:
        """Evaluate an aggregate over a window of all numbered slots in the same session."""
        return measure.over(Window.partitionBy(*self.keys, "session_number"))


def session_id() -> Column:
    """Build the session ID from the user ID and session number, e.g. ``u812-3``."""
    return F.concat_ws("-", "user_id", "session_number").alias("session_id")


def sessionize(clicks: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Tag every click with its ``session_number`` and ``session_id``."""
    rule = SessionRule(gap_minutes)
    numbered_slots = rule.number(rule.slots(clicks)).select(
        "user_id", "slot", "session_number"
    )
    tagged = clicks.select("*", rule.slot()).join(numbered_slots, ["user_id", "slot"])
    return tagged.select(*clicks.columns, "session_number", session_id())


def priced_slots(
    clicks: DataFrame, catalog: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Aggregate clicks into slots with ``revenue`` and a ``first_category`` (time, name) struct."""
    category_struct = F.when(
        F.col("category").isNotNull(), F.struct("event_time", "category")
    )
    return SessionRule(gap_minutes).slots(
        enrich(clicks, catalog),
        F.min(category_struct).alias("first_category"),
        F.sum(click_revenue()).alias("revenue"),
    )


def merge_priced_slots(
    slots: DataFrame, gap_minutes: int, *measures: Column
) -> DataFrame:
    """Merge priced slots into sessions with their exact ``revenue`` and extra ``measures``.

    ``category`` is the earliest non-null category, with ties broken by the smallest name.
    """
    first_category = F.min("first_category").alias("first_category")
    merged = SessionRule(gap_minutes).merge(
        slots, first_category, *sum_columns("revenue"), *measures
    )
    return merged.withColumn("category", coalesce_unknown("first_category.category"))


def sessions_from_slots(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Merge priced slots into unvalidated rows of the sessions table.

    Revenue is null if it overflows, or if the session contains only unpriced purchases.
    """
    return merge_priced_slots(slots, gap_minutes).select(*_session_columns())


def build_sessions(
    clicks: DataFrame, catalog: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Aggregate clicks into one unvalidated row per session, including revenue."""
    return sessions_from_slots(priced_slots(clicks, catalog, gap_minutes), gap_minutes)


def update_session_state(
    state: DataFrame, new_slots: DataFrame, gap_minutes: int
) -> DataFrame:
    """Merge new priced slots into the session state and return the rows that replace ``state``.

    ``state`` only needs each user's most recent sessions, starting at the first whose
    ``next_start`` is null or after their earliest new click; earlier sessions cannot change.
    Session numbering continues from there.
    """
    state_slots = state.select(
        "user_id",
        F.col("session_start").alias("first_time"),
        F.col("session_end").alias("last_time"),
        "event_count",
        "first_category",
        "revenue",
        (F.col("session_number") - 1).alias("sessions_before"),
    )
    merged = merge_priced_slots(
        state_slots.unionByName(new_slots, allowMissingColumns=True),
        gap_minutes,
        F.min("sessions_before").alias("sessions_before"),
    )
    window = Window.partitionBy("user_id").orderBy("session_number")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    session_offset = coalesce_zero(F.min("sessions_before").over(unbounded_window))
    return merged.withColumns(
        {
            "session_number": F.col("session_number") + session_offset,
            "revenue": F.col("revenue").cast(TOTAL),
            "next_start": F.lead("session_start").over(window),
        }
    ).select(*SESSION_STATE.names)


def sessions_from_state(state: DataFrame) -> DataFrame:
    """Convert session state to unvalidated rows of the sessions table."""
    with_category = state.withColumn(
        "category", coalesce_unknown("first_category.category")
    )
    return with_category.select(*_session_columns())


def _session_columns() -> list[Column | str]:
    revenue = F.col("revenue").try_cast(AMOUNT).alias("revenue")
    derived = {"session_id": session_id(), "revenue": revenue}
    return [derived.get(name, name) for name in SESSION.names]
