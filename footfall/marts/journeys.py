"""Session journey marts: landing pages, funnels, cart abandonment and session gap sensitivity."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.functions.clicks import (
    ADD_TO_CART,
    PURCHASE,
    VIEW,
    is_event,
    coalesce_unknown,
    extract_page,
    event_time_if_type,
)
from footfall.functions.time import utc_date, whole_seconds_between
from footfall.operators.catalog import enrich
from footfall.operators.sessions import GAP_MINUTES, SessionRule
from footfall.runtime import materialize

FUNNEL_STEPS = {"viewed": VIEW, "carted": ADD_TO_CART, "purchased": PURCHASE}
SWEPT_GAPS = (5, 15, 30, 60, 1440)


def landing_pages(clicks: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Count sessions, single-click bounces and purchasing sessions per landing page.

    Ties for the first click go to the page that sorts first. A null URL yields a null page.
    """
    rule = SessionRule(gap_minutes)
    entry_click = F.struct(
        "event_time", F.isnull("url"), extract_page("url").alias("page")
    )
    slots = rule.slots(
        clicks,
        F.min(entry_click).alias("entry"),
        F.bool_or(is_event(PURCHASE)).alias("bought"),
    )
    return (
        rule.merge(
            slots, F.min("entry").alias("entry"), F.bool_or("bought").alias("bought")
        )
        .groupBy(F.col("entry.page").alias("landing_page"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("event_count") == 1).alias("bounces"),
            F.count_if("bought").alias("purchase_sessions"),
        )
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def session_funnel(
    clicks: DataFrame,
    steps: Mapping[str, str] = FUNNEL_STEPS,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Count the sessions that reach each of ``steps`` in order, per session start date.

    ``steps`` maps an output column to an event type. A step is reached by its first event at or
    after the time the previous step was reached. The first step needs only each slot's earliest
    matching event and the last step only its latest, so only intermediate steps rescan the
    clicks.
    """
    if len(steps) < 2:
        raise ValueError("a funnel needs at least two steps")
    rule = SessionRule(gap_minutes)
    first_step, *middle_steps, last_step = steps
    slots = rule.slots(
        clicks,
        F.min(event_time_if_type(steps[first_step])).alias(first_step),
        F.max(event_time_if_type(steps[last_step])).alias(last_step),
    )
    slots = materialize(rule.number(slots).drop("last_time", "event_count"), "slots")

    previous_step = first_step
    for step in middle_steps:
        events = clicks.filter(is_event(steps[step])).select(
            "user_id", rule.slot(), "event_time"
        )
        step_times = (
            slots.withColumn(previous_step, rule.over_session(F.min(previous_step)))
            .join(events, ["user_id", "slot"])
            .filter(F.col("event_time") >= F.col(previous_step))
            .groupBy("user_id", "session_number")
            .agg(F.min("event_time").alias(step))
        )
        slots = slots.unionByName(step_times, allowMissingColumns=True)
        previous_step = step

    sessions = slots.groupBy("user_id", "session_number").agg(
        utc_date(F.min("first_time")).alias("activity_date"),
        *[F.min(step).alias(step) for step in [first_step, *middle_steps]],
        F.when(F.max(last_step) >= F.min(previous_step), True).alias(last_step),
    )
    return sessions.groupBy("activity_date").agg(
        F.count("*").alias("sessions"), *[F.count(step).alias(step) for step in steps]
    )


def cart_abandonment(
    clicks: DataFrame, catalog: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Compute cart abandonment metrics per session start date and category.

    A product is counted once per session. It is abandoned unless it is purchased in that session,
    at or after its first add-to-cart event.
    """
    rule = SessionRule(gap_minutes)
    session_slots = rule.number(rule.slots(clicks)).select(
        "user_id",
        "slot",
        "session_number",
        utc_date(rule.over_session(F.min("first_time"))).alias("activity_date"),
    )
    cart_items = (
        clicks.filter(is_event(ADD_TO_CART, PURCHASE) & F.col("product_id").isNotNull())
        .groupBy("user_id", rule.slot(), "product_id")
        .agg(
            F.min(event_time_if_type(ADD_TO_CART)).alias("added"),
            F.max(event_time_if_type(PURCHASE)).alias("bought"),
        )
        .join(session_slots, ["user_id", "slot"])
        .groupBy("user_id", "session_number", "activity_date", "product_id")
        .agg(F.min("added").alias("added"), F.max("bought").alias("bought"))
        .filter(F.col("added").isNotNull())
    )
    is_abandoned = F.col("bought").isNull() | (F.col("bought") < F.col("added"))
    return (
        enrich(cart_items, catalog)
        .groupBy("activity_date", coalesce_unknown("category").alias("category"))
        .agg(
            F.count("*").alias("cart_items"),
            F.count_if(is_abandoned).alias("abandoned_items"),
            (F.count_if(is_abandoned) / F.count("*")).alias("abandonment_rate"),
            total(F.when(is_abandoned, F.col("price"))).alias("abandoned_value"),
        )
    )


def gap_sweep(clicks: DataFrame, gaps: Sequence[int] = SWEPT_GAPS) -> DataFrame:
    """Summarize session count, size and duration for each inactivity gap, given in minutes.

    Slots built for the shortest gap are reused for the others, so the clicks are scanned and
    shuffled once.
    """
    slots = SessionRule(min(gaps)).slots(
        clicks, F.bool_or(is_event(PURCHASE)).alias("bought")
    )
    duration_seconds = whole_seconds_between("session_start", "session_end")
    summaries = [
        SessionRule(gap)
        .merge(slots, F.bool_or("bought").alias("bought"))
        .agg(
            F.lit(gap).alias("gap_minutes"),
            F.count("*").alias("sessions"),
            F.count_if(F.col("event_count") == 1).alias("single_click_sessions"),
            F.count_if("bought").alias("purchase_sessions"),
            F.avg("event_count").alias("avg_events"),
            F.avg(duration_seconds).alias("avg_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
        for gap in gaps
    ]
    return reduce(DataFrame.union, summaries)
