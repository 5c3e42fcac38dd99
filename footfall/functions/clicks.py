"""Column expressions for click event types, revenue and campaign attribution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types emitted by the storefront, in funnel order.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

# Placeholder used in reports for a missing category or channel.
UNKNOWN = "unknown"


def is_event(*event_types: str) -> Column:
    """Return whether ``event_type`` exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def event_counts() -> list[Column]:
    """Return aggregates that count ``views``, ``carts`` and ``purchases``."""
    return [
        F.count_if(is_event(VIEW)).alias("views"),
        F.count_if(is_event(ADD_TO_CART)).alias("carts"),
        F.count_if(is_event(PURCHASE)).alias("purchases"),
    ]


def event_time_if_type(event_type: str) -> Column:
    """Return ``event_time`` for clicks of the given type, and null otherwise."""
    return F.when(is_event(event_type), F.col("event_time"))


def click_revenue() -> Column:
    """Return ``price``, which may be null, for purchases and 0 for all other clicks.

    The sum of this column is null only when every click is a purchase with a null price.
    """
    return F.when(is_event(PURCHASE), F.col("price")).otherwise(0)


def coalesce_unknown(label: Column | str) -> Column:
    """Return ``label``, or 'unknown' if it is null."""
    return F.coalesce(label, F.lit(UNKNOWN))


def extract_page(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def extract_campaign(url: Column | str) -> Column:
    """Return a URL's first ``utm_campaign`` value, undecoded, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(url, r"[?&]utm_campaign=([^&#]*)", 1), F.lit(""))
