"""JSON click records: encoding, decoding and schema drift detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import json
from footfall.schemas import CLICK

_ISO_8601 = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}


def click_payload() -> Column:
    """Serialize the five click columns as one line of JSON that round-trips losslessly."""
    return F.to_json(F.struct(*CLICK.names), _ISO_8601)


def encode_clicks(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clicks into stream records keyed by user, and clicks with no partition key."""
    has_key = F.col("user_id").isNotNull() & (F.col("user_id") != "")
    records = clicks.filter(has_key).select(
        F.col("user_id").alias("partition_key"),
        "event_time",
        click_payload().alias("payload"),
    )
    return records, clicks.filter(~has_key)


def decode_records(records: DataFrame) -> DataFrame:
    """Parse ``payload`` into the click columns and add a rejection ``reason``.

    The reason is the first match among 'malformed', 'null_user' and 'bad_time', or null for a valid
    click. Unknown fields are ignored, missing fields are null, and bad records never raise.
    """
    parsed = F.col("_parsed")
    parsed_df = _evaluate_once(
        records, "_parsed", json.parse_line(F.col("payload"), CLICK.names)
    )
    columns = {name: json.get_field_text(parsed, name) for name in CLICK.names}
    with_time = _evaluate_once(
        parsed_df, "_time", json.parse_timestamp(columns["event_time"])
    )
    columns["event_time"] = F.col("_time")
    columns["reason"] = (
        F.when(~json.is_object(parsed), "malformed")
        .when(parsed["user_id"].isNull(), "null_user")
        .when(F.col("_time").isNull(), "bad_time")
    )
    passthrough = [name for name in records.columns if name not in columns]
    return with_time.select(
        *passthrough, *[expr.alias(name) for name, expr in columns.items()]
    )


def accepted_clicks(decoded: DataFrame, *passthrough: str) -> DataFrame:
    """Return the valid clicks from decoded records, with the ``passthrough`` columns first."""
    return decoded.filter(F.col("reason").isNull()).select(*passthrough, *CLICK.names)


def rejected_records(decoded: DataFrame, *passthrough: str) -> DataFrame:
    """Return the invalid records with their raw payload and rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        *passthrough, "payload", "reason"
    )


def clear_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the payload of valid clicks, which halves the cached size of decoded records."""
    return decoded.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count records per top-level field and JSON type, with first and last seen times.

    ``expected`` flags combinations that match the click schema; the rest are schema drift.
    """
    parsed_df = _evaluate_once(
        records, "_parsed", json.parse_line(F.col("payload"), [])
    )
    objects = parsed_df.filter(json.is_object(F.col("_parsed")))
    entries = _evaluate_once(
        objects, "_entries", json.parse_tagged_entries(F.col("payload"))
    )
    is_expected = F.col("field").isin(*CLICK.names) & F.col("json_type").isin(
        "string", "null"
    )
    return (
        entries.select(
            "received_at", F.inline(json.infer_field_types(F.col("_entries")))
        )
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )


def _evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator, so the optimizer cannot inline it into filters."""
    return df.withColumn(name, F.explode(F.array(expr)))
