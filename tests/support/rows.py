"""Helpers for building small DataFrames and collecting them as plain Python values."""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.operators.catalog import with_exact_prices

# Synthetic product catalog. "p404" is intentionally absent.
PRODUCTS = [("p1", "books", 10.0), ("p2", "toys", 25.5), ("p3", "home", -5.0)]


def at(time: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2024-03-01 if only a time is given."""
    iso_string = time if "-" in time else f"2024-03-01 {time}"
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema: StructType | str):
    """Create a DataFrame from tuples or dicts, filling omitted columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_click(user_id, time, event_type="view", product="p1", url=None, received=None):
    """Build a :data:`footfall.schemas.RECEIVED_CLICK` row. ``received`` defaults to the event time."""
    return user_id, event_type, product, url, at(time), at(received or time)


def clicks(spark, *rows):
    return make_df(spark, rows, schemas.RECEIVED_CLICK)


def products(spark, rows=PRODUCTS):
    return make_df(spark, rows, schemas.PRODUCT_FILE)


def catalog(spark, rows=PRODUCTS):
    return with_exact_prices(products(spark, rows))


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, converting timestamps to UTC."""
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def values(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sort_rows(tuple(row.values()) for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Return the tuples sorted with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
