"""Commands that ingest data into the lake."""

from pyspark.sql import DataFrame

from footfall.cli.commands import SOURCE_OPTION, command, option
from footfall.jobs import ingest, orders, silver
from footfall.operators.merge import require_unique
from footfall.schemas import KEYED_RECORD
from footfall.sources.feed import Feed
from footfall.sources.lake import Lake

NAME_OPTION = option(
    "--name", help="a load is stored once per name, which makes a retry safe"
)


def _read_with_unique_key(lake: Lake, source: str, key: str) -> DataFrame:
    """Read a Parquet source and raise on duplicate keys, which would fan out downstream joins."""
    df = lake.spark.read.parquet(source)
    require_unique(df, [key])
    return df


@command(SOURCE_OPTION)
def load_catalog(lake: Lake, source: str) -> None:
    """Overwrite the catalog with a full product extract."""
    ingest.replace_catalog(lake, _read_with_unique_key(lake, source, "product_id"))


@command(SOURCE_OPTION)
def load_accounts(lake: Lake, source: str) -> None:
    """Overwrite the accounts table with a full extract of registered users."""
    lake.accounts.overwrite(_read_with_unique_key(lake, source, "user_id"))


@command(SOURCE_OPTION, NAME_OPTION)
def upload_clicks(lake: Lake, source: str, name: str | None) -> None:
    """Append typed clicks to bronze as gzipped JSON Lines."""
    lake.bronze.upload_clicks(lake.spark.read.parquet(source), name)


@command(SOURCE_OPTION, NAME_OPTION)
def upload_records(lake: Lake, source: str, name: str | None) -> None:
    """Append raw stream records to bronze unchanged."""
    lake.bronze.upload_records(lake.spark.read.parquet(source), name)


@command(SOURCE_OPTION, option("feed", help="the folder that the stream jobs follow"))
def publish_clicks(lake: Lake, source: str, feed: str) -> None:
    """Publish typed clicks to a feed as JSON records keyed by user."""
    target = Feed(lake.spark, feed, KEYED_RECORD)
    ingest.publish_clicks(
        lake.spark.read.parquet(source), target, lake.silver("unkeyed_clicks")
    )


@command(
    SOURCE_OPTION,
    option("--add-columns", action="store_true", help="accept new columns"),
)
def merge_orders(lake: Lake, source: str, add_columns: bool) -> None:
    """Merge a batch from the order CDC feed into the orders table."""
    orders.merge_order_changes(
        lake, lake.spark.read.parquet(source), add_columns=add_columns
    )


@command(SOURCE_OPTION)
def import_sessions(lake: Lake, source: str) -> DataFrame:
    """Validate sessions and route them to silver or quarantine. Idempotent per source."""
    return silver.import_sessions(lake, lake.spark.read.parquet(source), name=source)


@command(SOURCE_OPTION)
def upsert_sessions(lake: Lake, source: str) -> None:
    """Upsert sessions into silver by id, without deleting any rows."""
    silver.upsert_sessions(lake, lake.spark.read.parquet(source))
