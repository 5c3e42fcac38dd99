"""An extract of the store's source systems: one Parquet table each, in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.operators.catalog import with_exact_prices
from footfall.operators.clicks import filter_valid_clicks


@dataclass(frozen=True)
class Extract:
    """Reads ``<table>.parquet`` under ``location`` with its declared schema."""

    spark: SparkSession
    location: str

    @property
    def click_events(self) -> DataFrame:
        """Web clicks, decoded but not cleaned."""
        return self._read("click_events", schemas.RECEIVED_CLICK)

    @property
    def click_records(self) -> DataFrame:
        """App clicks as raw stream records."""
        return self._read("click_records", schemas.STREAM_RECORD)

    @property
    def products(self) -> DataFrame:
        """The current product file."""
        return self._read("products", schemas.PRODUCT_FILE)

    @property
    def catalog_uploads(self) -> DataFrame:
        """Subsequent full snapshots of the product file, identified by ``uploaded_at``."""
        return self._read("catalog_uploads", schemas.CATALOG_UPLOAD)

    @property
    def legacy_sessions(self) -> DataFrame:
        """Unvalidated sessions from a retired job. Their source clicks have expired."""
        return self._read("legacy_sessions", schemas.SESSION)

    @property
    def order_changes(self) -> DataFrame:
        """The change data capture (CDC) feed of the orders database."""
        return self._read("order_changes", schemas.ORDER_CHANGE)

    @property
    def user_accounts(self) -> DataFrame:
        """Registered user accounts."""
        return self._read("user_accounts", schemas.ACCOUNT)

    @property
    def clicks(self) -> DataFrame:
        """Web clicks that have a user id and an event time."""
        return filter_valid_clicks(self.click_events)

    @property
    def catalog(self) -> DataFrame:
        """The current product file, with exact prices."""
        return with_exact_prices(self.products)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}.parquet")
