"""Data lake layout. Locations are configurable; table names are part of the data model."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.functions.time import DAY, time_bucket, utc_now
from footfall.runtime import scratch_folder
from footfall.sources import storage
from footfall.sources.bronze import Bronze
from footfall.sources.table import Table

# Order ids increase, so a load touches few ranges. The modulo caps the partition count if ids
# are sparse.
ORDERS_PER_RANGE = 2**20
ORDER_RANGES = 2**14

# Partition expressions for the tables that jobs overwrite by partition.
PARTITIONING = {
    "events": lambda: F.unix_date("ingest_date"),
    "session_state": lambda: time_bucket("next_start", DAY),
    "sessions": lambda: time_bucket("session_start", DAY),
    "quarantine_sessions": lambda: time_bucket("session_start", 32 * DAY),
    "orders": lambda: F.pmod(
        F.floor(F.col("order_id") / ORDERS_PER_RANGE), F.lit(ORDER_RANGES)
    ),
}


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers under one root location.

    A database is either a directory name within the lake or an absolute path or URI outside it.
    """

    spark: SparkSession
    location: str
    silver_database: str = "silver"
    gold_database: str = "gold"
    clock: Callable[[], datetime] = utc_now

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "lake"))

    def at(self, logical_time: datetime) -> "Lake":
        """Return the same lake with its clock frozen, for runs as of ``logical_time``."""
        return replace(self, clock=lambda: logical_time)

    def database(self, name: str) -> str:
        """Resolve a database name to its location."""
        return (
            name if name.startswith("/") or ":/" in name else f"{self.location}/{name}"
        )

    def table(
        self, database: str, name: str, schema: StructType | None = None
    ) -> Table:
        """Return a table in the given database."""
        location = f"{self.database(database)}/{name}"
        # Events need no repartitioning: each bronze source file holds a single date.
        layout = {
            "partitioning": PARTITIONING.get(name),
            "come_together": name == "events",
        }
        return Table(self.spark, location, schema, self.clock, **layout)

    def named(self, qualified_name: str) -> Table:
        """A table by its layer and name, as in ``silver.sessions``."""
        layer, _, name = qualified_name.partition(".")
        databases = {"silver": self.silver_database, "gold": self.gold_database}
        return self.table(databases.get(layer, layer), name)

    def silver(self, name: str, schema: StructType | None = None) -> Table:
        """Return a table in the silver database."""
        return self.table(self.silver_database, name, schema)

    def gold(self, name: str, schema: StructType | None = None) -> Table:
        """Return a table in the gold database."""
        return self.table(self.gold_database, name, schema)

    def stored_tables(self, database: str) -> list[Table]:
        """List the tables in a database that have at least one commit."""
        names = storage.list_names(self.spark, self.database(database), "*")
        return [
            table for name in names if (table := self.table(database, name)).version()
        ]

    def gold_tables(self) -> list[Table]:
        """List the revenue mart, followed by all other published gold tables."""
        tables = self.stored_tables(self.gold_database)
        return [
            self.daily_revenue,
            *[table for table in tables if table.name != "daily_revenue"],
        ]

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.database(self.silver_database)}/_checkpoints/{job_name}"

    @property
    def bronze(self) -> Bronze:
        """Raw clicks, exactly as they arrived."""
        return Bronze(self.spark, self.database("bronze"))

    @property
    def bronze_sessions(self) -> Table:
        """Provisional, unvalidated sessions from the stream, per user and category."""
        return self.table("bronze", "bronze_sessions", schemas.SESSION)

    @property
    def products(self) -> Table:
        """The product catalog."""
        return self.table("catalog", "products", schemas.PRODUCT)

    @property
    def events(self) -> Table:
        """All valid clicks, typed, partitioned by ingest date and kept after bronze expires."""
        return self.silver("events", schemas.STORED_CLICK)

    @property
    def bronze_rejects(self) -> Table:
        """Bronze records that are not valid clicks, each with its rejection reason."""
        return self.silver("bronze_rejects")

    @property
    def session_state(self) -> Table:
        """Incremental state for all sessions, valid or not, so that new clicks can extend them."""
        return self.silver("session_state", schemas.SESSION_STATE)

    @property
    def sessions(self) -> Table:
        """Sessions that satisfy the data contract."""
        return self.silver("sessions", schemas.SESSION)

    @property
    def quarantine_sessions(self) -> Table:
        """Sessions that violate the data contract, each with its rejection reason."""
        return self.silver("quarantine_sessions", schemas.QUARANTINED_SESSION)

    @property
    def orders(self) -> Table:
        """The latest change record for each order, including deletes."""
        return self.silver("orders", schemas.STORED_ORDER)

    @property
    def accounts(self) -> Table:
        """Registered user accounts, with unmasked PII."""
        return self.silver("user_accounts", schemas.ACCOUNT)

    @property
    def daily_revenue(self) -> Table:
        """The revenue mart."""
        return self.gold("daily_revenue", schemas.DAILY_REVENUE)

    @property
    def check_results(self) -> Table:
        """Data quality check results for every gold build."""
        return self.gold("check_results")
