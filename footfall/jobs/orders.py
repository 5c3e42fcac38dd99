"""Jobs that maintain the silver orders table from the orders database's CDC feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from footfall.marts.orders import (
    as_order_rows,
    daily_ledger,
    feed_health,
    filter_live_orders,
    order_outcomes,
    order_versions,
    join_buyer_details,
)
from footfall.operators.masking import Mask, mask_columns
from footfall.operators.merge import apply_changes, evolve_schema
from footfall.sources.commits import Progress
from footfall.sources.lake import Lake
from footfall.sources.table import Table

BUYER_POLICY = {
    "user_id": Mask.HASH,
    "email": Mask.HASH,
    "full_name": Mask.REDACT,
    "phone": Mask.REDACT,
    "address": Mask.DROP,
}


def merge_order_changes(
    lake: Lake,
    changes: DataFrame,
    progress: Progress | None = None,
    add_columns: bool = False,
) -> None:
    """Merge a CDC batch into the orders table. Batches may be replayed or arrive out of order.

    With ``add_columns``, the batch may add columns, which are null for all other orders. Any other
    schema change is rejected.
    """
    updates = as_order_rows(changes)
    evolve_schema(lake.orders.snapshot().schema, updates.schema, add_columns)
    lake.orders.replace_partitions(
        lake.orders.partitions_of(updates),
        lambda existing: apply_changes(existing, updates, ["order_id"], "change_seq"),
        progress,
        add_columns,
    )


def read_orders(lake: Lake, snapshot_id: int | None = None) -> DataFrame:
    """Read the live orders as of the given snapshot (default: latest)."""
    return filter_live_orders(lake.orders.read(snapshot_id))


def build_order_books(lake: Lake, changes: DataFrame) -> None:
    """Rebuild the tables that need each order's full change history, not just its latest state."""
    lake.silver("order_versions").overwrite(order_versions(changes))
    lake.gold("orders_daily_ledger").overwrite(daily_ledger(changes))
    lake.gold("order_outcomes").overwrite(order_outcomes(changes))
    lake.gold("order_feed_health").overwrite(feed_health(changes))


def publish_masked_orders(
    orders: DataFrame,
    accounts: DataFrame,
    target: Table,
    salt: str,
    policy: Mapping[str, Mask | str] = BUYER_POLICY,
) -> None:
    """Publish orders with buyer details for analysts, masking PII before it is written."""
    buyer_columns = ["email", "full_name", "phone", "address", "channel"]
    unmasked = join_buyer_details(orders, accounts, *buyer_columns).select(
        "order_id", "user_id", *buyer_columns, "status", "amount"
    )
    target.overwrite(mask_columns(unmasked, policy, salt))
