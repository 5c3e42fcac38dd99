"""Catalog maintenance reports: data quality issues and changes between uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clicks import PURCHASE, is_event
from footfall.operators.merge import diff_snapshots
from footfall.operators.quality import first_violation
from footfall.operators.windows import aggregate_preceding


def catalog_gaps(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return traffic for clicked products that lack a valid catalog price or category.

    ``problem`` is the first failed check. These products cause sessions to be quarantined or
    assigned to the unknown category, so the most purchased ones should be fixed first.
    """
    checks = {
        "unlisted": F.col("is_listed"),
        "unpriced": F.col("price").isNotNull(),
        "negative_price": F.col("price") >= 0,
        "uncategorized": F.col("category").isNotNull(),
    }
    traffic = (
        clicks.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(is_event(PURCHASE)).alias("purchases"),
            F.max("event_time").alias("last_clicked"),
        )
    )
    return (
        traffic.join(catalog.withColumn("is_listed", F.lit(True)), "product_id", "left")
        .select(*traffic.columns, first_violation(checks).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def catalog_changes(initial_catalog: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the products each upload 'added', 'removed' or 'changed', with old and new values.

    Each upload is compared with the previous snapshot, and the earliest with ``initial_catalog``.
    """
    upload_times = uploads.select("uploaded_at").distinct()
    upload_pairs = aggregate_preceding(
        upload_times,
        "follows",
        F.max,
        F.col("uploaded_at"),
        keys=[],
        order=["uploaded_at"],
    )
    previous_snapshots = (
        uploads.withColumnRenamed("uploaded_at", "version")
        .unionByName(initial_catalog, allowMissingColumns=True)
        .join(upload_pairs, F.col("version").eqNullSafe(F.col("follows")))
    )
    diff = diff_snapshots(
        previous_snapshots,
        uploads,
        ["uploaded_at", "product_id"],
        ["category", "price"],
    )
    return diff.filter(F.col("change") != "same")
