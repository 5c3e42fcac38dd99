"""Product catalog preparation and enrichment of clicks with category and price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.runtime import is_broadcastable
from footfall.schemas import PRICE, PRODUCT

# Number of salt buckets used to spread one product's clicks across tasks in a streaming join.
STREAM_SALTS = 32


def with_exact_prices(products: DataFrame) -> DataFrame:
    """Round prices half up to cents. Prices that are NaN or overflow become null."""
    return products.withColumn("price", F.col("price").try_cast(PRICE))


def get_latest_upload(uploads: DataFrame) -> DataFrame:
    """Return the products from the upload with the latest ``uploaded_at``."""
    latest_uploaded_at = uploads.select(F.max("uploaded_at")).scalar()
    return uploads.filter(F.col("uploaded_at") == latest_uploaded_at).drop(
        "uploaded_at"
    )


def enrich(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``category`` and ``price`` to a batch or stream; both are null for unmatched products.

    The catalog must be unique on ``product_id``. No broadcast hint is used: Spark broadcasts a
    small catalog automatically, and otherwise shuffles it and splits skewed partitions.
    Stateful streams have no skew join handling, so their shuffle join is salted.
    """
    products = catalog.select(*PRODUCT.names)
    if df.isStreaming and not is_broadcastable(products):
        salted = df.withColumn(
            "_salt", F.pmod(F.hash(*df.columns), F.lit(STREAM_SALTS))
        )
        replicated = products.withColumn(
            "_salt", F.explode(F.lit(list(range(STREAM_SALTS))))
        )
        joined = salted.join(replicated, ["product_id", "_salt"], "left")
    else:
        joined = df.join(products, "product_id", "left")
    return joined.select(*df.columns, "category", "price")
