"""Plans for product and campaign analytics."""

from pyspark.sql import DataFrame, SparkSession

from footfall.marts import campaigns, catalog, products
from footfall.operators.catalog import with_exact_prices
from footfall.plans import statements as sql
from footfall.sources.extract import Extract


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicked products with no catalog entry, price or category, or with a negative price."""
    extract = Extract(spark, data_dir)
    return catalog.catalog_gaps(extract.clicks, extract.catalog)


CATALOG_GAPS_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG}
SELECT product_id, count(*) AS clicks, count(*) FILTER (event_type = 'purchase') AS purchases,
       max(event_time) AS last_clicked,
       CASE WHEN catalog.product_id IS NULL THEN 'unlisted'
            WHEN price IS NULL THEN 'unpriced'
            WHEN price < 0 THEN 'negative_price'
            WHEN category IS NULL THEN 'uncategorized' END AS problem
FROM clicks LEFT JOIN catalog USING (product_id)
WHERE product_id IS NOT NULL AND problem IS NOT NULL GROUP BY ALL
"""


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that each catalog upload added, removed, repriced or recategorized."""
    extract = Extract(spark, data_dir)
    return catalog.catalog_changes(
        extract.catalog, with_exact_prices(extract.catalog_uploads)
    )


CATALOG_CHANGES_SQL = f"""
WITH {sql.CATALOG},
new AS (SELECT product_id, category, {sql.EXACT_PRICE} AS price, uploaded_at FROM catalog_uploads),
succession AS (
    SELECT uploaded_at, lag(uploaded_at) OVER (ORDER BY uploaded_at) AS follows
    FROM new GROUP BY uploaded_at
),
old AS (
    SELECT product_id, category, price, succession.uploaded_at
    FROM (FROM new UNION ALL SELECT *, NULL FROM catalog) AS versions
    JOIN succession ON versions.uploaded_at IS NOT DISTINCT FROM follows
)
SELECT uploaded_at, product_id,
       CASE WHEN old.product_id IS NULL THEN 'added'
            WHEN new.product_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.category AS old_category, new.category AS new_category,
       old.price AS old_price, new.price AS new_price
FROM old FULL JOIN new USING (uploaded_at, product_id)
WHERE change <> 'changed' OR old.category IS DISTINCT FROM new.category
   OR old.price IS DISTINCT FROM new.price
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by purchase revenue in each category."""
    extract = Extract(spark, data_dir)
    return products.top_products(extract.clicks, extract.catalog)


TOP_PRODUCTS_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG},
sold AS (
    SELECT coalesce(category, 'unknown') AS category, product_id,
           count(*) FILTER (event_type = 'view') AS views,
           count(*) FILTER (event_type = 'add_to_cart') AS carts,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
           {sql.total("if(event_type = 'purchase', price, 0)")} AS revenue
    FROM clicks JOIN catalog USING (product_id) GROUP BY 1, 2 HAVING purchases > 0
)
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER)
           AS position,
       * EXCLUDE (category)
FROM sold QUALIFY position <= 10
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, ranked by shared buyers."""
    return products.bought_together(Extract(spark, data_dir).clicks)


BOUGHT_TOGETHER_SQL = f"""
WITH {sql.CLICKS},
owned AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM clicks WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY user_id, product_id
),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers,
           shared_buyers * (SELECT count(DISTINCT user_id) FROM owned) / (a.buyers * b.buyers)
               AS lift
    FROM owned AS a JOIN owned AS b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
)
SELECT product_id,
       CAST(row_number() OVER (
           PARTITION BY product_id ORDER BY shared_buyers DESC, other_product_id
       ) AS INTEGER) AS position,
       other_product_id, shared_buyers, lift
FROM pairs QUALIFY position <= 5
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three products in session baskets as bundle candidates."""
    return products.frequent_product_sets(Extract(spark, data_dir).clicks)


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH {sql.CLICKS}, {sql.sessionized()},
items AS (
    SELECT DISTINCT session_id, product_id FROM tagged
    WHERE event_type IN ('add_to_cart', 'purchase') AND product_id IS NOT NULL
),
pairs AS (
    SELECT session_id, a.product_id AS product_a, b.product_id AS product_b
    FROM items AS a JOIN items AS b USING (session_id) WHERE a.product_id < b.product_id
),
sets AS (
    SELECT pairs.*, product_id AS product_c FROM pairs JOIN items USING (session_id)
    WHERE product_b < product_id
    UNION ALL SELECT *, NULL FROM pairs
)
SELECT product_a, product_b, product_c, count(*) AS baskets, baskets / all_baskets AS support
FROM sets, (SELECT count(DISTINCT session_id) AS all_baskets FROM items)
GROUP BY product_a, product_b, product_c, all_baskets
HAVING baskets >= 3 AND baskets * 2000 >= all_baskets
"""


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each viewed product by its centrality in shoppers' browsing paths."""
    return products.product_rank(Extract(spark, data_dir).clicks)


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its last-touch campaign within a seven-day lookback window."""
    extract = Extract(spark, data_dir)
    return campaigns.last_touch_attribution(extract.clicks, extract.catalog)


CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH {sql.CLICKS}, {sql.CATALOG},
touches AS (
    SELECT user_id AS visitor, event_time AS touched_at, {sql.CAMPAIGN} AS campaign
    FROM clicks WHERE campaign IS NOT NULL
),
credited AS (
    SELECT *, (
        SELECT first(campaign ORDER BY touched_at DESC, campaign) FROM touches
        WHERE visitor = user_id AND touched_at BETWEEN event_time - INTERVAL 168 HOUR AND event_time
    ) AS campaign
    FROM clicks WHERE event_type = 'purchase'
)
SELECT {sql.day("event_time")} AS purchase_date, campaign, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers, {sql.total("price")} AS revenue
FROM credited LEFT JOIN catalog USING (product_id) GROUP BY ALL
"""


def campaign_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-purchase probability with all campaigns and with each one removed."""
    return campaigns.removal_effects(Extract(spark, data_dir).clicks)
