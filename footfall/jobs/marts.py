"""Gold marts other than daily revenue, each fully rebuilt from the silver layer."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date

from pyspark.sql import DataFrame

from footfall.functions.time import DAY
from footfall.jobs.orders import read_orders
from footfall.marts import (
    audits,
    campaigns,
    estimates,
    journeys,
    products,
    revenue,
    shoppers,
)
from footfall.marts.catalog import catalog_gaps
from footfall.marts.orders import match_sessions
from footfall.models.automation import automation_scores
from footfall.sources.lake import Lake

log = logging.getLogger(__name__)

SOURCES: dict[str, Callable[[Lake], DataFrame | date]] = {
    "clicks": lambda lake: lake.events.read(),
    "catalog": lambda lake: lake.products.read(),
    "sessions": lambda lake: lake.sessions.read(),
    "accounts": lambda lake: lake.accounts.read(),
    "orders": read_orders,
    "daily_revenue": lambda lake: lake.daily_revenue.read(),
    "yesterday": lambda lake: lake.clock().astimezone(UTC).date() - DAY,
}


@dataclass(frozen=True)
class Mart:
    """A mart's transformation and the names of the :data:`SOURCES` it takes as inputs."""

    compute: Callable[..., DataFrame]
    sources: list[str]

    def rows(self, lake: Lake) -> DataFrame:
        """Compute the mart from the current version of its sources."""
        return self.compute(*[SOURCES[name](lake) for name in self.sources])


MARTS = {
    "audience_overlap": Mart(estimates.audience_overlap, ["clicks"]),
    "automation_scores": Mart(automation_scores, ["clicks"]),
    "bought_together": Mart(products.bought_together, ["clicks"]),
    "campaign_attribution": Mart(
        campaigns.last_touch_attribution, ["clicks", "catalog"]
    ),
    "campaign_removal_effect": Mart(campaigns.removal_effects, ["clicks"]),
    "cart_abandonment": Mart(journeys.cart_abandonment, ["clicks", "catalog"]),
    "catalog_gaps": Mart(catalog_gaps, ["clicks", "catalog"]),
    "customer_cohorts": Mart(shoppers.customer_cohorts, ["sessions"]),
    "customer_identity_groups": Mart(shoppers.identity_groups, ["accounts"]),
    "customer_value": Mart(shoppers.customer_value, ["orders", "accounts"]),
    "frequent_product_sets": Mart(products.frequent_product_sets, ["clicks"]),
    "heavy_hitters": Mart(estimates.heavy_hitters, ["clicks"]),
    "landing_pages": Mart(journeys.landing_pages, ["clicks"]),
    "order_session_match": Mart(match_sessions, ["orders", "clicks"]),
    "product_rank": Mart(products.product_rank, ["clicks"]),
    "revenue_anomalies": Mart(audits.revenue_anomalies, ["daily_revenue", "yesterday"]),
    "revenue_by_channel": Mart(revenue.revenue_by_channel, ["sessions", "accounts"]),
    "revenue_reconciliation": Mart(
        audits.revenue_reconciliation, ["clicks", "orders", "catalog"]
    ),
    "revenue_rollup": Mart(revenue.revenue_rollup, ["sessions"]),
    "rolling_active_users": Mart(shoppers.rolling_active_users, ["clicks"]),
    "session_funnel": Mart(journeys.session_funnel, ["clicks"]),
    "session_quantiles": Mart(estimates.session_quantiles, ["sessions"]),
    "top_products": Mart(products.top_products, ["clicks", "catalog"]),
    "user_features": Mart(shoppers.user_features, ["clicks", "catalog"]),
    "user_sketches": Mart(estimates.daily_user_sketches, ["clicks", "catalog"]),
}


def build_marts(lake: Lake, names: Iterable[str] = MARTS) -> None:
    """Rebuild the named marts (default: all). Readers see the old rows until each mart commits."""
    for name in names:
        lake.gold(name).overwrite(MARTS[name].rows(lake))
        log.info("published %s", name)
