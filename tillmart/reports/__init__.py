"""Exact (non-approximate) reports on sales, SKUs and members."""

from tillmart.reports.histories import member_segment_history, sku_price_history
from tillmart.reports.members import (
    child_age_at_purchase,
    member_home_store,
    member_rfm,
    price_band_trade_up,
    shared_card_screen,
)
from tillmart.reports.portfolio import product_line_adoption, product_line_by_child_age
from tillmart.reports.ranges import (
    range_freshness,
    sales_bridge,
    sku_distribution,
    store_range_gaps,
)
from tillmart.reports.retention import (
    campaign_recruits,
    cohort_retention,
    product_line_buyer_flow,
    repurchase_intervals,
    rolling_active_members,
    second_purchase_curve,
    segment_migration,
)
from tillmart.reports.skus import (
    launch_performance,
    recruiting_skus,
    return_matching,
    sku_abc_classes,
    sku_buyer_profile,
    sku_role_scorecard,
    top_skus_by_city_tier,
)
from tillmart.reports.trading import (
    campaign_performance,
    fiscal_week_sales,
    geography_rollup,
    mart_dashboard_summary,
    product_mix_cube,
    same_store_growth,
)

__all__ = [
    "campaign_performance",
    "campaign_recruits",
    "child_age_at_purchase",
    "cohort_retention",
    "fiscal_week_sales",
    "geography_rollup",
    "launch_performance",
    "mart_dashboard_summary",
    "member_home_store",
    "member_rfm",
    "member_segment_history",
    "price_band_trade_up",
    "product_line_adoption",
    "product_line_buyer_flow",
    "product_line_by_child_age",
    "product_mix_cube",
    "range_freshness",
    "recruiting_skus",
    "repurchase_intervals",
    "return_matching",
    "rolling_active_members",
    "sales_bridge",
    "same_store_growth",
    "second_purchase_curve",
    "segment_migration",
    "shared_card_screen",
    "sku_abc_classes",
    "sku_buyer_profile",
    "sku_distribution",
    "sku_price_history",
    "sku_role_scorecard",
    "store_range_gaps",
    "top_skus_by_city_tier",
]
