"""Views that compute groups of mart columns directly from the source tables.

Each view reads only the tables and columns it needs, so it can serve an ad hoc query or
validate a rule change without rebuilding the mart.
"""

from tillmart.views.baskets import (
    basket_multi_unit,
    basket_other_line,
    basket_other_sku,
    basket_other_sku_same_line,
    basket_variety,
    order_quantity,
)
from tillmart.views.history import (
    first_vs_repeat,
    lifetime_purchase_rank,
    prior_year_adult,
    prior_year_audience,
    prior_year_core_line,
    prior_year_kids,
    prior_year_lines,
    prior_year_same_line,
    purchase_events,
    purchase_ranks,
    ytd_purchase_rank,
)
from tillmart.views.members import (
    cohort_at_launch,
    cohort_ytd,
    kid_age_band,
    member_age_band,
    member_audience_flags,
    member_cohorts,
    member_demographics,
    member_has_kid,
    member_profile,
    member_tier,
    preferred_child_record,
    shopper_segment,
)
from tillmart.views.products import (
    adult_skus,
    price_band,
    product_attributes,
    product_status,
    sale_geography,
    sku_age_marks,
    sku_audience,
    store_geography,
)
from tillmart.views.sales import (
    campaign_calendar,
    effective_sales,
    full_refresh,
    load_stamp,
    member_sale_type,
    reportable_sales,
    scan_dimension,
    scan_order_lines,
    transaction_attributes,
)

__all__ = [
    "adult_skus",
    "basket_multi_unit",
    "basket_other_line",
    "basket_other_sku",
    "basket_other_sku_same_line",
    "basket_variety",
    "campaign_calendar",
    "cohort_at_launch",
    "cohort_ytd",
    "effective_sales",
    "first_vs_repeat",
    "full_refresh",
    "kid_age_band",
    "lifetime_purchase_rank",
    "load_stamp",
    "member_age_band",
    "member_audience_flags",
    "member_cohorts",
    "member_demographics",
    "member_has_kid",
    "member_profile",
    "member_sale_type",
    "member_tier",
    "order_quantity",
    "preferred_child_record",
    "price_band",
    "prior_year_adult",
    "prior_year_audience",
    "prior_year_core_line",
    "prior_year_kids",
    "prior_year_lines",
    "prior_year_same_line",
    "product_attributes",
    "product_status",
    "purchase_events",
    "purchase_ranks",
    "reportable_sales",
    "sale_geography",
    "scan_dimension",
    "scan_order_lines",
    "shopper_segment",
    "sku_age_marks",
    "sku_audience",
    "store_geography",
    "transaction_attributes",
    "ytd_purchase_rank",
]
