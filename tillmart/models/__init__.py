"""Forecasting, scoring and effect estimation models trained on sales data."""

from tillmart.models.buying import member_value_forecast, repurchase_propensity
from tillmart.models.cannibalization import launch_cannibalization
from tillmart.models.clusters import member_clusters
from tillmart.models.demand import weekly_demand_forecast
from tillmart.models.households import has_kid_inference
from tillmart.models.recommendations import sku_recommendations
from tillmart.models.uplift import campaign_uplift

__all__ = [
    "campaign_uplift",
    "has_kid_inference",
    "launch_cannibalization",
    "member_clusters",
    "member_value_forecast",
    "repurchase_propensity",
    "sku_recommendations",
    "weekly_demand_forecast",
]
