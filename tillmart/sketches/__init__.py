"""Approximate aggregations with known accuracy, computed from bounded-size sketches."""

from tillmart.sketches.distinct import (
    approx_buyer_cube,
    approx_campaign_reach,
    approx_line_overlap,
)
from tillmart.sketches.quantiles import approx_order_value_quantiles
from tillmart.sketches.similarity import similar_skus

__all__ = [
    "approx_buyer_cube",
    "approx_campaign_reach",
    "approx_line_overlap",
    "approx_order_value_quantiles",
    "similar_skus",
]
