"""Data quality checks for rows the mart would drop, mislabel or duplicate, and for the published mart."""

from tillmart.quality.arrivals import (
    first_purchase_restatement,
    late_arrival_restatement,
    store_sales_gaps,
)
from tillmart.quality.audit import sales_mart_audit
from tillmart.quality.lookups import lookup_key_audit, unmatched_keys
from tillmart.quality.order_lines import order_lines_validation
from tillmart.quality.reconciliation import sales_mart_reconciliation

__all__ = [
    "first_purchase_restatement",
    "late_arrival_restatement",
    "lookup_key_audit",
    "order_lines_validation",
    "sales_mart_audit",
    "sales_mart_reconciliation",
    "store_sales_gaps",
    "unmatched_keys",
]
