"""The sales mart, and the jobs that publish it and keep it up to date."""

from tillmart.plans.mart import sales_mart
from tillmart.plans.named_table import named_mart_table
from tillmart.plans.restart import sales_mart_restart

__all__ = ["sales_mart", "sales_mart_restart", "named_mart_table"]
