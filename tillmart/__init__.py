"""Sales and loyalty analytics for a retail chain, on Spark."""

from tillmart.rules import DEFAULT_RULES, DEFAULT_RUN_TIME, Band, Campaign, Rules

__all__ = ["DEFAULT_RULES", "DEFAULT_RUN_TIME", "Band", "Campaign", "Rules"]
