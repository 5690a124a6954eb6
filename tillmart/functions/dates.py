"""Date and time expressions. Timestamps are wall-clock times, so no result depends on a time zone."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.rules import Campaign, Rules


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def hour_index(column: str) -> Column:
    """Return the number of wall-clock hours since the Unix epoch."""
    return F.unix_date(F.col(column).cast("date")).cast("long") * 24 + F.hour(column)


def minute_index(column: str) -> Column:
    """Return the number of wall-clock minutes since the Unix epoch."""
    return hour_index(column) * 60 + F.minute(column)


def campaign_window(day: Column, rules: Rules) -> Column:
    """Return the name, year and length of the first campaign that contains ``day``, or null if none does.

    Uses a constant lookup array. With one comparison per campaign, the generated code would grow
    with the campaign calendar until the JVM could no longer compile the stage.
    """
    campaigns = rules.campaigns
    if not campaigns:
        return F.lit(None).cast(
            "struct<campaign:string,campaign_year:int,window_days:int>"
        )
    first_day = min(campaign.first_day for campaign in campaigns)
    spans = [
        range((c.first_day - first_day).days, (c.last_day - first_day).days + 1)
        for c in campaigns
    ]

    def find_campaign_index(offset: int) -> int:
        return next(
            (index for index, span in enumerate(spans) if offset in span), len(spans)
        )

    bounds = sorted({bound for span in spans for bound in (span.start, span.stop)})
    index_by_day = F.concat(
        *(
            F.array_repeat(F.lit(find_campaign_index(start)), stop - start)
            for start, stop in pairwise(bounds)
        )
    )
    return F.get(
        F.array(*map(_campaign_struct, campaigns)),
        F.get(index_by_day, F.datediff(day, F.lit(first_day))),
    )


def _campaign_struct(campaign: Campaign) -> Column:
    return F.struct(
        F.lit(campaign.name).alias("campaign"),
        F.lit(campaign.year).alias("campaign_year"),
        F.lit(campaign.days).alias("window_days"),
    )
