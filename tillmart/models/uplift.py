"""Estimation of incremental campaign sales over a counterfactual baseline."""

from collections.abc import Iterator
from datetime import date, timedelta
from itertools import count, islice, takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.measures import (
    line_net_amount,
    to_money_total,
    zero_if_null,
    safe_divide,
)
from tillmart.operators.sales import (
    filter_effective_sales,
    filter_member_sales,
    filter_reportable_lines,
)
from tillmart.rules import DEFAULT_RULES, Campaign, Rules
from tillmart.sources import Source, materialize, read_table

# Number of campaign-free days on each side of a campaign used as its baseline.
BASELINE_DAYS = 42

# Number of years before and after a campaign to search for campaign-free control periods on the same dates.
CONTROL_YEARS = 4

_STORE_LINE_KEYS = ["store_id", "product_line"]
_PERIOD_KEYS = ["campaign", "campaign_year", "years_away"]
_CALENDAR_SCHEMA = pa.schema(
    {
        "campaign": pa.string(),
        "campaign_year": pa.int32(),
        "years_away": pa.int32(),
        "in_campaign": pa.bool_(),
        "txn_date": pa.date32(),
    }
)


def campaign_uplift(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each campaign's incremental sales and first purchases per store and product line.

    Uses difference-in-differences. ``baseline_amount`` extrapolates mean daily sales on the nearest
    campaign-free days over the campaign period. Because campaigns coincide with holidays, the baseline
    is scaled by ``season_factor``: the product line's actual-to-baseline ratio in control years, which
    have no campaign on the same dates. Without a control year the factor is null and the uplift
    includes the seasonal effect. ``extra_amount_error`` is one standard error from order line sampling
    variance, including ``season_factor_error``. Most individual estimates are within this error, so
    aggregate them before drawing conclusions.

    Only valid, reportable order lines and dates between a store's first and last sale are included.
    Dates before the first campaign or after the last may contain unlisted campaigns, so they are not
    used for comparison unless covered by the rules' ``calendar_start`` and ``calendar_end``.
    """
    order_lines = read_table(spark, source, "order_lines")
    daily_metrics = materialize(_aggregate_daily_metrics(order_lines, rules))
    calendar_table = pa.Table.from_pylist(
        list(_generate_calendar_days(rules)), _CALENDAR_SCHEMA
    )
    # Safe to broadcast: the calendar has a few thousand rows per campaign, regardless of data volume.
    calendar = F.broadcast(spark.createDataFrame(calendar_table))
    in_campaign = F.col("in_campaign")

    def sum_by_period(column: str) -> list[Column]:
        return [
            zero_if_null(F.sum(F.when(in_campaign, F.col(column)))).alias(column),
            zero_if_null(F.sum(F.when(~in_campaign, F.col(column)))).alias(
                f"ordinary_{column}"
            ),
        ]

    # Clamp each store's date range to the calendar so an outlier date cannot generate centuries of rows.
    first_day = F.greatest(
        F.min("txn_date"), F.lit(pc.min(calendar_table["txn_date"]).as_py())
    )
    last_day = F.least(
        F.max("txn_date"), F.lit(pc.max(calendar_table["txn_date"]).as_py())
    )
    open_day_counts = (
        daily_metrics.groupBy("store_id")
        .agg(
            F.explode(
                F.when(first_day <= last_day, F.sequence(first_day, last_day))
            ).alias("txn_date")
        )
        .join(calendar, "txn_date")
        .groupBy(*_PERIOD_KEYS, "store_id")
        .agg(
            F.count_if(in_campaign).alias("campaign_days"),
            safe_divide(F.count_if(in_campaign), F.count_if(~in_campaign)).alias(
                "scale"
            ),
        )
        .filter("scale > 0")
    )
    campaign_metrics = (
        daily_metrics.join(calendar, "txn_date")
        .groupBy(*_PERIOD_KEYS, *_STORE_LINE_KEYS)
        .agg(
            *sum_by_period("amount"),
            *sum_by_period("squares"),
            *sum_by_period("first_purchases"),
        )
        .join(open_day_counts, [*_PERIOD_KEYS, "store_id"])
        .withColumns(
            {
                "season_factor": _seasonal_factor("amount"),
                "first_purchases_season": _seasonal_factor("first_purchases"),
            }
        )
        .withColumn("season_factor_error", _seasonal_factor_std_error())
        .filter("years_away = 0")
    )
    adjusted_scale = F.col("scale") * F.coalesce("season_factor", F.lit(1.0))
    expected_amount = adjusted_scale * F.col("ordinary_amount")
    seasonal_error = _baseline("amount") * zero_if_null("season_factor_error")
    variance = (
        F.col("squares")
        + adjusted_scale**2 * F.col("ordinary_squares")
        + seasonal_error**2
    )
    expected_first_purchases = _baseline("first_purchases") * F.coalesce(
        "first_purchases_season", F.lit(1.0)
    )
    return campaign_metrics.select(
        "campaign",
        "campaign_year",
        *_STORE_LINE_KEYS,
        "campaign_days",
        to_money_total("amount").alias("actual_amount"),
        _baseline("amount").alias("baseline_amount"),
        "season_factor",
        "season_factor_error",
        (F.col("amount") - expected_amount).alias("extra_amount"),
        F.sqrt(variance).alias("extra_amount_error"),
        "first_purchases",
        (F.col("first_purchases") - expected_first_purchases).alias(
            "extra_first_purchases"
        ),
    )


def _baseline(column: str) -> Column:
    return F.col("scale") * F.col(f"ordinary_{column}")


def _seasonal_factor(column: str) -> Column:
    """Return the actual-to-baseline ratio in the control years, pooled across stores."""
    return safe_divide(
        _sum_over_control_years(F.col(column)),
        _sum_over_control_years(_baseline(column)),
    )


def _seasonal_factor_std_error() -> Column:
    """Return the standard error of ``season_factor``, propagating the variance of its numerator and denominator."""
    scaled_baseline_variance = F.col("season_factor") ** 2 * _sum_over_control_years(
        F.col("scale") ** 2 * F.col("ordinary_squares")
    )
    std_dev = F.sqrt(
        _sum_over_control_years(F.col("squares")) + scaled_baseline_variance
    )
    return F.abs(safe_divide(std_dev, _sum_over_control_years(_baseline("amount"))))


def _sum_over_control_years(value: Column) -> Column:
    product_line_window = Window.partitionBy(
        "campaign", "campaign_year", "product_line"
    )
    return F.sum(F.when(F.col("years_away") != 0, value)).over(product_line_window)


def _aggregate_daily_metrics(order_lines: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate sales per store, product line and day, and count members buying on their first-ever purchase date."""
    lines = filter_effective_sales(filter_reportable_lines(order_lines, rules)).filter(
        all_not_null("store_id", "txn_date")
    )
    net_amount = line_net_amount()
    sales = lines.select(
        *_STORE_LINE_KEYS,
        "txn_date",
        net_amount.alias("amount"),
        (net_amount.cast("double") ** 2).alias("squares"),
    )
    # Find first purchase dates before dropping non-reportable sales, which still count as purchase history.
    first_purchases = (
        filter_member_sales(order_lines, "txn_date")
        .groupBy("member_id", *_STORE_LINE_KEYS, "is_list_sale", "distributor")
        .agg(F.min("txn_date").alias("txn_date"))
        .withColumn(
            "first_day", F.min("txn_date").over(Window.partitionBy("member_id"))
        )
        .filter((F.col("txn_date") == F.col("first_day")) & all_not_null("store_id"))
        .transform(filter_reportable_lines, rules)
        .select(*_STORE_LINE_KEYS, "txn_date", "member_id")
        .distinct()
    )
    return (
        sales.unionByName(first_purchases, allowMissingColumns=True)
        .groupBy(*_STORE_LINE_KEYS, "txn_date")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("squares").alias("squares"),
            F.count("member_id").alias("first_purchases"),
        )
    )


def _generate_calendar_days(rules: Rules) -> Iterator[dict]:
    """Yield a row for each campaign date and baseline date, in both the campaign year and its control years."""
    all_campaign_dates = {
        day for campaign in rules.campaigns for day in _list_campaign_dates(campaign)
    }
    first_day, last_day = rules.campaign_span

    def is_in_calendar(day: date) -> bool:
        return (
            (rules.calendar_start or first_day)
            <= day
            <= (rules.calendar_end or last_day)
        )

    def is_campaign_free(day: date) -> bool:
        return is_in_calendar(day) and day not in all_campaign_dates

    def find_baseline_dates(boundary_date: date, step: int) -> list[date]:
        candidate_dates = (
            boundary_date + timedelta(day_offset) for day_offset in count(step, step)
        )
        return list(
            islice(
                filter(is_campaign_free, takewhile(is_in_calendar, candidate_dates)),
                BASELINE_DAYS,
            )
        )

    for campaign in rules.campaigns:
        baseline_dates = find_baseline_dates(
            campaign.first_day, -1
        ) + find_baseline_dates(campaign.last_day, 1)
        month_start = campaign.first_day.replace(day=1)
        for year_offset in range(-CONTROL_YEARS, CONTROL_YEARS + 1):
            shift = month_start.replace(month_start.year + year_offset) - month_start
            shifted_campaign_dates = [
                day + shift for day in _list_campaign_dates(campaign)
            ]
            if year_offset == 0 or all(map(is_campaign_free, shifted_campaign_dates)):
                shifted_baseline_dates = [
                    day + shift
                    for day in baseline_dates
                    if is_campaign_free(day + shift)
                ]
                period = {
                    "campaign": campaign.name,
                    "campaign_year": campaign.year,
                    "years_away": year_offset,
                }
                yield from (
                    {**period, "in_campaign": True, "txn_date": day}
                    for day in shifted_campaign_dates
                )
                yield from (
                    {**period, "in_campaign": False, "txn_date": day}
                    for day in shifted_baseline_dates
                )


def _list_campaign_dates(campaign: Campaign) -> list[date]:
    return [
        campaign.first_day + timedelta(day_offset)
        for day_offset in range(campaign.days)
    ]
