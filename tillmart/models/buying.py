"""Member repurchase propensity and spend forecasting.

Both models build point-in-time member snapshots at the cutoff and at earlier dates. They train on
the earlier snapshots, whose label windows end before the cutoff, and score the cutoff snapshot.
Order lines on or after the cutoff only populate the actuals used for evaluation.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.measures import to_money_total
from tillmart.models.regression import fit_logistic_regression, fit_poisson_regression
from tillmart.operators.sales import filter_member_sales
from tillmart.sources import Source, materialize, read_table

DAYS_PER_YEAR = 365


def repurchase_propensity(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 3, 1),
    horizon_days: int = 180,
) -> DataFrame:
    """Score each past buyer with the ``probability`` of a purchase within ``horizon_days`` of the cutoff.

    The model is trained on the latest complete horizon and on the same season a year earlier.
    """
    visits = filter_member_sales(
        read_table(spark, source, "order_lines"), "txn_date"
    ).select("member_id", "txn_date")
    snapshot_offsets = sorted({0, horizon_days, max(horizon_days, DAYS_PER_YEAR)})
    snapshots = _build_member_snapshots(
        visits.distinct(),
        cutoff,
        snapshot_offsets,
        F.bool_or(_in_next_days(horizon_days)).alias("bought"),
    )
    probability = fit_logistic_regression(
        snapshots.filter("days_back > 0"), _purchase_features(), F.col("bought")
    )
    return snapshots.filter("days_back = 0").select(
        "member_id", "recency_days", "bought", probability.alias("probability")
    )


def member_value_forecast(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Forecast each past buyer's spend for the year starting at the cutoff, alongside prior-year totals.

    The forecast is the product of repurchase probability, expected visits given a repurchase, and
    spend per visit. Fitting these separately keeps rare bulk orders from skewing the frequency models.
    Visits are modeled relative to the prior year, so one model fits both one-time buyers and shared cards.
    """
    visits = (
        filter_member_sales(read_table(spark, source, "order_lines"), "txn_date")
        .filter((F.col("qty") > 0) & (F.col("list_amount") > 0))
        .groupBy("member_id", "order_id", "txn_date")
        .agg(F.sum("list_amount").alias("amount"))
    )
    amount = F.col("amount")
    snapshots = _build_member_snapshots(
        visits,
        cutoff,
        [0, DAYS_PER_YEAR],
        F.count_distinct(F.when(_in_last_days(DAYS_PER_YEAR), F.col("order_id"))).alias(
            "past_orders"
        ),
        to_money_total(F.sum(F.when(_in_last_days(DAYS_PER_YEAR), amount))).alias(
            "past_amount"
        ),
        to_money_total(F.sum(F.when(_in_next_days(DAYS_PER_YEAR), amount))).alias(
            "actual_amount"
        ),
        F.count_if(_in_next_days(DAYS_PER_YEAR)).alias("visits_ahead"),
        F.avg(F.when(F.col("days_ago") > 0, F.log1p(amount))).alias("typical_visit"),
    )
    train_df = snapshots.filter("days_back > 0")
    future_visits = F.col("visits_ahead")
    mean_log_amount = F.col("typical_visit")
    visit_rate = F.col("visits_in_year") + 1
    # Near 0 for a single household and near 1 for a widely shared card, which may behave differently.
    shared_card_score = visit_rate**2 / (visit_rate**2 + DAYS_PER_YEAR**2)
    features = [*_purchase_features(), shared_card_score]
    repeat_buyers = train_df.filter(future_visits > 0)
    forecast = (
        fit_logistic_regression(train_df, features, future_visits > 0)
        * (
            visit_rate
            * fit_poisson_regression(
                repeat_buyers, features, future_visits, visit_rate, untrained=F.lit(1.0)
            )
        )
        * fit_poisson_regression(
            repeat_buyers,
            [mean_log_amount, shared_card_score],
            F.col("actual_amount"),
            future_visits,
            untrained=F.expm1(mean_log_amount),
        )
    )
    return snapshots.filter("days_back = 0").select(
        "member_id",
        "past_orders",
        "past_amount",
        "actual_amount",
        forecast.alias("forecast_amount"),
    )


def _build_member_snapshots(
    visits: DataFrame,
    cutoff: date,
    snapshot_offsets: Sequence[int],
    *extra_aggs: Column
) -> DataFrame:
    """Return one row per member and ``days_back`` offset from the cutoff, for members with a prior purchase."""
    past_days_ago = F.when(F.col("days_ago") > 0, F.col("days_ago"))
    return materialize(
        visits.withColumn("days_back", F.explode(F.lit(list(snapshot_offsets))))
        .withColumn(
            "days_ago", F.datediff(F.lit(cutoff), "txn_date") - F.col("days_back")
        )
        .groupBy("member_id", "days_back")
        .agg(
            F.min(past_days_ago).alias("recency_days"),
            F.max(past_days_ago).alias("tenure_days"),
            F.count(past_days_ago).alias("visits"),
            F.count_if(_in_last_days(DAYS_PER_YEAR)).alias("visits_in_year"),
            F.count_if(_in_last_days(DAYS_PER_YEAR // 4)).alias("visits_in_quarter"),
            *extra_aggs,
        )
        .filter("visits > 0")
    )


def _in_last_days(days: int) -> Column:
    return F.col("days_ago").between(1, days)


def _in_next_days(days: int) -> Column:
    return F.col("days_ago").between(1 - days, 0)


def _purchase_features() -> list[Column]:
    """Return log-scaled recency, tenure, frequency, and recency relative to the mean purchase interval."""
    recency_ratio = F.col("recency_days") * F.col("visits") / F.col("tenure_days")
    features = [
        "recency_days",
        "tenure_days",
        "visits",
        "visits_in_year",
        "visits_in_quarter",
        recency_ratio,
    ]
    return [F.log1p(feature) for feature in features]
