"""Weekly unit demand forecasting per SKU."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.measures import zero_if_null
from tillmart.models.regression import fit_poisson_regression
from tillmart.operators.products import catalog
from tillmart.operators.sales import filter_effective_sales, filter_reportable_lines
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.scaling.lookups import join_lookup
from tillmart.sources import Source, materialize, read_table

# One quarter is both the forecast horizon and the lookback window for recent sales.
WEEKS_PER_QUARTER = 13
WEEKS_PER_YEAR = 52

# Number of prior years used to estimate each week's seasonal index.
SEASONALITY_YEARS = 3

# SKU ages, in weeks, that separate lifecycle stages with different sales decay rates.
LIFECYCLE_BOUNDARY_WEEKS = (13, 26, 52, 104, 208)


def weekly_demand_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 6, 2),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast weekly units for the 13 weeks from the cutoff, for each SKU sold in the preceding 13 weeks.

    Most SKUs have too few sales to model individually, so a pooled regression over all SKUs and prior
    quarters predicts order line counts from recent sales, SKU age and seasonality. A second regression
    predicts units per order line, so that rare bulk orders do not skew the first.
    ``baseline_qty`` (the recent weekly mean) and ``actual_qty`` are included for evaluation.
    """
    weekly_sales = materialize(
        filter_effective_sales(
            filter_reportable_lines(read_table(spark, source, "order_lines"), rules)
        )
        .filter(all_not_null("sku_id", "txn_date") & (F.col("qty") > 0))
        .groupBy("sku_id", _week_number("txn_date", cutoff).alias("week"))
        .agg(F.sum("qty").alias("actual_qty"), F.count("*").alias("lines"))
    )
    launches = catalog(read_table(spark, source, "products")).select(
        "sku_id", _week_number("launch_date", cutoff).alias("launch_week")
    )
    features_df = materialize(
        join_lookup(_aggregate_recent_sales(weekly_sales), launches, "sku_id")
        .withColumn("ahead", F.explode(F.lit(list(range(WEEKS_PER_QUARTER)))))
        .withColumn("week", F.col("start") + F.col("ahead"))
        .join(_compute_seasonal_indices(weekly_sales), ["start", "ahead"], "left")
        .join(weekly_sales, ["sku_id", "week"], "left")
        .fillna({"actual_qty": 0, "lines": 0, "season": 1.0})
    )
    train_df = features_df.filter("start < 0")
    line_count = F.col("lines")
    quarter_rate = F.col("quarter_rate")
    units_per_line = F.col("baseline_qty") / quarter_rate
    forecast = fit_poisson_regression(
        train_df, _features(), line_count, F.lit(1), untrained=quarter_rate
    )
    forecast *= fit_poisson_regression(
        train_df,
        [1 / units_per_line],
        F.col("actual_qty"),
        line_count,
        untrained=units_per_line,
    )
    return features_df.filter("start = 0").select(
        "sku_id",
        F.date_add(F.lit(cutoff), F.col("week") * 7).alias("week_start"),
        "actual_qty",
        "baseline_qty",
        forecast.alias("forecast_qty"),
    )


def _week_number(date_col: str, cutoff: date) -> Column:
    return F.floor(F.datediff(date_col, F.lit(cutoff)) / 7).cast("int")


def _explode_forecast_origins(
    week: Column, first_offset: int, last_offset: int
) -> Column:
    """Explode a week into the start week of each quarter from ``first_offset`` to ``last_offset``, inclusive.

    Offset 0 is the quarter containing ``week``. Weeks and quarters are counted from the cutoff.
    """
    quarter_start = week - F.pmod(week, F.lit(WEEKS_PER_QUARTER))
    return F.explode(
        F.sequence(
            quarter_start + first_offset * WEEKS_PER_QUARTER,
            quarter_start + last_offset * WEEKS_PER_QUARTER,
            F.lit(WEEKS_PER_QUARTER),
        )
    )


def _aggregate_recent_sales(weekly_sales: DataFrame) -> DataFrame:
    """Aggregate the trailing year of sales at each forecast origin (``start``) for SKUs sold in the prior quarter."""
    weeks_ago = F.col("start") - F.col("week")

    def trailing_mean(column: str, window_weeks: int) -> Column:
        return (
            zero_if_null(F.sum(F.when(weeks_ago <= window_weeks, F.col(column))))
            / window_weeks
        )

    return (
        weekly_sales.withColumn(
            "start",
            _explode_forecast_origins(
                F.col("week"), 1, WEEKS_PER_YEAR // WEEKS_PER_QUARTER
            ),
        )
        .filter("start <= 0")
        .groupBy("sku_id", "start")
        .agg(
            trailing_mean("actual_qty", WEEKS_PER_QUARTER).alias("baseline_qty"),
            trailing_mean("lines", 4).alias("month_rate"),
            trailing_mean("lines", WEEKS_PER_QUARTER).alias("quarter_rate"),
            trailing_mean("lines", WEEKS_PER_YEAR).alias("year_rate"),
            F.max(weeks_ago).alias("weeks_seen"),
        )
        .filter("baseline_qty > 0")
    )


def _compute_seasonal_indices(weekly_sales: DataFrame) -> DataFrame:
    """Compute a seasonal index for each forecast origin (``start``) and horizon (``ahead``).

    The index is the median, across prior years, of the week's order line count divided by the mean
    of the 13 weeks before the origin.
    """
    week_offset = F.col("ahead")
    origin_year_window = Window.partitionBy("start", "years_back")
    return (
        weekly_sales.filter("week < 0")
        .groupBy("week")
        .agg(F.sum("lines").alias("lines"))
        .withColumn(
            "years_back", F.explode(F.sequence(F.lit(1), F.lit(SEASONALITY_YEARS)))
        )
        .withColumn("week", F.col("week") + F.col("years_back") * WEEKS_PER_YEAR)
        .withColumn("start", _explode_forecast_origins(F.col("week"), 0, 1))
        .withColumn("ahead", F.col("week") - F.col("start"))
        .withColumn(
            "usual",
            F.avg(F.when(week_offset < 0, F.col("lines"))).over(origin_year_window),
        )
        .groupBy("start", "ahead")
        .agg(F.median(F.col("lines") / F.col("usual")).alias("season"))
    )


def _features() -> list[Column]:
    age_weeks = F.greatest(F.col("start") - F.col("launch_week"), "weeks_seen")
    lifecycle_flags = [
        (age_weeks <= boundary).cast("int") for boundary in LIFECYCLE_BOUNDARY_WEEKS
    ]
    horizon = F.col("ahead") / WEEKS_PER_QUARTER
    return [
        F.log("quarter_rate"),
        F.log(F.col("quarter_rate") + 0.5),
        F.log(F.col("month_rate") + 0.25),
        F.log("year_rate"),
        F.log(F.col("baseline_qty") / F.col("quarter_rate")),
        F.log("season"),
        F.log(F.least(age_weeks, F.lit(WEEKS_PER_QUARTER))),
        F.log(F.least(age_weeks, F.lit(WEEKS_PER_YEAR))),
        *lifecycle_flags,
        horizon,
        horizon * (age_weeks <= WEEKS_PER_YEAR).cast("int"),
    ]
