"""Personalized SKU recommendations for members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.operators.sales import filter_member_sales
from tillmart.scaling.lookups import join_lookup
from tillmart.sources import Source, materialize, read_table

# Half-life of a purchase's weight in SKU demand, kept short because toy trends change quickly.
HALF_LIFE_DAYS = 45

# Weight, in SKUs, of the prior that smooths a member's affinity toward the population average.
PRIOR_SKUS = 8

_ALL_SKUS = "all"


def sku_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 3, 1),
    picks: int = 10,
) -> DataFrame:
    """Recommend the top ``picks`` unpurchased SKUs for each past buyer, using purchases before the cutoff.

    ``score`` is the SKU's time-decayed demand times the member's affinity for its product line, so the
    ranking within a product line is the same for all members. Candidates can therefore be limited to
    the top N SKUs of each purchased product line and of the overall ranking, where N is ``picks`` plus
    the number already purchased from that ranking. This gives the same result as scoring every SKU.
    """
    purchases = materialize(
        filter_member_sales(read_table(spark, source, "order_lines"), "sku_id")
        .filter(F.col("txn_date") < F.lit(cutoff))
        .groupBy("member_id", "sku_id", "product_line")
        .agg(F.datediff(F.lit(cutoff), F.max("txn_date")).alias("days_ago"))
    )
    sku_rankings = materialize(_rank_skus_by_demand(purchases))
    primary_product_lines = sku_rankings.filter(F.col("shelf") != _ALL_SKUS).select(
        "sku_id", "home"
    )
    member_history = (
        join_lookup(purchases, primary_product_lines, "sku_id", "inner")
        .groupBy("member_id")
        .agg(F.collect_set(F.struct("sku_id", "home")).alias("items"))
        .select(
            "member_id",
            F.col("items.sku_id").alias("skus"),
            F.col("items.home").alias("homes"),
        )
    )

    is_overall_ranking = F.col("shelf") == _ALL_SKUS
    purchased_in_line_count = F.size("homes") - F.size(
        F.array_remove("homes", F.col("shelf"))
    )
    candidate_limit = picks + F.when(is_overall_ranking, F.size("skus")).otherwise(
        F.col("owned_of_line")
    )
    candidate_ranks = (
        member_history.withColumn(
            "shelf", F.explode(F.array_union("homes", F.lit([_ALL_SKUS])))
        )
        .withColumn("owned_of_line", purchased_in_line_count)
        .withColumn("place", F.explode(F.sequence(F.lit(1), candidate_limit)))
    )
    affinity = (F.col("owned_of_line") / F.col("line_share") + PRIOR_SKUS) / (
        F.size("skus") + PRIOR_SKUS
    )
    rank_window = Window.partitionBy("member_id").orderBy(F.desc("score"), "sku_id")
    return (
        join_lookup(candidate_ranks, sku_rankings, ["shelf", "place"], "inner")
        .filter(~F.array_contains("skus", F.col("sku_id")))
        .filter(~(is_overall_ranking & F.array_contains("homes", F.col("home"))))
        .select("member_id", "sku_id", (F.col("demand") * affinity).alias("score"))
        .select(
            "member_id",
            F.row_number().over(rank_window).alias("pick_rank"),
            "sku_id",
            "score",
        )
        .filter(F.col("pick_rank") <= picks)
    )


def _rank_skus_by_demand(purchases: DataFrame) -> DataFrame:
    """Compute each SKU's demand rank (``place``) both within its primary product line (``home``) and overall."""
    # Decimal sums are order-independent, which keeps ties between SKUs deterministic across runs.
    decay_weight = F.pow(0.5, F.col("days_ago") / HALF_LIFE_DAYS).cast("decimal(16,15)")
    sku_demand = (
        purchases.groupBy("sku_id", "product_line")
        .agg(F.count("*").alias("buyers"), F.sum(decay_weight).alias("demand"))
        .groupBy("sku_id")
        .agg(
            F.concat_ws(
                " ",
                F.lit("line"),
                F.max(F.struct("buyers", "product_line")).product_line,
            ).alias("home"),
            F.sum("buyers").alias("buyers"),
            F.sum("demand").cast("double").alias("demand"),
        )
    )
    return (
        sku_demand.withColumn(
            "line_share",
            F.sum("buyers").over(Window.partitionBy("home"))
            / max(purchases.count(), 1),
        )
        .withColumn("shelf", F.explode(F.array("home", F.lit(_ALL_SKUS))))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("shelf").orderBy(F.desc("demand"), "sku_id")
            ),
        )
    )
