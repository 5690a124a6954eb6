"""SKU similarity based on buyer overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.sales import filter_member_sales
from tillmart.scaling.pairs import build_item_sets, count_cooccurrences
from tillmart.sources import Source, read_table


def similar_skus(
    spark: SparkSession, source: Source, threshold: float = 0.1, min_buyers: int = 5
) -> DataFrame:
    """Find SKU pairs whose buyer sets have a Jaccard similarity of at least ``threshold``.

    Results are exact and computed over all buyers.
    """
    member_sales = filter_member_sales(
        read_table(spark, source, "order_lines"), "sku_id"
    )
    # SKUs with fewer than min_buyers are pruned by requiring an overlap larger than their buyer count.
    min_overlap = F.when(
        F.col("groups") >= min_buyers, F.floor(threshold * F.col("groups"))
    ).otherwise(min_buyers)
    similarity = F.col("shared") / (
        F.col("groups_a") + F.col("groups_b") - F.col("shared")
    )
    return (
        count_cooccurrences(
            build_item_sets(member_sales, "member_id", "sku_id"), min_overlap
        )
        .filter(similarity >= threshold)
        .select("a", "b", "groups_a", "groups_b", similarity)
        .toDF("sku_a", "sku_b", "buyers_a", "buyers_b", "similarity")
    )
