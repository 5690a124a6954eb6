"""Reports on product line adoption over the member lifecycle and by child age."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmart.functions.conditions import all_not_null
from tillmart.functions.measures import safe_divide
from tillmart.operators.children import summarize_child_records
from tillmart.operators.sales import filter_member_sales
from tillmart.sources import Source, read_table

MAX_CHILD_AGE = 17


def product_line_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Compute adoption rates of later product lines for each entry product line.

    Entry lines are those bought on a member's first purchase date. Of an entry line's ``entrants``,
    ``adopters`` first bought ``later_line`` after that date, on average ``mean_days`` days later.
    """
    members = (
        filter_member_sales(
            read_table(spark, source, "order_lines"), "product_line", "txn_date"
        )
        .groupBy("member_id", "product_line")
        .agg(F.min("txn_date").alias("day"))
        .groupBy("member_id")
        .agg(F.collect_list(F.struct("product_line", "day")).alias("firsts"))
        .withColumn("entry_day", F.array_min("firsts.day"))
    )
    entry_purchases = F.filter(
        "firsts", lambda purchase: purchase.day == F.col("entry_day")
    )
    later_purchases = F.filter(
        "firsts", lambda purchase: purchase.day > F.col("entry_day")
    )
    # Every entrant also gets a row with a null later_line, so that group's count is the entrant total.
    entrant_count = F.max("adopters").over(Window.partitionBy("entry_line"))
    return (
        members.withColumn("entry_line", F.explode(entry_purchases.product_line))
        .withColumn("later", F.explode(F.array_append(later_purchases, F.lit(None))))
        .groupBy("entry_line", F.col("later.product_line").alias("later_line"))
        .agg(
            F.count("*").alias("adopters"),
            F.avg(F.datediff("later.day", "entry_day")).alias("mean_days"),
        )
        .select(
            "entry_line",
            "later_line",
            entrant_count.alias("entrants"),
            "adopters",
            "mean_days",
        )
        .filter(all_not_null("later_line"))
        .withColumn("adoption_rate", safe_divide("adopters", "entrants"))
    )


def product_line_by_child_age(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each product line's buyers by child age to help time cross-sell offers.

    ``kid_age`` is the age reached in the sale year by the child in the member's preferred record.
    ``line_share`` is the product line's share of ``buyers`` summed over all product lines at that age.
    An ``age_index`` above 1 means this share exceeds the product line's share across all ages.
    """
    yearly_product_lines = (
        filter_member_sales(
            read_table(spark, source, "order_lines"), "product_line", "txn_date"
        )
        .select("member_id", "product_line", F.year("txn_date").alias("sale_year"))
        .distinct()
    )
    age_window = Window.partitionBy("kid_age")
    product_line_window = Window.partitionBy("product_line")
    overall_share = F.max(F.when(~all_not_null("kid_age"), F.col("line_share"))).over(
        product_line_window
    )
    return (
        yearly_product_lines.join(
            summarize_child_records(read_table(spark, source, "birthday_history")),
            "member_id",
        )
        .withColumn("kid_age", F.col("sale_year") - F.year("birthday"))
        .filter(F.col("kid_age").between(0, MAX_CHILD_AGE))
        .groupingSets(
            [["product_line", "kid_age"], ["product_line"]], "product_line", "kid_age"
        )
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "line_share", safe_divide("buyers", F.sum("buyers").over(age_window))
        )
        .withColumn("age_index", safe_divide("line_share", overall_share))
        .filter(all_not_null("kid_age"))
    )
