"""Inference of whether a member has a child from purchase history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.labels import first_matching_label
from tillmart.functions.measures import zero_if_null
from tillmart.models.regression import fit_logistic_regression
from tillmart.operators.products import with_catalog
from tillmart.operators.sales import filter_member_sales
from tillmart.rules import DEFAULT_RULES, Rules
from tillmart.sources import Source, materialize, read_table

# Labeled members whose ID is divisible by this are held out as the test set.
HOLDOUT_MODULUS = 5


def has_kid_inference(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the ``probability`` that each purchasing member has a child, including unlabeled members.

    The model is trained on self-reported labels, using the age ratings and prices of purchased products.
    ``data_split`` marks each member as ``train``, ``test`` or ``unlabelled``.
    """
    share_conditions = {
        "kids_share": ~F.col("is_adult"),
        "toddler_share": F.col("min_age") < 4,
        "school_share": F.col("min_age").between(4, 8),
    }
    lines = filter_member_sales(read_table(spark, source, "order_lines"))
    purchase_features = (
        with_catalog(lines, read_table(spark, source, "products"), rules)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("lines"),
            zero_if_null(F.avg(F.log("list_price"))).alias("price_level"),
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in share_conditions.items()
            ),
        )
    )
    has_label = F.col("has_kid_flag").isin(0, 1)
    is_holdout = F.col("member_id") % HOLDOUT_MODULUS == 0
    data_split = first_matching_label(
        [(has_label & is_holdout, "test"), (has_label, "train")], "unlabelled"
    )
    members = read_table(spark, source, "members").select(
        "member_id", "has_kid_flag", data_split.alias("data_split")
    )
    buyers = materialize(members.join(purchase_features, "member_id"))

    # Use smoothed log-odds so the same share is stronger evidence when based on more order lines.
    kids_line_count = F.col("kids_share") * F.col("lines")
    kids_log_odds = F.log(
        (kids_line_count + 1) / (F.col("lines") - kids_line_count + 1)
    )
    features = [
        *map(F.col, share_conditions),
        kids_log_odds,
        F.log("lines"),
        F.col("price_level"),
    ]
    probability = fit_logistic_regression(
        buyers.filter("data_split = 'train'"), features, F.col("has_kid_flag") == 1
    )
    return buyers.select(
        *members.columns, "kids_share", probability.alias("probability")
    )
