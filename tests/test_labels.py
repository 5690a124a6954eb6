"""Test label expressions at their range boundaries."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillmart import DEFAULT_RULES, Campaign, Rules
from tillmart.functions import labels

# Synthetic age marks that mimic manual catalog entry, mapped to the expected minimum age.
AGE_MARKS = {
    "18+": 18,
    " 16+ ": 16,
    "018+": 18,
    "6-12": 6,
    "12.5": 12,
    "1/2": 1,
    "1 1/2+": 1.5,
    "1  1/2": 1,
    "12 3/2": 13.5,
    "1 1/0": 1,
    "0 0/0": 0,
    "9" * 30: 1e30,
    "Ages 18+": None,
    "\t16+": None,
    "x\n18+": None,
    "１８": None,
    "": None,
    None: None,
}


def collect_labels(
    spark: SparkSession, column: str, values: list, label_expr: Column
) -> dict:
    return dict(
        spark.createDataFrame(pa.table({column: values}))
        .select(column, label_expr)
        .collect()
    )


def test_minimum_age(spark):
    assert (
        collect_labels(spark, "mark", list(AGE_MARKS), labels.minimum_age("mark"))
        == AGE_MARKS
    )


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            DEFAULT_RULES.price_bands,
            {
                None: None,
                Decimal(-1): None,
                Decimal(0): None,
                Decimal("0.01"): "LPP",
                Decimal("299.99"): "LPP",
            }
            | {Decimal(300): "MPP", Decimal("799.99"): "MPP", Decimal(800): "HPP"},
        ),
        (
            DEFAULT_RULES.age_bands,
            {
                None: None,
                -4: "<18",
                17: "<18",
                18: "18-25",
                55: "51-55",
                56: "56+",
                125: "56+",
            },
        ),
        (
            DEFAULT_RULES.kid_age_bands,
            {
                -1: None,
                0: "0-2",
                12: "9-12",
                13: None,
                14: "13-17",
                17: "13-17",
                18: "18+",
            },
        ),
    ],
)
def test_band_boundaries(spark, bands, expected):
    assert (
        collect_labels(
            spark, "value", list(expected), labels.band_label(F.col("value"), bands)
        )
        == expected
    )


def test_campaign_date_ranges_are_inclusive(spark):
    days = [date(2021, 12, 20) + timedelta(offset) for offset in range(1120)]
    expected = dict.fromkeys([*days, None], "OTHERS")
    for campaign in DEFAULT_RULES.campaigns:
        expected |= {
            campaign.first_day + timedelta(offset): campaign.name
            for offset in range(campaign.days)
        }
    actual = collect_labels(
        spark, "txn_date", list(expected), labels.campaign(DEFAULT_RULES)
    )
    assert actual == expected
    assert [actual[date(2022, 6, day)] for day in (9, 10)] == ["CD", "SUMMER"]
    assert [actual[date(2024, 12, day)] for day in (25, 26)] == ["HOLIDAY", "OTHERS"]


def test_campaign_label_uses_first_match_and_allows_empty_calendar(spark):
    days = [date(2024, 5, day) for day in range(1, 7)]
    overlap_rules = Rules(
        campaigns=(
            Campaign("inner", days[2], days[2]),
            Campaign("outer", days[1], days[4]),
        )
    )
    expected = ["OTHERS", "outer", "inner", "outer", "outer", "OTHERS"]
    assert collect_labels(
        spark, "txn_date", days, labels.campaign(overlap_rules)
    ) == dict(zip(days, expected))
    assert collect_labels(
        spark, "txn_date", days, labels.campaign(Rules(campaigns=()))
    ) == dict.fromkeys(days, "OTHERS")
