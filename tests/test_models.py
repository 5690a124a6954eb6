"""Evaluate the models against held-out outcomes or synthetic data with known effects."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_by_key,
    make_order_line,
    run_sql,
    get_sample_data_path,
    write_tables,
)
from tillmart import Campaign, Rules, models
from tillmart.definitions import load_sql_definition
from tillmart.models.recommendations import HALF_LIFE_DAYS, PRIOR_SKUS
from tillmart.sources import read_tables

SCALE_FACTORS = ["sf0.01", "sf0.1"]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def member_lines(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, load_sql_definition("member_lines")).to_pandas()


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_repurchase_propensity_beats_recency_and_constant_baselines(spark, size):
    scored = models.repurchase_propensity(spark, get_sample_data_path(size)).toPandas()
    assert scored.probability.between(0, 1).all()
    assert compute_roc_auc(scored.probability, scored.bought) > compute_roc_auc(
        -scored.recency_days, scored.bought
    )
    assert ((scored.probability - scored.bought) ** 2).mean() < scored.bought.var(
        ddof=0
    )


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_value_forecast_beats_prior_year_baseline(spark, size):
    forecast = (
        models.member_value_forecast(spark, get_sample_data_path(size))
        .toPandas()
        .astype(float)
    )
    assert (forecast.forecast_amount >= 0).all()
    house_card = forecast.loc[forecast.past_orders.idxmax()]
    assert (
        house_card.past_amount
        != house_card.forecast_amount
        == pytest.approx(house_card.actual_amount, rel=0.4)
    )
    personal_cards = forecast[forecast.past_orders <= 365]
    error = (personal_cards.forecast_amount - personal_cards.actual_amount).abs().sum()
    assert (
        error < (personal_cards.past_amount - personal_cards.actual_amount).abs().sum()
    )
    assert personal_cards.forecast_amount.sum() == pytest.approx(
        personal_cards.actual_amount.sum(), rel=0.2
    )


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_has_kid_inference_generalizes_to_held_out_members(spark, size):
    scored = models.has_kid_inference(spark, get_sample_data_path(size)).toPandas()
    assert scored.probability.between(0, 1).all()
    held_out = scored[scored.data_split == "test"]
    has_kid = held_out.has_kid_flag == 1
    assert (
        compute_roc_auc(held_out.probability, has_kid)
        > compute_roc_auc(held_out.kids_share, has_kid) - 0.02
    )


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_demand_forecast_beats_recent_mean_baseline(spark, size):
    forecast = models.weekly_demand_forecast(
        spark, get_sample_data_path(size)
    ).toPandas()
    assert (forecast.forecast_qty >= 0).all()
    error = (forecast.forecast_qty - forecast.actual_qty).abs().sum()
    assert error < (forecast.baseline_qty - forecast.actual_qty).abs().sum()
    assert forecast.forecast_qty.sum() == pytest.approx(
        forecast.actual_qty.sum(), rel=0.2
    )


@pytest.mark.parametrize("size", ["sf0.001", *SCALE_FACTORS])
def test_clusters_are_compact_with_exact_centroid_distances(spark, size):
    clusters = (
        models.member_clusters(spark, get_sample_data_path(size))
        .toPandas()
        .set_index("member_id")
        .sort_index()
    )
    lines = member_lines(get_sample_data_path(size))
    counts = pd.crosstab(lines.member_id, lines.product_line)
    shares = counts.div(counts.sum(axis=1), axis=0)
    assert clusters.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert sorted(clusters.cluster_id.unique()) == list(range(8))

    centroids = shares.groupby(clusters.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        clusters.distance,
        distances[np.arange(len(clusters)), clusters.cluster_id],
        rtol=0,
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == clusters.cluster_id).mean() > 0.98

    top_line = shares.idxmax(axis=1)
    baseline_labels = top_line.where(
        top_line.isin(top_line.value_counts().index[:7]), ""
    )
    baseline_inertia = (
        ((shares - shares.groupby(baseline_labels).transform("mean")) ** 2).sum().sum()
    )
    assert (clusters.distance**2).sum() < 1.1 * baseline_inertia


def test_clustering_handles_many_product_lines(spark, tmp_path):
    rows = [
        make_order_line(1, i // 3, 1, "2024-01-01", product_line=f"line {i % 1500}")
        for i in range(1800)
    ]
    clusters = models.member_clusters(
        spark, write_tables(tmp_path, order_lines=rows)
    ).toPandas()
    assert (len(clusters), clusters.cluster_id.nunique(), set(clusters.line_count)) == (
        600,
        8,
        {3},
    )


def test_features_and_labels_respect_window_boundaries(spark, tmp_path):
    """Member 1's lines fall just inside or outside each window; distinct powers of two show which were counted."""
    cutoff = date(2024, 9, 2)
    rows = [
        make_order_line(
            power,
            1,
            1,
            cutoff + timedelta(days),
            qty=2**power,
            list_amount=Decimal(2**power),
        )
        for power, days in enumerate([-366, -365, -92, -91, -1, 0, 7, 364, 365])
    ]
    rows += [
        make_order_line(9, member, 2, cutoff + timedelta(days))
        for member, days in [(2, -99), (2, 179), (3, -99), (3, 180)]
    ]
    data_dir = write_tables(tmp_path, order_lines=rows)
    value_df = models.member_value_forecast(spark, data_dir, cutoff)
    assert collect_by_key(
        value_df, "member_id", "past_orders", "past_amount", "actual_amount"
    )[1] == (4, 30, 32 + 64 + 128)
    propensity_df = models.repurchase_propensity(spark, data_dir, cutoff)
    assert collect_by_key(propensity_df, "member_id", "recency_days", "bought") == {
        1: (1, True),
        2: (99, True),
        3: (99, False),
    }
    demand_df = models.weekly_demand_forecast(spark, data_dir, cutoff)
    assert collect_by_key(demand_df, "week_start", "actual_qty", "baseline_qty") == {
        cutoff + timedelta(weeks=week): ({0: 32, 1: 64}.get(week, 0), (8 + 16) / 13)
        for week in range(13)
    }


def test_value_forecast_covers_repeat_buyers_when_repurchase_is_rare(spark, tmp_path):
    rows = [
        make_order_line(member, member, 1, date(2022, 9, 1) + timedelta(member % 300))
        for member in range(3000)
    ]
    rows += [
        make_order_line(1, member, 1, date(2023, 1, 5) + timedelta(60 * i))
        for member in range(20)
        for i in range(16)
    ]
    forecast = models.member_value_forecast(
        spark, write_tables(tmp_path, order_lines=rows)
    ).toPandas()
    is_repeat_buyer = forecast.member_id < 20
    assert forecast.forecast_amount[is_repeat_buyer].between(300, 1200).all()
    assert (forecast.forecast_amount[~is_repeat_buyer] < 10).all()


def test_recommendation_hit_rate_beats_best_seller_baseline(spark):
    data_dir = get_sample_data_path("sf0.01")
    lines = member_lines(data_dir).dropna(subset=["sku_id", "txn_date"])
    is_past = lines.txn_date < date(2025, 3, 1)
    past_skus, future_skus = (
        split.groupby("member_id").sku_id.agg(set)
        for split in (lines[is_past], lines[~is_past])
    )
    best_sellers = (
        lines[is_past]
        .groupby("sku_id")
        .member_id.nunique()
        .sort_values(ascending=False)
        .index
    )
    baseline = {
        member: [sku for sku in best_sellers if sku not in skus][:10]
        for member, skus in past_skus.items()
    }
    recommendations = (
        models.sku_recommendations(spark, data_dir)
        .toPandas()
        .groupby("member_id")
        .sku_id.agg(list)
    )

    def count_hits(skus_by_member) -> int:
        return sum(
            not future_skus.get(member, set()).isdisjoint(skus)
            for member, skus in skus_by_member.items()
        )

    assert count_hits(recommendations) > 1.5 * count_hits(baseline)


def test_recommendations_match_brute_force_top_k(spark, tmp_path):
    rng = random.Random(4)
    cutoff = date(2025, 3, 1)
    line_by_sku = {sku: rng.choice(["CITY", "ART", "all", None]) for sku in range(40)}
    past_skus = {
        member: rng.sample(range(40), count)
        for member, count in enumerate([40, 37, 25, 12, 6, 3, 2, 1, 1])
    }
    ages = {
        (member, sku): rng.randrange(1, 400)
        for member, skus in past_skus.items()
        for sku in skus
    }
    rows = [
        make_order_line(
            1, member, sku, cutoff - timedelta(age), product_line=line_by_sku[sku]
        )
        for (member, sku), age in ages.items()
    ]
    result = models.sku_recommendations(
        spark, write_tables(tmp_path, order_lines=rows + rows[:20])
    ).toPandas()

    def compute_score(member: int, sku: int) -> float:
        demand = sum(
            0.5 ** (age / HALF_LIFE_DAYS)
            for (_, past_sku), age in ages.items()
            if past_sku == sku
        )
        line_share = sum(
            line_by_sku[past_sku] == line_by_sku[sku] for _, past_sku in ages
        ) / len(ages)
        same_line_count = sum(
            line_by_sku[past_sku] == line_by_sku[sku] for past_sku in past_skus[member]
        )
        return (
            demand
            * (same_line_count / line_share + PRIOR_SKUS)
            / (len(past_skus[member]) + PRIOR_SKUS)
        )

    for member, skus in past_skus.items():
        expected_skus = sorted(
            set(line_by_sku) - set(skus), key=lambda sku: -compute_score(member, sku)
        )[:10]
        recommendations = result[result.member_id == member].sort_values("pick_rank")
        assert list(recommendations.sku_id) == expected_skus
        assert list(recommendations.pick_rank) == list(range(1, len(expected_skus) + 1))
        assert list(recommendations.score) == pytest.approx(
            [compute_score(member, sku) for sku in expected_skus]
        )


@pytest.mark.parametrize(
    ("job", "cutoff", "key", "learned"),
    [
        (models.repurchase_propensity, "2025-03-01", ["member_id"], "probability"),
        (models.member_value_forecast, "2024-09-01", ["member_id"], "forecast_amount"),
        (
            models.sku_recommendations,
            "2025-03-01",
            ["member_id", "pick_rank", "sku_id"],
            "score",
        ),
        (
            models.weekly_demand_forecast,
            "2025-06-02",
            ["sku_id", "week_start"],
            "forecast_qty",
        ),
    ],
)
def test_lines_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, job, cutoff, key, learned
):
    tables = read_tables(spark, get_sample_data_path("sf0.001"))
    pre_cutoff_tables = {
        **tables,
        "order_lines": tables["order_lines"].where(F.col("txn_date") < cutoff),
    }
    full_result, pre_cutoff_result = (
        job(spark, source).toPandas().set_index(key).sort_index()
        for source in (tables, pre_cutoff_tables)
    )
    pd.testing.assert_series_equal(
        full_result[learned], pre_cutoff_result[learned], rtol=1e-7
    )


def test_held_out_labels_do_not_leak_into_predictions(spark):
    tables = read_tables(spark, get_sample_data_path("sf0.001"))
    flipped_label = F.when(
        F.col("member_id") % 5 == 0, 1 - F.col("has_kid_flag")
    ).otherwise(F.col("has_kid_flag"))
    flipped_tables = {
        **tables,
        "members": tables["members"].withColumn("has_kid_flag", flipped_label),
    }
    original_result, flipped_result = (
        models.has_kid_inference(spark, source)
        .toPandas()
        .set_index("member_id")
        .sort_index()
        for source in (tables, flipped_tables)
    )
    pd.testing.assert_series_equal(
        original_result.probability, flipped_result.probability, rtol=1e-7
    )


def test_campaign_uplift_controls_for_seasonality(spark, tmp_path):
    """Sales double in June of both years; the campaign adds one line a day in store 1, from a new member."""
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(730)]
    june = Campaign("JUNE", date(2023, 6, 1), date(2023, 6, 30))
    rules = Rules(campaigns=(june,), calendar_start=days[0], calendar_end=days[-1])
    rows = [
        make_order_line(1, 1, 1, day, store_id=store)
        for day in days
        for store in (1, 2)
        for _ in range(1 + (day.month == 6))
    ]
    rows += [
        make_order_line(2, 100 + day, 1, date(2023, 6, day)) for day in range(1, 31)
    ]
    rows += [
        make_order_line(3, 101, 1, "2022-01-05", distributor="LBR"),
        make_order_line(4, 5, 1, None),
    ]
    rows += [
        make_order_line(5, 1, 1, days[520], store_id=None),
        make_order_line(6, 1, 1, "9999-12-01", store_id=3),
    ]
    data_dir = write_tables(tmp_path, order_lines=rows)
    uplift = (
        models.campaign_uplift(spark, data_dir, rules).orderBy("store_id").toPandas()
    )
    assert list(uplift.store_id) == [1, 2]
    assert list(uplift.baseline_amount) == pytest.approx([3000, 3000])
    assert list(uplift.season_factor) == pytest.approx([2, 2])
    assert list(uplift.extra_amount) == pytest.approx([3000, 0], abs=1e-6)
    assert list(uplift.extra_first_purchases) == pytest.approx([29, 0])
    # The previous June had 120 lines, versus 168 on the surrounding baseline days.
    season_variance = 2**2 * (1 / 120 + 1 / 168)
    store_variance = 60 * 100**2 + (2 * 30 / 84) ** 2 * 84 * 100**2
    assert uplift.extra_amount_error[1] ** 2 == pytest.approx(
        store_variance + 3000**2 * season_variance
    )


def test_uplift_baseline_excludes_dates_after_calendar_end(spark, tmp_path):
    """March has no uplift and December adds one line a day. The next January, outside the calendar, has five a day."""
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(420)]
    march, december = (
        Campaign(str(month), date(2024, month, 1), date(2024, month, 31))
        for month in (3, 12)
    )
    rows = [
        make_order_line(1, 1, 1, day)
        for day in days
        for _ in range(5 if day.year == 2025 else 1 + (day.month == 12))
    ]
    uplift_df = models.campaign_uplift(
        spark,
        write_tables(tmp_path, order_lines=rows),
        Rules(campaigns=(march, december)),
    )
    assert collect_by_key(uplift_df, "campaign", "extra_amount") == pytest.approx(
        {"3": 0, "12": 3100}, abs=1e-6
    )


def estimate_cannibalization_rates(
    spark, data_dir, launches: list[tuple[str, int, float]], catalog_lines: list[str]
) -> dict:
    """Return the estimated rate for each launch, given as (catalog line, week, true cannibalization rate).

    Each launch sells four order lines a week. Each catalog line has an existing SKU selling twenty, less cannibalized sales.
    """
    week_starts = {
        week: date(2024, 4, 1) + timedelta(weeks=week) for week in range(-100, 12)
    }
    skus = [(catalog_line, week) for catalog_line, week, _ in launches] + [
        (catalog_line, -100) for catalog_line in catalog_lines
    ]

    def get_weekly_line_count(catalog_line: str, launch_week: int, week: int) -> int:
        if launch_week > -100:
            return 4 * (week >= launch_week)
        return round(
            20
            - sum(
                4 * rate
                for line, start_week, rate in launches
                if line == catalog_line and week >= start_week
            )
        )

    products = [
        {
            "sku_id": sku,
            "catalog_line": catalog_line,
            "list_price": Decimal(100),
            "on_street_date": week_starts[week],
        }
        for sku, (catalog_line, week) in enumerate(skus)
    ]
    rows = [
        make_order_line(1, None, sku, week_starts[week])
        for sku, (catalog_line, launch_week) in enumerate(skus)
        for week in range(-12, 12)
        for _ in range(get_weekly_line_count(catalog_line, launch_week, week))
    ]
    result_df = models.launch_cannibalization(
        spark, write_tables(data_dir, order_lines=rows, products=products)
    )
    return collect_by_key(
        result_df, "sku_id", F.col("taken_amount") / F.col("launch_amount")
    )


def test_cannibalization_separates_launches_in_nearby_weeks(spark, tmp_path):
    launches = [
        ("CITY", 0, 1.0),
        ("ART", 1, 1.0),
        ("DUPLO", 0, 0.5),
        ("DUPLO", 2, 0.5),
        ("IDEAS", 1, 0.0),
    ]
    actual = estimate_cannibalization_rates(
        spark, tmp_path, launches, ["CITY", "ART", "DUPLO", "IDEAS", "QUIET"]
    )
    assert actual == pytest.approx(
        {sku: rate for sku, (*_, rate) in enumerate(launches)}, abs=1e-9
    )


def test_cannibalization_is_null_without_control_group(spark, tmp_path):
    assert estimate_cannibalization_rates(
        spark, tmp_path, [("CITY", 0, 1.0), ("ART", 1, 1.0)], ["CITY", "ART"]
    ) == {0: None, 1: None}


def test_cannibalization_controls_for_overall_decline(spark, tmp_path):
    """Existing SKUs fall from 8 order lines a week to 4; the one in the launches' catalog line loses one more."""
    launch_date = date(2024, 4, 1)
    weekly_lines = {1: (8, 3), 2: (8, 4), 3: (0, 3), 4: (0, 1), 99: (5, 0)}
    products = [
        {
            "sku_id": sku,
            "catalog_line": catalog_line,
            "list_price": Decimal(100),
            "on_street_date": day,
        }
        for sku, catalog_line, day in [
            (1, "CITY", date(2023, 1, 2)),
            (2, "ART", date(2023, 1, 2)),
            (3, "CITY", launch_date),
            (4, "CITY", launch_date),
        ]
    ]
    rows = [
        make_order_line(1, None, sku, launch_date + timedelta(weeks=week))
        for sku, counts in weekly_lines.items()
        for week in range(-10, 10)
        for _ in range(counts[week >= 0])
    ]
    data_dir = write_tables(tmp_path, order_lines=rows, products=products)
    result = models.launch_cannibalization(spark, data_dir).orderBy("sku_id").toPandas()
    assert list(result.sku_id) == [3, 4]
    assert list(result.taken_amount) == pytest.approx([600, 200])
    assert list(result.cannibalization_rate) == pytest.approx([0.25, 0.25])
