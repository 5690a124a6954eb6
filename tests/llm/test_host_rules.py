"""Tests for document metrics (checked against reference SQL) and host-level filtering."""

import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan, get_sample_data_path
from tillmart.definitions import load_sql_definition
from tillmart.llm.host_rules import (
    METRIC_COLUMNS,
    extract_domain,
    estimate_host_failure_rates,
    apply_host_rules,
    with_document_metrics,
)
from tillmart.llm.queries import read_corpus_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\n ",
    "a",
    "a a a",
    "a a a a",
    "a\u00a0b 😀\x0b<|>",
    "x\nx\r\nx\n \n \nx",
    generate_text(1, 30_000),
]


def test_metrics_match_hand_computed_values(spark):
    metrics_df = with_document_metrics(
        documents(spark, ["a b c #\na b c d\n\na b c #\né&"])
    )
    assert metrics_df.select(*METRIC_COLUMNS, "base_failed").first() == (
        13,
        14,
        3,
        1,
        11,
        True,
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(metrics_df))


def test_metrics_match_sql_definition(spark):
    edge_case_docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *[{"doc_id": None, "source": None, "text": generate_text(2)}] * 2,
        ],
    )
    docs = read_corpus_table(spark, get_sample_data_path("sf0.001"), "documents").union(
        edge_case_docs
    )
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = connection.sql(
            load_sql_definition("document_measures")
        ).to_arrow_table()
    result_df = apply_host_rules(
        with_conflicting_columns(docs, "host", "kept", "n_words")
    )
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert apply_host_rules(documents(spark, [])).collect() == []


def test_rejects_all_pages_of_failing_host_unless_host_is_small(spark, as_if_huge):
    """The bad host, the small host and the pages with a null host all have a 2/3 failure rate."""
    page_counts = {f"good{i}.example": (27, 3) for i in range(20)}
    page_counts |= {"bad.example": (30, 60), "small.example": (1, 2)}
    rows = [
        {"source": host and f"https://WWW.{host}/page", "text": text}
        for host, (n_passing, n_failing) in {**page_counts, None: (30, 60)}.items()
        for text in [generate_text(1)] * n_passing + ["too short"] * n_failing
    ]
    results = apply_host_rules(
        documents(spark, rows), extract_domain("source")
    ).collect()
    assert {row.host for row in results if row.host_failed} == {"bad.example"}
    assert all(
        row.kept == (not row.base_failed and row.host != "bad.example")
        for row in results
    )


def test_failure_rates_shrink_towards_true_beta_prior(spark):
    rng = np.random.default_rng(0)
    hosts = np.repeat(np.arange(20_000), rng.integers(1, 30, 20_000))
    failed = rng.random(len(hosts)) < rng.beta(2, 8, 20_000)[hosts]
    rates = estimate_host_failure_rates(
        spark.createDataFrame(pa.table({"host": hosts, "base_failed": failed}))
    ).toPandas()
    assert list(rates.failure_rate) == pytest.approx(
        list((rates.failures + 2) / (rates.documents + 10)), abs=0.02
    )
