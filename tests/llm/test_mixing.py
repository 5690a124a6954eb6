"""Tests for source mixing: hand-computed targets, balanced sampling rates, and rounding to copy counts."""

import re
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_query_plan
from tillmart.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    repeat_documents,
)
from tillmart.session import override_settings


def make_source_documents(
    source: str | None, word_budget: int, seed: int = 0
) -> list[dict]:
    """Generate documents for one source with up to 60 words each and ``word_budget`` words in total."""
    rng, rows = Random(seed), []
    while word_budget:
        n_words = min(rng.randint(1, 60), word_budget)
        rows.append({"source": source, "text": "word\t" * n_words})
        word_budget -= n_words
    return rows


def test_weights_cycle_by_code_point_across_partitions(spark):
    sources = ["", "B", "a", "a10", "a2", "é", "\uffff", "😀", None]
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights_df = assign_cyclic_weights(
            documents(spark, [{"source": source} for source in sources[::-1] * 2]),
            (1, 2, 3),
        )
        assert collect_by_key(weights_df, "source", "weight") == dict(
            zip(sources, [1, 2, 3] * 3)
        )


def test_computes_targets_sampling_rates_and_copy_counts(spark):
    """Of 13,000 words, c is capped at 600 and d at 0. Redistribution takes b to its cap of 4,500, leaving 7,900."""
    rows = [
        *make_source_documents("a", 9300),
        *make_source_documents("b", 1500),
        *make_source_documents("c", 200),
        *make_source_documents(None, 1994),
    ]
    rows += [{"source": "d", "text": None}, {"source": "a", "text": " "}]
    rows += [{"doc_id": None, "source": None, "text": "the same row"}] * 2
    docs = with_conflicting_columns(documents(spark, rows), "size", "copies")
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(mixed_df))
    assert_conflicting_columns_preserved(mixed_df.collect())
    result = mixed_df.toPandas().fillna({"source": "null"})
    by_source = result.assign(
        taken=result.copies * result["size"], expected=result.rate * result["size"]
    ).groupby("source")
    targets = {"a": 7900 / 3, "b": 4500, "c": 600, "d": 0, "null": 2 * 7900 / 3}
    assert len(result) == len(rows)
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert by_source.expected.sum().to_dict() == pytest.approx(targets, rel=1e-3)
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, abs=30)
    assert ((result.copies - result.rate).abs() < 1).all() and result.copies.max() == 3
    assert repeat_documents(mixed_df).count() == result.copies.sum()

    unclipped = result[result.rate.between(0, 3, inclusive="neither")]
    assert (np.log(unclipped.rate) / unclipped["size"]).groupby(
        unclipped.source
    ).std().max() < 1e-12


def test_mix_is_independent_of_partitioning(spark, request):
    """Source c has no weight. With length weighting disabled, each source has a single sampling rate."""
    docs = documents(
        spark,
        [
            *make_source_documents("a", 3000),
            *make_source_documents("b", 1000),
            *make_source_documents("c", 200),
        ],
    )
    weights_df = spark.sql(
        "SELECT * FROM VALUES ('a', 1), ('b', 2) AS t(source, weight)"
    )
    config = MixConfig(0.5, length_power=0)
    baseline = collect_by_key(
        mix_sources(docs, weights_df, config), "doc_id", "source", "rate", "copies"
    )
    assert {(source, round(rate, 3)) for source, rate, _ in baseline.values()} == {
        ("a", 0.233),
        ("b", 1.4),
        ("c", 0),
    }
    request.getfixturevalue("as_if_huge")
    assert (
        collect_by_key(
            mix_sources(docs.repartition(5), weights_df, config),
            "doc_id",
            "source",
            "rate",
            "copies",
        )
        == baseline
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1, 2))).collect() == []
