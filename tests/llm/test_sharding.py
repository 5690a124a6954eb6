"""Tests for lookup table balance and stability, shard assignment, and shard writing."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_query_plan
from tillmart.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    generate_text(1, 50_000),
    *[{"doc_id": None, "text": "é"}, {"doc_id": None}] * 2,
]


def test_allocates_slots_in_proportion_to_shard_weights():
    assert set(Counter(build_lookup_table(10, 1009)).values()) == {100, 101}
    assert Counter(build_lookup_table({3: 1, 7: 3}, 1009)) == pytest.approx(
        {3: 252, 7: 757}, abs=1
    )


def test_adding_shard_moves_few_slots_between_existing_shards():
    reassignments = Counter(
        new
        for old, new in zip(build_lookup_table(20), build_lookup_table(21))
        if old != new
    )
    assert reassignments.pop(20) == DEFAULT_SLOTS // 21
    assert reassignments.total() < 0.01 * DEFAULT_SLOTS


@pytest.mark.parametrize(("shards", "slots"), [(4, 1000), (0, 7), (8, 7), ({1: 0}, 7)])
def test_rejects_invalid_lookup_table_config(shards, slots):
    with pytest.raises(ValueError, match="slots"):
        build_lookup_table(shards, slots)


def test_distributes_duplicate_texts_evenly_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(40_000).select(
            F.col("id").alias("doc_id"), F.lit("same").alias("text")
        ),
        8,
    )
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_query_plan(sharded_df)
    )
    shard_sizes = collect_by_key(sharded_df.groupBy("shard").count(), "shard", "count")
    assert shard_sizes == pytest.approx(dict.fromkeys(range(8), 5000), rel=0.05)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_edge_case_rows_are_assigned_by_lookup_table_and_written_once(
    spark, tmp_path, texts
):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, texts), "shard", "slot"), 3, slots=101
    )
    rows = sharded_df.collect()
    assert [row.shard for row in rows] == [
        build_lookup_table(3, 101)[row.slot] for row in rows
    ]
    manifest_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_by_key(manifest_df, "shard", "documents") == Counter(
        row.shard for row in rows
    )
    assert len(rows) == len(texts)
    if rows:
        assert_conflicting_columns_preserved(rows)
