"""Helpers for building small test corpora. All text in these tests is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "digest",
    "count",
    "group",
    "node",
    "draw",
    "plan",
    "weight",
    "data",
    "odd.name_id",
)


def generate_text(
    seed: int,
    words: int = 100,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo wu",
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    syllable_list = syllables.split()
    random_words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words)


def documents(spark: SparkSession, rows: list[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column overrides. IDs default to the row index."""
    overrides = (row if isinstance(row, dict) else {"text": row} for row in rows)
    records = [
        {"doc_id": doc_id, "lang": "en", "source": "web", **row}
        for doc_id, row in enumerate(overrides)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *output_columns), F.lit("theirs"))
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"theirs"}
