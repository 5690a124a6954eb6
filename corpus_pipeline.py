"""Pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last preserve the input schema. Each stage's output is written to the shared checkpoint
directory and read back, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.frames import WORD_PATTERN, stored
from tillmart.llm.mixing import assign_cyclic_weights, mix_sources, repeat_documents
from tillmart.llm.near_duplicates import drop_near_duplicates
from tillmart.llm.quality import classify_quality
from tillmart.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from tillmart.llm.repeats import find_repeats
from tillmart.llm.tokens import Tokenizer
from tillmart.llm.vocabulary import Vocabulary

# Low enough to catch any 50-word passage, but high enough to skip stock phrases and licence lines.
MIN_PASSAGE_BYTES = 200


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return classify_quality(_pack_rows(docs)).filter("kept").select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row, with the smallest ID, per near-duplicate group, even if rows are identical."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of at least ``MIN_PASSAGE_BYTES`` and update ``n_chars``.

    Documents that lose all their words are dropped. Those without repeats are unchanged, including nulls.
    """
    has_repeats = F.size("spans") > 0
    kept_text = F.col("kept_text")
    updated_row = F.col("row").withField("text", kept_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length(kept_text).cast("long"))
    filtered_df = find_repeats(_pack_rows(docs), MIN_PASSAGE_BYTES).filter(
        ~has_repeats | kept_text.rlike(WORD_PATTERN)
    )
    return filtered_df.select(
        F.when(has_repeats, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting 0-3 copies of each document with its original ID (0 if it has no words)."""
    return repeat_documents(
        mix_sources(_pack_rows(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, token ``ids`` (empty for null text) and ``n_tokens``."""
    encoded_df = Tokenizer(spark, Vocabulary.from_file()).encode(docs)
    return encoded_df.select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", resample_by_source),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus a ``row`` struct of all columns, so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
