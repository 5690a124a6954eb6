"""Jobs that run each corpus operator on a directory of Parquet tables with production settings."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.arrays import split_list_array
from tillmart.llm.extraction import (
    extract_main_text,
    label_pages_by_markup,
    generate_labelled_pages,
    train_extractor,
)
from tillmart.llm.frames import make_arrow_udf, text_or_empty
from tillmart.llm.host_rules import apply_host_rules
from tillmart.llm.languages import identify_languages, train_language_filters
from tillmart.llm.mixing import assign_cyclic_weights, mix_sources
from tillmart.llm.near_duplicates import group_near_duplicates
from tillmart.llm.neighbours import build_index, find_nearest_neighbours
from tillmart.llm.quality import classify_quality
from tillmart.llm.repeats import find_repeats
from tillmart.llm.sharding import assign_shards
from tillmart.llm.tokens import Tokenizer
from tillmart.llm.vocabulary import Vocabulary

SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate passages of at least 400 bytes, and hash the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.stop - span.start,
    )
    return find_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, learned from heuristic votes, and whether it meets the threshold."""
    return classify_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "quality", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic layouts and markup-labelled pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = train_extractor(
        generate_labelled_pages(spark).unionByName(label_pages_by_markup(pages))
    )
    extracted = extract_main_text(pages, model)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to evaluate the filters."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and verdict under the quality rules, using its source as the host."""
    return apply_host_rules(read_corpus_table(spark, data_dir, "documents"))


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 64
) -> DataFrame:
    """Return each document's slot, shard and text size in bytes."""
    sharded_docs = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), num_shards
    )
    return sharded_docs.select(
        "doc_id",
        "slot",
        "shard",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer(spark, Vocabulary.from_file(tokenizer_file))
    return tokenizer.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        make_arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def _hash_token_ids(ids: pa.Array) -> pa.Array:
    return pa.array(
        [
            sha256(token_ids.astype("<u4")).hexdigest()
            for token_ids in split_list_array(ids)
        ],
        pa.string(),
    )
