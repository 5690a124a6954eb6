"""Document-level and host-level quality rules, evaluated entirely in the JVM."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.llm.frames import (
    WORD_PATTERN,
    evaluate_once,
    stored,
    text_or_empty,
    with_derived_columns,
    with_lookup_columns,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = 2.0, 1000.0


@dataclass(frozen=True)
class HostRules:
    """Thresholds for rejecting short or repetitive documents, and hosts with a high document failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5


def apply_host_rules(
    docs: DataFrame, host: Column | str = "source", rules: HostRules = HostRules()
) -> DataFrame:
    """Flag documents that fail the quality rules or whose host exceeds the maximum failure rate.

    Returns one row per input row, dropping the text so that it is never measured twice or shuffled. Columns:
    ``doc_id``, those added by ``with_document_metrics``, ``kept`` (neither the document nor its host failed),
    ``host``, the smoothed ``host_failure_rate``, and ``host_failed``. Documents with a null host are
    unrelated to each other, so their rate is null and only the document-level rules apply.
    """
    input_df = docs.select(
        "doc_id", (F.col(host) if isinstance(host, str) else host).alias("host"), "text"
    )
    metrics_df = stored(with_document_metrics(input_df, rules).drop("text"))

    def derive_status_columns(host_stats: Column) -> dict[str, Column]:
        host_failed = F.coalesce(
            host_stats.failure_rate > rules.max_host_failure_rate, F.lit(False)
        )
        return {
            "host_failure_rate": host_stats.failure_rate,
            "host_failed": host_failed,
            "kept": ~F.col("base_failed") & ~host_failed,
        }

    flagged_df = with_lookup_columns(
        metrics_df,
        F.col("host"),
        estimate_host_failure_rates(metrics_df),
        derive_status_columns,
    )
    return flagged_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_failed"
    )


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def with_document_metrics(docs: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """Add ``base_failed`` and the following metrics, splitting words on ASCII whitespace:

    - ``n_words`` and ``word_chars``: the word count and total word length in code points;
    - ``n_symbols``: the number of characters matching ``SYMBOL_PATTERN``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a word trigram that occurs more than once.
    """
    text = text_or_empty()
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            evaluate_once(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ).alias("n_dup_lines"),
            F.when(
                F.size(words) > 3,
                evaluate_once(_word_trigrams(words), _count_repeated_trigram_words),
            )
            .otherwise(0)
            .alias("n_repeat_words"),
        )

    metrics_expr = evaluate_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics
    )
    metrics_df = with_derived_columns(
        docs,
        metrics_expr,
        lambda metrics: {name: metrics[name].cast("long") for name in METRIC_COLUMNS},
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def estimate_host_failure_rates(metrics_df: DataFrame) -> DataFrame:
    """Return the ``documents`` and ``failures`` counts and the posterior mean ``failure_rate`` for each ``host``.

    A beta prior fitted across all hosts shrinks the rates of hosts with few documents towards the mean,
    so a single bad page does not cause its host to be rejected.
    """
    host_counts_df = stored(
        metrics_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
        )
    )
    prior_mean, prior_strength = _fit_beta_prior(host_counts_df)
    return host_counts_df.withColumn(
        "failure_rate",
        (F.col("failures") + prior_mean * prior_strength)
        / (F.col("documents") + prior_strength),
    )


def _fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of the true host failure rates by the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate the prior. The expected
    sampling variance is subtracted from the variance of the observed rates.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = host_counts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def _word_trigrams(words: Column) -> Column:
    start_indices = F.sequence(F.lit(0), F.size(words) - 3)
    return F.transform(
        start_indices, lambda i: F.concat_ws(" ", words[i], words[i + 1], words[i + 2])
    )


def _count_repeated_trigram_words(triples: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent only if there are any."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (item.triple == F.get(sorted_trigrams, i - 1).triple) | (
                item.triple == F.get(sorted_trigrams, i + 1).triple
            )

        word_indices = F.transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda item: F.array(item.at, item.at + 1, item.at + 2),
        )
        return F.size(F.array_distinct(F.flatten(word_indices)))

    indexed_trigrams = F.transform(
        triples, lambda trigram, i: F.struct(trigram.alias("triple"), i.alias("at"))
    )
    return F.when(
        F.size(F.array_distinct(triples)) < F.size(triples),
        evaluate_once(F.sort_array(indexed_trigrams), count_covered_words),
    ).otherwise(0)
