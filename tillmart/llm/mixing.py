"""Resample sources to target weights using entropy balancing. Runs entirely in the JVM.

Finds the per-document sampling rates that meet each source's target word count while minimizing
relative entropy to sampling every document once (Hainmueller, "Entropy Balancing for Causal
Effects", 2012). The rates are ``min(max_copies, exp(tilt * size))``, where each source's tilt is the
dual variable of its constraint. Per-source state stays in a DataFrame, as there may be millions of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmart.functions.measures import rows_before_current, zero_if_null
from tillmart.llm.frames import (
    WORD_PATTERN,
    joined,
    stored,
    text_or_empty,
    with_derived_columns,
    with_lookup_columns,
)

# Newton's method stops when every source is within this relative error of its target. Rounding covers the residual.
_TOLERANCE = 1e-4
_MAX_STEPS = 100


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_copies`` of each document.

    Rates are exponentially tilted by document size raised to ``length_power``. At 1, entropy is measured over
    documents, so long ones are dropped or repeated first. At 0, it is measured over words and length has no effect.
    """

    share: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share <= 0 or self.max_copies < 1 or not 0 <= self.length_power <= 1:
            raise ValueError(
                "need share > 0, max_copies >= 1 and 0 <= length_power <= 1"
            )

    def lever(self, size: Column) -> Column:
        return F.pow(size, F.lit(self.length_power))

    def rate(self, plan: Column, size: Column) -> Column:
        capped_rate = F.least(
            F.exp(plan.tilt * self.lever(size)), F.lit(float(self.max_copies))
        )
        return F.when((size > 0) & (plan.target > 0), capped_rate).otherwise(0.0)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's copy count so that every ``source`` contributes according to its ``weight``.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed to the other
    sources by weight. Null is treated as a regular source. Sources missing from ``weights`` contribute nothing. Adds:

    - ``size`` and ``source_size``: the word counts of the document and its source;
    - ``target``: the source's target word count;
    - ``rate`` and ``copies``: the document's sampling rate, and that rate rounded up or down so that the
      source is within half a document of its target. Both are 0 for documents with no words.

    The result does not depend on partitioning. Rows with the same source, id and text are rounded together.
    """
    text = text_or_empty()
    size = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", text), 12) + 0.5
    ) / 2.0**52
    doc_sizes = stored(
        docs.select("source", size.alias("size"), uniform_draw.alias("draw"))
    )
    histogram = stored(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources = _with_rounding_cutoffs(
        doc_sizes,
        _fit_tilts(
            histogram, _compute_source_targets(histogram, weights, config), config
        ),
        config,
    )

    def output_columns(plan: Column) -> dict[str, Column]:
        return {
            "source_size": plan.source_size,
            "target": plan.target,
            "rate": config.rate(plan, F.col("size")),
            "copies": _copy_count(plan, F.col("size"), uniform_draw, config),
        }

    return with_lookup_columns(
        with_derived_columns(docs, size, lambda n_words: {"size": n_words}),
        F.col("source"),
        sources,
        output_columns,
    )


def repeat_documents(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sort_order = F.asc_nulls_last("source")
    sources = docs.select("source").distinct()
    partitioned = stored(
        sources.repartitionByRange(sort_order).withColumn(
            "part", F.spark_partition_id()
        )
    )
    partition_offset = zero_if_null(
        F.sum("count").over(rows_before_current(Window.orderBy("part")))
    )
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    source_index = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    weight = F.lit([float(value) for value in weights])[source_index % len(weights)]
    return joined(partitioned, offsets, "part").select("source", weight.alias("weight"))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate target word counts by weighted water-filling, until the total is met or every source is capped."""
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.min(F.nullif("size", F.lit(0))).alias("shortest"),
    )
    sources = stored(
        _join_on_source(sources, weights).fillna({"weight": 0.0, "shortest": 1})
    )
    cap = config.max_copies * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * F.col("weight") >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (config.share * total_words - capped_words) / uncapped_weight
            <= words_per_weight
        ):
            return sources.withColumn(
                "target",
                F.least(words_per_weight * F.col("weight"), cap.cast("double")),
            )
        words_per_weight = (config.share * total_words - capped_words) / uncapped_weight


def _fit_tilts(
    histogram: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method on the convex dual.

    Each iteration aggregates the gradient and the diagonal Hessian over all document sizes of all sources.
    The ``max_copies`` cap makes the dual only piecewise smooth, so the solver falls back to bisection
    when a Newton step would leave the current bracket.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    min_length_factor = config.lever(F.col("shortest"))
    max_tilt = log(2 * config.max_copies) / min_length_factor
    min_tilt = (
        F.least(F.log(F.try_divide(target, 2 * F.col("source_size"))), F.lit(-1.0))
        / min_length_factor
    )
    initial_tilt = F.when(
        target >= config.max_copies * F.col("source_size"), max_tilt
    ).otherwise(0.0)
    state = sources.select(
        "source",
        "source_size",
        "target",
        initial_tilt.alias("tilt"),
        min_tilt.alias("low"),
        max_tilt.alias("high"),
    )
    rate = config.rate(F.col("plan"), F.col("size"))
    slope = F.when(
        rate < config.max_copies, rate * config.lever(F.col("size"))
    ).otherwise(0.0)
    gradient = F.col("taken") - target
    converged = F.abs(gradient) <= _TOLERANCE * F.greatest(target, F.lit(1.0))
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(gradient, F.col("hessian"))
    next_tilt = (
        F.when(converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_STEPS):
        totals = stored(
            _with_sampling_plan(histogram, state)
            .groupBy("source", "plan")
            .agg(
                _exact_sum(F.col("words") * rate).alias("taken"),
                _exact_sum(F.col("words") * slope).alias("hessian"),
            )
            .select("source", "plan.*", "taken", "hessian")
        )
        if totals.filter(~converged).isEmpty():
            return totals.select("source", "source_size", "target", "tilt")
        state = totals.withColumns({"tilt": next_tilt, "low": low, "high": high}).drop(
            "taken", "hessian"
        )
    raise ArithmeticError(f"the rates have not settled in {_MAX_STEPS} steps")


def _with_rounding_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's ``cuts``. A document is rounded up if its size and position fall within any cutoff.

    Documents are ordered randomly, favouring rates with large fractional parts (Rosén's Pareto sampling).
    The first pass rounds documents up while the total stays within the target. The second rounds up the
    remaining short documents while each one brings the source closer to its target.
    """
    sources = sources.withColumn(
        "cuts", F.array().cast("array<struct<longest: double, place: double>>")
    )
    for fit_fraction in (1.0, 0.5):
        sources = _with_next_cutoff(doc_sizes, sources, fit_fraction, config)
    return sources


def _with_next_cutoff(
    doc_sizes: DataFrame, sources: DataFrame, fit_fraction: float, config: MixConfig
) -> DataFrame:
    """Append a cutoff at each source's first document where ``fit_fraction`` of its size overshoots the target.

    A source with n documents is aggregated into about sqrt(n) bins. Only the bins at the target
    boundary are then sorted, so no task sorts an entire source.
    """
    plan, size = F.col("plan"), F.col("size")
    copies = _copy_count(plan, size, F.col("draw"), config)
    rate = config.rate(plan, size)
    shortfalls = stored(
        _with_sampling_plan(doc_sizes, sources)
        .groupBy("source", "plan")
        .agg(
            F.sum(copies * size).alias("taken"),
            F.ceil(F.sqrt(F.count("*"))).alias("bins"),
        )
        .select("source", "plan.*", "bins", (plan.target - F.col("taken")).alias("gap"))
    )
    position = _rounding_position(rate, F.col("draw"))
    candidates = (
        _with_sampling_plan(doc_sizes, shortfalls)
        .filter((copies < rate) & (size <= plan.gap / fit_fraction))
        .select(
            "source",
            "size",
            "plan.gap",
            position.alias("place"),
            F.floor(position * plan.bins).alias("bin"),
        )
    )

    def words_before(order_col: str) -> Column:
        return zero_if_null(
            F.sum("words").over(
                rows_before_current(Window.partitionBy("source").orderBy(order_col))
            )
        )

    word_count = F.sum("size").alias("words")
    bins = (
        candidates.groupBy("source", "gap", "bin")
        .agg(word_count)
        .withColumn("ahead", words_before("bin"))
    )
    boundary_bins = stored(
        bins.filter("ahead <= gap AND gap < ahead + words").select(
            "source", "bin", "ahead", "words"
        )
    )
    boundary_docs = (
        _with_sampling_plan(candidates, boundary_bins)
        .filter("bin = plan.bin")
        .groupBy("source", "gap", "plan", "place")
        .agg(word_count)
    )
    overshoot_position = F.when(
        plan.ahead + words_before("place") + fit_fraction * F.col("words")
        > F.col("gap"),
        F.col("place"),
    )
    first_overshoots = (
        boundary_docs.withColumn("too_late", overshoot_position)
        .groupBy("source", "plan.bin")
        .agg(F.min("too_late"))
    )
    boundaries = _join_on_source(
        shortfalls, first_overshoots.toDF("source", "bin", "place")
    )
    cutoff_position = F.coalesce(
        "place", (F.col("bin") + 1) / F.col("bins"), F.lit(float("inf"))
    )
    cutoff = F.struct(
        (F.col("gap") / fit_fraction).alias("longest"), cutoff_position.alias("place")
    )
    return stored(
        boundaries.withColumn("cuts", F.array_append("cuts", cutoff)).select(
            *sources.columns
        )
    )


def _copy_count(
    plan: Column, size: Column, uniform_draw: Column, config: MixConfig
) -> Column:
    rate = config.rate(plan, size)
    round_up = F.exists(
        plan.cuts,
        lambda cutoff: (size <= cutoff.longest)
        & (_rounding_position(rate, uniform_draw) < cutoff.place),
    )
    return F.when(round_up, F.ceil(rate)).otherwise(F.floor(rate)).cast("int")


def _rounding_position(rate: Column, uniform_draw: Column) -> Column:
    """Return a sort key between 0 and 1 that is below 0.5 with probability equal to the rate's fractional part."""
    fraction = rate % 1
    return (
        uniform_draw
        * (1 - fraction)
        / (uniform_draw * (1 - fraction) + fraction * (1 - uniform_draw))
    )


def _with_sampling_plan(df: DataFrame, sources: DataFrame) -> DataFrame:
    return with_lookup_columns(
        df, F.col("source"), sources, lambda plan: {"plan": plan}
    )


def _join_on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``source`` with null-safe equality. Both sides have one row per source, so there is no skew."""
    condition = F.col("source").eqNullSafe(F.col("other"))
    return left.join(
        right.withColumnRenamed("source", "other"), condition, "left"
    ).drop("other")


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike with doubles, the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 10)")).cast("double")
