"""Rollup aggregations with exact distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.measures import zero_if_null
from tillmart.scaling.skew import Skew, Transform, broadcast_or_salted_join
from tillmart.scaling.tasks import sized_tasks, task_count
from tillmart.sources import materialize


def roll_up(
    df: DataFrame,
    cell: Sequence[str],
    to_groups: Transform,
    group: Sequence[str],
    sums: Sequence[Column],
    distinct: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``df`` over overlapping groups, such as the levels of a cube.

    ``cell`` is the finest grain, and ``to_groups`` replicates a row of that grain for each ``group``
    it belongs to. ``sums`` are named additive aggregates; ``distinct`` maps output names to the id
    columns to count.

    Grouping sets with distinct counts would shuffle every row once per level and id column. Instead,
    ids are packed into 64-bit bitmap words and shuffled only at the finest grain. All levels for a
    word are computed within its partition, and a hot id costs one bit per cell. Expanding the levels
    multiplies each task's data, so the partition count scales with the input size and the bitmaps
    carry a surrogate group id instead of the grouping columns. The result is materialized eagerly.
    """
    cell_totals = df.groupBy(*cell).agg(*sums)
    ids = F.posexplode(
        F.array(*(column.cast("long") for column in distinct.values()))
    ).alias("counted", "id")
    bitmaps = (
        df.select(*cell, ids)
        .filter("id IS NOT NULL")
        .groupBy(*cell, "counted", F.expr("shiftright(id, 6) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
        .repartition(task_count(df), "counted", "word")
    )
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in cell_totals.schema[len(cell) :]
    ]
    count_exprs = [
        F.sum(F.when(F.col("counted") == index, F.col("ids"))).alias(name)
        for index, name in enumerate(distinct)
    ]
    with sized_tasks(df):
        expanded_cells = to_groups(cell_totals.withColumn("_cell", F.struct(*cell)))
        # Materialize so that every downstream step sees the same generated ids.
        expanded_cells = materialize(
            expanded_cells.withColumn("_number", F.monotonically_increasing_id())
        )
        group_totals = expanded_cells.groupBy(*group).agg(
            F.min("_number").alias("_group"), *sum_exprs
        )
        distinct_counts = (
            broadcast_or_salted_join(
                bitmaps,
                _map_cells_to_groups(expanded_cells, group_totals, group),
                Skew(df),
                cell,
                "inner",
                nulls_match=True,
            )
            .groupBy("_group", "counted", "word")
            .agg(F.bit_count(F.bit_or("bits")).alias("ids"))
            .groupBy("_group")
            .agg(*count_exprs)
        )
        rolled_up = group_totals.join(distinct_counts, "_group", "left").drop("_group")
        return materialize(
            rolled_up.withColumns({name: zero_if_null(name) for name in distinct})
        )


def expand_cube_levels(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row for every subset of ``dimensions``, setting the other dimensions to null.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first as the most significant bit.
    """
    levels = df.withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(dimensions)))))
    )
    return levels.withColumns(
        {
            name: F.when(F.col("rolled_up").bitwiseAND(2**bit) == 0, F.col(name))
            for bit, name in enumerate(reversed(dimensions))
        }
    )


def _map_cells_to_groups(
    expanded_cells: DataFrame, group_totals: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Map each cell to the surrogate id of every group it belongs to, using a null-safe join."""
    join_conditions = [
        F.col(f"placed.{name}").eqNullSafe(F.col(f"groups.{name}")) for name in group
    ]
    return materialize(
        expanded_cells.alias("placed")
        .join(group_totals.alias("groups"), join_conditions)
        .select("_cell.*", "_group")
    )
