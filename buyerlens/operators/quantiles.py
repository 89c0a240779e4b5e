"""Compute exact, linearly interpolated quantiles and quantile bins for counts and amounts.

Spark's exact ``percentile`` gathers every distinct value in one task. ``ntile`` has the same
bottleneck and also splits ties across bins. This module counts values first, then aggregates the
counts into narrow blocks. The block totals identify the few blocks that contain a quantile, and
only those are sorted.

Bin edges are scaled by the number of bins to keep the interpolation exact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log1p,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    when,
)

from buyerlens.functions.nulls import not_null
from buyerlens.functions.numbers import numeric_array_literal, integer_divide
from buyerlens.operators.ranking import rank_rows
from buyerlens.sources.scratch import materialize

QUINTILES = 5
MAX_BINS = 100


def value_counts(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each non-null value per measure as ``*by, measure, value, n``."""
    values = rows.unpivot(list(by), list(measures), "measure", "value").filter(
        not_null("value")
    )
    return values.groupBy(*by, "measure", "value").agg(count("*").alias("n"))


def scaled_edges(
    counts: DataFrame,
    bins: int = QUINTILES,
    by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Compute ``*by, measure, size, edges`` per group and measure from ``value_counts``.

    ``size`` is the number of values. ``edges`` lists the ``bins + 1`` quantiles from the minimum
    to the maximum, each multiplied by ``bins``. Set ``dense`` for values spaced much less than a
    cent apart. Blocks are then assigned by rank, which costs a distributed sort of distinct values.
    """
    if not 1 <= bins <= MAX_BINS:
        raise ValueError(f"There must be from 1 to {MAX_BINS} bins.")
    block = _block_index(col("value"))
    if dense:
        counts, num_distinct = rank_rows(counts, [*by, "measure", "value"])
        block = integer_divide(col("rank"), math.isqrt(num_distinct) + 1)
    # Struct keys are never null, so the join is null-safe and both uses of counts share a shuffle.
    counts = counts.select(
        struct(*by, "measure").alias("series"),
        struct(block).alias("block"),
        "value",
        "n",
    )
    series_window = Window.partitionBy("series")

    def count_preceding(column: str) -> Column:
        return F.sum("n").over(series_window.orderBy(column)) - col("n")

    quantile_blocks = (
        counts.groupBy("series", "block")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {"start": count_preceding("block"), "size": F.sum("n").over(series_window)}
        )
        .transform(_edges_touched, bins)
        .drop("step", "weight")
        .distinct()
        .withColumn("skipped", col("start") - count_preceding("block"))
        .select("series", "block", "size", "skipped")
    )
    return (
        counts.join(quantile_blocks, ["series", "block"])
        .withColumn("start", col("skipped") + count_preceding("value"))
        .transform(_edges_touched, bins)
        .groupBy("series", "size", "step")
        .agg(F.sum(col("value") * col("weight").cast("smallint")).alias("edge"))
        .groupBy("series", "size")
        .agg(sort_array(collect_list("edge")).alias("edges"))
        .select("series.*", "size", "edges")
    )


def _block_index(value: Column) -> Column:
    """Map a value to a block index. The mapping is monotonically non-decreasing.

    Block width is 10 plus 0.1% of the value's magnitude, so all amounts up to 1e26 fit in about
    100,000 blocks, and a block of typical amounts holds about 1,000 distinct values.
    """
    return (signum(value) * 1000 * log1p(F.abs(value.cast("double")) / 10_000)).cast(
        "int"
    )


def _edges_touched(runs: DataFrame, bins: int) -> DataFrame:
    """Explode each run of sorted values into one row per bin edge it contributes to.

    Adds the edge index ``step`` and the interpolation ``weight``. A run covers ``n`` of the
    ``size`` zero-based positions, beginning at ``start``. Its weight is ``bins`` for an edge inside
    the run and decreases linearly to 0 at a distance of one position.
    """
    edge = "step * (size - 1)"
    first = f"start * {bins}"
    last = f"(start + n - 1) * {bins}"
    return (
        runs.selectExpr("*", f"explode(sequence(0, {bins})) AS step")
        .selectExpr(
            "*", f"{bins} - greatest({first} - {edge}, {edge} - {last}, 0) AS weight"
        )
        .filter("weight > 0")
    )


def bin_cuts(edges: Column) -> Column:
    """Return the bins' upper bounds: the distinct ``scaled_edges`` above the minimum."""
    return array_remove(array_distinct(edges), get(edges, 0))


def value_bin(value: Column, cuts: Column, bins: int = QUINTILES) -> Column:
    """Return a value's zero-based bin, using ``bin_cuts`` as inclusive upper bounds."""
    scaled_value = value * bins
    bin_expr = when(value.isNull(), None)
    for bin_index in range(bins - 1, 0, -1):
        bin_expr = bin_expr.when(scaled_value > get(cuts, bin_index - 1), bin_index)
    return bin_expr.otherwise(0)


def position_bin(position: Column, size: Column, bins: int = QUINTILES) -> Column:
    """Return the zero-based bin for a position from 1 to ``size``.

    Positions are evenly spaced, so no bin edges are needed.
    """
    bin_index = integer_divide((position - 1) * bins - 1, size - 1)
    return when(position > 1, bin_index).otherwise(0).cast("int")


def table_bins(
    rows: DataFrame, measures: Sequence[str], bins: int = QUINTILES, dense: bool = False
) -> dict[str, Column]:
    """Build a zero-based bin expression per measure, with the global edges inlined as literals.

    Collects one small row per measure to the driver, regardless of table size.
    """
    edges = scaled_edges(value_counts(rows, measures), bins, dense=dense)
    edge_type = edges.schema["edges"].dataType.elementType.simpleString()
    edge_map = dict.fromkeys(measures, [0]) | {
        row.measure: row.edges for row in edges.collect()
    }
    return {
        name: value_bin(
            col(name), bin_cuts(numeric_array_literal(values, edge_type)), bins
        )
        for name, values in edge_map.items()
    }


def key_bin(rows: DataFrame, key: Sequence[str], bins: int = QUINTILES) -> Column:
    """Return each row's zero-based bin, based on its ascending rank by a unique key.

    The first key column must be a low-cardinality count. Its value counts identify the values that
    contain a bin boundary, and only keys starting with those values are ranked. The last key of
    each bin is collected, and rows are binned by comparing their keys with these upper bounds.
    """
    measure_window = Window.partitionBy("measure")
    last_rank = integer_divide(col("step") * (col("size") - 1), bins) + 1
    boundaries = (
        value_counts(rows, key[:1])
        .withColumn("size", F.sum("n").over(measure_window))
        .withColumn(
            "before", F.sum("n").over(measure_window.orderBy("value")) - col("n")
        )
        .withColumn("step", explode(sequence(lit(1), lit(bins))))
        .withColumn("place", last_rank - col("before"))
        .filter((col("step") < bins) & col("place").between(1, col("n")))
        .collect()
    )
    counts = {b.value: b.n for b in boundaries}
    ranked, _ = rank_rows(rows.select(*key).filter(col(key[0]).isin(*counts)), key)
    last_ranks = [
        b.place + sum(n for v, n in counts.items() if v < b.value) for b in boundaries
    ]
    last_rows = {
        row["rank"]: row
        for row in ranked.filter(col("rank").isin(last_ranks)).collect()
    }
    last_keys = (
        struct(*(lit(last_rows[r][k]).alias(k) for k in key)) for r in last_ranks
    )
    return sum(
        ((struct(*key) > last_key).cast("int") for last_key in last_keys), lit(0)
    )


def with_quantile_bin(
    rows: DataFrame, column: str, bins: int = QUINTILES, name: str = "bin"
) -> DataFrame:
    """Add the zero-based quantile bin of ``column``. Supports arbitrarily close values."""
    return rows.withColumn(name, table_bins(rows, [column], bins, dense=True)[column])


def quantile_edges(
    rows: DataFrame, measures: Sequence[str], bins: int = QUINTILES
) -> DataFrame:
    """Return ``measure, step, edge`` for each measure and each step from 0 to ``bins``."""
    edges = scaled_edges(value_counts(rows, measures), bins)
    steps = edges.select("measure", posexplode("edges").alias("step", "scaled"))
    return steps.select("measure", "step", (col("scaled") / bins).alias("edge"))


def quantile_bands(
    rows: DataFrame, measures: Sequence[str], bins: int = QUINTILES
) -> DataFrame:
    """Return ``measure, bin, n, min_value, max_value`` for each measure and non-empty bin.

    The input is scanned once; later steps operate on its distinct values.
    """
    counts = materialize(value_counts(rows, measures))
    cuts_by_measure = scaled_edges(counts, bins).withColumn(
        "cuts", bin_cuts(col("edges"))
    )
    return (
        counts.join(broadcast(cuts_by_measure), "measure")
        .groupBy("measure", value_bin(col("value"), col("cuts"), bins).alias("bin"))
        .agg(
            F.sum("n").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
