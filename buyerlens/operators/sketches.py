"""Approximate aggregations using mergeable sketches, to avoid expensive sorts and shuffles."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    stack,
    struct,
    unix_date,
    when,
)

from buyerlens.functions.dates import calendar_day
from buyerlens.functions.numbers import MONEY_TYPE, numeric_array_literal
from buyerlens.operators.loyalty import build_calendar
from buyerlens.operators.products import has_product_name
from buyerlens.operators.purchases import customer_lines
from buyerlens.operators.quantiles import QUINTILES, bin_cuts, value_bin
from buyerlens.operators.rfm import DEFAULT_SCORING, ScoringConfig
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import Shop

INNER_QUINTILE_PROBABILITIES = [step / QUINTILES for step in range(1, QUINTILES)]

# Line item partitions are split into this many groups, so no single task merges every sketch.
SKETCH_GROUPS = 1000


def _accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy that stays within half of ``rank_error``."""
    if not 0 < rank_error < 1:
        raise ValueError("The allowed error must lie between 0 and 1.")
    return math.ceil(2 / rank_error)


def _hll_precision(relative_error: float) -> int:
    """Return the HyperLogLog precision (log2 of the size) with at most this standard error."""
    bits = (
        math.ceil(2 * math.log2(1.04 / relative_error))
        if relative_error > 0
        else math.inf
    )
    if bits > 21:
        raise ValueError("The relative error must be at least 0.00072.")
    return max(bits, 4)


def approx_inner_edges(
    metrics: DataFrame, measures: Sequence[str], error: float
) -> DataFrame:
    """Estimate the four inner quintile edges of each measure in a single pass.

    Returns ``metric, step, num_customers, edge``. Each edge is an observed value whose rank is
    within ``error`` times the row count of the exact rank.
    """
    percentiles = metrics.agg(
        count("*").alias("num_customers"),
        *(
            percentile_approx(name, INNER_QUINTILE_PROBABILITIES, _accuracy(error))
            .cast(f"array<{MONEY_TYPE}>")
            .alias(name)
            for name in measures
        ),
    )
    return (
        percentiles.unpivot("num_customers", list(measures), "metric", "edges")
        .select("metric", "num_customers", posexplode("edges").alias("index", "edge"))
        .select("metric", (col("index") + 1).alias("step"), "num_customers", "edge")
    )


def approx_scores(
    metrics: DataFrame, error: float, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Score ``rfm_metrics`` without sorting, using edges with a rank error of at most ``error``."""
    accuracy = _accuracy(error / 2)

    def edges_agg(name: str) -> Column:
        inner = percentile_approx(
            col(name).cast("double"), INNER_QUINTILE_PROBABILITIES, accuracy
        )
        return concat(array(F.min(name)), inner, array(F.max(name))).alias(name)

    edges = metrics.agg(
        *map(edges_agg, ("recency", "frequency", "monetary", "customer_id"))
    ).first()
    if edges.recency is None:
        return scoring.with_scores(metrics, lit(0), lit(0), lit(0))

    def assign_bin(name: str) -> Column:
        scaled_edges = numeric_array_literal(
            [edge * QUINTILES for edge in edges[name]], "double"
        )
        return value_bin(col(name).cast("double"), bin_cuts(scaled_edges))

    # Center the IDs on a typical value so that large adjacent IDs stay distinct as doubles.
    reference_id = lit(edges.customer_id[2]).cast("decimal(20,0)")
    tiebreak = (col("customer_id") - reference_id).cast("double")
    frequency_bin = _approx_position_bin(
        metrics, edges.frequency[1:-1], tiebreak, accuracy
    )
    return scoring.with_scores(
        metrics, assign_bin("recency"), frequency_bin, assign_bin("monetary")
    )


def _approx_position_bin(
    metrics: DataFrame,
    frequency_edges: Sequence[float],
    tiebreak: Column,
    accuracy: int,
) -> Column:
    """Estimate each buyer's quintile when ranked by frequency, then ``tiebreak``.

    An edge usually falls within a large group of buyers tied on frequency. A second pass counts
    the rows below the edge and sketches the tied rows to find the cutoff among them.
    """
    frequency = col("frequency")
    probabilities = numeric_array_literal(
        [i / accuracy for i in range(accuracy + 1)], "double"
    )
    num_rows, *edge_stats = metrics.agg(
        count("*"),
        *(
            struct(
                count_if(frequency < edge),
                count_if(frequency == edge),
                percentile_approx(
                    when(frequency == edge, tiebreak), probabilities, accuracy
                ),
            )
            for edge in frequency_edges
        ),
    ).first()
    bin_index = lit(0)
    for probability, edge, stats in zip(
        INNER_QUINTILE_PROBABILITIES, frequency_edges, edge_stats, strict=True
    ):
        num_below, num_tied, tiebreak_quantiles = stats
        tied_fraction = min(max((probability * num_rows - num_below) / num_tied, 0), 1)
        cutoff = tiebreak_quantiles[round(tied_fraction * accuracy)]
        bin_index += (
            (frequency > edge) | (frequency == edge) & (tiebreak > cutoff)
        ).cast("int")
    return bin_index


def approx_product_buyers(shop: Shop, relative_error: float) -> DataFrame:
    """Return ``product_name, times_sold, buyers``, with an approximate distinct buyer count.

    The sketches start as short lists and grow on demand, so long-tail products that were sold
    only once take a few bytes each.
    """
    sketch = hll_sketch_agg("customer_id", _hll_precision(relative_error))
    return (
        customer_lines(shop.where_items(has_product_name()), "product_name")
        .groupBy("product_name")
        .agg(
            count("*").alias("times_sold"),
            least(hll_sketch_estimate(sketch), count("*")).alias("buyers"),
        )
    )


def approx_top_products(items: DataFrame, min_share: float, error: float) -> DataFrame:
    """Find the products that account for roughly ``min_share`` or more of all line items.

    Returns ``product_name, times_sold, total_lines``. A fixed-size frequent-items sketch avoids
    shuffling every rare product name. Its count error is less than half of ``error`` times the
    total line count, so every product with at least ``min_share`` of the lines is returned, and
    none with less than ``min_share - error``.
    """
    if not 0.00002 <= error < min_share <= 1:
        raise ValueError(
            "The share must be at most 1, and the error from 0.00002 to the share."
        )
    # The sketch error and the share of any product outside the top k each stay below error / 4.
    top_k_sql = (
        f"approx_top_k(product_name, {math.ceil(4 / error)}, {math.ceil(11 / error)})"
    )
    top_k_by_group = materialize(
        items.filter(has_product_name())
        .select("product_name", (spark_partition_id() % SKETCH_GROUPS).alias("group"))
        .groupBy("group")
        .agg(expr(top_k_sql).alias("leaders"), count("*").alias("lines"))
    )
    return (
        top_k_by_group.select(inline("leaders").alias("product_name", "times_sold"))
        .groupBy("product_name")
        .agg(F.sum("times_sold").alias("times_sold"))
        .withColumn("total_lines", top_k_by_group.agg(F.sum("lines")).scalar())
        .filter(col("times_sold") >= col("total_lines") * (min_share - error / 2))
    )


def approx_active_customers(
    days: DataFrame,
    first_day: date,
    last_day: date,
    windows: Sequence[int],
    relative_error: float,
) -> DataFrame:
    """Estimate the distinct customers who ordered 0 to ``window_days`` days before each date.

    Returns ``as_of, window_days, active_customers``. The ``order_days`` are aggregated into daily
    sketches, so later steps handle one row per day and window. The calendar is split into blocks
    of the window's length. Every rolling window is then a suffix of one block plus a prefix of the
    next, so two cumulative unions per block cover all windows.
    """
    lookback_start = first_day - timedelta(max(windows))
    daily_sketches = (
        days.filter(
            col("day").between(calendar_day(lookback_start), calendar_day(last_day))
        )
        .groupBy("day")
        .agg(
            hll_sketch_agg("customer_id", _hll_precision(relative_error)).alias(
                "sketch"
            )
        )
    )
    block_window = Window.partitionBy("window_days", "block")
    blocks = (
        build_calendar(daily_sketches.sparkSession, lookback_start, last_day)
        .join(daily_sketches, "day", "left")
        .withColumn("window_days", explode(numeric_array_literal(set(windows), "int")))
        .withColumn("block", floor(unix_date("day") / (col("window_days") + 1)))
        .withColumn("head", hll_union_agg("sketch").over(block_window.orderBy("day")))
        .withColumn(
            "tail", hll_union_agg("sketch").over(block_window.orderBy(desc("day")))
        )
    )
    partial_sketches = stack(
        lit(2), "day", "head", date_add("day", "window_days"), "tail"
    )
    # An empty union has Spark's default precision and can't be merged with the other sketches.
    non_empty_sketch = when(hll_sketch_estimate("half") > 0, col("half"))
    return (
        blocks.select("window_days", partial_sketches.alias("as_of", "half"))
        .filter(col("as_of").between(calendar_day(first_day), calendar_day(last_day)))
        .groupBy("as_of", "window_days")
        .agg(
            hll_sketch_estimate(hll_union_agg(non_empty_sketch)).alias(
                "active_customers"
            )
        )
    )
