"""KPIs and chart data for the segment dashboard, computed from scored customers.

Everything except the scatter chart is derived from ``segment_totals``, so the window functions
involved process only one row per segment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    xxhash64,
)

from buyerlens.functions.display import (
    SEGMENT_ACTIONS,
    format_days,
    format_euros,
    look_up,
    segment_color,
)
from buyerlens.functions.numbers import (
    zero_if_null,
    percent,
    safe_divide,
    sum_converted,
)
from buyerlens.functions.scores import SEGMENTS
from buyerlens.operators.sales import desc_with_tiebreak
from buyerlens.sources.tables import create_local_df

ALL = "all"
SEGMENT_FILTER_CHOICES = (ALL, *SEGMENTS)

# Scale factor from purchase count to scatter marker size.
MARKER_SIZE_PER_PURCHASE = 3


def select_segment(scores: DataFrame, choice: str | None = ALL) -> DataFrame:
    """Filter to one segment, or keep all for ``ALL``. A null or unknown choice matches no rows."""
    return scores if choice == ALL else scores.filter(col("segment") == lit(choice))


def segment_totals(scores: DataFrame) -> DataFrame:
    """Return ``segment, customers, total_recency, revenue`` for each non-empty segment."""
    return scores.groupBy("segment").agg(
        count("*").alias("customers"),
        F.sum("recency").alias("total_recency"),
        sum_converted("monetary").alias("revenue"),
    )


def explode_filter_choices(totals: DataFrame) -> DataFrame:
    """Explode each ``segment_totals`` row by matching filter ``choice``: ``ALL`` and its segment."""
    return totals.withColumn(
        "choice", explode(array_distinct(array(lit(ALL), "segment")))
    )


def headline_figures(
    totals: DataFrame, choices: Sequence[str | None] = SEGMENT_FILTER_CHOICES
) -> DataFrame:
    """Return the customer count, averages, revenue and display labels for each filter choice.

    A choice with no matching customers has a count of 0 and nulls for the other values.
    """
    num_customers = F.sum("customers")
    metrics = (
        explode_filter_choices(totals)
        .groupBy("choice")
        .agg(
            num_customers.alias("num_customers"),
            safe_divide(F.sum("total_recency"), num_customers).alias("avg_recency"),
            safe_divide(F.sum("revenue"), num_customers).alias("avg_revenue"),
            sum_converted("revenue").alias("revenue"),
        )
    )
    requested_choices = create_local_df(
        totals.sparkSession, zip(dict.fromkeys(choices)), "choice string"
    )
    return requested_choices.join(metrics, "choice", "left").withColumns(
        {
            "num_customers": zero_if_null("num_customers"),
            "recency_label": format_days(col("avg_recency")),
            "revenue_label": format_euros(col("avg_revenue")),
        }
    )


def segment_shares(
    totals: DataFrame, measure: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each segment's ``customers`` or ``revenue`` and ``pct`` of total, largest first."""
    group_total = F.sum(measure).over(Window.partitionBy(*group_cols))
    shares = totals.select(
        *group_cols, "segment", measure, percent(col(measure), group_total).alias("pct")
    )
    return shares.orderBy(*group_cols, *desc_with_tiebreak(measure, "segment"))


def segment_actions(
    totals: DataFrame, actions: Mapping[str, str] = SEGMENT_ACTIONS
) -> DataFrame:
    """Return each segment's size, share and recommended ``action`` (null if none is defined)."""
    sizes = segment_shares(totals, "customers")
    return sizes.withColumn("action", look_up(col("segment"), actions).cast("string"))


def customer_points(scores: DataFrame) -> DataFrame:
    """Return one scatter point per customer: recency against spend, sized by frequency."""
    return scores.select(
        "customer_id",
        "recency",
        "monetary",
        (col("frequency") * MARKER_SIZE_PER_PURCHASE).alias("marker_size"),
        "segment",
        segment_color(col("segment")).alias("color"),
    )


def sample_per_segment(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Uniformly sample ``sample_size`` customers per segment, keeping smaller segments in full.

    ``weight`` is the number of customers each row represents. The customers with the lowest seeded
    id hashes are selected, so the sample is independent of row order. For sample sizes up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit before the shuffle.
    """
    sample_hash = xxhash64(lit(seed).cast("bigint"), "customer_id")
    segment_sizes = broadcast(df.groupBy("segment").agg(count("*").alias("_members")))
    sample_window = Window.partitionBy("segment").orderBy(sample_hash, "customer_id")
    weight = col("_members") / least("_members", lit(sample_size))
    return (
        df.withColumn("_draw", row_number().over(sample_window))
        .filter(col("_draw") <= sample_size)
        .join(segment_sizes, "segment")
        .select(*df.columns, weight.alias("weight"))
    )
