"""Compute global ranks and running totals without a single-partition window.

Rows are sorted into range partitions of roughly equal size and materialized, so the partitions
stay stable across later steps and retries. Each partition is numbered independently, then offset
by the preceding partitions. Only one summary row per partition is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from buyerlens.functions.numbers import numeric_array_literal, zero_if_null
from buyerlens.sources.scratch import materialize


class Ranking(NamedTuple):
    rows: DataFrame
    size: int


def rank_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    running_totals: Mapping[str, str] | None = None,
) -> Ranking:
    """Return ``rows`` with a one-based ``rank`` in the given order, along with the row count.

    ``order_by`` must end in a unique key. This makes ranks deterministic and lets skewed values
    be split across partitions. ``running_totals`` maps output column names to the input columns
    to sum cumulatively, up to and including the current row.
    """
    running_totals = running_totals or {}
    sorted_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    stats = sorted_df.groupBy("_range").agg(
        F.min("_row").alias("_first_row"),
        count("*").alias("_size"),
        *(
            zero_if_null(F.sum(column)).alias(name)
            for name, column in running_totals.items()
        ),
    )
    stats_by_partition = {row["_range"]: row for row in stats.collect()}

    def get_stats(field: str) -> list[int | float | Decimal]:
        ids = range(max(stats_by_partition, default=0) + 1)
        return [
            stats_by_partition[i][field] if i in stats_by_partition else 0 for i in ids
        ]

    def get_partition_offset(field: str) -> Column:
        with localcontext(prec=38):
            offsets = list(accumulate(get_stats(field), initial=0))
        return numeric_array_literal(
            offsets, stats.schema[field].dataType.simpleString()
        )[col("_range")]

    first_row_id = numeric_array_literal(get_stats("_first_row"), "bigint")[
        col("_range")
    ]
    new_cols = {
        "rank": get_partition_offset("_size") + (col("_row") - first_row_id) + 1
    }
    window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for name, column in running_totals.items():
        new_cols[name] = get_partition_offset(name) + zero_if_null(
            F.sum(column).over(window)
        )
    return Ranking(
        sorted_df.withColumns(new_cols).drop("_range", "_row"), sum(get_stats("_size"))
    )
