"""Segment history: point-in-time snapshots, transitions between snapshots and size forecasts."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from buyerlens.functions.dates import calendar_day, elapsed_days, start_of_day
from buyerlens.functions.numbers import zero_if_null, percent, safe_divide, sum_money
from buyerlens.functions.scores import SEGMENTS
from buyerlens.operators.purchases import (
    clean_invoices,
    filter_known_customers,
    purchase_aggregates,
)
from buyerlens.operators.rfm import (
    DEFAULT_SCORING,
    ScoringConfig,
    with_rfm_metrics,
    quintile_scores,
    score_within_groups,
)
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import Shop, create_local_df

NEW_CUSTOMER_SEGMENT = "New"


def segments_as_of(
    shop: Shop, cutoffs: Sequence[date | None], scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Score buyers at each ``cutoff``, using only the orders dated before it. Amounts are in GBP.

    A cutoff of ``None`` includes all orders. Line items are scanned once for any number of cutoffs:
    they are aggregated per customer and period between cutoffs, then accumulated across periods.
    """
    if not cutoffs:
        raise ValueError("There must be at least one cutoff.")
    cutoffs = sorted(set(cutoffs), key=lambda day: (day is None, day))
    period_cases = [
        when(col("invoice_date") < start_of_day(day), index) if day else lit(index)
        for index, day in enumerate(cutoffs)
    ]
    period_totals = (
        clean_invoices(shop.before(cutoffs[-1]))
        .groupBy("customer_id", coalesce(*period_cases).alias("period"))
        .agg(*purchase_aggregates())
    )
    totals = materialize(
        filter_known_customers(period_totals, shop.customers)
        .withColumn("snapshot", explode(sequence("period", lit(len(cutoffs) - 1))))
        .groupBy("customer_id", "snapshot")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("num_lines").alias("num_lines"),
            F.sum("num_orders").alias("num_orders"),
            sum_money("spend").alias("spend"),
        )
    )
    latest_per_snapshot = totals.groupBy("snapshot").agg(
        F.max("last_purchase").alias("latest")
    )
    metrics = (
        scoring.with_frequency(totals)
        .join(broadcast(latest_per_snapshot), "snapshot")
        .withColumn("recency", elapsed_days(col("last_purchase"), col("latest")))
        .select("snapshot", "customer_id", "recency", "frequency", "spend")
    )
    cutoff_dates = array(
        *(calendar_day(day) if day else lit(None).cast("date") for day in cutoffs)
    )
    scored = score_within_groups(metrics, ["snapshot"], scoring)
    return scored.withColumn("cutoff", cutoff_dates[col("snapshot")]).drop("snapshot")


def segment_transitions(shop: Shop, since: date) -> DataFrame:
    """Return ``customer_id, from_segment, to_segment``: each buyer's segment at ``since`` and now.

    ``from_segment`` is 'New' for buyers who had no score on that date.
    """
    is_current = col("cutoff").isNull()
    return (
        segments_as_of(shop, [since, None])
        .groupBy("customer_id")
        .agg(
            F.max(when(~is_current, col("segment"))).alias("from_segment"),
            F.max(when(is_current, col("segment"))).alias("to_segment"),
        )
        .fillna({"from_segment": NEW_CUSTOMER_SEGMENT})
    )


def segment_migration(moves: DataFrame) -> DataFrame:
    """Count customers per segment transition, with their percentage of the source segment.

    Returns ``from_segment, to_segment, customers, pct``.
    """
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        moves.groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"))
        .withColumn("pct", percent(col("customers"), from_segment_total))
    )


def segment_outcomes(
    shop: Shop,
    cutoff: date,
    horizon_days: int,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Return repeat buyers and their revenue within the horizon, per segment as of the cutoff."""
    is_past = col("invoice_date") < start_of_day(cutoff)
    totals = (
        clean_invoices(shop.before(cutoff + timedelta(horizon_days)))
        .groupBy("customer_id")
        .agg(
            *purchase_aggregates(where=is_past),
            sum_money(when(~is_past, col("total"))).alias("later_spend"),
        )
        .filter(col("num_orders") > 0)
    )
    metrics = with_rfm_metrics(
        filter_known_customers(totals, shop.customers), scoring=scoring
    )
    num_customers = count("*")
    num_returned = count("later_spend")
    revenue = sum_money("later_spend")
    return (
        quintile_scores(metrics, scoring)
        .groupBy("segment")
        .agg(
            num_customers.alias("customers"),
            num_returned.alias("returned"),
            percent(num_returned, num_customers).alias("returned_pct"),
            zero_if_null(revenue).alias("later_revenue"),
            safe_divide(zero_if_null(revenue), num_customers).alias(
                "revenue_per_customer"
            ),
        )
    )


def forecast_segment_sizes(migration: DataFrame, steps: int) -> DataFrame:
    """Forecast ``step, segment, expected_customers`` from the current sizes with a Markov chain.

    A segment with no observed outgoing transitions retains its customers. ``migration`` has at most
    56 rows, one per segment pair, so it is collected and the forecast is computed on the driver.
    """
    from_segments = (*SEGMENTS, NEW_CUSTOMER_SEGMENT)
    counts = np.zeros((len(from_segments), len(SEGMENTS)))
    for row in migration.collect():
        counts[
            from_segments.index(row.from_segment), SEGMENTS.index(row.to_segment)
        ] = row.customers
    existing_counts = counts[: len(SEGMENTS)]
    row_totals = existing_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        existing_counts, row_totals, out=np.eye(len(SEGMENTS)), where=row_totals > 0
    )
    sizes, forecast_rows = counts.sum(axis=0), []
    for step in range(steps + 1):
        forecast_rows += [
            (step, segment, size) for segment, size in zip(SEGMENTS, sizes, strict=True)
        ]
        sizes = sizes @ transition_matrix
    schema = "step int, segment string, expected_customers double"
    return create_local_df(migration.sparkSession, forecast_rows, schema)
