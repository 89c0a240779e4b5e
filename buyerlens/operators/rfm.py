"""Compute buyers' recency, frequency and monetary (RFM) metrics, quintile scores and segments."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct

from buyerlens.functions.dates import elapsed_days
from buyerlens.functions.numbers import convert_currency
from buyerlens.functions.scores import combine_rfm_scores, segment_label
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.purchases import buyer_totals
from buyerlens.operators.quantiles import (
    bin_cuts,
    key_bin,
    position_bin,
    scaled_edges,
    table_bins,
    value_bin,
    value_counts,
)
from buyerlens.operators.ranking import rank_rows
from buyerlens.session import run_concurrently
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import Shop

IDENTITY_RATE = Decimal(1)

_FREQUENCY_COLUMNS = {"lines": "num_lines", "orders": "num_orders"}
_FREQUENCY_ORDER = ("frequency", "customer_id")


@dataclass(frozen=True)
class ScoringConfig:
    """Configuration for quintile scoring.

    ``frequency`` selects whether lines or orders are counted. ``recency_top`` is the score of the
    most recent buyers: 6 gives recency scores from 2 to 6, and 5 gives scores from 1 to 5.
    """

    frequency: Literal["lines", "orders"] = "lines"
    recency_top: Literal[5, 6] = 6

    def __post_init__(self) -> None:
        if self.frequency not in _FREQUENCY_COLUMNS or self.recency_top not in (5, 6):
            raise ValueError(
                "frequency is 'lines' or 'orders', and recency_top is 5 or 6."
            )

    def with_frequency(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn("frequency", col(_FREQUENCY_COLUMNS[self.frequency]))

    def with_scores(
        self,
        buyers: DataFrame,
        recency_bin: Column,
        frequency_bin: Column,
        monetary_bin: Column,
    ) -> DataFrame:
        """Add the R, F and M scores, combined ``rfm_score`` and segment from zero-based bins."""
        scored = buyers.withColumns(
            {
                "r_score": self.recency_top - recency_bin,
                "f_score": frequency_bin + 1,
                "m_score": monetary_bin + 1,
            }
        )
        r_score = col("r_score")
        f_score = col("f_score")
        m_score = col("m_score")
        return scored.withColumns(
            {
                "rfm_score": combine_rfm_scores(r_score, f_score, m_score).cast(
                    "string"
                ),
                "segment": segment_label(r_score, f_score),
            }
        )


DEFAULT_SCORING = ScoringConfig()


def with_rfm_metrics(
    totals: DataFrame,
    rate: Decimal = IDENTITY_RATE,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Add ``recency``, ``frequency`` and currency-converted ``monetary`` to ``buyer_totals``.

    Recency is the number of whole days from a buyer's last purchase to the latest purchase overall.
    The result is a projection of one materialized table, so it is cheap to read repeatedly.
    """
    buyers = materialize(totals)
    (latest,) = buyers.agg(F.max("last_purchase").cast("string")).first()
    return scoring.with_frequency(buyers).withColumns(
        {
            "recency": elapsed_days(
                col("last_purchase"), lit(latest).cast("timestamp_ntz")
            ),
            "monetary": convert_currency(col("spend"), rate),
        }
    )


def rfm_metrics(
    shop: Shop, rate: Decimal = IDENTITY_RATE, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Compute each buyer's totals and RFM metrics from the shop tables."""
    return with_rfm_metrics(buyer_totals(shop), rate, scoring)


def frequency_ranks(metrics: DataFrame) -> DataFrame:
    """Return ``customer_id, frequency, rank, f_score``, ranked 1 to n by frequency, then ID."""
    ranked, num_buyers = rank_rows(
        metrics.select("customer_id", "frequency"), _FREQUENCY_ORDER
    )
    return ranked.withColumn("f_score", position_bin(col("rank"), lit(num_buyers)) + 1)


def quintile_scores(
    metrics: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Score ``recency``, ``frequency`` and ``monetary`` against all buyers, and add the segment.

    Ties in recency or monetary value get the same score. Frequencies are mostly ties, so they are
    scored by rank, with customer ID as the tiebreaker. Bin edges are computed first and inlined as
    literals, so the result is a simple projection of ``metrics``, which is read several times.
    """
    bins, frequency_bin = run_concurrently(
        metrics.sparkSession,
        partial(table_bins, metrics, ["recency", "monetary"]),
        partial(key_bin, metrics, _FREQUENCY_ORDER),
    )
    return scoring.with_scores(
        metrics, bins["recency"], frequency_bin, bins["monetary"]
    )


def segment_customers(
    shop: Shop, rate: Decimal = IDENTITY_RATE, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Compute each buyer's totals, RFM metrics, scores and segment from the shop tables."""
    return quintile_scores(rfm_metrics(shop, rate, scoring), scoring)


def score_within_groups(
    metrics: DataFrame, by: Sequence[str], scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Score ``recency``, ``frequency`` and ``spend`` against buyers in the same group.

    Supports any number and size of groups. Null is treated as a regular grouping value.
    """
    group_key = struct(*by).alias("peers")
    buyers = rank_rows(metrics, [*by, *_FREQUENCY_ORDER]).rows.select("*", group_key)
    cuts = (
        scaled_edges(value_counts(buyers, ["recency", "spend"], by), by=by)
        .groupBy(group_key, "size")
        .pivot("measure", ["recency", "spend"])
        .agg(first(bin_cuts(col("edges"))))
        .withColumnsRenamed({"recency": "recency_cuts", "spend": "spend_cuts"})
    )
    rank_offsets = (
        buyers.groupBy(*by).agg(group_key, (F.min("rank") - 1).alias("start")).drop(*by)
    )
    scored = scoring.with_scores(
        lookup_join(buyers, materialize(cuts.join(rank_offsets, "peers")), "peers"),
        value_bin(col("recency"), col("recency_cuts")),
        position_bin(col("rank") - col("start"), col("size")),
        value_bin(col("spend"), col("spend_cuts")),
    )
    return scored.drop("peers", "rank", "start", "size", "recency_cuts", "spend_cuts")
