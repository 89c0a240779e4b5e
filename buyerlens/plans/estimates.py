"""Approximate versions of the more expensive jobs, each with a configurable error tolerance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerlens.defaults import YEAR_END, YEAR_START
from buyerlens.functions.scores import DEFAULT_THRESHOLDS
from buyerlens.operators import rfm, sketches
from buyerlens.plans.loyalty import order_days
from buyerlens.plans.segmentation import get_scoring_rate
from buyerlens.sources.scores import SCORE_COLUMNS
from buyerlens.sources.tables import read_shop, read_table


def approx_quintile_edges(
    spark: SparkSession, data_dir: str, *, error: float = 0.001
) -> DataFrame:
    """Estimate inner quintile edges of recency, frequency and spend, within ``error`` in rank."""
    metrics = rfm.rfm_metrics(read_shop(spark, data_dir))
    return sketches.approx_inner_edges(
        metrics, ["recency", "frequency", "spend"], error
    )


def approx_customer_segments(
    spark: SparkSession, data_dir: str, *, error: float = 0.005
) -> DataFrame:
    """Score each buyer's exact metrics using edges with a rank error of at most ``error``."""
    metrics = rfm.rfm_metrics(
        read_shop(spark, data_dir), get_scoring_rate(spark, data_dir)
    )
    return sketches.approx_scores(metrics, error).select(SCORE_COLUMNS)


def approx_product_buyers(
    spark: SparkSession, data_dir: str, *, relative_error: float = 0.01
) -> DataFrame:
    """Estimate the distinct buyers per product, with a standard error of ``relative_error``."""
    return sketches.approx_product_buyers(read_shop(spark, data_dir), relative_error)


def approx_top_products(
    spark: SparkSession, data_dir: str, *, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return the products with at least ``share`` of all line items, to within ``error``."""
    return sketches.approx_top_products(
        read_table(spark, data_dir, "order_items"), share, error
    )


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END,
    windows: tuple[int, ...] = DEFAULT_THRESHOLDS.max_recency_days,
    relative_error: float = 0.006,
) -> DataFrame:
    """Estimate the number of active customers for each day and recency window."""
    days = order_days(spark, data_dir)
    return sketches.approx_active_customers(
        days, first_day, last_day, windows, relative_error
    )
