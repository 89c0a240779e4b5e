"""Customer retention and repeat purchase metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buyerlens.defaults import YEAR_END, YEAR_START
from buyerlens.functions.scores import DEFAULT_THRESHOLDS
from buyerlens.operators import loyalty
from buyerlens.sources.tables import read_shop, read_tables


def order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order dates for each known customer."""
    return loyalty.order_days(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of days between consecutive purchases for each customer."""
    return loyalty.purchase_intervals(order_days(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue over time for each monthly acquisition cohort."""
    return loyalty.cohort_retention(read_shop(spark, data_dir))


def active_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END,
    windows: tuple[int, ...] = DEFAULT_THRESHOLDS.max_recency_days,
) -> DataFrame:
    """Compute the exact daily count of active customers for each recency window."""
    return loyalty.active_customers(
        order_days(spark, data_dir), first_day, last_day, windows
    )
