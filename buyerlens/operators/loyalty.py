"""Retention metrics: purchase intervals, lapses, cohorts and daily active customer counts.

Orders are first reduced to one row or array element per customer and day or month, so downstream
data per customer is bounded by the date range, regardless of order volume.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    median,
    month,
    stack,
    trunc,
    when,
    year,
)

from buyerlens.functions.dates import calendar_day, order_day
from buyerlens.functions.nulls import not_null
from buyerlens.functions.numbers import (
    numeric_array_literal,
    zero_if_null,
    percent,
    safe_divide,
    sum_money,
)
from buyerlens.operators.purchases import clean_invoices, filter_known_customers
from buyerlens.sources.tables import Shop


def order_days(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id, day`` pairs across all orders of known customers."""
    order_dates = orders.filter(not_null("customer_id", "invoice_date"))
    order_dates = order_dates.select("customer_id", order_day().alias("day")).distinct()
    return filter_known_customers(order_dates, customers)


def _with_next_order_day(order_dates: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return order_dates.withColumn("next_day", lead("day").over(customer_window))


def purchase_intervals(order_dates: DataFrame) -> DataFrame:
    """Return each customer's count of ``order_days`` and mean, median and max gap between them."""
    gap = datediff("next_day", "day")
    return (
        _with_next_order_day(order_dates)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_days"),
            safe_divide(F.sum(gap), count(gap)).alias("mean_gap"),
            median(gap).alias("median_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


def lapse_periods(order_dates: DataFrame, lapse_days: int) -> DataFrame:
    """Return ``customer_id, last_order_day, lapsed_on, returned_on`` for each order day.

    A customer lapses on the first day after ``lapse_days`` days without an order. ``lapsed_on`` is
    null if they returned in time, and may be in the future if they haven't returned yet.
    """
    lapse_date = date_add("day", lapse_days + 1)
    is_lapsed = col("next_day").isNull() | (col("next_day") >= lapse_date)
    return _with_next_order_day(order_dates).select(
        "customer_id",
        col("day").alias("last_order_day"),
        when(is_lapsed, lapse_date).alias("lapsed_on"),
        col("next_day").alias("returned_on"),
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Return active customers, revenue and retention by first-purchase month and months since."""
    monthly_spend = (
        clean_invoices(shop)
        .groupBy("customer_id", trunc(order_day(), "month").alias("month"))
        .agg(sum_money("total").alias("spend"))
    )
    years_since = year("month") - year("cohort_month")
    months_since = years_since * 12 + month("month") - month("cohort_month")
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_known_customers(monthly_spend, shop.customers)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), sum_money("spend").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_pct", percent(col("active_customers"), col("cohort_size"))
        )
    )


def build_calendar(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build a date spine with one row per ``day``, from ``first_day`` to ``last_day`` inclusive."""
    offsets = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    return offsets.select(
        date_add(calendar_day(first_day), col("id").cast("int")).alias("day")
    )


def active_customers(
    order_dates: DataFrame, first_day: date, last_day: date, windows: Sequence[int]
) -> DataFrame:
    """Count the customers who ordered 0 to ``window_days`` days before each date.

    Returns ``as_of, window_days, active_customers``. The count is exact without a distinct count:
    each ``order_days`` row emits +1 on its day and -1 when the window expires or the customer next
    orders, whichever comes first. A running sum of these deltas over the calendar gives the count.
    """
    lookback_start = first_day - timedelta(max(windows))
    order_dates = order_dates.filter(
        col("day").between(calendar_day(lookback_start), calendar_day(last_day))
    )
    window_days = explode(numeric_array_literal(set(windows), "int"))
    interval_end = least("next_day", date_add("day", col("window_days") + 1))
    deltas = (
        _with_next_order_day(order_dates)
        .groupBy("day", "next_day")
        .count()
        .withColumn("window_days", window_days)
        .select(
            "window_days",
            stack(lit(2), "day", "count", interval_end, -col("count")).alias(
                "day", "step"
            ),
        )
        .groupBy("window_days", "day")
        .agg(F.sum("step").alias("step"))
    )
    running_total = F.sum("step").over(Window.partitionBy("window_days").orderBy("day"))
    return (
        build_calendar(order_dates.sparkSession, lookback_start, last_day)
        .withColumn("window_days", window_days)
        .join(deltas, ["window_days", "day"], "left")
        .withColumn("active_customers", zero_if_null(running_total))
        .filter(col("day") >= calendar_day(first_day))
        .select(col("day").alias("as_of"), "window_days", "active_customers")
    )
