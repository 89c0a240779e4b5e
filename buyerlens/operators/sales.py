"""Sales reports on customers, countries and invoices.

Every sort uses the report's key as the final tiebreaker. This makes results deterministic and
avoids skew from sending many equal values to one task.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    row_number,
    struct,
)

from buyerlens.functions.numbers import safe_divide, sum_money
from buyerlens.operators.purchases import invoice_totals


def desc_with_tiebreak(sort_col: str, key: str = "customer_id") -> list[Column]:
    """Build a sort order of ``sort_col`` descending, then ``key`` ascending, with nulls last."""
    return [desc_nulls_last(sort_col), asc_nulls_last(key)]


def top_customers(profile: DataFrame, limit: int) -> DataFrame:
    """Return ``customer_id, country, total_spent, num_orders`` for the top customers by spend."""
    customer_spend = profile.select(
        "customer_id",
        "country",
        col("monetary_value").alias("total_spent"),
        col("frequency").alias("num_orders"),
    )
    return customer_spend.orderBy(desc_with_tiebreak("total_spent")).limit(limit)


def customer_ranking(profile: DataFrame, limit: int) -> DataFrame:
    """Return ``top_customers`` with a ``rank`` column. The limit is applied before ranking."""
    rank = row_number().over(Window.orderBy(desc_with_tiebreak("total_spent")))
    return top_customers(profile, limit).withColumn("rank", rank.cast("bigint"))


def top_buyers(profile: DataFrame, limit: int) -> DataFrame:
    """Return ``customer_id, country, total`` for the top spenders with at least one order."""
    top_spenders = top_customers(profile.filter(col("frequency") > 0), limit)
    return top_spenders.select(
        "customer_id", "country", col("total_spent").alias("total")
    )


def country_revenue(
    profile: DataFrame, min_customers: int, revenue_over: Decimal
) -> DataFrame:
    """Return ``country, num_customers, total_revenue`` for countries that pass both thresholds.

    The customer count includes customers without orders.
    """
    return (
        profile.groupBy("country")
        .agg(
            count("*").alias("num_customers"),
            sum_money("monetary_value").alias("total_revenue"),
        )
        .filter(
            (col("num_customers") >= min_customers)
            & (col("total_revenue") > revenue_over)
        )
        .orderBy(desc_with_tiebreak("total_revenue", "country"))
    )


def country_customers(customers: DataFrame, min_customers: int) -> DataFrame:
    """Return ``country, num_customers`` for countries with at least ``min_customers``."""
    return (
        customers.groupBy("country")
        .agg(count("*").alias("num_customers"))
        .filter(col("num_customers") >= min_customers)
        .orderBy(desc_with_tiebreak("num_customers", "country"))
    )


def average_invoice_total(items: DataFrame) -> DataFrame:
    """Return one row of ``num_invoices, grand_total, avg_invoice_total``, ignoring null totals."""
    num_invoices = count("total")
    grand_total = sum_money("total")
    return invoice_totals(items).agg(
        num_invoices.alias("num_invoices"),
        grand_total.alias("grand_total"),
        safe_divide(grand_total, num_invoices).alias("avg_invoice_total"),
    )


def buyers_over_threshold(order_totals: DataFrame, threshold: Decimal) -> DataFrame:
    """Return ``customer_id, total`` for IDs on orders whose total spend exceeds ``threshold``."""
    totals = order_totals.select("customer_id", col("monetary_value").alias("total"))
    return totals.filter(col("total") > threshold).orderBy(desc_with_tiebreak("total"))


def buyers_above_average(account_totals: DataFrame) -> DataFrame:
    """Return ``customer_id, total`` for IDs on orders whose spend exceeds the mean invoice total.

    ``account_totals`` is read for both the totals and the mean, so it should be materialized.
    """
    global_totals = account_totals.agg(
        struct(
            F.sum("monetary_value").alias("total"),
            F.sum("invoices_with_amount").alias("n"),
        )
    ).scalar()
    above_exact_mean = (
        col("monetary_value") * global_totals["n"] > global_totals["total"]
    )
    buyers = account_totals.filter(col("has_order") & above_exact_mean)
    return buyers.select("customer_id", col("monetary_value").alias("total"))


def customers_above_average(
    account_totals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return known customers whose spend exceeds the mean invoice total.

    The output columns are ``customer_id, country, total_spent``.
    """
    return (
        buyers_above_average(account_totals)
        .join(customers, "customer_id")
        .select("customer_id", "country", col("total").alias("total_spent"))
        .orderBy(desc_with_tiebreak("total_spent"))
    )
