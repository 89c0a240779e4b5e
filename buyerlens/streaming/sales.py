"""Streaming sales jobs: invoice totals from two streams, daily revenue and exchange rates."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    max_by,
    struct,
)

from buyerlens.functions.dates import order_day
from buyerlens.functions.nulls import not_null
from buyerlens.functions.numbers import sum_money
from buyerlens.operators.rates import extract_rates
from buyerlens.sources.scratch import resolve_output_folder
from buyerlens.sources.versioned import VersionedTable
from buyerlens.streaming.invoice_sums import InvoiceTotalsStore
from buyerlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_batch_customers,
    read_stream,
    run_stream,
)


def stream_invoice_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute invoice totals from the order and line item streams, regardless of arrival order.

    A stream-stream join would keep every line item in state indefinitely. Aggregating the union
    keeps one small state row per invoice and partially aggregates large invoices before the shuffle.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/invoice_totals"
    schema = (
        "invoice_no string, customer_id bigint, invoice_date timestamp_ntz, num_lines bigint, "
        "total decimal(28,2)"
    )
    table = VersionedTable(spark, f"{job_dir}/invoices", schema, key=["invoice_no"])
    orders_df, line_items_df = (
        read_stream(spark, data_dir, name, job_dir, pace).withColumn(
            "is_order", lit(is_order)
        )
        for name, is_order in (("shop_orders", True), ("order_items", False))
    )
    invoice_totals_df = (
        orders_df.unionByName(
            line_items_df.filter(not_null("invoice_no")), allowMissingColumns=True
        )
        .groupBy("invoice_no")
        .agg(
            F.max("is_order").alias("has_order"),
            F.max("customer_id").alias("customer_id"),
            F.max("invoice_date").alias("invoice_date"),
            count_if(~col("is_order")).alias("num_lines"),
            sum_money("line_total").alias("total"),
        )
        .filter(col("has_order") & (col("num_lines") > 0))
    )
    run_stream(invoice_totals_df, table.upsert, job_dir, pace)
    return table.read()


def stream_daily_country_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    late_after_hours: int = 24,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate orders and revenue by day and country; late orders update their original day."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/daily_country_revenue"
    schema = (
        "order_day date, country string, num_orders bigint, late_orders bigint, "
        "revenue decimal(28,2)"
    )
    table = VersionedTable(
        spark, f"{job_dir}/days", schema, key=["order_day", "country"]
    )
    allowed_delay = make_dt_interval(hours=lit(late_after_hours))
    is_late = col("loaded_at") - col("invoice_date") > allowed_delay
    aggregations = {"num_orders": F.sum, "late_orders": F.sum, "revenue": sum_money}
    totals_store = InvoiceTotalsStore(spark, data_dir, job_dir, not_null("line_total"))

    def process_batch(orders_df: DataFrame, version: int) -> None:
        customers_df = read_batch_customers(orders_df, version, data_dir)
        customer_daily_df = (
            orders_df.filter(not_null("customer_id", "invoice_date"))
            .join(totals_store.of(orders_df), "invoice_no", "left")
            .groupBy("customer_id", order_day().alias("order_day"))
            .agg(
                count("*").alias("num_orders"),
                count_if(is_late).alias("late_orders"),
                sum_money("total").alias("revenue"),
            )
        )
        table.accumulate(
            customer_daily_df.join(customers_df, "customer_id"), version, aggregations
        )

    run_stream(
        read_stream(spark, data_dir, "shop_orders", job_dir, pace),
        process_batch,
        job_dir,
        pace,
    )
    return table.read()


def stream_latest_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest valid exchange rate per currency from a stream of API responses.

    There are few currencies, so the output table itself holds the state. A state store would be
    spread over all shuffle partitions, nearly all of them empty.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/latest_rates"
    schema = (
        "quote string, rate decimal(18,6), fetched_at timestamp_ntz, fetch_id bigint"
    )
    table = VersionedTable(spark, f"{job_dir}/rates", schema, key=["quote"])

    def get_latest_value(column: str) -> Column:
        return max_by(column, struct("fetched_at", "fetch_id"))

    aggregations = dict.fromkeys(("rate", "fetched_at", "fetch_id"), get_latest_value)
    rates_df = extract_rates(
        read_stream(spark, data_dir, "rate_payloads", job_dir, pace)
    )
    run_stream(rates_df, partial(table.accumulate, combine=aggregations), job_dir, pace)
    return table.read()
