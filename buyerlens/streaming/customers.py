"""Streaming jobs that maintain per-customer totals, scores and lapse alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buyerlens.defaults import LAPSE_DAYS, YEAR_END
from buyerlens.functions.dates import calendar_day
from buyerlens.functions.nulls import not_null
from buyerlens.functions.numbers import sum_money
from buyerlens.operators import loyalty, purchases, rfm
from buyerlens.operators.pruning import narrowed_to
from buyerlens.plans.segmentation import get_scoring_rate
from buyerlens.sources.schemas import SCORES_SCHEMA
from buyerlens.sources.scratch import materialize, resolve_output_folder
from buyerlens.sources.tables import Shop, read_table
from buyerlens.sources.versioned import VersionedTable
from buyerlens.streaming.invoice_sums import InvoiceTotalsStore
from buyerlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_batch_customers,
    read_stream,
    run_stream,
)

_TOTALS = "customer_id bigint, last_purchase timestamp_ntz, num_lines bigint, spend decimal(28,2)"
_COMBINE_TOTALS = {"last_purchase": F.max, "num_lines": F.sum, "spend": sum_money}


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each buyer's last purchase, line count and spend as order lines arrive.

    Each batch is pre-aggregated by invoice before joining to orders, which a streaming aggregation
    could not do ahead of a second aggregation. The first batch processes the backlog. Later
    batches prune the orders scan to roughly their own invoices and write only affected customers.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/customer_totals"
    totals = VersionedTable(spark, f"{folder}/totals", _TOTALS, key=["customer_id"])

    def process_batch(lines: DataFrame, version: int) -> None:
        orders = read_table(spark, data_dir, "shop_orders")
        if version > 1:
            orders = materialize(narrowed_to(orders, lines))
        shop = Shop(read_batch_customers(orders, version, data_dir), orders, lines)
        totals.accumulate(purchases.buyer_totals(shop), version, _COMBINE_TOTALS)

    lines_stream = read_stream(spark, data_dir, "order_items", folder, pace).drop(
        "product_name"
    )
    run_stream(lines_stream, process_batch, folder, pace)
    return totals.read().withColumnRenamed("num_lines", "frequency")


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    expire: bool = False,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the published scores and segments as orders arrive.

    Buyer totals are updated incrementally. Quintiles depend on all buyers, so each batch rescores
    everyone from those totals, without rereading earlier orders, and writes a full snapshot of
    the scores. With ``expire``, a run retains only the last two snapshots it wrote.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/customer_segments"
    totals = VersionedTable(
        spark, f"{folder}/totals", _TOTALS, ["customer_id"], expire=expire
    )
    scores = VersionedTable(spark, f"{folder}/scores", SCORES_SCHEMA, expire=expire)
    invoice_totals = InvoiceTotalsStore(
        spark, data_dir, folder, purchases.is_complete_line()
    )

    def process_batch(orders: DataFrame, version: int) -> None:
        invoices = orders.join(invoice_totals.of(orders), "invoice_no")
        batch_totals = purchases.aggregate_buyer_totals(
            invoices, read_batch_customers(orders, version, data_dir)
        )
        totals.accumulate(batch_totals, version, _COMBINE_TOTALS)
        metrics = rfm.with_rfm_metrics(totals.read(), get_scoring_rate(spark, data_dir))
        scores.replace(rfm.quintile_scores(metrics), version)

    orders_stream = read_stream(spark, data_dir, "shop_orders", folder, pace)
    run_stream(
        orders_stream.filter(not_null("invoice_date")), process_batch, folder, pace
    )
    return scores.read()


def stream_lapse_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lapse_days: int = LAPSE_DAYS,
    as_of: date = YEAR_END,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of customer lapse and return dates as orders arrive.

    The job also stores each customer's order days. Each batch recomputes its customers' alerts,
    so a late-arriving order retracts or corrects the alert covering its date. Changing ``as_of``
    or ``lapse_days`` recomputes the alerts for all customers.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/lapse_alerts"
    schema = "customer_id bigint, last_order_day date, lapsed_on date, returned_on date"
    key = ["customer_id", "last_order_day"]
    rule = f"{lapse_days} days, up to {as_of}"
    alerts = VersionedTable(spark, f"{folder}/alerts", schema, key)
    history = VersionedTable(
        spark, f"{folder}/order_days", "customer_id bigint, day date"
    )

    def compute_alerts(order_days: DataFrame) -> DataFrame:
        lapses = loyalty.lapse_periods(order_days.distinct(), lapse_days)
        return lapses.filter(col("lapsed_on") <= calendar_day(as_of))

    def process_batch(orders: DataFrame, version: int) -> None:
        history.append(
            loyalty.order_days(read_batch_customers(orders, version, data_dir), orders),
            version,
        )
        if alerts.notes(before=version).get("rule") != rule:
            alerts.replace(compute_alerts(history.read()), version, rule=rule)
            return
        buyers = history.read_since(version).select("customer_id")
        pruned_history = narrowed_to(history.read(), buyers, "customer_id")
        recomputed = materialize(
            compute_alerts(pruned_history.join(buyers, "customer_id", "left_semi"))
        )
        existing = materialize(alerts.look_up(buyers, before=version))
        alerts.upsert(
            recomputed.subtract(existing),
            version,
            removed=existing.join(recomputed, key, "left_anti"),
        )

    if alerts.notes().get("rule", rule) != rule:
        version = alerts.last_version()
        alerts.replace(
            compute_alerts(history.read(before=version + 1)), version, rule=rule
        )
    run_stream(
        read_stream(spark, data_dir, "shop_orders", folder, pace),
        process_batch,
        folder,
        pace,
    )
    return alerts.read()
