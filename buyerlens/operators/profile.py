"""Build customer profiles, compute fixed-threshold scores and update stored score tables.

Unlike quintile scoring, the profile covers every customer and every order, counts orders rather
than lines, keeps amounts in GBP and measures recency in calendar days up to an as-of date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from buyerlens.defaults import YEAR_END
from buyerlens.functions.dates import calendar_days
from buyerlens.functions.nulls import not_null
from buyerlens.functions.numbers import zero_if_null, sum_money
from buyerlens.functions.scores import DEFAULT_THRESHOLDS, Thresholds, split_rfm_score
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.purchases import (
    invoice_totals,
    is_complete_line,
    filter_known_customers,
)
from buyerlens.operators.rfm import with_rfm_metrics, quintile_scores
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import Shop


def _order_aggregates() -> list[Column]:
    return [
        F.max("invoice_date").alias("last_order_date"),
        count("*").alias("frequency"),
        sum_money("total").alias("monetary_value"),
    ]


def account_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate all orders and order lines by the order's customer ID.

    Returns ``has_order, customer_id, last_order_date, frequency, monetary_value`` and
    ``invoices_with_amount``. Guest orders are grouped under a null ID, and orders without lines
    are included. Orphaned lines form a separate group with a null ``has_order``.
    """
    return (
        orders.withColumn("has_order", lit(True))
        .join(invoice_totals(items), "invoice_no", "full")
        .groupBy("has_order", "customer_id")
        .agg(*_order_aggregates(), count("total").alias("invoices_with_amount"))
    )


def order_totals(
    orders: DataFrame, items: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate orders into ``customer_id, last_order_date, frequency, monetary_value``.

    Guest orders are grouped under a null ID, and orders without lines are included. ``by`` lists
    additional grouping columns.
    """
    invoices = orders.join(invoice_totals(items), "invoice_no", "left")
    return invoices.groupBy("customer_id", *by).agg(*_order_aggregates())


def build_profile_from_totals(
    customers: DataFrame, totals: DataFrame, as_of: date = YEAR_END
) -> DataFrame:
    """Build the ``customer_profile`` from the output of ``order_totals`` or ``account_totals``."""
    spend = col("monetary_value")
    num_orders = col("frequency")
    # Subtract the remainder first so the division does not round before the final cast.
    spend_in_mills = spend * 1000
    mean_in_mills = (spend_in_mills - spend_in_mills % num_orders) / num_orders
    return customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "country",
        "last_order_date",
        calendar_days(col("last_order_date"), as_of).alias("recency_days"),
        zero_if_null(num_orders).alias("frequency"),
        spend,
        (mean_in_mills / 1000).cast("decimal(29,2)").alias("avg_order_value"),
    )


def customer_profile(shop: Shop, as_of: date = YEAR_END) -> DataFrame:
    """Return one profile row per customer.

    For customers without orders, ``frequency`` is 0 and the other measures are null.
    """
    return build_profile_from_totals(
        shop.customers, order_totals(shop.orders, shop.items), as_of
    )


def build_profile_sql(namespace: str, as_of: date = YEAR_END) -> str:
    """Build the ``customer_profile`` query for a namespace, since catalog views require SQL."""
    return f"""
        WITH invoices AS (
            SELECT invoice_no, sum(line_total) AS total FROM {namespace}.order_items GROUP BY ALL
        ), totals AS (
            SELECT customer_id, max(invoice_date) AS last_order_date, count(*) AS orders,
                   sum(total)::DECIMAL(28,2) AS spend
            FROM {namespace}.shop_orders LEFT JOIN invoices USING (invoice_no) GROUP BY ALL
        )
        SELECT customer_id, country, last_order_date,
               datediff(DATE '{as_of.isoformat()}', last_order_date::DATE) AS recency_days,
               coalesce(orders, 0) AS frequency, spend AS monetary_value,
               ((spend * 1000 - spend * 1000 % orders) / orders / 1000)::DECIMAL(29,2)
                   AS avg_order_value
        FROM {namespace}.shop_customers LEFT JOIN totals USING (customer_id)
    """


def profile_and_scores(
    shop: Shop, as_of: date = YEAR_END
) -> tuple[DataFrame, DataFrame]:
    """Return the ``customer_profile`` and quintile scores in GBP, scanning the lines once."""
    invoices = shop.items.groupBy("invoice_no").agg(
        sum_money("line_total").alias("total"),
        count_if(is_complete_line()).alias("clean_lines"),
        sum_money(when(is_complete_line(), col("line_total"))).alias("clean_total"),
    )

    def value_if_clean(column: str) -> Column:
        return when(not_null("invoice_date", "clean_total"), col(column))

    totals = materialize(
        shop.orders.join(invoices, "invoice_no", "left")
        .groupBy("customer_id")
        .agg(
            *_order_aggregates(),
            F.max(value_if_clean("invoice_date")).alias("last_purchase"),
            F.sum(value_if_clean("clean_lines")).alias("num_lines"),
            sum_money(value_if_clean("clean_total")).alias("spend"),
        )
    )
    buyers = totals.filter(not_null("spend"))
    buyers = buyers.select("customer_id", "last_purchase", "num_lines", "spend")
    metrics = with_rfm_metrics(filter_known_customers(buyers, shop.customers))
    return build_profile_from_totals(shop.customers, totals, as_of), quintile_scores(
        metrics
    )


def fixed_scores(
    profile: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each customer's RFM measures and fixed-threshold ``rfm_score`` (111 to 555)."""
    measures = ("recency_days", "frequency", "monetary_value")
    score = thresholds.rfm_score(*measures)
    return profile.select("customer_id", *measures, score.alias("rfm_score"))


def customer_recency(
    customers: DataFrame, orders: DataFrame, as_of: date = YEAR_END
) -> DataFrame:
    """Return the profile's ``customer_id`` and ``recency_days`` without reading order lines."""
    last_orders = orders.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_order")
    )
    return customers.join(last_orders, "customer_id", "left").select(
        "customer_id", calendar_days(col("last_order"), as_of).alias("recency_days")
    )


def refresh_recency_scores(
    stored_scores: DataFrame,
    recency: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Recompute ``r_score`` for the customers in ``recency``, leaving other values unchanged."""
    updates = recency.select(
        "customer_id", thresholds.r_score("recency_days").alias("_fresh")
    )
    return (
        lookup_join(stored_scores, updates, "customer_id", "left")
        .withColumn("r_score", coalesce("_fresh", "r_score"))
        .select(stored_scores.columns)
    )


def merge_fixed_scores(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` scores into ``target``, leaving exactly one row per source customer.

    Upserted rows have an ``outcome`` of 'updated' or 'inserted'. Target rows with unmatched or
    null IDs are marked 'kept'.
    """
    target_ids = (
        target.select("customer_id").distinct().withColumn("outcome", lit("updated"))
    )
    upserts = (
        source.join(target_ids, "customer_id", "left")
        .withColumns(split_rfm_score(col("rfm_score")))
        .fillna({"outcome": "inserted"})
    )
    unmatched = lookup_join(
        target, source.select("customer_id"), "customer_id", "left_anti"
    )
    unmatched = unmatched.withColumn("outcome", lit("kept"))
    return upserts.select(unmatched.columns).union(unmatched)
