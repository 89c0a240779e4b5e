"""Derive line-, invoice- and buyer-level purchases from the three shop tables.

Totals are pre-aggregated before each join: lines by invoice before joining to orders, and orders
by customer before joining to customers. Each join is then one-to-one, and map-side aggregation
limits skew from very large invoices or customers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from buyerlens.functions.nulls import not_null
from buyerlens.functions.numbers import zero_if_null, sum_money
from buyerlens.operators.joins import lookup_join
from buyerlens.sources.tables import Shop

LINE_NUMERIC_COLUMNS = ("quantity", "unit_price", "line_total")


def is_complete_line() -> Column:
    """Check that a line's numeric columns are all non-null. The product name may be null."""
    return not_null(*LINE_NUMERIC_COLUMNS)


def clean_shop(shop: Shop) -> Shop:
    """Filter the shop for scoring, keeping complete lines and orders with a date and customer ID.

    Duplicate lines and returns are retained.
    """
    is_valid_order = not_null("invoice_date", "customer_id")
    return shop.where_orders(is_valid_order).where_items(is_complete_line())


def filter_known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter to known customers. Use after aggregating ``df`` to a few rows per customer."""
    return df.join(customers.select("customer_id"), "customer_id", "left_semi")


def known_customer_orders(shop: Shop, *columns: str) -> DataFrame:
    """Return ``invoice_no``, ``customer_id`` and the given columns for known customers' orders."""
    orders = shop.orders.filter(not_null("customer_id"))
    orders = orders.select("invoice_no", "customer_id", *columns)
    return lookup_join(
        orders, shop.customers.select("customer_id"), "customer_id", "left_semi"
    )


def customer_lines(shop: Shop, *columns: str) -> DataFrame:
    """Return ``customer_id`` and the given columns for known customers' order lines."""
    items = shop.items.select("invoice_no", *columns).filter(not_null("invoice_no"))
    return lookup_join(items, known_customer_orders(shop), "invoice_no").select(
        "customer_id", *columns
    )


def order_lines(shop: Shop) -> DataFrame:
    """Return the invoice, customer, date and numeric columns for known customers' order lines."""
    items = shop.items.select("invoice_no", *LINE_NUMERIC_COLUMNS).filter(
        not_null("invoice_no")
    )
    lines = lookup_join(
        items, known_customer_orders(shop, "invoice_date"), "invoice_no"
    )
    return lines.select(
        "invoice_no", "customer_id", "invoice_date", *LINE_NUMERIC_COLUMNS
    )


def clean_lines(shop: Shop) -> DataFrame:
    """Return the ``order_lines`` used for scoring, excluding rows with any null value."""
    return order_lines(clean_shop(shop))


def invoice_totals(items: DataFrame) -> DataFrame:
    """Return ``invoice_no, num_lines, total``. The total is null if no line has an amount."""
    return items.groupBy("invoice_no").agg(
        count("*").alias("num_lines"), sum_money("line_total").alias("total")
    )


def order_summaries(shop: Shop, *columns: str) -> DataFrame:
    """Return each order with customer ``country``, ``num_lines``, ``total`` and given columns."""
    summary_columns = [
        "invoice_no",
        "customer_id",
        "invoice_date",
        "country",
        "num_lines",
        "total",
    ]
    return (
        lookup_join(shop.orders, shop.customers, "customer_id", "left")
        .join(invoice_totals(shop.items), "invoice_no", "left")
        .withColumn("num_lines", zero_if_null("num_lines"))
        .select(*summary_columns, *columns)
    )


def order_changes(old_shop: Shop, new_shop: Shop) -> DataFrame:
    """Diff two snapshots, returning each order's latest summary and change type (``outcome``)."""

    def nest_summary(shop: Shop, alias: str) -> DataFrame:
        return order_summaries(shop).select("invoice_no", struct("*").alias(alias))

    outcome = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "changed")
        .otherwise("same")
    )
    joined = nest_summary(old_shop, "old").join(
        nest_summary(new_shop, "new"), "invoice_no", "full"
    )
    return joined.withColumn("last", coalesce("new", "old")).select(
        "last.*", outcome.alias("outcome")
    )


def clean_invoices(shop: Shop) -> DataFrame:
    """Return dated orders that have complete lines, with those lines' ``num_lines`` and ``total``.

    Unknown customers are not filtered out here; that is cheaper after aggregating by customer.
    """
    shop = clean_shop(shop)
    orders = shop.orders.select("invoice_no", "customer_id", "invoice_date")
    return orders.join(invoice_totals(shop.items), "invoice_no")


def purchase_aggregates(where: Column | None = None) -> list[Column]:
    """Build the scoring aggregates for ``clean_invoices``, optionally filtered by ``where``."""

    def filtered_col(column: str) -> Column:
        return col(column) if where is None else when(where, col(column))

    return [
        F.max(filtered_col("invoice_date")).alias("last_purchase"),
        F.sum(filtered_col("num_lines")).alias("num_lines"),
        count(filtered_col("num_lines")).alias("num_orders"),
        sum_money(filtered_col("total")).alias("spend"),
    ]


def aggregate_buyer_totals(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate ``clean_invoices`` rows into ``buyer_totals`` for known customers."""
    totals = invoices.groupBy("customer_id").agg(*purchase_aggregates())
    return filter_known_customers(totals, customers)


def buyer_totals(shop: Shop) -> DataFrame:
    """Aggregate clean lines into ``customer_id, last_purchase, num_lines, num_orders, spend``."""
    return aggregate_buyer_totals(clean_invoices(shop), shop.customers)
