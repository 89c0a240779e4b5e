"""Sales reports in GBP, available individually or as a batch job."""

from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, lit

from buyerlens.defaults import YEAR_END, YEAR_START
from buyerlens.functions.numbers import zero_if_null, sum_money
from buyerlens.functions.scores import DEFAULT_THRESHOLDS, Thresholds
from buyerlens.operators import products, profile, sales, spend
from buyerlens.sources.outputs import overwrite_outputs
from buyerlens.sources.scratch import materialize, resolve_output_folder, scratch_scope
from buyerlens.sources.tables import read_shop, read_table, read_tables

# Default row limits and thresholds for the reports.
TOP_CUSTOMERS = 10
TOP_PRODUCTS = 5
MIN_CUSTOMERS = 2
MIN_LINES = 2
REVENUE_OVER = Decimal(100)

# The column summed as a control total to reconcile each batch output after it is written.
CONTROL_COLUMNS = {
    "top_customers": "total_spent",
    "country_revenue": "total_revenue",
    "top_products": "times_sold",
    "customers_above_average": "total_spent",
    "customer_ranking": "total_spent",
    "customer_profile": "monetary_value",
    "fixed_scores": "rfm_score",
    "refresh_recency_scores": "r_score",
}


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.customer_profile(read_shop(spark, data_dir))


def _materialize_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items = read_tables(spark, data_dir, "shop_orders", "order_items")
    return materialize(profile.account_totals(orders, items))


def top_customers(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by spend, with their country and order count."""
    return sales.top_customers(_load_profiles(spark, data_dir), limit)


def customer_ranking(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by spend, ranked from 1."""
    return sales.customer_ranking(_load_profiles(spark, data_dir), limit)


def top_buyers(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by spend among those with at least one order."""
    return sales.top_buyers(_load_profiles(spark, data_dir), limit)


def country_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    min_customers: int = MIN_CUSTOMERS,
    revenue_over: Decimal = REVENUE_OVER,
) -> DataFrame:
    """Return the customer count and revenue of each country that meets both thresholds."""
    return sales.country_revenue(
        _load_profiles(spark, data_dir), min_customers, revenue_over
    )


def country_customers(
    spark: SparkSession, data_dir: str, *, min_customers: int = MIN_CUSTOMERS
) -> DataFrame:
    """Count customers per country, including those with no orders."""
    return sales.country_customers(
        read_table(spark, data_dir, "shop_customers"), min_customers
    )


def average_invoice_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value, computed as the mean total per invoice."""
    return sales.average_invoice_total(read_table(spark, data_dir, "order_items"))


def customers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total spend exceeds the average invoice total."""
    customers = read_table(spark, data_dir, "shop_customers")
    return sales.customers_above_average(
        _materialize_account_totals(spark, data_dir), customers
    )


def buyers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers whose spend exceeds the average invoice total. Guests count as one buyer."""
    return sales.buyers_above_average(_materialize_account_totals(spark, data_dir))


def buyers_over_threshold(
    spark: SparkSession, data_dir: str, *, over: Decimal = REVENUE_OVER
) -> DataFrame:
    """Return buyers whose spend exceeds a fixed threshold. Guests count as one buyer."""
    orders, items = read_tables(spark, data_dir, "shop_orders", "order_items")
    return sales.buyers_over_threshold(profile.order_totals(orders, items), over)


def top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = YEAR_START,
    min_lines: int = MIN_LINES,
    limit: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return the top products by order line count, with total quantity and average price.

    Only sales to known customers on or after ``since`` are included.
    """
    return products.top_products(
        read_shop(spark, data_dir).since(since), min_lines, limit
    )


def product_line_counts(
    spark: SparkSession, data_dir: str, *, since: date = YEAR_START
) -> DataFrame:
    """Count order lines per product for sales to known customers on or after ``since``."""
    return products.product_line_counts(read_shop(spark, data_dir).since(since))


def product_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = YEAR_START,
    limit: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return order line counts for the first ``limit`` products, sorted by name."""
    counts = product_line_counts(spark, data_dir, since=since)
    return counts.orderBy(asc_nulls_last("product_name")).limit(limit)


def product_sales_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product name, ignoring case and accents."""
    return products.sales_by_normalized_product(
        read_table(spark, data_dir, "order_items")
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying customers by spend and compute their cumulative share of revenue."""
    return spend.revenue_concentration(
        spend.paying_customers(_load_profiles(spark, data_dir))
    )


def spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign spend tiers using head/tail breaks, repeatedly splitting the above-average group."""
    return spend.spend_tiers(spend.paying_customers(_load_profiles(spark, data_dir)))


def sales_report_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: date = YEAR_START,
    as_of: date = YEAR_END,
    customer_limit: int = TOP_CUSTOMERS,
    product_limit: int = TOP_PRODUCTS,
    min_customers: int = MIN_CUSTOMERS,
    min_lines: int = MIN_LINES,
    revenue_over: Decimal = REVENUE_OVER,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write five sales reports, customer profiles, fixed scores and the refreshed score table.

    Each output overwrites ``<output_dir>/<name>``. Returns a row count and control total per
    output, computed from the written data. All outputs except the product report share a single
    scan of the order lines.
    """
    shop = read_shop(spark, data_dir)
    stored_scores = read_table(spark, data_dir, "stored_scores")
    folder = resolve_output_folder(spark, output_dir)
    with scratch_scope(spark):
        account_totals = _materialize_account_totals(spark, data_dir)
        profile_output = {
            "customer_profile": profile.build_profile_from_totals(
                shop.customers, account_totals, as_of
            )
        }
        written_outputs = overwrite_outputs(spark, folder, profile_output)
        profiles = written_outputs["customer_profile"]
        outputs = {
            "top_customers": sales.top_customers(profiles, customer_limit),
            "country_revenue": sales.country_revenue(
                profiles, min_customers, revenue_over
            ),
            "top_products": products.top_products(
                shop.since(since), min_lines, product_limit
            ),
            "customers_above_average": sales.customers_above_average(
                account_totals, shop.customers
            ),
            "customer_ranking": sales.customer_ranking(profiles, customer_limit),
            "fixed_scores": profile.fixed_scores(profiles, thresholds),
            "refresh_recency_scores": profile.refresh_recency_scores(
                stored_scores, profiles, thresholds
            ),
        }
        written_outputs |= overwrite_outputs(spark, folder, outputs)
    control_totals = [
        df.select(
            lit(name).alias("output_name"),
            count("*").alias("num_rows"),
            zero_if_null(sum_money(CONTROL_COLUMNS[name])).alias("control_total"),
        )
        for name, df in written_outputs.items()
    ]
    return reduce(DataFrame.union, control_totals)
