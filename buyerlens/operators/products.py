"""Product reports. Line items are aggregated map-side, so best sellers don't cause skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, row_number, struct

from buyerlens.functions.nulls import not_null
from buyerlens.functions.numbers import safe_divide, sum_money
from buyerlens.functions.text import fold_case_and_accents
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.purchases import clean_shop, customer_lines
from buyerlens.operators.sales import desc_with_tiebreak
from buyerlens.sources.tables import Shop


def has_product_name() -> Column:
    return col("product_name").isNotNull()


def product_line_counts(shop: Shop) -> DataFrame:
    """Count known customers' line items as ``product_name, times_sold``. Nulls form one group."""
    lines = customer_lines(shop, "product_name")
    return lines.groupBy("product_name").agg(count("*").alias("times_sold"))


def top_products(shop: Shop, min_lines: int, limit: int) -> DataFrame:
    """Return the top named products by line count, with quantity and unweighted mean price."""
    filtered_shop = shop.where_items(has_product_name())
    return (
        customer_lines(filtered_shop, "product_name", "quantity", "unit_price")
        .groupBy("product_name")
        .agg(
            count("*").alias("times_sold"),
            F.sum("quantity").alias("total_quantity"),
            safe_divide(F.sum("unit_price"), count("unit_price")).alias("avg_price"),
        )
        .filter(col("times_sold") >= min_lines)
        .orderBy(desc_with_tiebreak("times_sold", "product_name"))
        .limit(limit)
    )


def top_products_by_segment(
    shop: Shop, scores: DataFrame, min_lines: int, limit: int
) -> DataFrame:
    """Return ``segment, rank, product_name, times_sold, buyers`` for each segment's top products.

    Spark applies the rank limit before the final shuffle, so a segment's task receives only the
    top rows from each partition.
    """
    orders = lookup_join(
        shop.orders.select("invoice_no", "customer_id").filter(not_null("customer_id")),
        scores.select("customer_id", "segment"),
        "customer_id",
    )
    items = shop.items.filter(has_product_name()).select("invoice_no", "product_name")
    segment_window = Window.partitionBy("segment").orderBy(
        desc_with_tiebreak("times_sold", "product_name")
    )
    return (
        lookup_join(items, orders, "invoice_no")
        .groupBy("segment", "product_name")
        .agg(
            count("*").alias("times_sold"),
            count_distinct("customer_id").alias("buyers"),
        )
        .filter(col("times_sold") >= min_lines)
        .withColumn("rank", row_number().over(segment_window))
        .filter(col("rank") <= limit)
        .select("segment", "rank", "product_name", "times_sold", "buyers")
    )


def favourite_products(shop: Shop) -> DataFrame:
    """Return ``customer_id, favourite_product``: the top product by spend on clean line items."""
    filtered_shop = clean_shop(shop).where_items(has_product_name())
    return (
        customer_lines(filtered_shop, "product_name", "line_total")
        .groupBy("customer_id", "product_name")
        .agg(sum_money("line_total").alias("spent"))
        .groupBy("customer_id")
        .agg(_top_product_name_by("spent").alias("favourite_product"))
    )


def sales_by_normalized_product(items: DataFrame) -> DataFrame:
    """Aggregate sales by product name, ignoring case and accents.

    Line items are pre-aggregated by exact name, so normalization runs once per spelling rather
    than once per row. Each product is reported under its most frequent spelling.
    """
    return (
        items.filter(has_product_name())
        .groupBy("product_name")
        .agg(count("*").alias("lines"), sum_money("line_total").alias("revenue"))
        .groupBy(fold_case_and_accents(col("product_name")).alias("folded"))
        .agg(
            _top_product_name_by("lines").alias("product_name"),
            count("*").alias("spellings"),
            F.sum("lines").alias("times_sold"),
            sum_money("revenue").alias("revenue"),
        )
        .drop("folded")
    )


def _top_product_name_by(measure: str) -> Column:
    """Aggregate to the product name with the highest measure, breaking ties in code point order."""
    return F.min(struct(-col(measure), "product_name"))["product_name"]
