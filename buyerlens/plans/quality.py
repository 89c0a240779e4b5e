"""Data quality reports: constraint violations, dropped line items and line total mismatches."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from buyerlens.operators import integrity
from buyerlens.sources.tables import read_shop, read_table


class NotNull(NamedTuple):
    table: str
    columns: Sequence[str]
    row_key: str


class Unique(NamedTuple):
    table: str
    key: Sequence[str]


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str


NOT_NULL_RULES = (
    NotNull("shop_orders", ["customer_id", "invoice_date"], row_key="invoice_no"),
    NotNull("tag_name_requests", ["tag_name"], row_key="request_id"),
    NotNull("tag_link_requests", ["customer_id", "tag_id"], row_key="request_id"),
)
UNIQUE_RULES = (
    Unique("stored_scores", ["customer_id"]),
    Unique("tag_name_requests", ["tag_name"]),
    Unique("tag_link_requests", ["customer_id", "tag_id"]),
)
FOREIGN_KEYS = (
    ForeignKey("order_items", "invoice_no", parent="shop_orders"),
    ForeignKey("shop_orders", "customer_id", parent="shop_customers"),
    ForeignKey("stored_scores", "customer_id", parent="shop_customers"),
    ForeignKey("customer_tags", "customer_id", parent="shop_customers"),
    ForeignKey("tag_link_requests", "customer_id", parent="shop_customers"),
    ForeignKey("customer_tags", "tag_id", parent="shop_tags"),
    ForeignKey("tag_link_requests", "tag_id", parent="shop_tags"),
)


def _union_violations(violations: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    labelled_dfs = (
        df.select(lit(table).alias("table_name"), "*") for table, df in violations
    )
    return reduce(DataFrame.union, labelled_dfs)


def _key_as_string(key: Sequence[str]) -> Column:
    return concat_ws("|", *(col(name).cast("string") for name in key))


def null_violations(
    spark: SparkSession, data_dir: str, rules: Sequence[NotNull] = NOT_NULL_RULES
) -> DataFrame:
    """Report rows with nulls in required columns."""

    def check_rule(rule: NotNull) -> DataFrame:
        df = read_table(spark, data_dir, rule.table)
        return integrity.null_violations(df, rule.columns, rule.row_key)

    return _union_violations((rule.table, check_rule(rule)) for rule in rules)


def key_violations(
    spark: SparkSession, data_dir: str, rules: Sequence[Unique] = UNIQUE_RULES
) -> DataFrame:
    """Report duplicate key values that violate unique constraints."""

    def check_rule(rule: Unique) -> DataFrame:
        duplicates = integrity.key_violations(
            read_table(spark, data_dir, rule.table), rule.key
        )
        return duplicates.select(
            _key_as_string(rule.key).alias("key_value"), "num_rows"
        )

    return _union_violations((rule.table, check_rule(rule)) for rule in rules)


def orphan_rows(
    spark: SparkSession, data_dir: str, rules: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Report foreign key values that reference missing invoices, customers or tags."""

    def check_rule(rule: ForeignKey) -> DataFrame:
        child_df, parent_df = (
            read_table(spark, data_dir, name) for name in (rule.table, rule.parent)
        )
        return integrity.missing_keys(child_df, parent_df, [rule.column]).select(
            lit(rule.column).alias("column_name"),
            _key_as_string([rule.column]).alias("missing_value"),
            "num_rows",
        )

    return _union_violations((rule.table, check_rule(rule)) for rule in rules)


def orphan_details(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "order_items",
    column: str = "invoice_no",
    parent: str = "shop_orders",
) -> DataFrame:
    """Return the full rows of ``table`` whose foreign key has no match in ``parent``."""
    child_df, parent_df = (
        read_table(spark, data_dir, name) for name in (table, parent)
    )
    return integrity.orphan_rows(child_df, parent_df, [column])


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and amounts retained for scoring or dropped, by drop reason."""
    return integrity.cleaning_audit(read_shop(spark, data_dir))


def line_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose stored total, used by all reports, differs from quantity times price."""
    return integrity.line_total_mismatches(read_table(spark, data_dir, "order_items"))
