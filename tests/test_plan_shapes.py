"""Test the physical plan properties that keep jobs fast on large inputs."""

import re

import pytest

from buyerlens.operators import purchases
from buyerlens.operators.pruning import narrowed_to
from buyerlens.plans import dashboard, insights, profiles, sales, segmentation
from buyerlens.sources.tables import Shop, read_shop
from tests.support import configured, get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large", "whole_plans")


@pytest.fixture
def whole_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def find_table_scan(plan, table_name):
    (scan,) = (line for line in plan.splitlines() if f"/{table_name}.parquet" in line)
    return scan


def get_shuffle_keys(plan):
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))


def test_lines_and_orders_are_partially_aggregated_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(profiles.customer_profile(spark, tiny_dir))
    assert get_shuffle_keys(plan) == [
        "customer_id",
        "customer_id",
        "invoice_no",
        "invoice_no",
    ]
    for key in ("invoice_no", "customer_id"):
        assert re.search(
            rf"Exchange hashpartitioning\({key}.*\n.*HashAggregate.*partial_sum", plan
        )
    assert "struct<invoice_no:string,line_total:decimal(18,2)>" in find_table_scan(
        plan, "order_items"
    )


def test_null_and_date_filters_are_pushed_down(spark, tiny_dir):
    items_scan = find_table_scan(
        get_executed_plan(purchases.buyer_totals(read_shop(spark, tiny_dir))),
        "order_items",
    )
    assert all(
        f"IsNotNull({column})" in items_scan
        for column in purchases.LINE_NUMERIC_COLUMNS
    )
    assert "product_name" not in items_scan

    plan = get_executed_plan(sales.top_products(spark, tiny_dir))
    assert "GreaterThanOrEqual(invoice_date" in find_table_scan(plan, "shop_orders")
    assert "line_total" not in find_table_scan(plan, "order_items")


def test_scoring_is_a_projection_without_shuffle_or_python_udf(spark, tiny_dir):
    plan = get_executed_plan(segmentation.current_scores(spark, tiny_dir))
    assert not re.search("Exchange|Window|Join|Python", plan)


@pytest.mark.parametrize(
    "job",
    [
        segmentation.frequency_rank,
        segmentation.segments_within_country,
        insights.win_back_list,
    ],
)
def test_global_ranking_avoids_window_and_single_partition(spark, tiny_dir, job):
    assert not re.search(
        "Window|SinglePartition", get_executed_plan(job(spark, tiny_dir))
    )


def test_top_n_queries_limit_each_partition_first(spark, tiny_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        sales.customer_ranking(spark, tiny_dir)
    )
    for job in insights.top_products_by_segment, dashboard.customer_scatter_sample:
        assert re.search(
            "WindowGroupLimit.*Partial", get_executed_plan(job(spark, tiny_dir))
        )


def test_lines_are_semi_joined_to_order_batch_before_aggregation(spark, tiny_dir):
    shop = read_shop(spark, tiny_dir)
    plan = get_executed_plan(
        purchases.invoice_totals(narrowed_to(shop.items, shop.orders))
    )
    assert re.search(
        r"HashAggregate.*partial_sum.*\n.*BroadcastHashJoin.*LeftSemi", plan
    )


def test_bucketed_tables_avoid_shuffle_on_invoice_no(spark, tiny_dir):
    def create_bucketed_table(df, table_name):
        df.write.bucketBy(4, "invoice_no").saveAsTable(table_name)
        return spark.table(table_name)

    shop = read_shop(spark, tiny_dir)
    shop = Shop(
        shop.customers,
        create_bucketed_table(shop.orders, "orders"),
        create_bucketed_table(shop.items, "items"),
    )
    assert get_shuffle_keys(get_executed_plan(purchases.buyer_totals(shop))) == [
        "customer_id",
        "customer_id",
    ]
