"""Check that incremental loads and micro-batches are correct and avoid scanning all history."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import count_if, expr

from buyerlens.operators.pruning import narrowed_to
from buyerlens.plans import profiles, tagging
from buyerlens.sources.tables import create_local_df, read_table
from buyerlens.streaming import customers, invoice_sums, sales
from tests.shops import SMALL_SHOP
from tests.support import (
    append_table_file,
    assert_matches_sql,
    order,
    get_executed_plan,
    collect_sorted_rows,
    get_job_sql,
    stopped_before_writing,
    write_tables,
)

PROFILE_COLUMNS = ("customer_id", "last_order_date", "frequency", "monetary_value")
HISTORICAL_ORDER_NUMBERS = range(100_000, 120_000)


def append_orders(shop_dir, order_numbers, loaded_at):
    append_table_file(
        shop_dir, "order_items", [(str(n), "mug", 1, 2, 2) for n in order_numbers]
    )
    append_table_file(
        shop_dir,
        "shop_orders",
        [order(n, n % 500, loaded_at, loaded_at) for n in order_numbers],
    )


@pytest.fixture
def large_shop(tmp_path, as_if_large):
    shop_dir = write_tables(
        tmp_path / "shop", shop_customers=[(i, "UK") for i in range(500)]
    )
    for start in range(0, len(HISTORICAL_ORDER_NUMBERS), 2000):
        append_orders(
            shop_dir, HISTORICAL_ORDER_NUMBERS[start : start + 2000], "2011-01-01"
        )
    return shop_dir


def get_scan_and_output_row_counts(pruned_df):
    """Return the large table's scanned row count (from plan metrics) and the output row count."""
    output_count = len(pruned_df.collect())
    node = pruned_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    while node.children().nonEmpty():
        node = node.children().head()
    return node.metrics().apply("numOutputRows").value(), output_count


@pytest.fixture
def costs(monkeypatch):
    """Record the (scanned, output) row counts each time a job prunes a large table."""
    row_counts = []

    def narrowed_to_spy(*args):
        pruned_df = narrowed_to(*args)
        row_counts.append(get_scan_and_output_row_counts(pruned_df))
        return pruned_df

    for module in customers, invoice_sums, profiles, tagging:
        monkeypatch.setattr(module, "narrowed_to", narrowed_to_spy)
    return row_counts


def test_pruning_skips_files_between_old_and_new_keys(spark, large_shop):
    keys = ["100001", "119998", "R7", "", None, *map(str, range(119_000, 119_200))]
    batch_df = create_local_df(spark, zip(keys), "invoice_no string")
    pruned_df = narrowed_to(read_table(spark, large_shop, "order_items"), batch_df)
    assert "hashpartitioning(invoice_no" not in get_executed_plan(pruned_df)
    assert get_scan_and_output_row_counts(pruned_df) == (4000, 202)
    assert narrowed_to(pruned_df, batch_df.limit(0)).isEmpty()


def test_pruning_has_no_false_negatives_for_large_key_sets(spark):
    ids_df = spark.range(-300_000, 300_000)
    pruned_df = narrowed_to(ids_df, ids_df.filter("id % 3 = 0"), "id")
    true_positives, false_positives = pruned_df.agg(
        *(count_if(expr(f"id % 3 {op} 0")) for op in ("=", "!="))
    ).first()
    assert true_positives == 200_000 and false_positives < 200


def test_incremental_load_scans_only_new_order_items(spark, large_shop, out, costs):
    profiles.incremental_customer_profile(spark, large_shop, output_dir=out)
    append_orders(large_shop, range(120_000, 120_050), "2012-01-01")
    stored_df = profiles.incremental_customer_profile(spark, large_shop, output_dir=out)
    assert costs[-1] == (50, 50)
    assert_matches_sql(
        stored_df, large_shop, get_job_sql(profiles.incremental_customer_profile)
    )


def test_incremental_order_items_batch_prunes_orders_scan(
    spark, large_shop, out, costs
):
    customers.stream_customer_totals(spark, large_shop, output_dir=out)
    append_orders(large_shop, range(120_000, 120_050), "2012-01-01")
    append_table_file(
        large_shop, "order_items", [("100000", "a very late line", 1, 9, 9)]
    )
    totals_df = customers.stream_customer_totals(spark, large_shop, output_dir=out)
    assert costs == [(2050, 51)]
    assert_matches_sql(
        totals_df, large_shop, get_job_sql(customers.stream_customer_totals)
    )


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (customers.stream_customer_segments, "frequency"),
        (sales.stream_daily_country_revenue, "revenue / 2"),
    ],
)
def test_incremental_orders_batch_does_not_reread_old_order_items(
    spark, large_shop, out, costs, job, count
):
    append_table_file(
        large_shop, "order_items", [("099999", "of a very late order", 1, 2, 2)]
    )
    job(spark, large_shop, output_dir=out)
    for processed_file in Path(large_shop, "order_items.parquet").iterdir():
        processed_file.write_text(
            "Corrupted on purpose: reading this again would fail."
        )
    append_orders(large_shop, range(120_000, 120_050), "2012-01-01")
    append_table_file(large_shop, "shop_orders", [order("099999", 1, "2010-01-01")])

    result_df = job(spark, large_shop, output_dir=out)

    scanned_count, output_count = costs[-1]
    assert output_count == 51 and scanned_count < len(HISTORICAL_ORDER_NUMBERS) / 4
    assert (
        result_df.selectExpr(f"sum({count})").first()[0]
        == len(HISTORICAL_ORDER_NUMBERS) + 51
    )


def test_tag_audience_aggregates_only_member_order_items(spark, large_shop, costs):
    append_table_file(large_shop, "shop_tags", [(1, "VIP")])
    append_table_file(large_shop, "customer_tags", [(7, 1)])
    audience_df = tagging.tag_audience(spark, large_shop, all_of=("VIP",), any_of=())
    assert collect_sorted_rows(audience_df, "customer_id", "monetary_value") == [
        (7, 80)
    ]
    assert costs[-1][1] == 40


def test_incremental_profile_handles_late_orders_boundary_changes_and_failures(
    spark, tmp_path, out
):
    shop_dir = write_tables(tmp_path / "shop", **SMALL_SHOP)

    def matches_recompute(**options):
        stored_df = profiles.incremental_customer_profile(
            spark, shop_dir, output_dir=out, **options
        )
        recomputed_df = profiles.customer_profile(spark, shop_dir)
        return collect_sorted_rows(stored_df, *PROFILE_COLUMNS) == collect_sorted_rows(
            recomputed_df, *PROFILE_COLUMNS
        )

    assert matches_recompute()
    append_orders(shop_dir, [501, 509], "2012-01-02")
    with stopped_before_writing("profile"):
        matches_recompute()
    assert matches_recompute()
    assert matches_recompute(
        load_boundaries=(date(2011, 7, 1), date(2011, 12, 1), date(2011, 12, 15))
    )
    append_table_file(shop_dir, "shop_customers", [(9, "known only after ordering")])
    assert matches_recompute()

    append_orders(shop_dir, [502], "2011-03-01")
    with pytest.raises(ValueError, match="rebuild"):
        matches_recompute()
    assert matches_recompute(rebuild=True)
    append_orders(shop_dir, [503], "2012-02-01")
    assert not matches_recompute(
        load_boundaries=(date(2012, 2, 1),), include_rest=False
    )
    assert matches_recompute(load_boundaries=(date(2012, 3, 1),), include_rest=False)
