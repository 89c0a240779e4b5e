"""Test sales reports, the customer profile and its derived tables against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from buyerlens.operators.profile import order_totals
from buyerlens.plans import profiles, quality, sales
from buyerlens.sources.tables import read_shop
from tests.shops import SMALL_SHOP
from tests.support import (
    order,
    collect_sorted_rows,
    stopped_before_writing,
    write_tables,
)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SMALL_SHOP)


def ids(report_df):
    return [row.customer_id for row in report_df.collect()]


def test_profile_keeps_customers_and_orders_without_lines(spark, shop_dir):
    profiles.customer_profile(spark, shop_dir, view="by_hand")
    profile_df = spark.sql("SELECT * EXCEPT (country, last_order_date) FROM by_hand")
    assert collect_sorted_rows(profile_df) == [
        (1, 30, 2, Decimal("109.85"), Decimal("54.93")),
        (2, 29, 1, Decimal("65.00"), Decimal("65.00")),
        (3, 365, 1, Decimal("-10.00"), Decimal("-10.00")),
        (4, 11, 1, None, None),
        (5, None, 0, None, None),
    ]


def test_previews_respect_limit_and_as_of_date(spark, shop_dir):
    preview_df = profiles.profile_preview(
        spark, shop_dir, as_of=date(2011, 12, 1), limit=2
    )
    assert collect_sorted_rows(preview_df, "customer_id", "recency_days") == [
        (1, 0),
        (2, -1),
    ]
    assert collect_sorted_rows(sales.product_preview(spark, shop_dir, limit=1)) == [
        ("lamp", 2)
    ]


def test_fixed_scores(spark, shop_dir):
    scores = collect_sorted_rows(
        profiles.fixed_scores(spark, shop_dir), "customer_id", "rfm_score"
    )
    assert scores == [(1, 524), (2, 513), (3, 111), (4, 511), (5, 111)]


def test_top_n_reports_sort_nulls_last_and_break_ties_by_id(spark, shop_dir):
    assert ids(sales.top_customers(spark, shop_dir)) == [1, 2, 3, 4, 5]
    assert ids(sales.top_buyers(spark, shop_dir)) == [1, 2, 3, 4]
    assert ids(sales.customer_ranking(spark, shop_dir, limit=2)) == [1, 2]


def test_country_counts_include_non_buyers(spark, shop_dir):
    assert collect_sorted_rows(sales.country_revenue(spark, shop_dir)) == [
        ("UK", 2, Decimal("174.85"))
    ]
    assert (
        collect_sorted_rows(
            sales.country_revenue(spark, shop_dir, revenue_over=Decimal("174.85"))
        )
        == []
    )
    assert collect_sorted_rows(sales.country_customers(spark, shop_dir)) == [
        ("FR", 2),
        ("UK", 2),
    ]


def test_top_products_start_date_includes_midnight(spark, shop_dir):
    assert list(map(tuple, sales.top_products(spark, shop_dir).collect())) == [
        ("mug", 3, 5, pytest.approx(29.95 / 3)),
        ("lamp", 2, 2, 57.5),
    ]


def test_product_name_normalization_ignores_only_case_and_accents(spark, tmp_path):
    products = [
        ["ROSE", "Rosé", "Rose\u0301", "rose"],
        ["VIET", "Việt", "Vie\u0323\u0302t"],
        ["ΟΔΟΣ", "οδός"],
        *(
            [name]
            for name in ("rose ", "rose\u00a0", "rose\u200b", "ro-se", "ｒose", "")
        ),
    ]
    lines = [(None, name, 1, 1, 1) for spellings in products for name in spellings]
    normalized_df = sales.product_sales_folded(
        spark, write_tables(tmp_path, order_items=lines)
    )
    expected = sorted((spellings[0], len(spellings)) for spellings in products)
    assert collect_sorted_rows(normalized_df, "product_name", "spellings") == expected


def test_average_is_per_invoice_and_guests_are_grouped_as_one_buyer(spark, shop_dir):
    average = collect_sorted_rows(sales.average_invoice_total(spark, shop_dir))
    assert average == [(5, Decimal("344.85"), pytest.approx(68.97))]
    assert ids(sales.customers_above_average(spark, shop_dir)) == [1]
    assert set(ids(sales.buyers_above_average(spark, shop_dir))) == {1, None}
    assert ids(sales.buyers_over_threshold(spark, shop_dir)) == [None, 1]


def test_total_equal_to_mean_stays_in_lower_tier(spark, tmp_path):
    totals = dict(enumerate([-4, 0, 0, 4, 6, 8, 14]))
    shop_dir = write_tables(
        tmp_path,
        shop_customers=[(key, None) for key in totals],
        shop_orders=[order(key, key, None) for key in totals],
        order_items=[(key, None, None, None, total) for key, total in totals.items()],
    )
    tiers = collect_sorted_rows(
        sales.spend_tiers(spark, shop_dir), "customer_id", "tier"
    )
    assert [tier for _, tier in tiers] == [0, 0, 0, 0, 1, 1, 2]


def test_batch_output_matches_individual_reports_and_is_overwritten_on_rerun(
    spark, shop_dir, out
):
    empty_report_options = {"customer_limit": 0, "since": date(2020, 1, 1)}
    first_run_df = sales.sales_report_batch(
        spark, shop_dir, output_dir=out, **empty_report_options
    )
    assert ("top_products", 0, 0) in collect_sorted_rows(first_run_df)

    sales.sales_report_batch(spark, shop_dir, output_dir=out)

    for name in sales.CONTROL_COLUMNS:
        job = getattr(sales, name, None) or getattr(profiles, name)
        assert collect_sorted_rows(
            spark.read.parquet(f"{out}/{name}")
        ) == collect_sorted_rows(job(spark, shop_dir))


def test_score_updates_apply_to_stored_table_and_are_idempotent(spark, shop_dir, out):
    expected = [(1, 5, 1, 1), (5, 1, 2, 2), (99, 3, 3, 3)]
    assert (
        collect_sorted_rows(
            profiles.refresh_recency_scores(spark, shop_dir, output_dir=out)
        )
        == expected
    )
    with stopped_before_writing("stored_scores"):
        profiles.stored_scores_upsert(spark, shop_dir, output_dir=out)
    assert (
        collect_sorted_rows(
            profiles.refresh_recency_scores(spark, shop_dir, output_dir=out)
        )
        == expected
    )

    first_upsert = collect_sorted_rows(
        profiles.stored_scores_upsert(spark, shop_dir, output_dir=out)
    )
    second_upsert = collect_sorted_rows(
        profiles.stored_scores_upsert(spark, shop_dir, output_dir=out)
    )

    assert [row[4] for row in first_upsert] == [
        "updated",
        *["inserted"] * 3,
        "updated",
        "kept",
    ]
    assert [row[4] for row in second_upsert] == [*["updated"] * 5, "kept"]
    assert [row[:4] for row in second_upsert] == [row[:4] for row in first_upsert]


def test_incremental_profile_resumes_from_first_uncommitted_load(spark, tiny_dir, out):
    with stopped_before_writing("profile", version=2):
        profiles.incremental_customer_profile(spark, tiny_dir, output_dir=out)
    table = profiles.profile_table(spark, out)
    shop = read_shop(spark, tiny_dir)
    order_totals_df = order_totals(shop.orders, shop.items)
    assert table.last_version() == 1

    profiles.merge_load_into_profile(table, 1, order_totals_df, shop.customers)
    with pytest.raises(ValueError):
        profiles.merge_load_into_profile(table, 3, order_totals_df, shop.customers)
    resumed_df = profiles.incremental_customer_profile(spark, tiny_dir, output_dir=out)

    columns = ("customer_id", "last_order_date", "frequency", "monetary_value")
    recomputed_df = profiles.customer_profile(spark, tiny_dir)
    assert collect_sorted_rows(resumed_df, *columns) == collect_sorted_rows(
        recomputed_df, *columns
    )


def test_quality_checks_accept_custom_rules_and_return_full_orphan_rows(
    spark, shop_dir
):
    not_null_rules = [
        quality.NotNull("order_items", ["quantity", "line_total"], row_key="invoice_no")
    ]
    nulls_df = quality.null_violations(spark, shop_dir, not_null_rules)
    assert collect_sorted_rows(nulls_df) == [("order_items", "quantity", "b1", 1)]

    unique_rules = [quality.Unique("order_items", ["product_name", "quantity"])]
    duplicates_df = quality.key_violations(spark, shop_dir, unique_rules)
    assert collect_sorted_rows(duplicates_df) == [("order_items", "lamp|1", 2)]

    foreign_key = {
        "table": "stored_scores",
        "column": "customer_id",
        "parent": "shop_customers",
    }
    assert collect_sorted_rows(
        quality.orphan_details(spark, shop_dir, **foreign_key)
    ) == [(99, 3, 3, 3)]
