"""Check that estimates and samples stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc, when

from buyerlens.operators import dashboard, sketches
from buyerlens.plans import dashboard as dashboard_jobs
from buyerlens.plans import estimates, loyalty, loyalty_sql, segmentation_sql
from buyerlens.sources.tables import create_local_df
from tests.shops import EDGE_CASE_SHOP
from tests.support import in_order, collect_sorted_rows, fetch_sql_rows, write_tables


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def data_dir(request, large_dir, tmp_path_factory):
    if request.param == "generated":
        return large_dir
    tables = EDGE_CASE_SHOP if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


def fraction_within_tolerance(estimated, exact, rel_tol, abs_tol):
    assert estimated.keys() == exact.keys()
    is_close = [
        abs(estimated[key] - n) <= max(rel_tol * n, abs_tol) for key, n in exact.items()
    ]
    return sum(is_close) / len(is_close) if is_close else 1


def test_approx_quintile_edges_within_rank_error(spark, data_dir):
    edges = collect_sorted_rows(estimates.approx_quintile_edges(spark, data_dir))
    for metric in ("recency", "frequency", "spend"):
        sql = f"SELECT {metric} FROM ({segmentation_sql.RFM_METRICS}) ORDER BY 1"
        values = [value for (value,) in fetch_sql_rows(data_dir, sql)]
        metric_edges = [row[1:] for row in edges if row[0] == metric]
        assert [quintile for quintile, *_ in metric_edges] == (
            [1, 2, 3, 4] if values else []
        )
        for quintile, num_rows, edge in metric_edges:
            assert num_rows == len(values) and edge in values
            assert bisect_left(values, edge) <= (quintile / 5 + 0.001) * num_rows + 1
            assert bisect_right(values, edge) >= (quintile / 5 - 0.001) * num_rows - 1


def test_approx_segments_have_exact_metrics_and_few_score_mismatches(spark, data_dir):
    estimated = collect_sorted_rows(estimates.approx_customer_segments(spark, data_dir))
    exact = in_order(fetch_sql_rows(data_dir, segmentation_sql.CUSTOMER_SEGMENTS))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for score_index in (4, 5, 6):
        num_mismatches = sum(
            a[score_index] != b[score_index]
            for a, b in zip(estimated, exact, strict=True)
        )
        assert num_mismatches <= 4 * (0.005 * len(exact) + 2)


@pytest.mark.parametrize("first_id", [0, 2**63 - 10**5])
def test_score_edges_within_rank_error_with_ties_and_large_ids(spark, first_id):
    num_rows, rng = 30_000, random.Random(0)
    rows = [
        (first_id + i, i, 1 if i % 10 < 7 else i % 50, Decimal(rng.randrange(10**9)))
        for i in range(num_rows)
    ]
    schema = "customer_id bigint, recency int, frequency bigint, monetary decimal(28,8)"
    scores = sketches.approx_scores(
        create_local_df(spark, rows, schema), 0.005
    ).collect()

    for sort_key, get_bin in (
        (lambda row: row.recency, lambda row: 6 - row.r_score),
        (lambda row: (row.frequency, row.customer_id), lambda row: row.f_score - 1),
        (lambda row: row.monetary, lambda row: row.m_score - 1),
    ):
        bins = [get_bin(row) for row in sorted(scores, key=sort_key)]
        assert bins == sorted(bins)
        for quintile in range(1, 5):
            assert bins.index(quintile) / num_rows == pytest.approx(
                quintile / 5, abs=0.005
            )


def test_approx_product_buyers_within_tolerance(spark, data_dir):
    estimated = collect_sorted_rows(estimates.approx_product_buyers(spark, data_dir))
    sql = """
        SELECT product_name, count(*), count(DISTINCT customer_id)
        FROM order_items JOIN shop_orders USING (invoice_no) JOIN shop_customers USING (customer_id)
        WHERE product_name IS NOT NULL GROUP BY product_name
    """
    buyer_counts = [
        {row[:2]: row[2] for row in rows}
        for rows in (estimated, fetch_sql_rows(data_dir, sql))
    ]
    assert fraction_within_tolerance(*buyer_counts, 0.05, 2) >= 0.99
    assert fraction_within_tolerance(*buyer_counts, 0.15, 3) == 1
    assert all(count >= 1 for count in buyer_counts[0].values())


def assert_heavy_hitters(heavy_hitters, counts, min_share, max_error):
    total = counts.total()
    reported_names = {name for name, *_ in heavy_hitters}
    assert {
        name for name, count in counts.items() if count >= min_share * total
    } <= reported_names
    for name, estimate, total_lines in heavy_hitters:
        assert total_lines == total
        assert counts[name] >= (min_share - max_error) * total
        assert abs(estimate - counts[name]) <= max_error * total


def test_approx_top_products_finds_heavy_hitters(spark, data_dir, as_if_large):
    names = fetch_sql_rows(data_dir, "SELECT product_name FROM order_items")
    counts = Counter(name for (name,) in names if name is not None)
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_top_products(spark, data_dir)),
        counts,
        0.005,
        0.001,
    )


def test_approx_top_products_near_threshold_with_long_tail(spark):
    name_col = (
        when(col("id") % 50 == 0, "spread out")
        .when((col("id") < 8000) & (col("id") % 2 == 1), "early")
        .when(col("id") % 102 == 2, "too rare")
        .otherwise(col("id").cast("string"))
    )
    items_df = spark.range(200_000, numPartitions=6).select(
        name_col.alias("product_name")
    )
    counts = Counter(row.product_name for row in items_df.collect())
    assert counts["spread out"] == counts["early"] == 4000
    assert_heavy_hitters(
        collect_sorted_rows(sketches.approx_top_products(items_df, 0.02, 0.01)),
        counts,
        0.02,
        0.01,
    )


def test_approx_active_customers_within_tolerance(spark, data_dir, as_if_large):
    estimated = collect_sorted_rows(estimates.approx_active_customers(spark, data_dir))
    exact = fetch_sql_rows(data_dir, loyalty_sql.ACTIVE_CUSTOMERS)
    counts = [{row[:2]: row[2] for row in rows} for rows in (estimated, exact)]
    assert fraction_within_tolerance(*counts, 0.03, 2) >= 0.95
    assert fraction_within_tolerance(*counts, 0.08, 3) == 1
    assert all(counts[0][key] == 0 for key, count in counts[1].items() if count == 0)


def test_approx_active_customers_is_exact_at_low_cardinality_for_any_window(
    spark, tiny_dir
):
    options = {
        "first_day": date(2009, 12, 1),
        "last_day": date(2010, 6, 1),
        "windows": (0, 1, 7),
    }
    estimated_df = estimates.approx_active_customers(spark, tiny_dir, **options)
    assert collect_sorted_rows(estimated_df) == collect_sorted_rows(
        loyalty.active_customers(spark, tiny_dir, **options)
    )


def test_scatter_sample_is_representative_of_each_segment(spark, data_dir):
    sample = collect_sorted_rows(
        dashboard_jobs.customer_scatter_sample(spark, data_dir)
    )
    columns = "customer_id, segment, recency, monetary, 3 * frequency"
    population = fetch_sql_rows(
        data_dir, f"SELECT {columns} FROM ({segmentation_sql.CUSTOMER_SEGMENTS})"
    )
    assert len({row[:5] for row in sample} & set(population)) == len(sample)
    for segment in {row[1] for row in population}:
        sampled_rows, segment_rows = (
            [row for row in rows if row[1] == segment] for rows in (sample, population)
        )
        assert len(sampled_rows) == min(500, len(segment_rows))
        assert {row[5] for row in sampled_rows} == {
            len(segment_rows) / len(sampled_rows)
        }
        for index in (0, 2, 3):
            sampled_values, all_values = (
                sorted(row[index] for row in rows)
                for rows in (sampled_rows, segment_rows)
            )
            cdf_diffs = (
                bisect_right(sampled_values, value) / len(sampled_values)
                - bisect_right(all_values, value) / len(all_values)
                for value in all_values
            )
            assert max(map(abs, cdf_diffs)) <= 0.12


def test_sample_depends_on_seed_not_row_order(spark):
    customers_df = spark.range(5000).selectExpr(
        "id AS customer_id", "string(id % 2) AS segment"
    )
    shuffled_df = customers_df.orderBy(desc("customer_id")).repartition(3)
    sample = collect_sorted_rows(dashboard.sample_per_segment(customers_df, 20, seed=1))
    assert (
        collect_sorted_rows(dashboard.sample_per_segment(shuffled_df, 20, seed=1))
        == sample
    )
    assert (
        collect_sorted_rows(dashboard.sample_per_segment(customers_df, 20, seed=2))
        != sample
    )
