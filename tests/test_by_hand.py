"""Check jobs against results calculated by hand from their requirements, independently of the SQL.

In the small shop, customer 1 is in Champions (RFM 655), 2 in Others (613) and 3 in Loyal Customers
(431). From mid-year until December, only 1 (Champions) and 3 (Others) had a purchase history.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from buyerlens.plans import (
    dashboard,
    insights,
    loyalty,
    quality,
    sales,
    segmentation,
    tagging,
)
from tests.shops import SMALL_SHOP
from tests.support import order, collect_sorted_rows, write_tables

CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
OTHERS = "Others"

SMALL_SHOP_RESULTS = {
    insights.segment_migration: [
        (CHAMPIONS, CHAMPIONS, 1, 100),
        ("New", OTHERS, 1, 100),
        (OTHERS, LOYAL, 1, 100),
    ],
    insights.segment_changes: [(2, "New", OTHERS), (3, OTHERS, LOYAL)],
    insights.segment_backtest: [
        (CHAMPIONS, 1, 1, 100, 29.85, 29.85),
        (OTHERS, 1, 0, 0, 0, 0),
    ],
    dashboard.segment_actions: [
        (CHAMPIONS, 1, 100 / 3, "Récompenser"),
        (LOYAL, 1, 100 / 3, "Fidéliser"),
        (OTHERS, 1, 100 / 3, "Ignorer"),
    ],
    insights.segments_by_country: [
        ("FR", LOYAL, 1, -11.6, 100),
        ("UK", CHAMPIONS, 1, 127.426, 50),
        ("UK", OTHERS, 1, 63.8, 50),
    ],
    insights.segments_by_tag: [
        ("Nouveau", LOYAL, 1, -11.6, 335),
        ("Premium", CHAMPIONS, 1, 127.426, 0),
        ("Régulier", OTHERS, 1, 63.8, 0),
        ("VIP", CHAMPIONS, 1, 127.426, 0),
    ],
    insights.top_products_by_segment: [(CHAMPIONS, 1, "mug", 2, 1)],
    insights.score_method_agreement: [
        *[("f", 1, 1, 1), ("f", 3, 1, 1), ("f", 5, 2, 1), ("f", None, 1, 2)],
        *[("m", 1, 1, 1), ("m", 3, 3, 1), ("m", 5, 4, 1), ("m", None, 1, 2)],
        *[("r", 4, 1, 1), ("r", 6, 5, 2), ("r", None, 1, 1), ("r", None, 5, 1)],
    ],
    insights.customer_overview: [
        (
            1,
            "UK",
            datetime(2011, 12, 1, 23),
            2,
            109.85,
            524,
            "655",
            CHAMPIONS,
            ["Premium", "VIP"],
        ),
        (2, "UK", datetime(2011, 12, 2, 10), 1, 65, 513, "613", OTHERS, ["Régulier"]),
        (
            3,
            "FR",
            datetime(2010, 12, 31, 23, 59),
            1,
            -10,
            111,
            "431",
            LOYAL,
            ["Nouveau"],
        ),
        (4, "FR", datetime(2011, 12, 20, 9), 1, None, 511, None, None, []),
        (5, "DE", None, 0, None, 111, None, None, ["Inactif"]),
    ],
    sales.revenue_concentration: [
        (1, 109.85, 1, 109.85, 10985 / 164.85),
        (2, 65, 2, 174.85, 17485 / 164.85),
        (3, -10, 3, 164.85, 100),
    ],
}


def assert_rows(df, expected):
    def round_row(row):
        return [
            round(float(v), 9) if isinstance(v, Decimal | float) else v for v in row
        ]

    assert list(map(round_row, collect_sorted_rows(df))) == list(
        map(round_row, expected)
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SMALL_SHOP)


def write_shop_tables(data_dir, purchases, **tables):
    """Write a shop with three customers and one single-line order per (time, amount) purchase."""
    rows = [
        (customer_id, *purchase)
        for customer_id, history in purchases.items()
        for purchase in history
    ]
    return write_tables(
        data_dir,
        shop_customers=[(1, None), (2, None), (3, None)],
        shop_orders=[
            order(n, customer_id, invoice_date)
            for n, (customer_id, invoice_date, _) in enumerate(rows)
        ],
        order_items=[
            (n, "mug", 1, amount, amount) for n, (*_, amount) in enumerate(rows)
        ],
        **tables,
    )


@pytest.mark.parametrize("job", SMALL_SHOP_RESULTS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows_for_small_shop(spark, shop_dir, job):
    assert_rows(job(spark, shop_dir), SMALL_SHOP_RESULTS[job])


def test_insights_can_read_scores_from_csv(spark, shop_dir, out, tmp_path):
    segmentation.customer_segments(spark, shop_dir, output_dir=out)
    no_sales_dir = write_tables(tmp_path / "shop", **{**SMALL_SHOP, "order_items": []})
    for job in insights.segments_by_country, insights.segments_by_tag:
        result_df = job(spark, no_sales_dir, scores_csv=f"{out}/scores_csv")
        assert_rows(result_df, SMALL_SHOP_RESULTS[job])


def test_forecast_migrates_others_to_loyal_and_retains_loyal_customers(spark, shop_dir):
    forecast_df = insights.segment_share_forecast(spark, shop_dir)
    future_rows = [
        (step, *size) for step in range(1, 9) for size in ((CHAMPIONS, 1), (LOYAL, 2))
    ]
    expected = [(0, CHAMPIONS, 1), (0, LOYAL, 1), (0, OTHERS, 1), *future_rows]
    assert_rows(forecast_df.filter("expected_customers > 0"), expected)
    assert forecast_df.count() == 63


def test_cohort_retention_and_purchase_intervals(spark, tmp_path):
    purchases = {
        1: [
            ("2010-12-31 01:00", 1),
            ("2010-12-31 23:00", 2),
            ("2011-01-01", 4),
            ("2011-01-04", 8),
        ],
        2: [("2010-12-01", 32), ("2011-02-01", -5)],
        3: [("2011-01-15", 64), (None, 128)],
    }
    purchases[1].append(("2011-02-05", 16))
    shop_dir = write_shop_tables(tmp_path, purchases)
    december = date(2010, 12, 1)
    assert_rows(
        loyalty.cohort_retention(spark, shop_dir),
        [
            (december, 0, 2, 35, 2, 100),
            (december, 1, 1, 12, 2, 50),
            (december, 2, 2, 11, 2, 100),
            (date(2011, 1, 1), 0, 1, 64, 1, 100),
        ],
    )
    expected_intervals = [
        (1, 4, (1 + 3 + 32) / 3, 3, 32),
        (2, 2, 62, 62, 62),
        (3, 1, None, None, None),
    ]
    assert_rows(loyalty.purchase_intervals(spark, shop_dir), expected_intervals)


def test_uplift_window_includes_start_and_excludes_end(spark, tmp_path):
    purchases = {
        1: [("2010-02-28 23:59", 100), ("2010-03-01", 10), ("2010-03-31", 1000)],
        2: [("2010-03-30 23:59", 34), ("2010-03-05", -4)],
    }
    contacts = [
        *[(1, 1, "2010-03-01", False, 1)] * 2,
        (2, 2, "2010-03-01", False, None),
        (3, 3, "2010-03-01", True, 9),
        (4, 2, "2010-03-06", True, 0),
        (5, 2, "2010-03-01", None, 1),
        (6, 99, "2010-03-01", False, 1),
        (7, 1, "2011-02-01", False, 3),
    ]
    shop_dir = write_shop_tables(tmp_path, purchases, campaign_contacts=contacts)
    # New customers' outcomes are 10 and 30 in the treatment group, 0 and 34 in the control group.
    assert_rows(
        insights.campaign_uplift(spark, shop_dir),
        [
            (CHAMPIONS, 1, 0, 0, None, None, None, 3),
            ("New", 2, 2, 20, 17, 3, (200 / 2 + 578 / 2) ** 0.5, 1),
        ],
    )


def test_audit_reports_first_failed_check_and_mismatches_skip_null_amounts(
    spark, tmp_path
):
    shop_dir = write_tables(
        tmp_path,
        shop_customers=[(1, None)],
        shop_orders=[
            *(order("guest", None, None), order("stranger", 2, None)),
            *(order("undated", 1, None), order("fine", 1, "2011-01-01")),
        ],
        order_items=[
            (None, "a", 1, 1, 1),
            ("lost", "a", -2, "1.01", -2),
            ("guest", "a", None, 1, 4),
            ("stranger", "a", 1, 1, None),
            ("undated", "a", 1, None, 8),
            ("fine", "a", None, 1, 16),
            *[("fine", None, 3, 10, 32)] * 2,
        ],
    )
    assert_rows(
        quality.cleaning_audit(spark, shop_dir),
        [
            *[("guest", 1, 4), ("incomplete", 1, 16), ("kept", 2, 64)],
            *[("no_date", 1, 8), ("no_order", 2, -1), ("unknown_customer", 1, 0)],
        ],
    )
    mismatches = [
        *[("fine", None, 3, 10, 32, 2)] * 2,
        ("lost", "a", -2, 1.01, -2, 0.02),
    ]
    assert_rows(quality.line_total_mismatches(spark, shop_dir), mismatches)


def test_tag_overlap(spark, tmp_path):
    customers_by_tag = {1: [1, 2, 3], 2: [2, 3, 4, 5], 3: [5], 9: [1, 2]}
    links = [
        (customer, tag)
        for tag, customers in customers_by_tag.items()
        for customer in customers
    ]
    shop_dir = write_tables(
        tmp_path, shop_tags=[(1, "z"), (2, "y"), (3, "x")], customer_tags=links
    )
    expected = [("y", "x", 4, 1, 1, 1 / 4), ("z", "y", 3, 4, 2, 2 / 5)]
    assert_rows(tagging.tag_overlap(spark, shop_dir), expected)


def test_name_normalization_ignores_case_and_accents_but_keeps_vowel_and_voicing_marks(
    spark, tmp_path
):
    products = [
        ["Rosé", "ROSE", "rosé"],
        ["groß", "GROẞ"],
        ["バス", "バス"],
        *([name] for name in ("パス", "ハス", "कुल", "कल", "กิน", "กัน")),
    ]
    order_items = [("a", name, 1, 1, 1) for spellings in products for name in spellings]
    normalized_df = sales.product_sales_folded(
        spark, write_tables(tmp_path, order_items=order_items)
    )
    expected = sorted((min(spellings), len(spellings)) for spellings in products)
    assert collect_sorted_rows(normalized_df, "product_name", "spellings") == expected
