"""Test RFM metrics, scores and segments against hand-computed results."""

from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit

from buyerlens.functions.numbers import convert_currency, sum_money
from buyerlens.functions.scores import DEFAULT_THRESHOLDS, Thresholds, segment_label
from buyerlens.operators import dashboard, rfm
from buyerlens.plans import segmentation
from buyerlens.sources.tables import create_local_df
from tests.shops import SMALL_SHOP
from tests.support import collect_sorted_rows, write_tables

# Inputs: ID, recency, frequency and spend. Expected: RFM score, segment, segment on a 1-5 recency
# scale, and fixed-threshold score. IDs 1-4 and IDs 9-10 are ties that span a frequency bin edge.
TWELVE_CUSTOMER_SCORES = [
    (1, 0, 1, "19.99", "611", "Others", "Others", 511),
    (2, 200, 1, "20.00", "211", "Others", "Others", 112),
    (3, 61, 1, "5.00", "411", "Others", "Others", 311),
    (4, 30, 1, "49.99", "622", "Potential Loyalists", "Potential Loyalists", 512),
    (5, 120, 2, "50.00", "322", "At Risk", "Hibernating", 223),
    (6, 31, 2, "99.99", "533", "Loyal Customers", "Loyal Customers", 423),
    (7, 121, 3, "100.00", "234", "Hibernating", "Hibernating", 134),
    (8, 91, 3, "149.99", "344", "Loyal Customers", "Cant Lose Them", 234),
    (9, 300, 4, "150.00", "245", "Cant Lose Them", "Cant Lose Them", 145),
    (10, 90, 4, "75.00", "453", "Champions", "Loyal Customers", 343),
    (11, 60, 5, "300.00", "555", "Champions", "Champions", 455),
    (12, 5, 6, "500.00", "655", "Champions", "Champions", 555),
]


@pytest.fixture
def twelve(spark):
    rows = [(*row[:3], Decimal(row[3])) for row in reversed(TWELVE_CUSTOMER_SCORES)]
    schema = "customer_id bigint, recency int, frequency bigint, monetary decimal(28,8)"
    return create_local_df(spark, rows, schema)


def test_metrics_count_whole_days_and_complete_lines(spark, tmp_path):
    metrics_df = segmentation.rfm_metrics(spark, write_tables(tmp_path, **SMALL_SHOP))
    assert collect_sorted_rows(
        metrics_df, "customer_id", "recency", "frequency", "num_orders", "monetary"
    ) == [
        (1, 0, 3, 2, Decimal("127.426")),
        (2, 0, 1, 1, Decimal("63.8")),
        (3, 335, 1, 1, Decimal("-11.6")),
    ]


def test_quintile_scores_and_segments(twelve):
    scores = collect_sorted_rows(
        rfm.quintile_scores(twelve), "customer_id", "rfm_score", "segment"
    )
    assert scores == [(row[0], row[4], row[5]) for row in TWELVE_CUSTOMER_SCORES]


def test_recency_scores_from_one_to_five(twelve):
    scores_df = rfm.quintile_scores(twelve, rfm.ScoringConfig(recency_top=5))
    assert collect_sorted_rows(scores_df, "customer_id", "segment") == [
        (row[0], row[6]) for row in TWELVE_CUSTOMER_SCORES
    ]


def test_groups_are_scored_independently(twelve):
    metrics_df = twelve.withColumnRenamed("monetary", "spend")
    single_customer_df = metrics_df.filter("customer_id = 9").withColumn(
        "country", lit("x")
    )
    combined_df = metrics_df.unionByName(single_customer_df, allowMissingColumns=True)
    scores_df = rfm.score_within_groups(combined_df, ["country"])
    assert collect_sorted_rows(scores_df, "country", "customer_id", "rfm_score") == [
        ("x", 9, "611"),
        *((None, row[0], row[4]) for row in TWELVE_CUSTOMER_SCORES),
    ]


def test_segment_label_for_every_recency_frequency_pair(spark):
    high_r_labels = [
        "Others",
        "Potential Loyalists",
        "Loyal Customers",
        "Champions",
        "Champions",
    ]
    mid_r_labels = [
        "Others",
        "At Risk",
        "Loyal Customers",
        "Loyal Customers",
        "Loyal Customers",
    ]
    low_r_labels = [
        "Others",
        "Hibernating",
        "Hibernating",
        "Cant Lose Them",
        "Cant Lose Them",
    ]
    grid_df = create_local_df(spark, product(range(1, 7), range(1, 6)), "r int, f int")
    actual = collect_sorted_rows(
        grid_df.withColumn("segment", segment_label(col("r"), col("f")))
    )
    assert [
        segment for *_, segment in actual
    ] == low_r_labels * 2 + mid_r_labels + high_r_labels * 3


def test_fixed_scores_on_every_boundary_as_column_and_in_sql(spark, twelve):
    DEFAULT_THRESHOLDS.register(spark, "score_of")
    scores_df = twelve.select(
        "customer_id",
        DEFAULT_THRESHOLDS.rfm_score("recency", "frequency", "monetary"),
        expr("score_of(recency, frequency, monetary)"),
    )
    assert collect_sorted_rows(scores_df) == [
        (row[0], row[7], row[7]) for row in TWELVE_CUSTOMER_SCORES
    ]
    edge_cases_df = spark.sql(
        "SELECT score_of(NULL, NULL, NULL), score_of(-3, 0, 19.995)"
    )
    assert collect_sorted_rows(edge_cases_df) == [(111, 512)]


def test_thresholds_are_configurable_and_must_be_ordered(twelve):
    strict_thresholds = Thresholds(
        max_recency_days=(1, 2, 3, 5), min_spend=(900, 800, 500, 0.5)
    )
    top_customer_df = twelve.filter("customer_id = 12")
    assert collect_sorted_rows(
        top_customer_df, strict_thresholds.rfm_score("recency", "frequency", "monetary")
    ) == [(253,)]
    with pytest.raises(ValueError):
        Thresholds(min_orders=(2, 3, 4, 5))


def test_sum_money_is_exact_for_small_and_large_amounts(spark):
    magnitudes = [
        "0.01",
        "999999.99",
        "1000000.00",
        "1000000.01",
        "9999999999999999.99",
    ]
    amounts = [
        None,
        *(sign * Decimal(magnitude) for magnitude in magnitudes for sign in (1, -1)),
    ]
    rows = [
        (group_id, amount)
        for group_id, group in enumerate(product(amounts, repeat=3))
        for amount in group
    ]
    grouped = create_local_df(spark, rows, "n int, amount decimal(18,2)").groupBy("n")
    assert collect_sorted_rows(grouped.agg(sum_money("amount"))) == collect_sorted_rows(
        grouped.sum("amount")
    )


def test_currency_conversion_preserves_precision(spark):
    amounts_df = spark.sql("SELECT CAST(123456789012345.67 AS DECIMAL(28,2)) AS amount")
    converted_df = amounts_df.select(
        convert_currency(col("amount"), Decimal("14680.208701"))
    )
    assert collect_sorted_rows(converted_df) == [
        (Decimal(f"{12345678901234567 * 14680208701}e-8"),)
    ]


def test_headline_figures_for_all_single_and_unmatched_segments(twelve):
    totals_df = dashboard.segment_totals(rfm.quintile_scores(twelve))
    figures_df = dashboard.headline_figures(
        totals_df, ["all", "Champions", "champions", None]
    )
    assert collect_sorted_rows(
        figures_df, "choice", "num_customers", "recency_label", "revenue_label"
    ) == [
        ("Champions", 3, "51.7d", "€292"),
        ("all", 12, "92.4d", "€127"),
        ("champions", 0, None, None),
        (None, 0, None, None),
    ]
