"""Test the segmentation job's table and CSV export, and the downstream dashboard and history."""

import csv
import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from buyerlens.functions.display import format_days, format_euros, segment_color
from buyerlens.plans import dashboard, insights, segmentation
from buyerlens.sources.scores import SCORE_COLUMNS, read_scores_csv
from buyerlens.sources.tables import create_local_df
from tests.shops import SMALL_SHOP
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture
def shop_dir(tmp_path):
    return write_tables(tmp_path / "shop", **SMALL_SHOP)


def read_exported_records(output_dir):
    records = []
    for part_file in Path(output_dir, "scores_csv").glob("*.csv"):
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == SCORE_COLUMNS
        records += rows
    return sorted(records)


def test_job_writes_table_and_csv_and_logs_summary(spark, shop_dir, out, caplog):
    with caplog.at_level(logging.INFO, "buyerlens"):
        segmentation.customer_segments(
            spark, shop_dir, output_dir=out, table="first_scores"
        )

    scores_df = spark.table("first_scores")
    assert scores_df.columns == [*SCORE_COLUMNS, "created_at"]
    assert collect_sorted_rows(
        scores_df.filter("created_at IS NOT NULL"), "customer_id", "monetary"
    ) == [
        ("1", Decimal("127.43")),
        ("2", Decimal("63.80")),
        ("3", Decimal("-11.60")),
    ]
    assert (
        read_exported_records(out)[0]
        == "1 0 3 127.42600000 6 5 5 655 Champions".split()
    )
    assert "Loaded 5 lines" in caplog.messages
    assert "Champions: 1 customers" in caplog.messages


def test_small_amounts_are_exported_without_scientific_notation(spark, shop_dir, out):
    segmentation.customer_segments(spark, shop_dir, output_dir=out, rate=Decimal(0))
    assert {record[3] for record in read_exported_records(out)} == {"0.00000000"}


def test_rerun_overwrites_all_previous_output(spark, shop_dir, out):
    segmentation.customer_segments(spark, shop_dir, output_dir=out)
    Path(out, "scores_csv", "part-left-by-a-stopped-run.csv").write_text(
        "customer_id\n1\n"
    )

    segmentation.customer_segments(
        spark, shop_dir, output_dir=out, before=date(2011, 7, 1)
    )

    scores_df = spark.table(segmentation.default_table_name(out))
    assert collect_sorted_rows(scores_df, "customer_id", "frequency") == [
        ("1", 2),
        ("3", 1),
    ]
    assert [record[0] for record in read_exported_records(out)] == ["1", "3"]


def test_decimal_overflow_raises_and_leaves_table_unchanged(spark, shop_dir, out):
    options = {"output_dir": out, "table": "narrow_scores", "money_digits": 5}
    segmentation.customer_segments(spark, shop_dir, **options)
    with pytest.raises(ValueError, match="decimal"):
        segmentation.customer_segments(spark, shop_dir, **options, rate=Decimal(10))
    stored_df = spark.table("narrow_scores").select("monetary")
    assert stored_df.dtypes == [("monetary", "decimal(5,2)")]
    assert collect_sorted_rows(stored_df)[-1] == (Decimal("127.43"),)


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    swapped_columns = ["recency", "customer_id", *SCORE_COLUMNS[2:]]
    (tmp_path / "scores.csv").write_text(
        ",".join(swapped_columns) + "\n0,1,3,1.5,6,5,5,655,Champions\n"
    )
    with pytest.raises(Exception, match="header"):
        read_scores_csv(spark, str(tmp_path)).collect()


def test_dashboard_outputs_are_keyed_by_filter_choice_and_overwritten(
    spark, shop_dir, out
):
    options = {"scores_csv": f"{out}/scores_csv", "output_dir": out}
    for cutoff in (None, date(2011, 7, 1)):
        segmentation.customer_segments(spark, shop_dir, output_dir=out, before=cutoff)
        dashboard.dashboard_refresh(spark, "unused", **options)

    def read_output(name, *columns):
        return collect_sorted_rows(spark.read.parquet(f"{out}/{name}"), *columns)

    assert read_output("segment_counts") == [
        ("Champions", "Champions", 1, 100.0, "#2E7D32"),
        ("Others", "Others", 1, 100.0, "#BDBDBD"),
        ("all", "Champions", 1, 50.0, "#2E7D32"),
        ("all", "Others", 1, 50.0, "#BDBDBD"),
    ]
    assert read_output("segment_revenue", "choice", "revenue")[2:] == [
        ("all", Decimal("-11.6")),
        ("all", Decimal("92.8")),
    ]
    assert read_output("customer_points", "segment", "marker_size") == [
        ("Champions", 6),
        ("Others", 3),
    ]
    assert len(read_output("headline_figures")) == 8


def test_segment_filter_matches_exactly_and_applies_before_aggregation(
    spark, shop_dir, out
):
    segmentation.customer_segments(spark, shop_dir, output_dir=out)

    def run_with_filter(job, choice):
        return collect_sorted_rows(
            job(spark, "unused", scores_csv=f"{out}/scores_csv", choice=choice)
        )

    row_counts = {"all": 3, "Champions": 1, "champions": 0, "Champions ": 0, None: 0}
    assert {
        choice: len(run_with_filter(dashboard.segment_members, choice))
        for choice in row_counts
    } == row_counts
    assert run_with_filter(dashboard.segment_distribution, "Champions") == [
        ("Champions", 1, 100.0)
    ]


def test_labels_round_half_to_even(spark):
    numbers_df = create_local_df(
        spark, zip([0.25, 0.35, 2.5, 3.5, -2.6, 12345678.0]), "x double"
    )
    labels = numbers_df.select(format_days(col("x")), format_euros(col("x"))).collect()
    assert list(map(tuple, labels)) == [
        ("0.2d", "€0"),
        ("0.4d", "€0"),
        ("2.5d", "€2"),
        ("3.5d", "€4"),
        ("-2.6d", "€-3"),
        ("12345678.0d", "€12345678"),
    ]


def test_unknown_segment_gets_default_color(spark):
    assert collect_sorted_rows(spark.range(1), segment_color(lit("Other"))) == [
        ("#95a5a6",)
    ]


def test_reprocessing_a_cutoff_overwrites_only_its_snapshot(
    spark, shop_dir, out, tmp_path
):
    january = date(2011, 1, 1)
    june = date(2011, 6, 1)
    december = date(2011, 12, 31)
    insights.segment_history(
        spark, shop_dir, output_dir=out, cutoffs=(january, june, december)
    )
    corrected_tables = {
        **SMALL_SHOP,
        "shop_customers": SMALL_SHOP["shop_customers"][:2],
    }
    corrected_dir = write_tables(tmp_path / "corrected", **corrected_tables)

    history_df = insights.segment_history(
        spark, corrected_dir, output_dir=out, cutoffs=(january, december)
    )

    assert collect_sorted_rows(history_df, "cutoff", "customer_id") == [
        (june, 1),
        (june, 3),
        (december, 1),
        (december, 2),
    ]
