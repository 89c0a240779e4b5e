"""Tables for the segment dashboard: KPIs, chart data and campaign lists.

Each job reads the CSV export at ``scores_csv``, or computes the scores if it is omitted.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerlens.functions.display import segment_color
from buyerlens.operators import dashboard
from buyerlens.operators.dashboard import ALL
from buyerlens.operators.rfm import IDENTITY_RATE
from buyerlens.plans.segmentation import current_scores, read_or_compute_scores
from buyerlens.sources.outputs import overwrite_outputs
from buyerlens.sources.scores import read_scores_csv, write_scores_csv
from buyerlens.sources.scratch import resolve_output_folder, scratch_path, scratch_scope


def _load_segment_scores(
    spark: SparkSession,
    data_dir: str,
    scores_csv: str | None,
    choice: str = ALL,
    rate: Decimal | None = None,
) -> DataFrame:
    return dashboard.select_segment(
        read_or_compute_scores(scores_csv, spark, data_dir, rate), choice
    )


def _export_current_scores(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark)
    with scratch_scope(spark):
        write_scores_csv(current_scores(spark, data_dir), path)
    return path


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the KPIs and the three chart datasets for every segment filter value.

    The aggregated outputs have a ``choice`` column. Customer points are written once, partitioned
    by segment, so each filter value reads either one partition or all of them. Returns the KPIs.
    """
    scores = read_scores_csv(
        spark, scores_csv or _export_current_scores(spark, data_dir)
    )
    folder = resolve_output_folder(spark, output_dir)
    partition_by = {"customer_points": ["segment"]}
    points = {"customer_points": dashboard.customer_points(scores)}
    (stored_points,) = overwrite_outputs(spark, folder, points, partition_by).values()
    totals_arrow = dashboard.segment_totals(stored_points).toArrow()
    totals = spark.createDataFrame(totals_arrow).coalesce(1)

    def build_chart_data(measure: str) -> DataFrame:
        shares = dashboard.segment_shares(
            dashboard.explode_filter_choices(totals), measure, ["choice"]
        )
        return shares.withColumn("color", segment_color(col("segment")))

    outputs = {
        "headline_figures": dashboard.headline_figures(totals),
        "segment_counts": build_chart_data("customers"),
        "segment_revenue": build_chart_data("revenue"),
    }
    stored_outputs = overwrite_outputs(spark, folder, outputs)
    return stored_outputs["headline_figures"].drop("recency_label", "revenue_label")


def segment_members(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_csv: str | None = None,
    choice: str = "At Risk",
) -> DataFrame:
    """Return one segment's customers from the scores export, as a campaign target list."""
    return _load_segment_scores(
        spark, data_dir, scores_csv or _export_current_scores(spark, data_dir), choice
    )


def segment_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_csv: str | None = None,
    choices: tuple[str, ...] = (ALL, "Champions", "champions"),
) -> DataFrame:
    """Return customer count, mean recency, mean revenue and display labels per filter value.

    Matching is exact and case-sensitive, so the last default demonstrates an empty selection.
    """
    totals = dashboard.segment_totals(_load_segment_scores(spark, data_dir, scores_csv))
    return dashboard.headline_figures(totals, choices).drop("revenue")


def segment_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_csv: str | None = None,
    choice: str = ALL,
) -> DataFrame:
    """Return pie chart data: each segment's customer count and share of the selection."""
    totals = dashboard.segment_totals(
        _load_segment_scores(spark, data_dir, scores_csv, choice, IDENTITY_RATE)
    )
    return dashboard.segment_shares(totals, "customers")


def segment_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_csv: str | None = None,
    choice: str = ALL,
) -> DataFrame:
    """Return bar chart data: each segment's revenue in EUR and share of the selected revenue."""
    totals = dashboard.segment_totals(
        _load_segment_scores(spark, data_dir, scores_csv, choice)
    )
    return dashboard.segment_shares(totals, "revenue")


def segment_actions(
    spark: SparkSession, data_dir: str, *, scores_csv: str | None = None
) -> DataFrame:
    """Return each segment's size and recommended marketing action."""
    totals = dashboard.segment_totals(
        _load_segment_scores(spark, data_dir, scores_csv, rate=IDENTITY_RATE)
    )
    return dashboard.segment_actions(totals)


def customer_scatter(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_csv: str | None = None,
    choice: str = ALL,
) -> DataFrame:
    """Return one scatter plot point per customer, sized by frequency and colored by segment."""
    return dashboard.customer_points(
        _load_segment_scores(spark, data_dir, scores_csv, choice)
    )


def customer_scatter_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_csv: str | None = None,
    size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample for plotting, stratified by segment, with weights."""
    points = dashboard.customer_points(
        _load_segment_scores(spark, data_dir, scores_csv)
    )
    points = points.select(
        "customer_id", "segment", "recency", "monetary", "marker_size"
    )
    return dashboard.sample_per_segment(points, size, seed)
