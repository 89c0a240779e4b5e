"""The main RFM quintile scoring job, with each stage also exposed as a standalone plan."""

import logging
import uuid
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from buyerlens.defaults import FALLBACK_RATE
from buyerlens.operators import purchases, quantiles, rates, rfm
from buyerlens.operators.integrity import require_primary_key
from buyerlens.session import run_concurrently
from buyerlens.sources import database as jdbc
from buyerlens.sources import files
from buyerlens.sources.scores import (
    MONEY_PRECISION,
    SCORE_COLUMNS,
    ensure_scores_table,
    read_scores_csv,
    require_amount_fits,
    write_scores_csv,
    write_scores_table,
)
from buyerlens.sources.scratch import resolve_output_folder, scratch_scope
from buyerlens.sources.tables import locate_table, read_shop, read_table

log = logging.getLogger(__name__)


def get_scoring_rate(spark: SparkSession, data_dir: str) -> Decimal:
    """Return the latest fetched GBP to EUR rate, or the fallback if it is invalid or missing."""
    if not files.exists(spark, locate_table(spark, data_dir, "rate_payloads")):
        log.warning("There are no rate payloads; going on with %s", FALLBACK_RATE)
        return FALLBACK_RATE
    return rates.latest_rate(read_table(spark, data_dir, "rate_payloads"))


def current_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    frequency: str = "lines",
    recency_top: int = 6,
    before: date | None = None,
    rate: Decimal | None = None,
) -> DataFrame:
    """Compute each buyer's totals, metrics, quintile scores and segment without publishing them.

    ``before`` excludes orders on or after that date. ``rate`` overrides the fetched exchange rate.
    """
    scoring_config = rfm.ScoringConfig(frequency, recency_top)
    rate = get_scoring_rate(spark, data_dir) if rate is None else rate
    return rfm.segment_customers(
        read_shop(spark, data_dir).before(before), rate, scoring_config
    )


def read_or_compute_scores(
    scores_csv: str | None,
    spark: SparkSession,
    data_dir: str,
    rate: Decimal | None = None,
) -> DataFrame:
    """Read scores from ``scores_csv`` if provided; otherwise compute them from the shop tables."""
    if scores_csv:
        return read_scores_csv(spark, scores_csv)
    return current_scores(spark, data_dir, rate=rate)


def validate_scores(scores: DataFrame) -> Decimal:
    """Validate the primary key, log summary counts and return the maximum absolute amount.

    Raises if any ``customer_id`` is null or duplicated.
    """
    segment_stats = scores.groupBy("segment").agg(
        count("*").alias("customers"),
        F.sum("num_lines").alias("lines"),
        F.max(F.abs("monetary")).alias("largest"),
    )
    _, segment_rows = run_concurrently(
        scores.sparkSession,
        partial(require_primary_key, scores, "customer_id"),
        segment_stats.collect,
    )
    log.info("Loaded %d lines", sum(row.lines for row in segment_rows))
    for row in sorted(segment_rows, key=lambda row: -row.customers):
        log.info("%s: %d customers", row.segment, row.customers)
    return max((row.largest or Decimal(0) for row in segment_rows), default=Decimal(0))


def publish_scores(
    scores: DataFrame, output_dir: str, table: str, money_digits: int = MONEY_PRECISION
) -> DataFrame:
    """Validate the scores, overwrite the table and CSV export, and read the export back.

    Both outputs are fully overwritten, so a rerun also recovers from an interrupted run.
    """
    spark = scores.sparkSession
    csv_path = f"{output_dir}/scores_csv"
    max_amount = validate_scores(scores)
    ensure_scores_table(spark, table, f"{output_dir}/scores_table", money_digits)
    require_amount_fits(spark, table, max_amount)
    run_concurrently(
        spark,
        partial(write_scores_table, scores, table),
        partial(write_scores_csv, scores, csv_path),
    )
    return read_scores_csv(spark, csv_path)


def default_table_name(output_dir: str) -> str:
    """Return a deterministic catalog table name unique to ``output_dir``."""
    return f"rfm_results_{uuid.uuid5(uuid.NAMESPACE_URL, output_dir).hex[:12]}"


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
    money_digits: int = MONEY_PRECISION,
    frequency: str = "lines",
    recency_top: int = 6,
    before: date | None = None,
    rate: Decimal | None = None,
) -> DataFrame:
    """Score and segment every buyer, and publish the result as a table and a CSV export.

    The export is written to ``<output_dir>/scores_csv``. If the catalog table does not exist, it is
    created at ``<output_dir>/scores_table``, with ``money_digits`` as the decimal precision of the
    monetary column. See ``current_scores`` for the other options.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    table = table or default_table_name(output_dir)
    with scratch_scope(spark):
        scores = current_scores(
            spark,
            data_dir,
            frequency=frequency,
            recency_top=recency_top,
            before=before,
            rate=rate,
        )
        return publish_scores(scores, output_dir, table, money_digits)


def customer_segments_documented(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run the main job with standard RFM scoring: frequency counts orders and scores are 1 to 5."""
    return customer_segments(
        spark,
        data_dir,
        output_dir=output_dir,
        table=table,
        frequency="orders",
        recency_top=5,
    )


def customer_segments_database(
    spark: SparkSession,
    data_dir: str,
    database: jdbc.Database | None = None,
    *,
    frequency: str = "lines",
    recency_top: int = 6,
    rate: Decimal | None = None,
) -> DataFrame:
    """Read the shop tables over JDBC, score the buyers and refresh the database's result table.

    Only the rate payloads are read from ``data_dir``. Connection settings come from the
    environment unless ``database`` is provided.
    """
    database = database or jdbc.Database.from_environment()
    scoring_config = rfm.ScoringConfig(frequency, recency_top)
    rate = get_scoring_rate(spark, data_dir) if rate is None else rate
    with scratch_scope(spark):
        scores = rfm.segment_customers(
            jdbc.read_shop_tables(spark, database), rate, scoring_config
        )
        validate_scores(scores)
        jdbc.replace_scores(scores, database)
    return jdbc.read_scores(spark, database).select(SCORE_COLUMNS)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines for known customers, before cleaning."""
    return purchases.order_lines(read_shop(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quintile scoring input: known customers' order lines with no missing values."""
    return purchases.clean_lines(read_shop(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and spend (in GBP and EUR), without scores."""
    metrics = rfm.rfm_metrics(
        read_shop(spark, data_dir), get_scoring_rate(spark, data_dir)
    )
    return metrics.select(
        "customer_id",
        "last_purchase",
        "recency",
        "frequency",
        "num_orders",
        "spend",
        "monetary",
    )


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's unique rank by order line count and the resulting frequency score."""
    totals = purchases.buyer_totals(read_shop(spark, data_dir))
    return rfm.frequency_ranks(rfm.DEFAULT_SCORING.with_frequency(totals))


def quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quintile boundaries for buyer recency, frequency and spend in GBP."""
    metrics = rfm.rfm_metrics(read_shop(spark, data_dir))
    edges = quantiles.quantile_edges(metrics, ["recency", "frequency", "spend"])
    return edges.select(
        col("measure").alias("metric"), "step", col("edge").cast("decimal(28,3)")
    )


def line_quantile_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: tuple[str, ...] = purchases.LINE_NUMERIC_COLUMNS,
    bins: int = quantiles.QUINTILES,
) -> DataFrame:
    """Compute exact quantile bins per column over all order lines, with row counts and ranges."""
    bin_stats = quantiles.quantile_bands(
        read_table(spark, data_dir, "order_items"), columns, bins
    )
    return bin_stats.select(
        col("measure").alias("column_name"),
        "bin",
        col("n").alias("num_lines"),
        col("min_value").cast("decimal(18,2)"),
        col("max_value").cast("decimal(18,2)"),
    )


def segments_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment each buyer relative to other buyers in the same country."""
    shop = read_shop(spark, data_dir)
    metrics = rfm.rfm_metrics(shop).select(
        "customer_id", "recency", "frequency", "spend"
    )
    scores = rfm.score_within_groups(
        metrics.join(shop.customers, "customer_id"), ["country"]
    )
    return scores.select(
        "customer_id", "country", "r_score", "f_score", "m_score", "segment"
    )
