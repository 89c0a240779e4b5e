"""Segment breakdowns by country, tag and product, and segment trends over time.

Jobs that accept ``scores_csv`` read the main job's exported scores instead of recomputing them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from buyerlens.defaults import (
    LAPSE_DAYS,
    MID_YEAR,
    OPT_OUT_TAG,
    PREDICTION_CUTOFF,
    YEAR_END,
    YEAR_START,
)
from buyerlens.functions.dates import calendar_day, start_of_day
from buyerlens.functions.nulls import not_null
from buyerlens.operators import (
    breakdowns,
    campaigns,
    history,
    products,
    profile,
    rfm,
    tags,
    uplift,
)
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.purchases import clean_invoices
from buyerlens.plans.sales import MIN_LINES, TOP_PRODUCTS
from buyerlens.plans.segmentation import read_or_compute_scores
from buyerlens.sources.outputs import overwrite_day_partitions
from buyerlens.sources.scratch import materialize, resolve_output_folder, scratch_scope
from buyerlens.sources.tables import read_shop, read_table, read_tags

# The first day after each month of the reporting year.
MONTHLY_CUTOFFS = tuple(
    date(YEAR_START.year + month // 12, month % 12 + 1, 1) for month in range(1, 13)
)


def segment_grid(
    spark: SparkSession, data_dir: str, *, scores_csv: str | None = None
) -> DataFrame:
    """Return the segment, customer count and revenue for each recency/frequency score pair."""
    return breakdowns.segment_grid(read_or_compute_scores(scores_csv, spark, data_dir))


def segments_by_country(
    spark: SparkSession, data_dir: str, *, scores_csv: str | None = None
) -> DataFrame:
    """Aggregate customer count, revenue and customer share by country and segment."""
    customers = read_table(spark, data_dir, "shop_customers")
    scores = read_or_compute_scores(scores_csv, spark, data_dir)
    return breakdowns.segments_by_country(scores, customers)


def segments_by_tag(
    spark: SparkSession, data_dir: str, *, scores_csv: str | None = None
) -> DataFrame:
    """Aggregate customer count and revenue by tag and segment."""
    tag_links = tags.with_tag_names(*read_tags(spark, data_dir))
    return breakdowns.segments_by_tag(
        read_or_compute_scores(scores_csv, spark, data_dir), tag_links
    )


def top_products_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_csv: str | None = None,
    since: date = YEAR_START,
    min_lines: int = MIN_LINES,
    limit: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return each segment's most frequently purchased products since the given date."""
    shop = read_shop(spark, data_dir)
    scores = read_or_compute_scores(scores_csv, spark, data_dir, rfm.IDENTITY_RATE)
    return products.top_products_by_segment(shop.since(since), scores, min_lines, limit)


def score_method_agreement(
    spark: SparkSession, data_dir: str, *, as_of: date = YEAR_END
) -> DataFrame:
    """Cross-tabulate quintile and fixed-threshold scores to show where the methods disagree."""
    profiles, scores = profile.profile_and_scores(read_shop(spark, data_dir), as_of)
    return breakdowns.score_agreement(profile.fixed_scores(profiles), scores)


def customer_overview(
    spark: SparkSession, data_dir: str, *, as_of: date = YEAR_END
) -> DataFrame:
    """Return one row per customer for marketing tools: profile, both scores, segment and tags."""
    profiles, scores = profile.profile_and_scores(read_shop(spark, data_dir), as_of)
    tag_links = tags.with_tag_names(*read_tags(spark, data_dir))
    return breakdowns.customer_overview(profiles, scores, tag_links)


def win_back_list(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_csv: str | None = None,
    segments: tuple[str, ...] = campaigns.WIN_BACK_SEGMENTS,
    opt_out_tag: str = OPT_OUT_TAG,
) -> DataFrame:
    """Rank win-back customers by descending value, with each one's top product by spend."""
    opted_out = tags.filter_links_by_tag_names(
        *read_tags(spark, data_dir), [opt_out_tag]
    )
    scores = read_or_compute_scores(scores_csv, spark, data_dir)
    return campaigns.win_back_list(
        read_shop(spark, data_dir), scores, opted_out, segments
    )


def segment_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: tuple[date, ...] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Backfill a snapshot of every buyer's scores for each cutoff and return the full history.

    The history is partitioned by cutoff. Only the partitions for ``cutoffs`` are overwritten.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/segment_history"
    metric_cols = ["recency", "frequency", "spend"]
    score_cols = ["r_score", "f_score", "m_score"]
    with scratch_scope(spark):
        snapshots = history.segments_as_of(read_shop(spark, data_dir), cutoffs)
        snapshots = snapshots.select(
            "cutoff", "customer_id", *metric_cols, *score_cols, "segment"
        )
        return overwrite_day_partitions(snapshots, path, "cutoff", cutoffs)


def segment_migration(
    spark: SparkSession, data_dir: str, *, since: date = MID_YEAR
) -> DataFrame:
    """Count customer transitions from their segment at ``since`` to their current segment."""
    return history.segment_migration(
        history.segment_transitions(read_shop(spark, data_dir), since)
    )


def segment_changes(
    spark: SparkSession, data_dir: str, *, since: date = MID_YEAR
) -> DataFrame:
    """Return customers whose segment changed since the given date, for triggering campaigns."""
    transitions = history.segment_transitions(read_shop(spark, data_dir), since)
    return transitions.filter(col("from_segment") != col("to_segment"))


def segment_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = PREDICTION_CUTOFF,
    horizon_days: int = LAPSE_DAYS,
    frequency: str = "lines",
    recency_top: int = 6,
) -> DataFrame:
    """Backtest the segments against their customers' purchases after the cutoff, in GBP."""
    scoring_config = rfm.ScoringConfig(frequency, recency_top)
    return history.segment_outcomes(
        read_shop(spark, data_dir), cutoff, horizon_days, scoring_config
    )


def segment_share_forecast(
    spark: SparkSession, data_dir: str, *, since: date = MID_YEAR, steps: int = 8
) -> DataFrame:
    """Forecast segment sizes by repeatedly applying the transition rates since the given date."""
    return history.forecast_segment_sizes(
        segment_migration(spark, data_dir, since=since), steps
    )


def campaign_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    window_hours: int = 720,
    cutoffs: tuple[date, ...] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Compute each segment's spend uplift in GBP for the treatment group over the control group.

    Each contact is attributed to the customer's segment at the latest cutoff at or before the
    contact, defaulting to 'New'. Also returns the standard error and the mean cost per contact.
    """
    shop = read_shop(spark, data_dir)
    raw_contacts = read_table(spark, data_dir, "campaign_contacts")
    valid_contacts = raw_contacts.filter(
        not_null("contacted_at", "is_control")
    ).distinct()
    contacts = materialize(
        lookup_join(
            valid_contacts,
            shop.customers,
            "customer_id",
            "left_semi",
            keys_of=raw_contacts,
        )
    )
    outcomes = uplift.spend_after_contacts(contacts, clean_invoices(shop), window_hours)

    snapshots = history.segments_as_of(shop, cutoffs).select(
        "customer_id", "cutoff", "segment"
    )
    cutoff_candidates = (
        when(col("contacted_at") >= start_of_day(day), calendar_day(day))
        for day in sorted(cutoffs, reverse=True)
    )
    with_cutoff = contacts.withColumn("cutoff", coalesce(*cutoff_candidates))
    with_segment = lookup_join(
        with_cutoff, snapshots, ["customer_id", "cutoff"], "left"
    )
    return uplift.uplift_per_segment(
        with_segment.fillna({"segment": history.NEW_CUSTOMER_SEGMENT}).join(
            outcomes, "contact_id"
        )
    )
