"""Breakdowns of scored customers by score grid, country, tag and fixed-threshold score."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from buyerlens.functions.numbers import (
    zero_if_null,
    percent,
    safe_divide,
    sum_converted,
)
from buyerlens.functions.scores import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    split_rfm_score,
    segment_label,
)
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.quantiles import QUINTILES
from buyerlens.operators.rfm import DEFAULT_SCORING, ScoringConfig
from buyerlens.sources.tables import create_local_df


def segment_grid(
    scores: DataFrame, scoring: ScoringConfig = DEFAULT_SCORING
) -> DataFrame:
    """Return the segment, customer count and revenue for all 25 recency/frequency score pairs."""
    bins = product(range(QUINTILES), repeat=2)
    score_pairs = [(scoring.recency_top - r_bin, f_bin + 1) for r_bin, f_bin in bins]
    grid = create_local_df(scores.sparkSession, score_pairs, "r_score int, f_score int")
    totals = scores.groupBy("r_score", "f_score").agg(
        count("*").alias("customers"), sum_converted("monetary").alias("revenue")
    )
    return grid.join(totals, ["r_score", "f_score"], "left").select(
        "r_score",
        "f_score",
        segment_label(col("r_score"), col("f_score")).alias("segment"),
        zero_if_null("customers").alias("customers"),
        zero_if_null("revenue").alias("revenue"),
    )


def segments_by_country(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers by country and segment. Null countries are grouped together.

    Returns ``country, segment, customers, revenue, pct_of_country``.
    """
    country_total = F.sum("customers").over(Window.partitionBy("country"))
    return (
        scores.join(customers, "customer_id")
        .groupBy("country", "segment")
        .agg(count("*").alias("customers"), sum_converted("monetary").alias("revenue"))
        .withColumn("pct_of_country", percent(col("customers"), country_total))
    )


def segments_by_tag(scores: DataFrame, customer_tags: DataFrame) -> DataFrame:
    """Return ``tag_name, segment, customers, revenue, avg_recency`` per tag and segment.

    Customers are counted in full under each of their tags, or under a null name if untagged.
    """
    scores = scores.select("customer_id", "segment", "recency", "monetary")
    tag_links = customer_tags.select("customer_id", "tag_name")
    tagged = lookup_join(tag_links, scores, "customer_id")
    untagged = scores.join(
        tag_links.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return (
        tagged.unionByName(untagged, allowMissingColumns=True)
        .groupBy("tag_name", "segment")
        .agg(
            count("*").alias("customers"),
            sum_converted("monetary").alias("revenue"),
            safe_divide(F.sum("recency"), count("*")).alias("avg_recency"),
        )
    )


def score_agreement(fixed_scores: DataFrame, scores: DataFrame) -> DataFrame:
    """Count customers per pair of quintile and fixed score, for metrics 'r', 'f' and 'm'.

    The quintile score is null for customers without clean line items.
    """
    score_pairs = [
        struct(
            lit(score_name[0]).alias("metric"),
            col(score_name).alias("quintile_score"),
            fixed_score.alias("fixed_score"),
        )
        for score_name, fixed_score in split_rfm_score(col("rfm_score")).items()
    ]
    quintiles = scores.select("customer_id", "r_score", "f_score", "m_score")
    return (
        fixed_scores.join(quintiles, "customer_id", "left")
        .select(inline(array(*score_pairs)))
        .groupBy("metric", "quintile_score", "fixed_score")
        .agg(count("*").alias("customers"))
    )


def customer_overview(
    profile: DataFrame,
    scores: DataFrame,
    customer_tags: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each customer's profile, fixed and quintile scores, segment and sorted tag names.

    Customer-tag links are unique, so each collected list is bounded by the tag dictionary's size.
    """
    tags = customer_tags.groupBy("customer_id").agg(
        collect_list("tag_name").alias("tag_names")
    )
    quintiles = scores.select(
        "customer_id", col("rfm_score").alias("quintile_score"), "segment"
    )
    fixed_score = thresholds.rfm_score("recency_days", "frequency", "monetary_value")
    return (
        profile.join(quintiles, "customer_id", "left")
        .join(tags, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            "last_order_date",
            col("frequency").alias("num_orders"),
            "monetary_value",
            fixed_score.alias("fixed_score"),
            "quintile_score",
            "segment",
            coalesce(sort_array("tag_names"), array()).alias("tag_names"),
        )
    )
