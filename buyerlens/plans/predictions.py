"""ML jobs for clustering, prediction, lookalike scoring, lifetime value and budget allocation.

Where applicable, a job saves its fitted parameters to ``model`` and its evaluation metrics,
including simple baselines, to ``quality``, both under its own subfolder of ``output_dir``. Pass the
path of a saved model as ``model`` to apply it instead of retraining.
"""

import logging
from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p

from buyerlens.defaults import LAPSE_DAYS, PREDICTION_CUTOFF
from buyerlens.functions.numbers import MONEY_TYPE
from buyerlens.models import clusters, lifetime, lookalikes, outlook
from buyerlens.models.evaluation import area_under_roc, squared_errors
from buyerlens.models.linear import LinearModel
from buyerlens.models.store import load_parameters, save_parameters
from buyerlens.operators import campaigns, rfm, tags
from buyerlens.plans.segmentation import get_scoring_rate
from buyerlens.session import run_concurrently
from buyerlens.sources.scratch import materialize, resolve_output_folder
from buyerlens.sources.tables import read_shop, read_tags

log = logging.getLogger(__name__)


def _report_model_quality(
    spark: SparkSession, folder: str, quality: Mapping[str, float | None]
) -> None:
    for metric, value in quality.items():
        log.info("%s: %s", metric, value)
    save_parameters(spark, f"{folder}/quality", quality)


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str | None = None,
    num_clusters: int = 7,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend, retaining their rule-based segments."""
    scores = rfm.segment_customers(read_shop(spark, data_dir))
    if model:
        clustering = clusters.Clustering.load(spark, model)
    else:
        clustering = clusters.fit_clusters(scores, num_clusters, seed)
        clustering.save(
            spark, f"{resolve_output_folder(spark, output_dir)}/clusters/model"
        )
    assignments = clustering.assign(scores)
    return assignments.select(
        "customer_id", *clusters.FEATURES, "segment", "cluster_id"
    )


def lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str | None = None,
    cutoff: date = PREDICTION_CUTOFF,
    horizon_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Predict each buyer's churn probability after the cutoff, alongside the actual outcome."""
    folder = f"{resolve_output_folder(spark, output_dir)}/lapse"
    train_df, scoring_df = outlook.build_datasets(
        read_shop(spark, data_dir), cutoff, horizon_days
    )
    fitted_model = (
        LinearModel.load(spark, model) if model else outlook.fit_lapse(train_df)
    )
    predictions = scoring_df.select(
        "customer_id",
        "days_idle",
        "lapsed",
        fitted_model.probability().alias("probability"),
    )
    label = col("lapsed").cast("int")
    errors, model_auc, baseline_auc, _ = run_concurrently(
        spark,
        partial(squared_errors, predictions, label, model=col("probability")),
        partial(area_under_roc, predictions, "probability", "lapsed"),
        partial(area_under_roc, predictions, "days_idle", "lapsed"),
        partial(fitted_model.save, spark, f"{folder}/model"),
    )
    _report_model_quality(
        spark, folder, {**errors, "model_auc": model_auc, "days_idle_auc": baseline_auc}
    )
    return predictions


def future_spend_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str | None = None,
    cutoff: date = PREDICTION_CUTOFF,
    horizon_days: int = LAPSE_DAYS,
) -> DataFrame:
    """Predict each buyer's spend after the cutoff, alongside their previous and actual spend."""
    folder = f"{resolve_output_folder(spark, output_dir)}/future_spend"
    train_df, scoring_df = outlook.build_datasets(
        read_shop(spark, data_dir), cutoff, horizon_days
    )
    fitted_model = (
        LinearModel.load(spark, model) if model else outlook.fit_spend(train_df)
    )
    predicted_spend = outlook.predicted_spend(fitted_model).alias("predicted_spend")
    predictions = scoring_df.select(
        "customer_id", "previous_spend", "actual_spend", predicted_spend
    )
    estimates = {
        "model": log1p("predicted_spend"),
        "previous_spend": log1p("previous_spend"),
    }
    errors, _ = run_concurrently(
        spark,
        partial(squared_errors, predictions, log1p("actual_spend"), **estimates),
        partial(fitted_model.save, spark, f"{folder}/model"),
    )
    _report_model_quality(spark, folder, errors)
    return predictions


def tag_lookalikes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tag: str = "Trade account",
    folds: int = 4,
) -> DataFrame:
    """Score each buyer's purchase similarity to the customers with the given tag."""
    tagged_customers = tags.filter_links_by_tag_names(
        *read_tags(spark, data_dir), [tag]
    )
    features = lookalikes.compute_buying_habits(read_shop(spark, data_dir))
    scores = lookalikes.lookalike_scores(features, tagged_customers, folds)
    model_auc, baseline_auc = run_concurrently(
        spark,
        *(
            partial(area_under_roc, scores, name, "has_tag")
            for name in ("score", "spend")
        ),
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/lookalikes"
    _report_model_quality(
        spark, folder, {"model_auc": model_auc, "spend_auc": baseline_auc}
    )
    return scores


def _load_or_fit_lifetime_model(
    histories: DataFrame, stored: str | None
) -> lifetime.LifetimeModel:
    if stored:
        return lifetime.LifetimeModel(load_parameters(histories.sparkSession, stored))
    return lifetime.fit_lifetime(histories)


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str | None = None,
    years: int = 5,
    discount_rate: float = 0.1,
) -> DataFrame:
    """Estimate each buyer's lifetime value as discounted expected future revenue, in EUR.

    Also returns its components: the probability that the customer is still active, the expected
    number of purchases over the next year, and the expected value per purchase.
    """
    rate = get_scoring_rate(spark, data_dir)
    histories = lifetime.build_purchase_histories(read_shop(spark, data_dir), rate)
    fitted_model = _load_or_fit_lifetime_model(histories, model)
    save_parameters(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/lifetime/model",
        fitted_model.parameters,
    )
    return histories.select(
        "customer_id",
        "last_purchase",
        "purchases",
        "monetary",
        fitted_model.p_alive.alias("p_alive"),
        fitted_model.expected_purchases(lifetime.WEEKS_PER_YEAR).alias(
            "purchases_next_year"
        ),
        (fitted_model.expected_value * float(rate)).alias("value_per_purchase"),
        (fitted_model.lifetime_value(years, discount_rate) * float(rate)).alias(
            "lifetime_value"
        ),
    )


def marketing_budget_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    budget: Decimal | None = None,
    revenue_share: float = 0.02,
    saturation: float = 3.0,
    min_return: float = 0.0,
    campaign_results: str | None = None,
) -> DataFrame:
    """Allocate a marketing budget in EUR across segments and buyers to maximize expected return.

    ``budget`` defaults to ``revenue_share`` of next year's expected revenue. ``saturation`` is the
    per-customer spend that achieves 63% of the maximum uplift. Budget with a marginal return below
    ``min_return`` per euro is left unallocated, so a value of 1 stops at break-even. ``model`` is
    the path of a saved lifetime value model. Per-segment uplift starts from assumed values and is
    updated from ``campaign_results``, if given: a Parquet table of ``campaign_uplift`` output.
    """
    uplift = campaigns.ASSUMED_UPLIFT
    if campaign_results:
        uplift = campaigns.update_uplift_estimates(spark.read.parquet(campaign_results))
    rate = get_scoring_rate(spark, data_dir)
    histories = lifetime.build_purchase_histories(read_shop(spark, data_dir), rate)
    fitted_model, scores = run_concurrently(
        spark,
        partial(_load_or_fit_lifetime_model, histories, model),
        partial(rfm.quintile_scores, histories),
    )
    purchases = fitted_model.expected_purchases(lifetime.WEEKS_PER_YEAR)
    revenue = (purchases * fitted_model.expected_value * float(rate)).alias(
        "expected_revenue"
    )
    prospects = materialize(scores.select("customer_id", "segment", revenue))
    if budget is None:
        total_revenue = greatest(F.sum("expected_revenue"), lit(0))
        (budget,) = prospects.agg(
            (total_revenue * revenue_share).cast(MONEY_TYPE)
        ).first()
    return campaigns.allocate_budget(prospects, budget, saturation, uplift, min_return)
