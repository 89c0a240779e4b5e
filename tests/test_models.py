"""Test that models outperform their baselines on held-out data without leaking future data."""

from datetime import datetime

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, ln

from buyerlens.models import clusters, evaluation, lookalikes, outlook
from buyerlens.models.likelihood import maximize_likelihood
from buyerlens.models.linear import LinearModel, fit_logistic
from buyerlens.models.store import load_parameters
from buyerlens.operators import rfm
from buyerlens.plans import predictions
from buyerlens.plans.segmentation_sql import CLEAN_LINES
from buyerlens.sources.tables import read_shop
from tests.shops import EDGE_CASE_SHOP
from tests.support import (
    in_order,
    load_tables,
    order,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

SINGLE_BUYER_TABLES = {
    "shop_customers": [(1, None)],
    "shop_orders": [order("R1", 1, "2011-08-31 23:59")],
    "order_items": [("R1", None, -1, 5, -5)],
}

OUTCOMES_SQL = f"""
SELECT customer_id, DATE '2011-09-01' - max(day) FILTER (day < '2011-09-01') AS days_idle,
       count(*) FILTER (day BETWEEN '2011-09-01' AND '2011-12-29') = 0 AS lapsed,
       greatest(sum(line_total) FILTER (day BETWEEN '2011-05-04' AND '2011-08-31'), 0) AS previous,
       greatest(sum(line_total) FILTER (day BETWEEN '2011-09-01' AND '2011-12-29'), 0) AS actual
FROM (SELECT *, invoice_date::DATE AS day FROM ({CLEAN_LINES}))
GROUP BY customer_id HAVING days_idle IS NOT NULL
"""


@pytest.fixture(
    scope="module",
    params=[EDGE_CASE_SHOP, SINGLE_BUYER_TABLES, {}],
    ids=["odd", "one", "none"],
)
def odd_dir(request, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **request.param)


@pytest.fixture(scope="module")
def past_dir(sample_dir, tmp_path_factory):
    """Write a copy of the sample data with only the orders before the prediction cutoff."""
    tables = load_tables(sample_dir)
    before_cutoff = pc.field("invoice_date") < datetime(2011, 9, 1)
    tables["shop_orders"] = tables["shop_orders"].filter(before_cutoff)
    return write_tables(tmp_path_factory.mktemp("past"), **tables)


def to_sorted_pandas(df):
    return df.orderBy("customer_id").toPandas()


def area_under_roc(scores, labels):
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_auc_is_exact_for_many_distinct_scores(spark):
    df = spark.range(6000, numPartitions=1).selectExpr(
        "id - id % 7 % 2 AS score", "pmod(hash(id), 6000) < id AS outcome"
    )
    expected_auc = area_under_roc(*zip(*df.collect()))
    assert evaluation.area_under_roc(df, "score", "outcome") == pytest.approx(
        expected_auc, abs=1e-12
    )
    assert evaluation.area_under_roc(df.where("outcome"), "score", "outcome") is None


def test_non_convergence_and_out_of_range_predictions_raise(spark, tiny_dir):
    metrics_df = rfm.rfm_metrics(read_shop(spark, tiny_dir))
    poisson_log_likelihood = col("recency") * ln("mean") - col("mean")
    with pytest.raises(evaluation.ConvergenceError):
        maximize_likelihood(
            metrics_df.groupBy("recency").count(),
            poisson_log_likelihood,
            {"mean": 1},
            max_passes=2,
        )
    with pytest.raises(evaluation.ConvergenceError):
        clusters.fit_clusters(metrics_df, 7, seed=0, max_passes=1)
    with pytest.raises(evaluation.ConvergenceError):
        fit_logistic(metrics_df, ["recency"], col("recency") > 100, max_passes=1)
    with pytest.raises(Exception, match="impossible amount"):
        metrics_df.select(
            outlook.predicted_spend(LinearModel({"recency": 1.0}, 0.0))
        ).collect()


def test_lapse_prediction(spark, sample_dir, past_dir, out):
    result_pdf = to_sorted_pandas(
        predictions.lapse_prediction(spark, sample_dir, output_dir=out)
    )
    auc = area_under_roc(result_pdf.probability, result_pdf.lapsed)
    brier_score = ((result_pdf.probability - result_pdf.lapsed) ** 2).mean()
    assert auc > area_under_roc(result_pdf.days_idle, result_pdf.lapsed)
    assert brier_score < 0.85 * result_pdf.lapsed.var(ddof=0)

    metrics = load_parameters(spark, f"{out}/lapse/quality")
    assert (metrics["model_auc"], metrics["model_error"]) == pytest.approx(
        (auc, brier_score), abs=1e-3
    )
    pre_cutoff_df = predictions.lapse_prediction(spark, past_dir)
    from_saved_model_df = predictions.lapse_prediction(
        spark, sample_dir, model=f"{out}/lapse/model"
    )
    for other_df in (pre_cutoff_df, from_saved_model_df):
        np.testing.assert_allclose(
            to_sorted_pandas(other_df).probability, result_pdf.probability, rtol=1e-9
        )


def test_spend_prediction(spark, sample_dir, past_dir, out):
    result_pdf = to_sorted_pandas(
        predictions.future_spend_prediction(spark, sample_dir, output_dir=out)
    )
    log_pdf = np.log1p(result_pdf.astype(float))
    errors = {
        "model_error": ((log_pdf.predicted_spend - log_pdf.actual_spend) ** 2).mean(),
        "previous_spend_error": (
            (log_pdf.previous_spend - log_pdf.actual_spend) ** 2
        ).mean(),
        "constant_error": log_pdf.actual_spend.var(ddof=0),
    }
    assert min(errors, key=errors.get) == "model_error"
    assert load_parameters(spark, f"{out}/future_spend/quality") == pytest.approx(
        errors
    )

    pre_cutoff_pdf = to_sorted_pandas(
        predictions.future_spend_prediction(spark, past_dir)
    )
    np.testing.assert_allclose(
        pre_cutoff_pdf.predicted_spend, result_pdf.predicted_spend, rtol=1e-8
    )


def test_lookalike_model_outperforms_spend_baseline(spark, sample_dir, out):
    result_pdf = to_sorted_pandas(
        predictions.tag_lookalikes(spark, sample_dir, output_dir=out)
    )
    aucs = {
        "model_auc": area_under_roc(result_pdf.score, result_pdf.has_tag),
        "spend_auc": area_under_roc(result_pdf.spend, result_pdf.has_tag),
    }
    assert result_pdf.has_tag.sum() >= 50
    assert aucs["model_auc"] > aucs["spend_auc"] + 0.05
    assert load_parameters(spark, f"{out}/lookalikes/quality") == pytest.approx(
        aucs, abs=1e-3
    )


def test_lookalike_score_is_independent_of_own_tag_and_id(spark, tiny_dir):
    features_df = lookalikes.compute_buying_habits(read_shop(spark, tiny_dir))
    tagged_df = features_df.where("units > 3 * num_lines")
    target_id = tagged_df.first().customer_id

    def score_customer(features_df, tagged_df, customer_id):
        scores_df = lookalikes.lookalike_scores(features_df, tagged_df, folds=2)
        return scores_df.where(col("customer_id") == customer_id).first().score

    def shift_ids(df):
        return df.withColumn("customer_id", col("customer_id") + 1)

    other_tagged_df = tagged_df.where(col("customer_id") != target_id)
    untagged_score = score_customer(
        shift_ids(features_df), shift_ids(other_tagged_df), target_id + 1
    )
    assert untagged_score == pytest.approx(
        score_customer(features_df, tagged_df, target_id)
    )


def test_cluster_model_has_lower_inertia_than_segments_and_can_be_reloaded(
    spark, sample_dir, out
):
    result_pdf = to_sorted_pandas(
        predictions.rfm_clusters(spark, sample_dir, output_dir=out)
    )
    points = result_pdf[list(clusters.FEATURES)]
    assert np.allclose(points.mean(), 0) and np.allclose(points.std(ddof=0), 1)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result_pdf.cluster_id).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == list(range(7))
    assert (nearest_centroid == result_pdf.cluster_id).mean() >= 0.97
    assert compute_inertia(result_pdf.cluster_id) <= 0.75 * compute_inertia(
        result_pdf.segment
    )

    from_saved_model_pdf = to_sorted_pandas(
        predictions.rfm_clusters(spark, sample_dir, model=f"{out}/clusters/model")
    )
    assert from_saved_model_pdf.equals(result_pdf)


def test_clusters_are_independent_of_partitioning_and_row_order(spark, tiny_dir):
    metrics_df = rfm.rfm_metrics(read_shop(spark, tiny_dir))
    assignments = [
        collect_sorted_rows(
            clusters.fit_clusters(df, 7, seed=0).assign(df), "customer_id", "cluster_id"
        )
        for df in (metrics_df, metrics_df.repartition(5).sortWithinPartitions("spend"))
    ]
    assert assignments[0] == assignments[1]


def test_fewer_distinct_points_than_clusters(spark):
    metrics_df = spark.range(9).selectExpr(
        "id AS customer_id", "id % 2 AS recency", "3 AS frequency", "id % 2 AS spend"
    )
    assigned_df = clusters.fit_clusters(metrics_df, 7, seed=0).assign(metrics_df)
    assert set(
        collect_sorted_rows(assigned_df, "spend", "z_frequency", "cluster_id")
    ) == {(1, 0, 0), (0, 0, 1)}


def test_outcomes_match_sql_and_predictions_are_in_range_for_edge_cases(spark, odd_dir):
    expected = in_order(fetch_sql_rows(odd_dir, OUTCOMES_SQL))
    lapse_rows = collect_sorted_rows(predictions.lapse_prediction(spark, odd_dir))
    spend_rows = collect_sorted_rows(
        predictions.future_spend_prediction(spark, odd_dir)
    )
    assert [row[:3] for row in lapse_rows] == [row[:3] for row in expected]
    assert [row[:3] for row in spend_rows] == [(row[0], *row[3:]) for row in expected]
    assert all(0 <= row[3] <= 1 for row in lapse_rows)
    assert all(0 <= row[3] < np.inf for row in spend_rows)


@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (predictions.rfm_clusters, "cluster_id", 6),
        (predictions.tag_lookalikes, "score", 1),
        (predictions.customer_lifetime_value, "lifetime_value", 1e30),
        (predictions.marketing_budget_allocation, "budget", 1e30),
    ],
)
def test_every_buyer_gets_an_estimate_for_edge_cases(
    spark, odd_dir, job, column, highest
):
    actual = collect_sorted_rows(job(spark, odd_dir), "customer_id", column)
    buyers = fetch_sql_rows(
        odd_dir, f"SELECT DISTINCT customer_id FROM ({CLEAN_LINES}) ORDER BY 1"
    )
    assert [row[:1] for row in actual] == buyers
    assert all(0 <= estimate <= highest for _, estimate in actual)
