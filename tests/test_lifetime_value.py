"""Check lifetime value on simulated and holdout data, and budgets against a greedy allocation."""

import heapq
import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from buyerlens.models import lifetime
from buyerlens.models.likelihood import log_gamma
from buyerlens.operators.campaigns import allocate_budget, update_uplift_estimates
from buyerlens.plans import insights, predictions
from buyerlens.plans.segmentation_sql import CLEAN_LINES
from buyerlens.sources.tables import create_local_df, read_shop
from tests.support import collect_sorted_rows, fetch_sql_rows

TRUE_PARAMS = {
    "r": 1.2,
    "alpha": 8.0,
    "a": 1.5,
    "b": 9.0,
    "p": 4.0,
    "q": 5.0,
    "gamma": 30.0,
}
HISTORY_SCHEMA = "repeats int, purchases int, weeks_active double, weeks_known double, mean_value double"


def test_log_gamma(spark):
    points = [1e-6, 0.3, 1.0, 2.5, 40.0, 1e7]
    actual = (
        create_local_df(spark, zip(points), "x double")
        .select(log_gamma(col("x")))
        .collect()
    )
    assert [y for (y,) in actual] == pytest.approx(
        [math.lgamma(x) for x in points], abs=1e-7
    )


def test_fit_recovers_true_parameters_from_simulated_customers(spark):
    rng = np.random.default_rng(0)
    rows = []
    future_purchases = 0
    horizon_weeks = 52.0
    for tenure_weeks in rng.uniform(20, 100, 20_000):
        lifetime_purchases = min(
            rng.geometric(rng.beta(TRUE_PARAMS["a"], TRUE_PARAMS["b"])), 500
        )
        mean_interval = TRUE_PARAMS["alpha"] / rng.gamma(TRUE_PARAMS["r"])
        purchase_times = np.cumsum(
            [0, *rng.exponential(mean_interval, lifetime_purchases - 1)]
        )
        observed_times = purchase_times[purchase_times <= tenure_weeks]
        values = rng.gamma(
            TRUE_PARAMS["p"],
            TRUE_PARAMS["gamma"] / rng.gamma(TRUE_PARAMS["q"]),
            len(observed_times),
        )
        rows.append(
            (
                len(observed_times) - 1,
                len(observed_times),
                observed_times[-1],
                tenure_weeks,
                values.mean(),
            )
        )
        future_purchases += (
            purchase_times <= tenure_weeks + horizon_weeks
        ).sum() - len(observed_times)
    histories_df = create_local_df(spark, rows, HISTORY_SCHEMA)

    model = lifetime.fit_lifetime(histories_df)

    assert model.parameters == pytest.approx(TRUE_PARAMS, rel=0.15)
    (predicted_purchases,) = histories_df.agg(
        F.sum(model.expected_purchases(horizon_weeks))
    ).first()
    assert predicted_purchases == pytest.approx(future_purchases, rel=0.03)


def test_expected_purchases_are_accurate_on_holdout_orders(spark, sample_dir):
    histories_df = lifetime.build_purchase_histories(
        read_shop(spark, sample_dir), as_of=date(2011, 7, 1)
    )
    prediction_col = lifetime.fit_lifetime(histories_df).expected_purchases(26.0)
    baseline_col = col("repeats") / col("weeks_known") * 26
    forecasts_df = histories_df.select("customer_id", prediction_col, baseline_col)
    customer_ids, predicted, baseline = np.array(forecasts_df.collect()).T
    sql = f"""
        SELECT customer_id, count(DISTINCT invoice_date::DATE) FROM ({CLEAN_LINES})
        WHERE invoice_date >= '2011-07-01' AND invoice_date < '2011-12-30' GROUP BY customer_id
    """
    holdout_counts = dict(fetch_sql_rows(sample_dir, sql))
    actual = np.array(
        [holdout_counts.get(customer_id, 0) for customer_id in customer_ids]
    )

    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert ((predicted - actual) ** 2).mean() < min(
        ((baseline - actual) ** 2).mean(), actual.var()
    )


def test_lifetime_value_discounts_purchases_by_year(spark):
    model = lifetime.LifetimeModel(TRUE_PARAMS)
    cumulative_cols = [
        model.expected_purchases(n * lifetime.WEEKS_PER_YEAR) for n in range(4)
    ]
    clv, purchase_value, *cumulative_purchases = (
        create_local_df(spark, [(3, 4, 20.0, 30.0, 25.0)], HISTORY_SCHEMA)
        .select(model.lifetime_value(3, 0.1), model.expected_value, *cumulative_cols)
        .first()
    )
    assert 25 < purchase_value < 30
    assert clv == pytest.approx(
        purchase_value
        * (np.diff(cumulative_purchases) / 1.1 ** np.arange(0.5, 3)).sum()
    )


@pytest.mark.parametrize("budget", ["0.00", "0.01", "37.77", "900.00"])
def test_allocation_return_matches_greedy_baseline(spark, budget, as_if_large):
    uplift = {"a": 0.1, "b": 0.3}
    saturation = 2.0
    budget = Decimal(budget)
    rows = [(i, "abc"[i % 3], float(i % 20) ** 2) for i in range(60)]
    max_returns = [revenue * uplift.get(segment, 0) for _, segment, revenue in rows]
    schema = "customer_id int, segment string, expected_revenue double"
    prospects_df = create_local_df(spark, rows, schema)

    allocations = allocate_budget(prospects_df, budget, saturation, uplift).collect()

    remaining_return_heap = sorted(-max_return for max_return in max_returns)
    for _ in range(int(budget * 100)):
        heapq.heapreplace(
            remaining_return_heap,
            remaining_return_heap[0] * math.exp(-0.01 / saturation),
        )
    best_return = sum(max_returns) + sum(remaining_return_heap)
    assert sum(row.budget for row in allocations) == budget
    assert sum(row.expected_return for row in allocations) == pytest.approx(
        best_return, rel=1e-4
    )
    for row in allocations:
        assert row.budget >= 0 and (max_returns[row.customer_id] or not row.budget)
        assert row.segment_budget == sum(
            other.budget for other in allocations if other.segment == row.segment
        )


def test_min_return_caps_spend_at_break_even(spark):
    rows = [(1, "a", 2 * math.e**3), (2, "a", 2 * math.e), (3, "a", 1.9), (4, "a", 0.0)]
    schema = "customer_id int, segment string, expected_revenue double"
    prospects_df = create_local_df(spark, rows, schema)

    def get_customer_budgets(total_budget):
        allocations_df = allocate_budget(
            prospects_df, Decimal(total_budget), 2.0, {"a": 1.0}, min_return=1
        )
        return [
            float(budget)
            for _, budget in collect_sorted_rows(
                allocations_df, "customer_id", "budget"
            )
        ]

    assert get_customer_budgets(100) == pytest.approx([6, 2, 0, 0], abs=0.011)
    assert get_customer_budgets(6) == [5, 1, 0, 0]


def test_measured_uplift_is_weighted_by_precision(spark):
    rows = [
        ("even", 20.0, 50.0, 5.0),
        *[("twice", 25.0, 50.0, 5.0)] * 2,
        ("certain", 5.0, 100.0, 0.001),
        ("harmful", -30.0, 50.0, 5.0),
        ("unusable", 9.0, 50.0, None),
        ("unusable", 9.0, 0.0, 1.0),
        ("unusable", None, 50.0, 1.0),
        ("unplanned", 9.0, 50.0, 1.0),
    ]
    schema = "segment string, uplift double, control_mean double, std_error double"
    expected = dict(
        even=0.3, twice=0.4, certain=0.05, harmful=0, unusable=0.2, untried=0.2
    )
    updated = update_uplift_estimates(
        create_local_df(spark, rows, schema), dict.fromkeys(expected, 0.2), 0.1
    )
    assert updated == pytest.approx(expected)


def test_allocation_favors_segments_with_positive_measured_uplift(spark, tiny_dir, out):
    uplift_col = when(col("segment") == "Champions", 5.0).otherwise(-5.0)
    overrides = {"uplift": uplift_col, "control_mean": lit(50.0), "std_error": lit(0.1)}
    insights.campaign_uplift(spark, tiny_dir).withColumns(overrides).write.parquet(out)
    measured_segments = {
        segment
        for (segment,) in collect_sorted_rows(spark.read.parquet(out), "segment")
    }
    allocations_df = predictions.marketing_budget_allocation(
        spark, tiny_dir, campaign_results=out
    )
    funded_segments = {
        segment
        for (segment,) in collect_sorted_rows(
            allocations_df.filter("budget > 0"), "segment"
        )
    }
    assert len(measured_segments) > 3 and funded_segments & measured_segments == {
        "Champions"
    }


def test_budget_job_allocates_share_of_next_year_revenue(spark, tiny_dir, out):
    clv_df = predictions.customer_lifetime_value(spark, tiny_dir, output_dir=out)
    allocations_df = predictions.marketing_budget_allocation(
        spark, tiny_dir, model=f"{out}/lifetime/model"
    )
    [(revenue,)] = collect_sorted_rows(
        clv_df, F.sum(expr("purchases_next_year * value_per_purchase"))
    )
    [(total_allocated,)] = collect_sorted_rows(allocations_df, F.sum("budget"))
    assert float(total_allocated) == pytest.approx(0.02 * revenue, abs=0.01)
