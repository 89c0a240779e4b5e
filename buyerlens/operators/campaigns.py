"""Campaign targeting and per-customer budget allocation."""

import logging
import math
from collections.abc import Collection, Mapping
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    floor,
    greatest,
    lit,
    ln,
    max_by,
    when,
)

from buyerlens.functions.display import look_up
from buyerlens.functions.numbers import MONEY_TYPE, zero_if_null, sum_money
from buyerlens.operators.products import favourite_products
from buyerlens.operators.ranking import rank_rows
from buyerlens.operators.sales import desc_with_tiebreak
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import Shop

log = logging.getLogger(__name__)

WIN_BACK_SEGMENTS = ("At Risk", "Cant Lose Them")

# Maximum marketing uplift as a fraction of a customer's expected revenue. These are planning
# assumptions, which ``update_uplift_estimates`` updates with past campaign results.
ASSUMED_UPLIFT = {
    "Champions": 0.05,
    "Loyal Customers": 0.10,
    "Potential Loyalists": 0.25,
    "At Risk": 0.30,
    "Cant Lose Them": 0.35,
    "Hibernating": 0.15,
    "Others": 0.05,
}

# Standard error of each assumed uplift.
ASSUMED_UPLIFT_ERROR = 0.10


def win_back_list(
    shop: Shop, scores: DataFrame, opted_out: DataFrame, segments: Collection[str]
) -> DataFrame:
    """Return contactable customers in ``segments``, with ``priority`` and ``favourite_product``.

    Priority 1 is the highest spender. Only the selected customers' line items are aggregated.
    """
    contactable = (
        scores.filter(col("segment").isin(*segments))
        .join(opted_out, "customer_id", "left_anti")
        .join(shop.customers, "customer_id")
        .select("customer_id", "country", "segment", "recency", "monetary")
    )
    ranked, _ = rank_rows(contactable, desc_with_tiebreak("monetary"))
    favourites = favourite_products(replace(shop, customers=ranked))
    return ranked.join(favourites, "customer_id", "left").select(
        *contactable.columns, "favourite_product", col("rank").alias("priority")
    )


def update_uplift_estimates(
    results: DataFrame,
    priors: Mapping[str, float] = ASSUMED_UPLIFT,
    prior_std_error: float = ASSUMED_UPLIFT_ERROR,
) -> dict[str, float]:
    """Update each segment's prior uplift with the ``results`` of ``campaign_uplift``.

    Observed uplift is taken relative to the control group's mean spend, then combined with the
    prior by inverse-variance weighting, so large trials dominate and small ones have little effect.
    A segment may have several results or none. Results without a positive standard error and
    control spend are ignored, and negative estimates are clamped to 0.
    """
    uplift = col("uplift")
    control_mean = col("control_mean")
    std_error = col("std_error")
    is_valid = (
        col("segment").isin(*priors)
        & uplift.isNotNull()
        & (control_mean > 0)
        & (std_error > 0)
    )
    weight = (control_mean / std_error) ** 2
    prior_weight = prior_std_error**-2
    results_by_segment = results.filter(is_valid).groupBy("segment")
    estimates = dict(priors)
    for segment, total_weight, weighted_sum in results_by_segment.agg(
        F.sum(weight), F.sum(weight * uplift / control_mean)
    ).collect():
        posterior_mean = (prior_weight * priors[segment] + weighted_sum) / (
            prior_weight + total_weight
        )
        estimates[segment] = max(posterior_mean, 0.0)
    return estimates


def allocate_budget(
    prospects: DataFrame,
    budget: Decimal,
    saturation: float,
    uplift: Mapping[str, float] = ASSUMED_UPLIFT,
    min_return: float = 0.0,
) -> DataFrame:
    """Allocate ``budget`` over ``customer_id, segment, expected_revenue`` to maximize the return.

    The return from spending b on a customer is modeled as
    ``potential * (1 - exp(-b / saturation))``, where the potential is expected revenue times
    segment uplift. At the optimum all funded customers have the same marginal return, so each gets
    ``saturation * (ln(potential) - log_threshold)`` if that is positive (water-filling). Running
    totals in descending order of potential give the threshold that exhausts the budget in closed
    form, without a search.

    Amounts are whole cents and sum to the budget, unless no customer has positive potential.
    Spending stops early if the marginal return would fall below ``min_return``; 1 is break-even.
    """
    if budget < 0 or saturation <= 0:
        raise ValueError(
            "The budget can't be negative, and the saturation must be positive."
        )
    potential = col("expected_revenue") * zero_if_null(look_up(col("segment"), uplift))
    with_potential = prospects.withColumns(
        {"potential": potential, "height": ln(potential).cast("decimal(18,12)")}
    )
    ranked, _ = rank_rows(
        with_potential, desc_with_tiebreak("height"), {"heights": "height"}
    )
    rank = col("rank")
    log_potential = col("height")
    running_log_sum = col("heights")
    if min_return > 0:
        spend_cap = (
            greatest(log_potential - math.log(min_return * saturation), lit(0))
            * saturation
        )
        (budget_cap,) = ranked.agg(
            floor(zero_if_null(F.sum(spend_cap)), lit(2)).cast(MONEY_TYPE)
        ).first()
        budget = min(budget, budget_cap)
    required_budget = (running_log_sum - rank * log_potential) * saturation
    num_funded, funded_log_sum = (
        ranked.filter(required_budget < budget)
        .agg(zero_if_null(F.max(rank)), zero_if_null(max_by(running_log_sum, rank)))
        .first()
    )
    log_threshold = (float(funded_log_sum) - float(budget) / saturation) / max(
        num_funded, 1
    )
    if num_funded:
        log.info(
            "The last unit of the budget returns %.2f",
            math.exp(log_threshold) / saturation,
        )

    def cumulative_spend(count: Column, log_sum: Column) -> Column:
        unrounded = (log_sum - count * log_threshold) * saturation
        return (
            when(count < num_funded, unrounded.cast(MONEY_TYPE))
            .otherwise(budget)
            .cast(MONEY_TYPE)
        )

    customer_budget = cumulative_spend(rank, running_log_sum) - cumulative_spend(
        rank - 1, running_log_sum - log_potential
    )
    realized_fraction = 1 - exp(-col("budget") / saturation)
    allocation = materialize(
        ranked.withColumn(
            "budget",
            zero_if_null(when(rank <= num_funded, customer_budget)).cast(MONEY_TYPE),
        )
        .withColumn("expected_return", col("potential") * realized_fraction)
        .select(*prospects.columns, "budget", "expected_return")
    )
    segment_budgets = allocation.groupBy("segment").agg(
        sum_money("budget").alias("segment_budget")
    )
    with_segment_budget = allocation.join(broadcast(segment_budgets), "segment")
    return with_segment_budget.select(*allocation.columns, "segment_budget")
