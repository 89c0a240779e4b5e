"""Churn (lapse) and spend prediction from customer purchase history.

Models are trained on a snapshot taken one horizon before the cutoff, with labels observed between
that snapshot and the cutoff. Orders on or after the cutoff are used only for evaluation labels.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    raise_error,
    when,
)

from buyerlens.functions.dates import calendar_day, order_day
from buyerlens.functions.numbers import zero_if_null, sum_money
from buyerlens.models.linear import LinearModel, fit_linear, fit_logistic
from buyerlens.operators.purchases import clean_invoices, filter_known_customers
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import Shop

# Upper bound of a money column. Only a model trained on very different data would exceed it.
_MAX_AMOUNT = 1e26


class OutlookDatasets(NamedTuple):
    training: DataFrame
    current: DataFrame


def build_customer_snapshots(
    shop: Shop, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build features and labels for each buyer at each ``as_of`` date.

    The labels, ``lapsed`` and ``actual_spend``, cover the horizon starting on that date. All
    snapshots are computed in a single pass.
    """
    age_days = datediff("as_of", order_day())
    is_past = age_days > 0
    is_recent = is_past & (age_days <= horizon_days)
    is_in_horizon = (age_days <= 0) & (age_days > -horizon_days)

    def sum_spend(condition: Column) -> Column:
        return greatest(zero_if_null(sum_money(when(condition, col("total")))), lit(0))

    snapshots = (
        clean_invoices(shop.before(max(as_of_dates) + timedelta(horizon_days)))
        .withColumn("as_of", explode(array(*map(calendar_day, as_of_dates))))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(when(is_past, age_days)).alias("days_idle"),
            F.max(when(is_past, age_days)).alias("days_known"),
            count_if(is_past).alias("orders"),
            count_if(is_recent).alias("recent_orders"),
            sum_spend(is_past).alias("spend"),
            sum_spend(is_recent).alias("previous_spend"),
            (count_if(is_in_horizon) == 0).alias("lapsed"),
            sum_spend(is_in_horizon).alias("actual_spend"),
        )
        .filter(col("orders") > 0)
    )
    return materialize(filter_known_customers(snapshots, shop.customers)).withColumns(
        _feature_columns()
    )


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions, mostly log-scaled so large resellers don't dominate the fit.

    Tenure is padded by 30 or 60 days to smooth the ratios for new customers, so a first order
    yesterday doesn't imply one order per day.
    """
    daily_order_rate = col("orders") / (col("days_known") + 60)
    return {
        "log_days_idle": log1p("days_idle"),
        "log_days_known": log1p("days_known"),
        "log_orders": log1p("orders"),
        "log_recent_orders": log1p("recent_orders"),
        "log_spend": log1p("spend"),
        "log_previous_spend": log1p("previous_spend"),
        "log_quarterly_orders": log1p(daily_order_rate * 90),
        "log_missed_orders": log1p(daily_order_rate * col("days_idle")),
        "idle_share": col("days_idle") / (col("days_known") + 30),
    }


def build_datasets(shop: Shop, cutoff: date, horizon_days: int) -> OutlookDatasets:
    """Build training snapshots one horizon before the cutoff and current ones at the cutoff."""
    snapshots = build_customer_snapshots(
        shop, [cutoff - timedelta(horizon_days), cutoff], horizon_days
    )
    is_current = col("as_of") == calendar_day(cutoff)
    return OutlookDatasets(
        training=snapshots.filter(~is_current), current=snapshots.filter(is_current)
    )


def fit_lapse(training: DataFrame) -> LinearModel:
    """Fit a logistic regression for the ``probability`` of no purchase within the horizon."""
    return fit_logistic(training, list(_feature_columns()), col("lapsed"))


def fit_spend(training: DataFrame) -> LinearModel:
    """Fit a linear regression for ``log1p`` of the spend over the horizon."""
    return fit_linear(training, list(_feature_columns()), log1p("actual_spend"))


def predicted_spend(model: LinearModel) -> Column:
    """Return a ``fit_spend`` model's typical (not mean) spend. Its sum underestimates revenue."""
    spend = expm1(greatest(model.estimate(), lit(0.0)))
    overflow_error = raise_error(
        "The spend model predicts an impossible amount; fit it on more data."
    )
    return when(spend < _MAX_AMOUNT, spend).otherwise(overflow_error)
