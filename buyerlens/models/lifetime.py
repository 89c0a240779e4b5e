"""Customer lifetime value from recency, frequency and spend.

Purchases follow the modified beta-geometric / negative binomial (MBG/NBD) model (Batislam, Denizel
and Filiztekin 2007, after Fader, Hardie and Lee 2005): each customer has an individual purchase
rate and an individual probability of churning permanently after any purchase. Purchase value
follows the gamma-gamma model (Fader and Hardie 2013), which gives a customer's own mean more weight
as their purchase count grows.

Both are fitted on customer counts grouped by similar purchase history. These aggregates grow with
the observation period rather than the number of customers, so each iteration is cheap.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    exp,
    expm1,
    greatest,
    lit,
    ln,
    log1p,
    rint,
    sqrt,
)

from buyerlens.functions.dates import calendar_day, order_day
from buyerlens.functions.numbers import safe_divide
from buyerlens.models.likelihood import log_beta, log_gamma, maximize_likelihood
from buyerlens.operators.purchases import (
    clean_invoices,
    filter_known_customers,
    purchase_aggregates,
)
from buyerlens.operators.rfm import IDENTITY_RATE, with_rfm_metrics
from buyerlens.session import run_concurrently
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import Shop

WEEKS_PER_YEAR = 365.25 / 7

# Initial parameter values. Weekly purchase rates are gamma(r, alpha) and churn probabilities are
# beta(a, b). Purchase values are gamma with shape p and a rate that is itself gamma(q, gamma).
_INITIAL_PURCHASE_PARAMS = {"r": 0.5, "alpha": 10.0, "a": 1.0, "b": 3.0}
_INITIAL_VALUE_PARAMS = {"p": 2.0, "q": 3.0, "gamma": 40.0}


def build_purchase_histories(
    shop: Shop, rate: Decimal = IDENTITY_RATE, as_of: date | None = None
) -> DataFrame:
    """Return ``rfm_metrics`` plus the model inputs, counting same-day invoices as one purchase.

    ``repeats`` counts purchases after the first. ``weeks_active`` is the time from the first
    purchase to the last, and ``weeks_known`` from the first to ``as_of``, which defaults to the
    shop's latest purchase date. ``mean_value`` is the spend per purchase in GBP, net of returns
    and floored at 0.
    """
    histories = (
        clean_invoices(shop.before(as_of))
        .groupBy("customer_id")
        .agg(
            F.min(order_day()).alias("first_day"),
            count_distinct(order_day()).alias("purchases"),
            *purchase_aggregates(),
        )
    )
    histories = with_rfm_metrics(
        filter_known_customers(histories, shop.customers), rate
    )
    last_day = col("last_purchase").cast("date")
    as_of = as_of or histories.agg(F.max(last_day)).first()[0] or date.min
    return histories.withColumns(
        {
            "repeats": col("purchases") - 1,
            "weeks_active": datediff(last_day, "first_day") / 7,
            "weeks_known": datediff(calendar_day(as_of), "first_day") / 7,
            "mean_value": greatest(
                safe_divide(col("spend"), col("purchases")), lit(0.0)
            ),
        }
    )


def _churn_log_odds(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    inactivity_term = ln((alpha + col("weeks_known")) / (alpha + col("weeks_active")))
    return ln(a / (b + col("repeats"))) + (r + col("repeats")) * inactivity_term


def _purchase_log_likelihood() -> Column:
    r, alpha, a, b = map(col, _INITIAL_PURCHASE_PARAMS)
    repeats = col("repeats")
    purchase_term = (
        log_gamma(r + repeats)
        - log_gamma(r)
        + r * ln(alpha)
        - (r + repeats) * ln(alpha + col("weeks_known"))
    )
    survival_term = log_beta(a, b + repeats + 1) - log_beta(a, b)
    log_odds = _churn_log_odds(r, alpha, a, b)
    churn_term = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return purchase_term + survival_term + churn_term


def _value_log_likelihood() -> Column:
    p, q, gamma = map(col, _INITIAL_VALUE_PARAMS)
    shape = p * col("purchases")
    total = col("mean_value") * col("purchases")
    return -log_beta(shape, q) - shape * log1p(gamma / total) - q * log1p(total / gamma)


@dataclass(frozen=True)
class LifetimeModel:
    """Fitted parameters and prediction expressions for rows of ``build_purchase_histories``."""

    parameters: Mapping[str, float]

    @cached_property
    def p_alive(self) -> Column:
        """The probability that the customer has not churned."""
        return 1 / (1 + exp(_churn_log_odds(*self._literals(_INITIAL_PURCHASE_PARAMS))))

    def expected_purchases(self, weeks: float) -> Column:
        """Return the expected number of purchases over the next ``weeks`` weeks.

        The closed form for a fixed churn probability is averaged over that probability's posterior.
        """
        r, alpha = self._literals(["r", "alpha"])
        shape = r + col("repeats")
        exposure = weeks / (alpha + col("weeks_known"))
        return self.p_alive * sum(
            weight * -expm1(-shape * log1p(p_churn * exposure)) / p_churn
            for p_churn, weight in self._chances_of_leaving
        )

    @cached_property
    def expected_value(self) -> Column:
        """The expected purchase value: a weighted average of the customer and shop-wide means."""
        p, q, gamma = self._literals(_INITIAL_VALUE_PARAMS)
        # For q <= 1 the shop-wide mean is infinite, so rely on the customer's own purchases.
        shop_weight = greatest(q - 1, lit(0.0))
        customer_weight = p * col("purchases")
        return (p * gamma + customer_weight * col("mean_value")) / (
            shop_weight + customer_weight
        )

    def lifetime_value(self, years: int, discount_rate: float) -> Column:
        """Return the expected revenue over the next ``years`` years, with mid-year discounting."""
        cumulative = (
            self.expected_purchases(y * WEEKS_PER_YEAR) for y in range(1, years + 1)
        )
        return self.expected_value * sum(
            (by_end - by_start) / (1 + discount_rate) ** (year + 0.5)
            for year, (by_start, by_end) in enumerate(pairwise([0, *cumulative]))
        )

    @cached_property
    def _chances_of_leaving(self) -> list[tuple[Column, Column]]:
        """Two quadrature nodes and weights for the posterior churn probability.

        They match the posterior's mean, variance and skewness.
        """
        a, b = self._literals(["a", "b"])
        b = b + col("repeats") + 1
        midpoint = (a + 1) / (a + b + 2)
        half_width = sqrt((a + 1) * (b + 1) / (a + b + 1)) / (a + b + 2)
        low_weight = 0.5 + (midpoint - a / (a + b)) / (2 * half_width)
        return [
            (midpoint - half_width, low_weight),
            (midpoint + half_width, 1 - low_weight),
        ]

    def _literals(self, names: Iterable[str]) -> list[Column]:
        return [lit(self.parameters[name]) for name in names]


def fit_lifetime(histories: DataFrame) -> LifetimeModel:
    """Fit both models, with durations rounded to whole weeks and values binned in 5% steps."""
    rounded_weeks = [rint(name).alias(name) for name in ("weeks_active", "weeks_known")]
    binned_value = exp(rint(ln("mean_value") * 20) / 20).alias("mean_value")
    timings = histories.groupBy("repeats", *rounded_weeks).count()
    values = (
        histories.filter(col("mean_value") > 0)
        .groupBy("purchases", binned_value)
        .count()
    )

    def fit(
        bins: DataFrame, likelihood: Column, initial: Mapping[str, float]
    ) -> dict[str, float]:
        return maximize_likelihood(materialize(bins), likelihood, initial)

    purchase_parameters, value_parameters = run_concurrently(
        histories.sparkSession,
        partial(fit, timings, _purchase_log_likelihood(), _INITIAL_PURCHASE_PARAMS),
        partial(fit, values, _value_log_likelihood(), _INITIAL_VALUE_PARAMS),
    )
    return LifetimeModel({**purchase_parameters, **value_parameters})
