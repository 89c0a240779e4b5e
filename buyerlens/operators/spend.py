"""Customer spend distribution and currency conversion at historical exchange rates."""

from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from buyerlens.functions.nulls import not_null
from buyerlens.functions.numbers import (
    MONEY_TYPE,
    convert_currency,
    numeric_array_literal,
    percent,
    sum_converted,
    sum_money,
)
from buyerlens.operators.purchases import (
    clean_shop,
    invoice_totals,
    filter_known_customers,
)
from buyerlens.operators.ranking import rank_rows
from buyerlens.operators.rates import with_rate_as_of
from buyerlens.operators.sales import desc_with_tiebreak
from buyerlens.sources.scratch import materialize
from buyerlens.sources.tables import Shop


def paying_customers(profile: DataFrame) -> DataFrame:
    """Return ``customer_id, total_spent`` where spend is non-null, even if zero or negative."""
    spenders = profile.filter(not_null("monetary_value"))
    return spenders.select("customer_id", col("monetary_value").alias("total_spent"))


def revenue_concentration(spenders: DataFrame) -> DataFrame:
    """Add each customer's spend ``rank`` and the cumulative revenue up to that rank."""
    running_totals = {"cumulative_spent": "total_spent"}
    ranked, _ = rank_rows(spenders, desc_with_tiebreak("total_spent"), running_totals)
    revenue = ranked.agg(F.sum("total_spent")).scalar()
    return ranked.withColumns(
        {
            "cumulative_spent": col("cumulative_spent").cast(MONEY_TYPE),
            "cumulative_pct": percent(col("cumulative_spent"), revenue),
        }
    )


def spend_tiers(spenders: DataFrame) -> DataFrame:
    """Assign each customer a spend ``tier`` and its ``group_mean`` using head/tail breaks.

    Group 0 contains all customers. Those above a group's mean form the next group, until none
    remain. Each iteration collects a single row of aggregates and reads only the distinct totals,
    which are stored sorted so that the scan skips values below the last break.
    """
    spenders = materialize(spenders)
    total = col("total_spent")
    value_counts = materialize(
        spenders.groupBy(total).count().sortWithinPartitions(total)
    )
    group, means, breaks = value_counts, [], []
    while True:
        group_spend, group_size, max_spend = group.agg(
            F.sum(total * col("count")), F.sum("count"), F.max(total)
        ).first()
        mean = Fraction(group_spend) / group_size if group_size else Fraction(0)
        means.append(float(mean))
        # Totals are whole cents, so flooring the mean to cents doesn't change which ones exceed it.
        breaks.append(Decimal(f"{floor(mean * 100)}e-2"))
        if not group_size or max_spend <= breaks[-1]:
            break
        group = value_counts.filter(total > breaks[-1])
    tier = size(
        F.filter(
            numeric_array_literal(breaks, MONEY_TYPE), lambda cutoff: total > cutoff
        )
    )
    tiered = spenders.withColumn("tier", tier)
    return tiered.withColumn(
        "group_mean", numeric_array_literal(means, "double")[col("tier")]
    )


def spend_at_historic_rates(
    shop: Shop, rates: DataFrame, fallback: Decimal
) -> DataFrame:
    """Return ``customer_id, spend, monetary_historic``, using the rate as of each purchase."""
    shop = clean_shop(shop)
    orders = shop.orders.select("invoice_no", "customer_id", "invoice_date")
    converted = convert_currency(col("total"), col("rate"))
    totals = (
        with_rate_as_of(orders, "invoice_date", rates, fallback)
        .join(invoice_totals(shop.items), "invoice_no")
        .groupBy("customer_id")
        .agg(
            sum_money("total").alias("spend"),
            sum_converted(converted).alias("monetary_historic"),
        )
    )
    return filter_known_customers(totals, shop.customers)
