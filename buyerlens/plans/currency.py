"""Exchange rates parsed from logged rate service responses, and spend at historical rates."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerlens.defaults import FALLBACK_RATE, SCORING_CURRENCY
from buyerlens.functions.numbers import convert_currency
from buyerlens.operators import rates, spend
from buyerlens.sources.tables import read_shop, read_table


def exchange_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    currency: str = SCORING_CURRENCY,
    fallback: Decimal = FALLBACK_RATE,
) -> DataFrame:
    """Return each fetch's rate, or ``fallback`` on any error. Scoring uses the latest fetch."""
    payloads = read_table(spark, data_dir, "rate_payloads")
    latest_id = rates.latest_fetch(payloads).select("fetch_id").scalar()
    resolved = rates.resolve_rates(payloads, currency, fallback)
    return resolved.withColumn("is_latest", col("fetch_id") == latest_id)


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid exchange rates, one row per fetch and currency."""
    return rates.extract_rates(read_table(spark, data_dir, "rate_payloads"))


def spend_at_historic_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    currency: str = SCORING_CURRENCY,
    fallback: Decimal = FALLBACK_RATE,
) -> DataFrame:
    """Convert each buyer's spend at both the rate as of each purchase and the latest rate."""
    payloads = read_table(spark, data_dir, "rate_payloads")
    valid_rates = rates.resolve_rates(payloads, currency, fallback).filter(
        ~col("is_fallback")
    )
    totals = spend.spend_at_historic_rates(
        read_shop(spark, data_dir), valid_rates, fallback
    )
    latest_rate = rates.latest_rate(payloads, currency, fallback)
    return totals.withColumn("monetary", convert_currency(col("spend"), latest_rate))
