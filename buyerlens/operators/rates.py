"""Extract exchange rates from logged rate service responses. Bad responses never fail a job."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_variant_get,
    when,
)

from buyerlens.defaults import FALLBACK_RATE, SCORING_CURRENCY
from buyerlens.functions import strict_json
from buyerlens.functions.dates import calendar_day
from buyerlens.functions.numbers import RATE_TYPE
from buyerlens.operators.joins import lookup_join
from buyerlens.sources.scratch import materialize

log = logging.getLogger(__name__)


def _parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into a ``reply`` column, which is null for invalid JSON.

    Duplicate keys must resolve to the last value. Spark only supports this through a session
    config, which this function enables as a side effect.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return payloads.withColumn("reply", strict_json.parse_strict_json(col("payload")))


def extract_rates(payloads: DataFrame) -> DataFrame:
    """Return ``fetch_id, fetched_at, base, quote, rate`` per valid entry. Supports streaming."""
    response = col("reply")
    rates_by_currency = try_variant_get(response, "$.rates", "map<string,variant>")
    entries = _parse_payloads(payloads).select(
        "fetch_id",
        "fetched_at",
        strict_json.as_text(strict_json.get_field(response, "base")).alias("base"),
        explode(rates_by_currency).alias("quote", "rate"),
    )
    rates = entries.withColumn("rate", strict_json.as_number(col("rate"), RATE_TYPE))
    return rates.filter(col("rate").isNotNull())


def resolve_rates(
    payloads: DataFrame,
    currency: str = SCORING_CURRENCY,
    fallback: Decimal = FALLBACK_RATE,
) -> DataFrame:
    """Return ``fetch_id, fetched_at, rate, is_fallback`` per fetch for the given currency."""
    entry = strict_json.get_field(
        strict_json.get_field(col("reply"), "rates"), currency
    )
    fetches = _parse_payloads(payloads).withColumn(
        "quoted", strict_json.as_number(entry, RATE_TYPE)
    )
    return fetches.select(
        "fetch_id",
        "fetched_at",
        coalesce("quoted", lit(fallback).cast(RATE_TYPE)).alias("rate"),
        col("quoted").isNull().alias("is_fallback"),
    )


def latest_fetch(payloads: DataFrame) -> DataFrame:
    """Return the latest fetch, breaking ties by highest ID. Empty input yields one all-null row."""
    latest = F.max(struct("fetched_at", "fetch_id", "payload"))
    return payloads.agg(latest.alias("latest")).select("latest.*")


def latest_rate(
    payloads: DataFrame,
    currency: str = SCORING_CURRENCY,
    fallback: Decimal = FALLBACK_RATE,
) -> Decimal:
    """Return the scoring rate from the latest fetch, or ``fallback`` if missing or invalid."""
    latest = resolve_rates(latest_fetch(payloads), currency, fallback).first()
    if latest.is_fallback:
        log.warning(
            "The latest fetch has no usable %s rate; going on with %s",
            currency,
            fallback,
        )
    return latest.rate


def with_rate_as_of(
    df: DataFrame, time_col: str, rates: DataFrame, fallback: Decimal
) -> DataFrame:
    """Add the latest ``rate`` fetched at or before ``time_col``, defaulting to ``fallback``.

    Rates are expanded into daily validity intervals, so the as-of join becomes an equi-join on
    date and each row is compared only with that day's fetches.
    """
    intervals = materialize(_build_daily_rate_intervals(rates))
    (last_day,) = intervals.agg(F.max("_day")).first()
    if last_day is None:
        return df.withColumn("rate", lit(fallback).cast(RATE_TYPE))
    event_time = col(time_col)
    day = when(
        event_time.isNotNull(), least(event_time.cast("date"), calendar_day(last_day))
    )
    candidates = lookup_join(df.withColumn("_day", day), intervals, "_day", "left")
    has_started = col("_from").isNull() | (col("_from") <= event_time)
    not_expired = col("_until").isNull() | (event_time < col("_until"))
    rate = coalesce("_rate", lit(fallback).cast(RATE_TYPE))
    return candidates.filter(has_started & not_expired).select(
        *df.columns, rate.alias("rate")
    )


def _build_daily_rate_intervals(rates: DataFrame) -> DataFrame:
    """Build non-overlapping rate validity intervals as ``_day, _from, _until, _rate``.

    The intervals fully cover each day from the first fetch to the last. A null bound means
    unbounded, and the rate before the first fetch is null. The only unpartitioned window holds at
    most one row per calendar day.
    """
    changes = (
        rates.groupBy(col("fetched_at").alias("_from"))
        .agg(max_by("rate", "fetch_id").alias("_rate"))
        .withColumn("_day", col("_from").cast("date"))
    )
    fetch_intervals = changes.withColumn(
        "_until", lead("_from").over(Window.partitionBy("_day").orderBy("_from"))
    )
    day_window = Window.orderBy("_day")
    fetch_days = (
        changes.groupBy("_day")
        .agg(
            F.min("_from").alias("first_fetch"),
            max_by("_rate", "_from").alias("closing"),
        )
        .withColumn("opening", lag("closing").over(day_window))
        .withColumn("last_quiet_day", date_sub(lead("_day").over(day_window), 1))
    )
    opening_intervals = fetch_days.select(
        "_day", col("first_fetch").alias("_until"), col("opening").alias("_rate")
    )
    forward_filled_days = fetch_days.filter(col("last_quiet_day") > col("_day")).select(
        explode(sequence(date_add("_day", 1), "last_quiet_day")).alias("_day"),
        col("closing").alias("_rate"),
    )
    intervals = fetch_intervals.unionByName(opening_intervals, allowMissingColumns=True)
    return intervals.unionByName(forward_filled_days, allowMissingColumns=True)
