"""Customer profiles, fixed-threshold scores, and the persisted tables derived from them."""

import logging
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from buyerlens.defaults import MID_YEAR, YEAR_END
from buyerlens.functions.dates import start_of_day
from buyerlens.functions.numbers import sum_money
from buyerlens.functions.scores import DEFAULT_THRESHOLDS, Thresholds
from buyerlens.operators import profile
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.pruning import narrowed_to
from buyerlens.operators.purchases import filter_known_customers
from buyerlens.sources.schemas import INPUT_SCHEMAS
from buyerlens.sources.scratch import materialize, resolve_output_folder, scratch_scope
from buyerlens.sources.tables import (
    read_shop,
    read_table,
    read_tables,
    prepare_output_folder,
)
from buyerlens.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

PROFILE_VIEW = "customer_profile"

_COMBINE_PROFILES = {
    "last_order_date": F.max,
    "frequency": F.sum,
    "monetary_value": sum_money,
    "last_load": F.max,
}


def customer_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = YEAR_END,
    view: str = PROFILE_VIEW,
) -> DataFrame:
    """Create and return a temp view of per-customer last order, recency, order count and spend."""
    profile.customer_profile(read_shop(spark, data_dir), as_of).createOrReplaceTempView(
        view
    )
    return spark.table(view)


def profile_preview(
    spark: SparkSession, data_dir: str, *, as_of: date = YEAR_END, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` rows of the profile view, ordered by customer ID."""
    return (
        customer_profile(spark, data_dir, as_of=as_of)
        .orderBy("customer_id")
        .limit(limit)
    )


def fixed_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = YEAR_END,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Score all customers on fixed thresholds and register the ``fixed_rfm_score`` SQL function."""
    thresholds.register(spark)
    return profile.fixed_scores(
        customer_profile(spark, data_dir, as_of=as_of), thresholds
    )


def fixed_scores_by_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = YEAR_END,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute fixed-threshold scores in Spark SQL using the registered function and view."""
    thresholds.register(spark)
    customer_profile(spark, data_dir, as_of=as_of)
    metric_cols = "recency_days, frequency, monetary_value"
    return spark.sql(
        f"SELECT customer_id, {metric_cols}, fixed_rfm_score({metric_cols}) AS rfm_score "
        f"FROM {PROFILE_VIEW}"
    )


def stored_scores_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the target table for score updates. ``outcome`` records the last merge's action."""
    schema = f"{INPUT_SCHEMAS['stored_scores']}, outcome string"
    return VersionedTable(spark, f"{output_dir}/stored_scores", schema)


def _read_stored_scores(table: VersionedTable, data_dir: str) -> DataFrame:
    """Read the latest version of the score table, or the input table if no version exists."""
    if table.last_version() >= 0:
        return table.read()
    return read_table(table.spark, data_dir, "stored_scores")


def refresh_recency_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = YEAR_END,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Recompute the recency score of every known customer in the stored score table."""
    table = stored_scores_table(
        spark, prepare_output_folder(spark, data_dir, output_dir)
    )
    customers, orders = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    recency = profile.customer_recency(customers, orders, as_of)
    stored_scores = _read_stored_scores(table, data_dir)
    table.replace(profile.refresh_recency_scores(stored_scores, recency, thresholds))
    return table.read().drop("outcome")


def stored_scores_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = YEAR_END,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Upsert recomputed fixed scores into the stored score table, leaving one row per customer."""
    table = stored_scores_table(
        spark, prepare_output_folder(spark, data_dir, output_dir)
    )
    profiles = profile.customer_profile(read_shop(spark, data_dir), as_of)
    scores = profile.fixed_scores(profiles, thresholds).select(
        "customer_id", "rfm_score"
    )
    with scratch_scope(spark):
        stored_scores = _read_stored_scores(table, data_dir)
        table.replace(profile.merge_fixed_scores(stored_scores, materialize(scores)))
    return table.read()


def profile_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the profile table. Each version records its load watermark and order count."""
    schema = (
        "customer_id bigint, last_order_date timestamp_ntz, frequency bigint, "
        "monetary_value decimal(28,2), last_load int"
    )
    return VersionedTable(spark, f"{output_dir}/profile", schema, key=["customer_id"])


def _build_profile_deltas(
    totals: DataFrame, customers: DataFrame, new_customers: DataFrame
) -> DataFrame:
    return filter_known_customers(totals, customers).unionByName(
        new_customers.select("customer_id", lit(0).alias("frequency")),
        allowMissingColumns=True,
    )


def merge_load_into_profile(
    table: VersionedTable,
    version: int,
    totals: DataFrame,
    customers: DataFrame,
    **metadata: Any,
) -> None:
    """Merge a load's ``order_totals`` into the profile table as ``version``, unless already merged.

    Only customers who are in the load or new to the table are written.
    """
    last_version = max(table.last_version(), 0)
    if version <= last_version:
        log.info("Version %d is merged already", version)
        return
    if version > last_version + 1:
        raise ValueError(
            f"Version {last_version + 1} must be merged before version {version}."
        )
    new_customers = customers.join(table.read(), "customer_id", "left_anti")
    with scratch_scope(table.spark):
        deltas = _build_profile_deltas(totals, customers, new_customers)
        table.accumulate(deltas, version, _COMBINE_PROFILES, **metadata)


def incremental_customer_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    load_boundaries: tuple[date, ...] = (MID_YEAR, date(2011, 12, 1)),
    include_rest: bool = True,
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally update the profile table with the orders loaded since the last merge.

    ``load_boundaries`` splits orders into numbered loads by ``loaded_at``. If ``include_rest`` is
    false, orders at or after the last boundary are deferred. Each merge stores a ``loaded_at``
    watermark and the next resumes after it, so no order is double-counted even if the boundaries
    change. Late-arriving customers have their earlier orders backfilled.

    Raises ``ValueError`` if the order count up to the watermark has changed since the last merge.
    In that case, use ``rebuild`` to recompute the profile from scratch.
    """
    table = profile_table(spark, resolve_output_folder(spark, output_dir))
    shop = read_shop(spark, data_dir)
    checkpoint = {
        "loaded_until": None,
        "orders": 0,
        **({} if rebuild else table.notes()),
    }
    watermark = lit(checkpoint["loaded_until"]).cast("timestamp_ntz")
    is_merged = coalesce(col("loaded_at") <= watermark, lit(False))
    boundary_flags = [
        (col("loaded_at") >= start_of_day(day)).cast("int")
        for day in set(load_boundaries)
    ]
    orders = shop.orders.withColumn("last_load", sum(boundary_flags, lit(1)))
    orders = orders.filter(
        is_merged | (col("last_load") <= len(boundary_flags) + include_rest)
    )
    loads = _pending_loads(
        orders.withColumn("is_merged", is_merged), checkpoint["orders"]
    )

    with scratch_scope(spark):
        if rebuild:
            totals = profile.order_totals(orders, shop.items, by=["last_load"])
            grouped_deltas = _build_profile_deltas(
                totals, shop.customers, shop.customers
            ).groupBy("customer_id")
            agg_exprs = (
                agg_func(name).alias(name)
                for name, agg_func in _COMBINE_PROFILES.items()
            )
            table.replace(
                grouped_deltas.agg(*agg_exprs), **[checkpoint, *loads.values()][-1]
            )
            return table.read()

        new_customers = materialize(
            shop.customers.join(table.read(), "customer_id", "left_anti")
        )
        pending = orders.filter(watermark.isNull() | (col("loaded_at") > watermark))
        pending = pending.withColumn("turn", col("last_load"))
        if not new_customers.isEmpty():
            loads = loads or {0: checkpoint}
            if checkpoint["orders"]:
                earlier_orders = narrowed_to(
                    orders.filter(is_merged), new_customers, "customer_id"
                )
                backfill_orders = lookup_join(
                    earlier_orders, new_customers, "customer_id", "left_semi"
                )
                pending = pending.unionByName(
                    backfill_orders.withColumn("turn", lit(min(loads)))
                )
        if loads:
            pending = materialize(pending)
            lines = narrowed_to(shop.items, pending)
            totals = materialize(
                profile.order_totals(pending, lines, by=["turn", "last_load"])
            )
            for load_id, metadata in loads.items():
                version = max(table.last_version(), 0) + 1
                merge_load_into_profile(
                    table,
                    version,
                    totals.filter(f"turn = {load_id}"),
                    shop.customers,
                    **metadata,
                )
    return table.read()


def _pending_loads(orders: DataFrame, num_merged: int) -> dict[int, dict[str, Any]]:
    """Map each load with unmerged orders to its post-merge watermark and cumulative order count."""
    stats_df = orders.groupBy(
        when(~col("is_merged"), col("last_load")).otherwise(0)
    ).agg(F.count("*"), F.max("loaded_at").cast("string"))
    load_stats = {
        load_id: (count, watermark) for load_id, count, watermark in stats_df.collect()
    }
    total_orders, _ = load_stats.pop(0, (0, None))
    if total_orders != num_merged:
        raise ValueError(
            f"The profile holds {num_merged} orders, but {total_orders} are now marked as loaded by the "
            "time of its last merge. Correct their loaded_at, or rebuild the profile."
        )
    loads = {}
    for load_id, (count, watermark) in sorted(load_stats.items()):
        total_orders += count
        loads[load_id] = {"loaded_until": watermark, "orders": total_orders}
    return loads
