"""Streaming ingestion of inputs with at-least-once delivery: export records and tag requests.

Every record is written to either an accepted table or a quarantine table. These tables also serve
as deduplication state, so duplicates are detected no matter how late they arrive.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from buyerlens.functions.nulls import not_null
from buyerlens.operators import feed
from buyerlens.operators.joins import exclude_existing_keys
from buyerlens.operators.pruning import narrowed_to
from buyerlens.operators.tag_changes import PAIR, check_link_ends
from buyerlens.plans.tagging import StoredTags
from buyerlens.session import run_concurrently
from buyerlens.sources.schemas import INPUT_SCHEMAS
from buyerlens.sources.scratch import materialize, resolve_output_folder
from buyerlens.sources.tables import prepare_output_folder
from buyerlens.sources.versioned import VersionedTable
from buyerlens.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_batch_customers,
    read_stream,
    run_stream,
)


def _deduplicate_batch(
    batch: DataFrame, key: str, version: int, *tables: VersionedTable
) -> DataFrame:
    """Return the batch's distinct rows, excluding keys that earlier batches wrote to ``tables``.

    IDs mostly increase over time, so filtering on the batch's ID range skips most stored files.
    """
    if version == 1:
        return batch.distinct()
    in_range = col(key).between(*batch.agg(F.min(key), F.max(key)).first())
    existing_dfs = [table.read(before=version).filter(in_range) for table in tables]
    return exclude_existing_keys(batch.distinct(), existing_dfs, [key])


def stream_invoice_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load deduplicated export records, quarantine invalid ones, and return a per-file summary."""
    folder = f"{resolve_output_folder(spark, output_dir)}/invoice_feed"
    schema = f"{feed.RECORD_SCHEMA}, {feed.FIELD_SCHEMA}"
    records = VersionedTable(spark, f"{folder}/records", schema)
    quarantine = VersionedTable(spark, f"{folder}/quarantine", feed.QUARANTINE_SCHEMA)

    def process_batch(batch: DataFrame, version: int) -> None:
        deduplicated_df = _deduplicate_batch(
            batch, "record_id", version, records, quarantine
        )
        parsed_df = materialize(feed.parse_records(deduplicated_df))
        run_concurrently(
            spark,
            partial(records.append, parsed_df.filter(feed.is_ok()), version),
            partial(quarantine.append, parsed_df.filter(~feed.is_ok()), version),
        )

    feed_stream = read_stream(spark, data_dir, "invoice_feed", folder, pace).drop(
        "landed_at"
    )
    run_stream(feed_stream, process_batch, folder, pace)
    valid_df = records.read().withColumn("status", lit(feed.OK))
    return feed.file_summary(
        valid_df.unionByName(quarantine.read(), allowMissingColumns=True)
    )


def stream_tag_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge valid tag requests into the stored links as they arrive; return the links added.

    The tag dictionary and links are shared with batch loads that use the same ``output_dir``. Each
    returned link includes its earliest request time and its request count.
    """
    output_root = prepare_output_folder(spark, data_dir, output_dir)
    tag_store = StoredTags(spark, output_root)
    folder = f"{output_root}/tag_requests"
    tag_store.start_from(data_dir)
    request_schema = INPUT_SCHEMAS["tag_link_requests"]
    accepted = VersionedTable(spark, f"{folder}/accepted", request_schema)
    quarantine = VersionedTable(
        spark, f"{folder}/quarantine", f"{request_schema}, reason string"
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        customers = read_batch_customers(batch, version, output_root)
        tags = tag_store.dictionary.read()
        deduplicated_df = _deduplicate_batch(
            batch, "request_id", version, accepted, quarantine
        )
        checked_df = materialize(check_link_ends(deduplicated_df, customers, tags))
        valid_df = checked_df.filter(col("reason").isNull())
        # Insert only missing links so that replaying a batch is idempotent.
        new_links = (
            valid_df.groupBy(*PAIR)
            .agg(F.min("request_id").alias("request_id"))
            .join(
                narrowed_to(tag_store.links.read(), valid_df, "customer_id"),
                list(PAIR),
                "left_anti",
            )
        )
        run_concurrently(
            spark,
            partial(accepted.append, valid_df, version),
            partial(
                quarantine.append, checked_df.filter(col("reason").isNotNull()), version
            ),
            partial(tag_store.links.append, new_links),
        )

    run_stream(
        read_stream(spark, data_dir, "tag_link_requests", folder, pace),
        process_batch,
        folder,
        pace,
    )
    return (
        accepted.read()
        .groupBy(*PAIR)
        .agg(
            F.min("requested_at").alias("first_requested_at"),
            count("*").alias("num_requests"),
        )
        .join(
            tag_store.links.read().filter(not_null("request_id")),
            list(PAIR),
            "left_semi",
        )
    )
