"""Jobs that load, sync and query the tag dictionary and customer-tag links.

The jobs share two versioned tables in ``output_dir``, which extend the input tables without
copying them. Accepted rows retain their request id, and rejected requests are quarantined by id.
Processing is therefore idempotent: a redelivered request is not evaluated again.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buyerlens.defaults import MID_YEAR, OPT_OUT_TAG, YEAR_END
from buyerlens.functions.numbers import zero_if_null
from buyerlens.operators import history, profile, tag_changes, tags
from buyerlens.operators.joins import lookup_join, exclude_existing_keys
from buyerlens.operators.pruning import narrowed_to
from buyerlens.operators.tag_changes import CANDIDATE, CANDIDATE_ORDER
from buyerlens.sources.schemas import INPUT_SCHEMAS
from buyerlens.sources.scratch import materialize, scratch_scope
from buyerlens.sources.tables import (
    Shop,
    locate_table,
    read_shop,
    read_table,
    read_tags,
    prepare_output_folder,
)
from buyerlens.sources.versioned import VersionedTable


class StoredTags:
    """The tag dictionary, customer-tag links and their quarantine tables in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        def get_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, f"{output_dir}/{name}", schema)

        self._spark = spark
        self.dictionary = get_table(
            "shop_tags", f"{INPUT_SCHEMAS['shop_tags']}, {CANDIDATE}"
        )
        self.links = get_table(
            "customer_tags",
            f"{INPUT_SCHEMAS['customer_tags']}, request_id bigint, added_by int",
        )
        self.refused_names = get_table("refused_names", tag_changes.CHECKED_NAMES)
        self.refused_links = get_table("refused_links", tag_changes.CHECKED_LINKS)

    def start_from(self, data_dir: str) -> None:
        """Initialize the dictionary and link tables from ``data_dir`` if they do not exist."""
        self.dictionary.start_from(locate_table(self._spark, data_dir, "shop_tags"))
        self.links.start_from(
            locate_table(self._spark, data_dir, "customer_tags"), distinct=True
        )

    def add_names(self, candidates: DataFrame) -> None:
        """Validate unprocessed ``name_candidates``, append valid names and quarantine the rest."""
        existing_tags = self.dictionary.read()
        pending = tag_changes.undecided_names(
            candidates, [existing_tags, self.refused_names.read()]
        )
        with scratch_scope(self._spark):
            checked = materialize(tag_changes.check_names(pending, existing_tags))
            self.refused_names.append(checked.filter(col("reason").isNotNull()))
            accepted = checked.filter(col("reason").isNull())
            self.dictionary.append(
                tag_changes.number_new_tags(accepted, existing_tags, CANDIDATE_ORDER)
            )

    def add_links(self, requests: DataFrame, customers: DataFrame) -> None:
        """Validate unprocessed link requests, append valid links and quarantine the rest.

        The quarantine table is written first. If the job fails between the two writes, only the
        accepted requests remain unprocessed, and the next run accepts them again.
        """
        existing_links = self.links.read()
        dictionary = self.dictionary.read()
        processed = [existing_links, self.refused_links.read()]
        with scratch_scope(self._spark):
            pending = materialize(
                exclude_existing_keys(requests.distinct(), processed, ["request_id"])
            )
            checked = materialize(
                tag_changes.check_links(pending, existing_links, customers, dictionary)
            )
            self.refused_links.append(checked.filter(col("reason").isNotNull()))
            self.links.append(checked.filter(col("reason").isNull()))

    def last_sync(self) -> tuple[int, date]:
        """Return the last sync's number and snapshot date; ``date.max`` means current segments."""
        metadata = self.links.notes()
        return metadata.get("sync", 0), date.fromisoformat(
            metadata.get("sync_day", str(date.min))
        )

    def sync_segments(
        self, scores: DataFrame, sync: int, snapshot_date: date | None = None
    ) -> None:
        """Tag each scored customer with their segment and remove all other segment links."""
        missing_tags = tag_changes.missing_segment_tags(self.dictionary.read())
        if not missing_tags.isEmpty():
            # Drop orphaned links first, since a new tag could reuse the id they reference.
            self.links.replace(
                tags.with_tag_names(self.links.read(), self.dictionary.read())
            )
            self.dictionary.append(missing_tags)
        links = self.links.read()
        dictionary = self.dictionary.read()
        synced_links = tag_changes.sync_segment_links(links, dictionary, scores, sync)
        self.links.replace(
            synced_links, sync=sync, sync_day=str(snapshot_date or date.max)
        )


def tag_dictionary_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    standard_tags: tuple[str, ...] = tag_changes.STANDARD_TAGS,
) -> DataFrame:
    """Add standard and requested names to the tag dictionary, assigning ids in that order."""
    store = StoredTags(spark, prepare_output_folder(spark, data_dir, output_dir))
    store.start_from(data_dir)
    requests = read_table(spark, data_dir, "tag_name_requests")
    store.add_names(tag_changes.name_candidates(requests, standard_tags))
    flagged_tags = store.dictionary.read_marking(
        store.dictionary.last_version(), "is_new"
    )
    return flagged_tags.select("tag_id", "tag_name", "is_new")


def customer_tags_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert requested links whose customer and tag exist, skipping duplicates."""
    folder = prepare_output_folder(spark, data_dir, output_dir)
    store = StoredTags(spark, folder)
    store.start_from(data_dir)
    requests = read_table(spark, data_dir, "tag_link_requests")
    store.add_links(requests, read_table(spark, folder, "shop_customers"))
    return store.links.read().select("customer_id", "tag_id", "request_id")


def segment_tag_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    past_days: tuple[date, ...] = (MID_YEAR,),
    first_sync: int = 1,
) -> DataFrame:
    """Backfill segment tags for ``past_days``, then sync each scored customer's current segment.

    Syncs are numbered from ``first_sync``. ``added_by`` identifies the sync that last added a link,
    which shows when the customer entered the segment; it is 0 for all other links. A rerun resumes
    numbering after the last stored sync and never applies a snapshot older than that sync's.
    """
    folder = prepare_output_folder(spark, data_dir, output_dir)
    store = StoredTags(spark, folder)
    store.start_from(data_dir)
    last_sync, last_snapshot_date = store.last_sync()
    cutoffs = [*sorted(day for day in set(past_days) if day > last_snapshot_date), None]
    with scratch_scope(spark):
        snapshots = history.segments_as_of(read_shop(spark, folder), cutoffs)
        for sync, day in enumerate(cutoffs, start=max(first_sync, last_sync + 1)):
            store.sync_segments(snapshots.filter(col("cutoff").eqNullSafe(day)), sync)
    links = tags.with_tag_names(store.links.read(), store.dictionary.read())
    return links.select(
        "customer_id", "tag_name", zero_if_null("added_by").alias("added_by")
    )


def tag_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    all_of: tuple[str, ...] = ("Newsletter",),
    any_of: tuple[str, ...] = ("Gift buyer", "Collector"),
    none_of: tuple[str, ...] = (OPT_OUT_TAG,),
    as_of: date = YEAR_END,
) -> DataFrame:
    """Select a campaign audience by required, alternative and excluded tags, with member spend.

    Customers are filtered first so that only the audience's orders and lines are aggregated.
    """
    shop = read_shop(spark, data_dir)
    audience = tags.select_audience(
        shop.customers, *read_tags(spark, data_dir), all_of, any_of, none_of
    )
    audience = materialize(audience)
    orders = materialize(lookup_join(shop.orders, audience, "customer_id", "left_semi"))
    filtered_shop = Shop(audience, orders, narrowed_to(shop.items, orders))
    profiles = profile.customer_profile(filtered_shop, as_of)
    return profiles.select("customer_id", "country", "recency_days", "monetary_value")


def tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise audience overlap between tags."""
    return tags.tag_overlap(*read_tags(spark, data_dir))
