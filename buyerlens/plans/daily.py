"""The end-to-end daily pipeline and catalog publishing for SQL users."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, lit, sort_array

from buyerlens.defaults import YEAR_END
from buyerlens.functions.scores import DEFAULT_THRESHOLDS, Thresholds
from buyerlens.operators import tag_changes, tags
from buyerlens.operators.profile import build_profile_sql
from buyerlens.plans.ingest import SHOP_TABLES, StoredShop
from buyerlens.plans.insights import win_back_list
from buyerlens.plans.segmentation import customer_segments
from buyerlens.plans.tagging import StoredTags
from buyerlens.sources.catalog import publish_tables
from buyerlens.sources.outputs import overwrite_outputs
from buyerlens.sources.scratch import scratch_scope
from buyerlens.sources.tables import read_table, read_tags, prepare_output_folder


def shop_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load new invoices and tag requests, then publish updated scores and the win-back list.

    Each step reads the output of earlier steps and is idempotent, so an interrupted run can be
    restarted safely. Returns one row per customer: whether a load inserted them, their published
    scores, their tags and their win-back priority.
    """
    folder = prepare_output_folder(spark, data_dir, output_dir)
    shop = StoredShop(spark, folder)
    tag_store = StoredTags(spark, folder)
    shop.start_from(data_dir)
    tag_store.start_from(data_dir)
    shop.load(read_table(spark, data_dir, "invoice_feed"))
    tag_store.add_names(
        tag_changes.name_candidates(read_table(spark, data_dir, "tag_name_requests"))
    )
    tag_store.add_links(
        read_table(spark, data_dir, "tag_link_requests"), shop.customers.read()
    )

    scores = customer_segments(spark, folder, output_dir=folder, table=table)
    with scratch_scope(spark):
        win_back = win_back_list(spark, folder, scores_csv=f"{folder}/scores_csv")
        (win_back,) = overwrite_outputs(
            spark, folder, {"win_back_list": win_back}
        ).values()

    links = tags.with_tag_names(*read_tags(spark, folder))
    tag_names = links.groupBy("customer_id").agg(
        collect_list("tag_name").alias("tag_names")
    )
    initial_customers = shop.customers.read(before=1).select(
        "customer_id", lit(True).alias("is_given")
    )
    return (
        shop.customers.read()
        .join(initial_customers, "customer_id", "left")
        .join(scores, "customer_id", "left")
        .join(tag_names, "customer_id", "left")
        .join(win_back.select("customer_id", "priority"), "customer_id", "left")
        .select(
            "customer_id",
            "country",
            col("is_given").isNull().alias("is_new"),
            *("recency", "frequency", "monetary", "rfm_score", "segment"),
            coalesce(sort_array("tag_names"), array()).alias("tag_names"),
            col("priority").alias("win_back_priority"),
        )
    )


def publish_to_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    namespace: str = "shop",
    as_of: date = YEAR_END,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Register the shop tables, profile view and scoring function as persistent catalog objects.

    Publishes the three tables, the ``customer_profile`` view over them and the ``fixed_rfm_score``
    function to ``namespace``. They reflect all subsequent loads into ``output_dir``. Returns the
    views in the namespace.
    """
    folder = prepare_output_folder(spark, data_dir, output_dir)
    StoredShop(spark, folder).start_from(data_dir)
    publish_tables(spark, folder, SHOP_TABLES, namespace)
    profile_sql = build_profile_sql(namespace, as_of)
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.customer_profile AS {profile_sql}")
    thresholds.register(spark, f"{namespace}.fixed_rfm_score", temporary=False)
    return spark.sql(f"SHOW VIEWS IN {namespace}").filter(~col("isTemporary"))


def sql_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    namespace: str | None = None,
    as_of: date = YEAR_END,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish to the catalog, load the invoice feed and query scored profiles in a new session.

    If ``namespace`` is omitted, a unique one is derived from the output path.
    """
    folder = prepare_output_folder(spark, data_dir, output_dir)
    namespace = namespace or f"shop_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex[:12]}"
    publish_to_catalog(
        spark,
        data_dir,
        output_dir=folder,
        namespace=namespace,
        as_of=as_of,
        thresholds=thresholds,
    )
    StoredShop(spark, folder).load(read_table(spark, data_dir, "invoice_feed"))
    score_sql = f"{namespace}.fixed_rfm_score(recency_days, frequency, monetary_value) AS rfm_score"
    return spark.newSession().sql(
        f"SELECT *, {score_sql} FROM {namespace}.customer_profile"
    )
