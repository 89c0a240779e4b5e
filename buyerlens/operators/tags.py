"""Queries on many-to-many customer tags: name lookup, audience selection and overlap."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    posexplode,
    size,
    sort_array,
)

from buyerlens.operators.joins import lookup_join
from buyerlens.sources.scratch import materialize


def with_tag_names(links: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tag_name`` to each link, dropping links whose tag is not in ``tags``."""
    return lookup_join(links, tags.select("tag_id", "tag_name"), "tag_id")


def filter_links_by_tag_names(
    links: DataFrame, tags: DataFrame, names: Collection[str]
) -> DataFrame:
    """Return the ``with_tag_names`` rows for these exact names. Unknown names match no rows."""
    return with_tag_names(links, tags.filter(col("tag_name").isin(*names)))


def select_audience(
    customers: DataFrame,
    links: DataFrame,
    tags: DataFrame,
    all_of: Collection[str] = (),
    any_of: Collection[str] = (),
    none_of: Collection[str] = (),
) -> DataFrame:
    """Return the customers whose tags satisfy ``all_of``, ``any_of`` and ``none_of``.

    An empty collection applies no filter.
    """

    def count_tags(names: Collection[str]) -> Column:
        return count_if(col("tag_name").isin(*names))

    match_counts = (
        filter_links_by_tag_names(links, tags, sorted({*all_of, *any_of, *none_of}))
        .groupBy("customer_id")
        .agg(
            count_tags(all_of).alias("_all"),
            count_tags(any_of).alias("_any"),
            count_tags(none_of).alias("_none"),
        )
    )
    return (
        customers.join(match_counts, "customer_id", "left")
        .fillna(0, ["_all", "_any", "_none"])
        .filter(col("_all") == len(set(all_of)))
        .filter(col("_any") >= min(len(any_of), 1))
        .filter(col("_none") == 0)
        .select(customers.columns)
    )


def tag_overlap(links: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute audience sizes, overlap and Jaccard index for each pair of co-occurring tags.

    To avoid generating pairs per customer, counts are pre-aggregated by tag set, then by common
    suffix, and only then exploded. The cost of that step depends on the tag dictionary, which also
    bounds the size of a set, rather than on the number of customers.
    """
    tag_sets = materialize(
        with_tag_names(links, tags)
        .groupBy("customer_id")
        .agg(sort_array(collect_list("tag_id")).alias("held"))
        .groupBy("held")
        .agg(count("*").alias("customers"))
    )
    exploded_tags = tag_sets.select("*", posexplode("held").alias("index", "tag_id"))
    suffix = F.slice("held", col("index") + 2, size("held"))
    pair_counts = (
        exploded_tags.groupBy(col("tag_id").alias("id_a"), suffix.alias("later_tags"))
        .agg(F.sum("customers").alias("customers"))
        .withColumn("id_b", explode("later_tags"))
        .groupBy("id_a", "id_b")
        .agg(F.sum("customers").alias("customers_both"))
    )
    audience_sizes = (
        exploded_tags.groupBy("tag_id").agg(F.sum("customers")).join(tags, "tag_id")
    )
    for side in "ab":
        tag_lookup = audience_sizes.toDF(
            f"id_{side}", f"customers_{side}", f"tag_{side}"
        )
        pair_counts = lookup_join(pair_counts, tag_lookup, f"id_{side}")
    union_size = col("customers_a") + col("customers_b") - col("customers_both")
    return pair_counts.select(
        "tag_a",
        "tag_b",
        "customers_a",
        "customers_b",
        "customers_both",
        (col("customers_both") / union_size).alias("jaccard"),
    )
