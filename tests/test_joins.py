import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    spark_partition_id,
    struct,
    when,
)

from buyerlens.operators.joins import flag_matches, lookup_join
from tests.support import in_order, get_executed_plan, collect_sorted_rows

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows are hot-key duplicates and a third have null keys."""
    bucket = col("id") % 3
    return spark.range(NUM_ROWS, numPartitions=24).select(
        when(bucket == 0, 7).when(bucket == 1, col("id") % 5000).alias("key"),
        when(bucket == 0, 0).otherwise(col("id")).alias("payload"),
    )


@pytest.fixture
def lookup(spark):
    return spark.range(4000).select(col("id").alias("key"), (-col("id")).alias("found"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key_is_known", [True, False])
def test_salted_join_matches_plain_join(
    skewed, lookup, how, hot_key_is_known, as_if_large
):
    lookup = lookup if hot_key_is_known else lookup.filter("key != 7")
    salted_df = lookup_join(skewed, lookup, "key", how)
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(skewed, lookup, as_if_large):
    def get_max_partition_share(joined_df):
        partition_sizes = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("found"))
            .collect()
        )
        return max(size for _, size, _ in partition_sizes) / NUM_ROWS

    assert get_max_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert get_max_partition_share(lookup_join(skewed, lookup, "key", "left")) < 1 / 4


def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, skewed, lookup, as_if_large
):
    joined_rdd = lookup_join(skewed, lookup, "key", "left").rdd
    partitions = list(range(joined_rdd.getNumPartitions()))
    first_half = spark.sparkContext.runJob(joined_rdd, iter, partitions[::2])

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    second_half = spark.sparkContext.runJob(joined_rdd, iter, partitions[1::2])
    assert in_order(first_half + second_half) == collect_sorted_rows(
        skewed.join(lookup, "key", "left")
    )


def test_int_and_bigint_join_keys_match(skewed, lookup, as_if_large):
    int_lookup_df = lookup.withColumn("key", col("key").cast("int"))
    assert (
        lookup_join(skewed, int_lookup_df, "key").count()
        == skewed.join(int_lookup_df, "key").count()
    )


def test_composite_keys(skewed, as_if_large):
    lookup_df = skewed.filter("payload < 100").distinct().withColumn("found", lit(1))
    join_keys = ["key", "payload"]
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, join_keys)
    ) == collect_sorted_rows(skewed.join(lookup_df, join_keys))


def test_salted_join_on_struct_keys_is_null_safe(skewed, as_if_large):
    df = skewed.withColumn("key", struct("key"))
    counts_df = df.groupBy("key").count()
    salted_df = lookup_join(df, counts_df, "key")
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_sorted_rows(salted_df.drop("key")) == collect_sorted_rows(
        df.join(counts_df, "key").drop("key")
    )


def test_salting_supports_map_columns_and_non_nullable_keys(skewed, as_if_large):
    df = skewed.fillna(0).select(
        struct("key").alias("key"), create_map("key", "payload")
    )
    df = df.toDF("key", "pairs")
    keys_df = skewed.select(struct("key").alias("key")).distinct()
    salted_df = lookup_join(df, keys_df, "key", "left")
    assert (
        "_salt" in get_executed_plan(salted_df) and len(salted_df.collect()) == NUM_ROWS
    )


def test_table_is_sampled_once_across_joins(spark, skewed, lookup, as_if_large):
    first_join_df = lookup_join(skewed, lookup, "key", "left")
    spark.sparkContext.setJobGroup("further joins", "")
    second_join_df = lookup_join(
        first_join_df, lookup.toDF("key", "found_again"), "key", keys_of=skewed
    )
    assert "_salt" in get_executed_plan(second_join_df)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("further joins") == []


def test_small_lookup_is_broadcast_without_salting(skewed, lookup):
    plan = get_executed_plan(lookup_join(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_flag_is_false_for_null_and_unmatched_keys(spark, lookup):
    df = spark.sql("VALUES (1L), (NULL), (4000L) AS t(key)")
    flagged_df = flag_matches(df, lookup, "key", "known")
    assert collect_sorted_rows(flagged_df) == [(1, True), (4000, False), (None, False)]


def test_rejects_join_types_that_would_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError):
        lookup_join(skewed, lookup, "key", "full")
