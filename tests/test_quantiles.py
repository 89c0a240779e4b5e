"""Test ranks and quantiles against sort-based reference implementations in plain Python."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from unittest import mock

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc_nulls_last

from buyerlens.operators import quantiles
from buyerlens.operators.ranking import rank_rows
from buyerlens.sources.tables import create_local_df
from tests.support import collect_sorted_rows


def compute_exact_bin_edges(values, bins):
    sorted_values = sorted(map(Fraction, values))
    positions = (
        divmod(Fraction(step * (len(sorted_values) - 1), bins), 1)
        for step in range(bins + 1)
    )
    return [
        sorted_values[i] + (frac and frac * (sorted_values[i + 1] - sorted_values[i]))
        for i, frac in positions
    ]


def compute_exact_bin_index(value, edges):
    return max(len({edge for edge in edges if edge < value}) - 1, 0)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 5, 6], [0, 0, 1, 2, 3, 4]),
        ([1, 2, 3, 4, 5, 6, 7], [0, 0, 1, 2, 3, 4, 4]),
        ([0, 0, 0, 0, 0, 0, 1, 2, 3, 4], [0, 0, 0, 0, 0, 0, 1, 1, 2, 2]),
        ([10, 20, None], [0, 4, None]),
        ([7, 7, 7], [0, 0, 0]),
        ([7], [0]),
        ([None], [None]),
    ],
    ids=[
        "on edges",
        "unlike ntile",
        "merged edges",
        "two",
        "constant",
        "one",
        "only null",
    ],
)
def test_quantile_bins_for_small_inputs(spark, values, expected):
    binned_df = quantiles.with_quantile_bin(
        create_local_df(spark, zip(values), "x int"), "x"
    )
    assert collect_sorted_rows(binned_df) == list(zip(values, expected, strict=True))


def test_quantile_bins_match_pandas_qcut(spark):
    rng = random.Random(1)
    values = sorted(int(rng.paretovariate(0.8)) for _ in range(2000))
    binned_df = quantiles.with_quantile_bin(
        create_local_df(spark, zip(values), "x bigint"), "x"
    )
    expected = pd.qcut(values, 5, labels=False, duplicates="drop").tolist()
    assert [bin_index for _, bin_index in collect_sorted_rows(binned_df)] == expected


@pytest.mark.parametrize("bins", [1, 3, 5, 10])
def test_bin_edges_are_exact_for_groups_of_varying_size_and_range(
    spark, bins, as_if_large
):
    rng = random.Random(bins)

    def generate_values(size):
        bound = rng.choice([2, 50, 10**4, 10**12])
        exponent = rng.choice([-8, -2, 0])
        return [
            Decimal(rng.randint(-bound, bound)).scaleb(exponent) for _ in range(size)
        ]

    groups = {group: generate_values(rng.randint(1, 40)) for group in range(200)}
    groups[None] = generate_values(3000)
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_df(spark, rows, "team int, x decimal(28,8)")
    edges_df = quantiles.scaled_edges(
        quantiles.value_counts(df, ["x"], ["team"]), bins, ["team"]
    )
    edges = {
        row.team: [Fraction(edge) / bins for edge in row.edges]
        for row in edges_df.collect()
    }
    assert edges == {
        group: compute_exact_bin_edges(values, bins) for group, values in groups.items()
    }


def test_position_bins_match_value_bins(spark):
    pairs = [
        (size, position) for size in range(1, 40) for position in range(1, size + 1)
    ]
    df = create_local_df(spark, pairs, "size bigint, position bigint")
    binned_df = df.withColumn(
        "bin", quantiles.position_bin(col("position"), col("size"))
    )
    expected = [
        (
            n,
            pos,
            compute_exact_bin_index(pos, compute_exact_bin_edges(range(1, n + 1), 5)),
        )
        for n, pos in pairs
    ]
    assert collect_sorted_rows(binned_df) == expected


@pytest.mark.parametrize("size", [1, 2, 3, 6, 32])
def test_key_bins_break_ties_by_id(spark, size):
    df = spark.range(size).select((col("id") % 2).alias("frequency"), "id")
    binned_df = df.withColumn("bin", quantiles.key_bin(df, ["frequency", "id"]))
    edges = compute_exact_bin_edges(range(size), 5)
    assert [row[2] for row in collect_sorted_rows(binned_df)] == [
        compute_exact_bin_index(pos, edges) for pos in range(size)
    ]


def test_key_bins_rank_only_frequencies_at_bin_edges(spark):
    df = spark.range(10_000).select((col("id") % 100).alias("frequency"), "id")
    with mock.patch.object(quantiles, "rank_rows", wraps=rank_rows) as rank_spy:
        bin_col = quantiles.key_bin(df, ["frequency", "id"])
    assert rank_spy.call_args.args[0].count() == 400
    assert collect_sorted_rows(df.groupBy(bin_col).count()) == [
        (bin_index, 2000) for bin_index in range(5)
    ]


def test_dense_values_are_sorted_only_in_small_blocks(spark):
    df = spark.range(40_000).select(
        (col("id") / 10_000).cast("decimal(18,8)").alias("x")
    )
    with mock.patch.object(
        quantiles, "_edges_touched", wraps=quantiles._edges_touched
    ) as sort_spy:
        binned_df = quantiles.with_quantile_bin(df, "x")
    assert max(call.args[0].count() for call in sort_spy.call_args_list) < 2500
    assert collect_sorted_rows(binned_df.groupBy("bin").count()) == [
        (bin_index, 8000) for bin_index in range(5)
    ]


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_ranks_and_running_totals_across_range_partitions(spark, size, as_if_large):
    rng = random.Random(size)
    amounts = [
        None,
        Decimal("5.00"),
        Decimal("5.00"),
        Decimal("-0.01"),
        Decimal(10**20),
    ]
    rows = [(key, rng.choice(amounts)) for key in rng.sample(range(10**6), size)]
    df = create_local_df(spark, rows, "id bigint, amount decimal(28,2)").repartition(5)

    ranked_df, row_count = rank_rows(
        df, [desc_nulls_last("amount"), "id"], {"total": "amount"}
    )

    rows.sort(key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    running_totals = accumulate(amount or 0 for _, amount in rows)
    expected = zip(
        range(1, size + 1), (key for key, _ in rows), running_totals, strict=True
    )
    assert row_count == size
    assert collect_sorted_rows(ranked_df, "rank", "id", "total") == list(expected)
