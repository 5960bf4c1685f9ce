"""Tests that compare the generic operators with brute-force reference implementations."""

from collections import Counter
from datetime import date
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import in_any_order, collect_rows, create_df
from tillhouse.operators import baskets
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import (
    as_of_join,
    find_hot_keys,
    salted_left_join,
    filter_by_keys,
)
from tillhouse.operators.windows import with_preceding, with_running_totals
from tillhouse.quality.profiling import find_frequent_keys
from tillhouse.reports.stock import transfer_plan
from tillhouse.session import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_find_hot_keys_ignores_nulls(spark):
    key = F.when(F.col("id") < 30_000, "hot").when(
        F.col("id") >= 60_000, F.col("id").cast("string")
    )
    assert collect_rows(
        find_hot_keys(
            spark.range(90_000).select(key.alias("key")), "key", min_rows=10_000
        )
    ) == [("hot",)]


def test_salted_join_handles_many_hot_keys(spark):
    child_df = spark.range(300 * 50).selectExpr("CAST(id % 300 AS string) AS key", "id")
    with settings(spark, NO_COALESCE_CONF):
        hot_keys_df = find_hot_keys(child_df, "key", min_rows=50)
        joined_df = salted_left_join(
            hot_keys_df, child_df, "key", "id", hot_keys_df
        ).select("key", F.spark_partition_id())
        partitions_per_key = Counter(key for key, _ in set(collect_rows(joined_df)))
    assert len(partitions_per_key) == 300 and min(partitions_per_key.values()) > 4


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_salted_join_matches_plain_left_join(spark, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(
        "tillhouse.operators.joins.MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    hot_keys_df = create_df(spark, "key string", zip(["many", "one", "none", "orphan"]))
    parent_df = create_df(
        spark, "key string", zip(["many", "one", "none", "cold", "cold and childless"])
    )
    children = [("many", n) for n in range(3000)] + [
        ("one", 1),
        ("cold", 2),
        ("orphan", 3),
        (None, 4),
    ]
    children = create_df(spark, "key string, child int", children)
    joined_df = salted_left_join(parent_df, children, "key", "child", hot_keys_df)
    assert collect_rows(joined_df) == collect_rows(
        parent_df.join(children, "key", "left")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_filter_by_keys_returns_same_rows_with_broadcast_or_shuffle(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(
        "tillhouse.operators.joins.MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    df = create_df(
        spark, "value int, key string", [(1, "a"), (2, "a"), (3, "b"), (4, None)]
    )
    keys_df = create_df(spark, "key string", zip(["a", "a", "c", None]))
    assert collect_rows(filter_by_keys(df, keys_df)) == [(1, "a"), (2, "a")]


def test_as_of_join_selects_latest_effective_version(spark):
    versions = {
        ("a", date(2024, 1, 3)): "first",
        ("a", date(2024, 1, 5)): None,
        ("b", date(2024, 1, 1)): "other",
    }
    left_rows = [
        (key, day)
        for key in "ac"
        for day in [None, *(date(2024, 1, n) for n in range(1, 8))]
    ]

    def get_expected_row(key, day):
        valid_from = max(
            (
                start
                for version_key, start in versions
                if version_key == key and day and start <= day
            ),
            default=None,
        )
        return key, day, valid_from, versions.get((key, valid_from))

    version_rows = [(*key_and_date, value) for key_and_date, value in versions.items()]
    versions_df = create_df(spark, "key string, since date, value string", version_rows)
    result_df = as_of_join(
        create_df(spark, "key string, day date", left_rows),
        versions_df,
        "key",
        "day",
        "since",
    )
    assert collect_rows(result_df) == in_any_order(
        get_expected_row(*row) for row in left_rows
    )


@pytest.mark.parametrize("period_length", [1, 4, 25, 1000])
def test_preceding_values_span_period_boundaries(spark, period_length):
    series = {key: sorted(Random(key).sample(range(200), 90)) for key in "ab"}
    df = create_df(
        spark,
        "key string, step int",
        [(key, step) for key, steps in series.items() for step in steps],
    )
    result_df = with_preceding(
        df, ["key"], F.floor(F.col("step") / period_length), ["step"], "step", 3
    )
    assert collect_rows(result_df) == [
        (key, step, steps[max(i - 3, 0) : i])
        for key, steps in series.items()
        for i, step in enumerate(steps)
    ]


def test_running_totals_span_partitions_and_ties(spark):
    rng = Random(0)
    rows = sorted((rng.choice([0, 0, rng.randrange(50)]), n) for n in range(500))
    measures = {"rank": F.lit(1), "so_far": F.col("value")}
    with settings(spark, NO_COALESCE_CONF):
        result_df, totals = with_running_totals(
            create_df(spark, "value int, id int", rows), ["value", "id"], measures
        )
    running_totals = list(accumulate(value for value, _ in rows))
    assert collect_rows(result_df) == [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(rows, running_totals), 1)
    ]
    assert totals == {"rank": 500, "so_far": running_totals[-1]}


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = Random(0).sample(range(1500), 1500)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(2001, 2500)),
        (3000, 3000),
        (3001, 3002),
        (3002, 3001),
    ]
    components = connected_components(create_df(spark, "x int, y int", edges)).groupBy(
        "component"
    )
    assert collect_rows(
        components.agg(F.min("node"), F.max("node"), F.count("*")).drop("component")
    ) == [
        (0, 1499, 1500),
        (2000, 2499, 500),
        (3000, 3000, 1),
        (3001, 3002, 2),
    ]


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(1, 5), (3, 2), (5, 8), (5, 100)]
)
def test_frequent_pairs_are_exact_across_basket_and_block_sizes(
    spark, min_baskets, block_size
):
    rng = Random(0)
    basket_items = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 20, 15, 12, 9, 9, *[1, 3, 6] * 10]
    ]
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    baskets_df = create_df(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(basket_items) for item in items],
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert (
        collect_rows(find_frequent_pairs(baskets_df, min_baskets, block_size))
        == expected
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(300_000).select(
        F.lit(-1).alias("basket"), F.col("id").cast("int").alias("item")
    )
    small_baskets_df = create_df(
        spark,
        "basket int, item int",
        [(basket, item) for basket in range(4) for item in (1, 2)],
    )
    assert collect_rows(
        find_frequent_pairs(large_basket_df.unionByName(small_baskets_df), 5)
    ) == [(1, 2, 5)]


def test_frequent_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id < 1_000_000, "third")
        .when(row_id < 1_015_000, "enough")
        .when(row_id < 1_026_999, "too rare")
    )
    df = spark.range(3_000_000).select(
        key.otherwise(row_id.cast("string")).alias("key")
    )
    for input_df in (df, df.repartition(20)):
        approx_counts = {
            row.key_value: row.approx_rows
            for row in find_frequent_keys(input_df, ["key"]).collect()
        }
        assert approx_counts == pytest.approx(
            {"third": 1_000_000, "enough": 15_000}, abs=3000
        )


def test_transfer_plan_matches_greedy_per_unit_allocation(spark):
    rng = Random(0)
    positions = [
        (f"P{p}", f"W{w}", rng.randrange(9), rng.randrange(9))
        for p in range(40)
        for w in range(p % 9)
    ]
    transfers = Counter()
    for product in {row[0] for row in positions}:
        balances = [
            (stock - reorder_level, warehouse)
            for product_id, warehouse, stock, reorder_level in positions
            if product_id == product
        ]
        sorted_balances = sorted(balances, key=lambda entry: (-abs(entry[0]), entry[1]))
        sources, targets = (
            [name for balance, name in sorted_balances for _ in range(sign * balance)]
            for sign in (1, -1)
        )
        transfers.update(
            (product, source, target) for source, target in zip(sources, targets)
        )
    schema = (
        "product_id string, warehouse_id string, stock_quantity int, reorder_level int"
    )
    assert collect_rows(transfer_plan(create_df(spark, schema, positions))) == sorted(
        (*transfer, n) for transfer, n in transfers.items()
    )


def test_infrequent_items_are_pruned_before_pairing(spark, monkeypatch):
    captured_dfs = []
    count_pairs = baskets._count_pairs
    monkeypatch.setattr(
        baskets,
        "_count_pairs",
        lambda df, size: captured_dfs.append(df) or count_pairs(df, size),
    )
    rows = [(basket, item) for basket in range(3) for item in (1, 2, 10 + basket // 2)]
    assert collect_rows(
        find_frequent_pairs(create_df(spark, "basket long, item long", rows), 3)
    ) == [(1, 2, 3)]
    assert collect_rows(captured_dfs[0].select("item").distinct()) == [(1,), (2,)]
