"""Tests for the skew-handling operators that distribute a hot key across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagetide import prepare_session
from pagetide.operators import keyed
from pagetide.operators.components import connected_components
from pagetide.operators.ordered import (
    SpanPartitioner,
    accumulate,
    next_non_null,
    previous_non_null,
    row_number,
    remaining_row_count,
    running_max,
    running_sum,
)
from pagetide.session import spread
from pagetide.sources.tables import Tables
from tests.rows import to_multiset, make_df, records, values


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with a third of its rows on key 0 at one timestamp. Keys, timestamps and values may be null."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, nullif(pmod(hash(id), 20), 7)) AS key",
        "IF(id % 3 = 0, timestamp_micros(5), timestamp_micros(nullif(pmod(hash(id, 1), 50), 3))) AS at",
        "IF(pmod(hash(id, 2), 40) = 0, pmod(hash(id, 3), 1000), NULL) AS rare",
    )


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_accumulate_matches_native_window_functions(splitting_spark, keys):
    df = make_skewed_df(splitting_spark, 900)
    sparse_col = F.col("rare")
    actual_df = accumulate(
        df,
        keys,
        ["at", "id"],
        number=row_number(),
        left=remaining_row_count(),
        total=running_sum(F.col("id")),
        peak=running_max(sparse_col),
        before=previous_non_null(sparse_col),
        after=next_non_null(sparse_col),
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.count("*").over(window.rowsBetween(0, Window.unboundedFollowing)),
        F.sum("id").over(window),
        F.max(sparse_col).over(window),
        F.last(sparse_col, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first(sparse_col, True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("size", [1, 50, 10**9])
def test_inaccurate_size_hint_does_not_affect_results(splitting_spark, size):
    numbered_df = accumulate(
        splitting_spark.range(500), [], ["id"], size, number=row_number()
    )
    assert values(numbered_df, "number - id") == [1] * 500


def test_returns_first_n_rows_per_group(splitting_spark):
    df = make_skewed_df(splitting_spark, 900)
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("at", "id"))
    ).filter("n <= 130")
    assert to_multiset(
        SpanPartitioner(df, ["key"], ["at", "id"]).first(130, "n")
    ) == to_multiset(expected_df)


def test_hot_key_is_split_into_balanced_spans(spark):
    spans_df = SpanPartitioner(
        make_skewed_df(spark, 600_000), ["key"], ["at", "id"]
    ).rows
    assert max(values(spans_df.groupBy("key", "_span").count(), "count")) < 600_000 / 8


def test_lookup_against_aggregate_splits_skewed_partition(spark):
    session = prepare_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = make_skewed_df(session, 60_000)
    assert "skew=true" in get_executed_plan(
        keyed.lookup(df, df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_lookup_distributes_duplicate_rows_across_tasks(spark, how):
    session = prepare_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 1, id) AS key"
    )
    lookup_df = session.range(1 if how == "left" else 0, 90_000, 2).selectExpr(
        "id AS key", "-id AS found"
    )
    joined_df = keyed.salted_lookup(df, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 90_000 / 8
    )


def test_spread_repartitions_only_large_tables_with_few_files(spark, data_dir):
    small_df, large_df = (
        Tables.open(spark, str(data_dir / scale)).log for scale in ("sf0.001", "sf0.1")
    )
    assert spread(small_df) is small_df
    assert (
        spread(large_df) is not large_df or spark.sparkContext.defaultParallelism <= 2
    )
    assert to_multiset(spread(large_df).select("id")) == to_multiset(
        large_df.select("id")
    )


def test_top_per_key_limits_rows_before_shuffle(spark):
    plan = get_executed_plan(
        keyed.top_per_key(
            make_skewed_df(spark, 900), ["key"], [F.desc("id")], 3, "rank"
        )
    )
    assert "row_number(), 3, Partial" in plan
    with pytest.raises(ValueError, match="at most"):
        keyed.top_per_key(
            make_skewed_df(spark, 9), ["key"], [F.desc("id")], 10**6, "rank"
        )


def test_update_returns_same_rows_with_and_without_broadcast(spark, monkeypatch):
    target_df = spark.range(3).withColumn("text", F.lit("old"))
    updates_df = make_df(
        spark, "id bigint, text string", [(1, "new"), (2, None), (9, "unknown")]
    )
    expected = [(0, "old", False), (1, "new", True), (2, None, True)]
    assert (
        values(keyed.update(target_df, updates_df, "id"), "id", "text", "updated")
        == expected
    )
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 1)
    assert (
        values(keyed.update(target_df, updates_df, "id"), "id", "text", "updated")
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges = [
        *chain,
        *star,
        *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)),
    ]
    rng.shuffle(edges)

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    labels_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), chunk_edges=40
    )
    actual = records(
        labels_df.groupBy("component").agg(F.collect_list("node").alias("nodes"))
    )
    assert sorted(sorted(row["nodes"]) for row in actual) == sorted(
        map(sorted, set(map(frozenset, component_by_node.values())))
    )
