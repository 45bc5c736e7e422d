"""Tests comparing the relational operators with plain joins, windows and brute-force results on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id

from reviewlake.operators import changes, graph, keys, ordered, quality, skew
from reviewlake.session import materialize
from tests.support import physical_plan, settings, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where key 0 and the null key each have a third of the rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return materialize(
        spark.range(6000).selectExpr(
            key_expr, "id AS place", "nullif(id % 7, 0) AS value"
        )
    )


@pytest.fixture(scope="module")
def partners(spark):
    return materialize(
        spark.range(600).selectExpr("nullif(id % 300, 1) AS key", "id AS partner")
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    with settings(df.sparkSession, AQE_DISABLED):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_returns_only_skewed_keys(rows):
    hot_df = rows.filter(skew.is_hot(["key"], skew.find_hot_keys(rows, ["key"])))
    assert collect_sorted_tuples(hot_df.select("key").distinct()) == [(0,), (None,)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join(rows, partners, how):
    assert collect_sorted_tuples(
        skew.skew_join(rows, partners, "key", how)
    ) == collect_sorted_tuples(rows.join(partners, "key", how))


def test_skew_join_distributes_duplicate_rows_across_partitions(rows, partners):
    duplicates_df = rows.select("key")
    assert largest_partition_share(duplicates_df.join(partners, "key", "left")) > 0.4
    assert (
        largest_partition_share(skew.skew_join(duplicates_df, partners, "key", "left"))
        < 0.3
    )


def test_salting_is_deterministic_when_task_retry_reorders_rows(rows, partners):
    salted_df, _ = skew.salt_for_join(
        rows, partners, ["key"], {}, "slice", min_slices=4
    )
    reordered_df, _ = skew.salt_for_join(
        rows.sortWithinPartitions(desc("place")),
        partners,
        ["key"],
        {},
        "slice",
        min_slices=4,
    )
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(reordered_df)


def test_skew_join_broadcasts_small_right_side_without_salting(spark, rows, partners):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        plan = physical_plan(skew.skew_join(rows, partners, "key"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_skew_join_rejects_full_join_and_mismatched_key_types(rows, partners):
    with pytest.raises(ValueError, match="cannot be salted"):
        skew.skew_join(rows, partners, "key", "full")
    with pytest.raises(TypeError, match="same types"):
        skew.skew_join(rows, partners.withColumn("key", col("key").cast("int")), "key")


def test_many_to_many_skew_join_distributes_key_skewed_on_both_sides(spark, rows):
    right_df = materialize(
        spark.range(60).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS partner")
    )
    joined_df = skew.many_to_many_skew_join(rows, right_df, ["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        rows.join(right_df, "key")
    )
    assert largest_partition_share(joined_df) < 0.3


def test_running_aggregates_match_window_functions(rows):
    aggregates = {
        name: (agg_fn, col("value"))
        for name, agg_fn in [("sum", F.sum), ("max", F.max), ("min", F.min)]
    }
    window = (
        Window.partitionBy("key")
        .orderBy(desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumns(
        {
            name: agg_fn(column).over(window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    actual_df = ordered.with_running_aggregates(
        rows, ["key"], [desc("place")], aggregates
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
    assert (
        largest_partition_share(expected_df.dropna(subset="sum"))
        > 0.3
        > largest_partition_share(actual_df.dropna(subset="sum"))
    )


def test_latest_per_key_applies_group_limit_before_shuffle(rows):
    assert "row_number(), 1, Partial" in physical_plan(
        ordered.latest_per_key(rows, ["key"], ["place"])
    )


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)
    names = ["a", "a", "b", "c", None]
    probes = [(rng.choice([*names, "d"]), rng.randrange(20)) for _ in range(200)]
    versions = [
        (rng.choice(names), rng.choice([None, *range(5, 20)]), rank)
        for rank in range(30)
    ]

    def get_rank_as_of(name, ts):
        ranks = [
            rank
            for key, valid_from, rank in versions
            if name is not None and key == name and (valid_from or 0) <= ts
        ]
        return max(ranks, default=None)

    joined_df = ordered.as_of_join(
        spark.createDataFrame(probes, "key string, at int"),
        spark.createDataFrame(versions, "key string, since int, rank int"),
        ["key"],
        at="at",
        since="since",
        precedence=["rank"],
    )
    expected = sorted(
        ((name, ts, get_rank_as_of(name, ts)) for name, ts in probes), key=repr
    )
    assert (
        collect_sorted_tuples(joined_df.select("key", "at", "version.rank")) == expected
    )


def test_connected_components_handles_chains_cycles_and_stars(spark):
    node_ids = random.Random(5).sample(range(1000), 300)
    chain = node_ids[:70]
    cycle = node_ids[70:107]
    tail = node_ids[107:150]
    star = node_ids[150:298]
    isolated = node_ids[298:]
    edges = [
        *zip(chain, [*chain[1:], None], strict=True),
        *zip(cycle, [*cycle[1:], cycle[0]], strict=True),
        *zip(tail, [*tail[1:], cycle[9]], strict=True),
        *((node, star[0]) for node in star),
        *((node, -1) for node in isolated),
    ]
    result_df = graph.connected_components(
        spark.createDataFrame(edges, "node int, target int")
    )
    components = {
        frozenset(nodes)
        for _, nodes in result_df.groupBy("root").agg(collect_list("node")).collect()
    }
    assert components == set(
        map(frozenset, [chain, cycle + tail, star, isolated[:1], isolated[1:]])
    )


def test_null_condition_violates_constraint(spark):
    df = spark.createDataFrame([(1,), (-1,), (99,), (None,)], "x int")
    constraints = [
        quality.Constraint("positive", "x > 0"),
        quality.Constraint("low", "x < 9"),
    ]
    assert collect_sorted_tuples(quality.enforce_constraints(df, constraints)) == [(1,)]
    assert df.filter("x IS NULL").select(
        quality.violated_constraints(constraints)
    ).first()[0] == ["positive", "low"]
    expected_report = [
        ("all", 4, 3, 1, 0.75),
        ("low", 4, 2, 2, 0.5),
        ("positive", 4, 2, 2, 0.5),
    ]
    assert (
        collect_sorted_tuples(quality.constraint_report(df, constraints))
        == expected_report
    )


@pytest.mark.parametrize("second_key", ["a", None])
def test_lookup_rejects_duplicate_or_null_primary_key(spark, second_key):
    lookup_df = spark.createDataFrame(
        [("a", 1), (second_key, 2)], "id string, value int"
    )
    with pytest.raises(keys.PrimaryKeyError):
        keys.lookup_by_key(lookup_df.select("id"), lookup_df, ["id"])


def test_applying_diff_to_old_snapshot_produces_new_snapshot(spark):
    old_df = spark.createDataFrame(
        [(1, "same"), (2, "old"), (3, "gone"), (4, None), (5, None)],
        "id int, text string",
    )
    new_df = spark.createDataFrame(
        [(1, "same"), (2, None), (4, None), (6, None)], "id int, text string"
    )
    writes_df = changes.diff_to_writes(old_df, new_df, ["id"])
    assert collect_sorted_tuples(writes_df) == [
        (2, None, False),
        (3, None, True),
        (5, None, True),
        (6, None, False),
    ]
    assert collect_sorted_tuples(
        changes.apply_writes(old_df, writes_df, ["id"])
    ) == collect_sorted_tuples(new_df)
