"""Test the skew-handling operators against brute-force reference results."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from panelsmith.operators import skew
from panelsmith.operators.asof import asof_join, build_daily_series, with_next_lookup
from panelsmith.operators.skew import (
    KeyCounts,
    fan_out_join,
    running_max,
    build_ordered_groups,
    running_min,
    total,
)
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows


def make_skewed_rows() -> list[tuple]:
    """Generate rows dominated by one hot group, about a third of which share the same value."""
    rng = random.Random(1)
    groups = ["hot"] * 600 + ["warm"] * 60 + ["cold"] * 3 + ["single"]
    return [
        (
            group,
            key,
            rng.choice([0.0, -0.0, 1e300, *(rng.gauss(0, 1) for _ in range(3))]),
        )
        for key, group in enumerate(groups)
    ]


@pytest.fixture(params=["whole groups", "sliced groups"])
def lopsided(request, spark):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")
    return spark.createDataFrame(
        make_skewed_rows(), "g string, key bigint, value double"
    )


@pytest.mark.parametrize("descending", [False, True])
def test_ties_share_a_rank(lopsided, descending):
    rows = make_skewed_rows()
    sign = -1 if descending else 1
    expected = []
    for group, key, value in rows:
        values = [other for g, _, other in rows if g == group]
        expected.append(
            (key, 1 + sum(sign * other < sign * value for other in values), len(values))
        )
    ordered = build_ordered_groups(
        lopsided, ["g"], ["value"], row_key=["key"], descending=descending
    )
    result_df = ordered.rank("rank").overall(size=count("*")).rows()
    assert_rows(result_df.drop("g", "value"), expected)


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_cover_all_preceding_rows(lopsided, descending):
    expected, keys_by_group = [], {}
    for group, key, _ in sorted(
        make_skewed_rows(), key=lambda r: (r[2], r[1]), reverse=descending
    ):
        keys = keys_by_group.setdefault(group, [])
        expected.append(
            (key, min(keys), max(keys), sum(keys)) if keys else (key, None, None, None)
        )
        keys.append(key)
    ordered = build_ordered_groups(
        lopsided, ["g"], ["value", "key"], row_key=["key"], descending=descending
    )
    result_df = ordered.preceding(
        low=running_min("key"), high=running_max("key"), sum=total("key")
    ).rows()
    assert_rows(result_df.drop("g", "value"), expected)


def test_hot_group_is_split_into_bounded_partitions(spark):
    id_col = col("id")
    value_col = when(id_col % 3 == 0, 7).otherwise(id_col)
    df = spark.range(3_000_000).select(
        lit("hot").alias("g"), "id", value_col.alias("value")
    )
    ordered = build_ordered_groups(df, ["g"], ["value"], row_key=["id"])
    sizes_df = ordered.frame.groupBy("_slice", "_salt").count()
    assert sizes_df.agg(F.max("count")).collect()[0][0] < 500_000


def test_fan_out_join_matches_plain_join(spark, tiny_slices):
    left_rows = [("hot", 50, i) for i in range(50)] + [
        ("cold", 1, 0),
        ("unmatched", 1, 0),
    ]
    right_rows = [
        ("hot", 50, "a"),
        ("hot", 50, "b"),
        ("cold", 1, "c"),
        ("other", 1, "d"),
    ]
    joined_df = fan_out_join(
        spark.createDataFrame(left_rows, "k string, size int, member int"),
        spark.createDataFrame(right_rows, "k string, size int, partner string"),
        ["k"],
        size="size",
        row_key="member",
    )
    assert_rows(
        joined_df,
        [
            (*left, right[2])
            for left in left_rows
            for right in right_rows
            if left[0] == right[0]
        ],
    )


def test_prefilter_is_skipped_above_broadcast_key_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_KEYS", 3)
    df = spark.range(10)
    assert skew.prefilter_by_keys(df, spark.range(3)).count() == 3
    assert skew.prefilter_by_keys(df, spark.range(4)) is df


@pytest.mark.parametrize("by_next_lookup", [False, True])
def test_asof_join_returns_latest_observation_even_if_null(spark, by_next_lookup):
    rng = random.Random(2)
    start_date = date(2024, 1, 1)
    observations = [
        (
            rng.choice("AAAB"),
            start_date + timedelta(rng.randint(-20, 60)),
            n,
            rng.choice([None, n]),
        )
        for n in range(200)
    ]
    lookups = [
        (key, start_date + timedelta(days))
        for key in "ABC"
        for days in (0, 0, 1, 17, 40)
    ]
    expected = [
        (
            key,
            day,
            max(
                (o for o in observations if o[0] == key and o[1] <= day), default=[None]
            )[-1],
        )
        for key, day in lookups
    ]
    lookups_df = spark.createDataFrame(lookups, "key string, asked date")
    observations_df = spark.createDataFrame(
        observations, "key string, seen date, n int, value int"
    )
    date_col = col("seen")
    if by_next_lookup:
        observations_df = with_next_lookup(
            observations_df, date_col, lookups_df.select("asked"), start_date
        )
        date_col = col("next_lookup")
    series = build_daily_series(
        observations_df, ["key"], date_col, ["seen", "n", "value"]
    )
    matched_df = asof_join(lookups_df, ["key"], "asked", found=series)
    assert_rows(matched_df.select("key", "asked", "found.value"), expected)


@pytest.mark.parametrize("n_hot", [0, 3, 900])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_is_sharded_only_when_key_counts_show_a_hot_key(spark, n_hot, how):
    left_df = spark.range(n_hot and n_hot + 50).selectExpr(
        "id", f"if(id < {n_hot}, 0, id) AS key", "id % 2 AS side"
    )
    right_df = spark.range(0, 2000, 3).selectExpr(
        "id div 6 * 3 AS key", "id % 2 AS side", "-id"
    )
    key_counts = KeyCounts.of(left_df, ["key"])
    assert (key_counts.n_keys, key_counts.most_rows) == (n_hot and 51, n_hot)
    joined_df = skew.sharded_join(
        left_df, right_df, ["key", "side"], ["id"], how, key_counts
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, ["key", "side"], how)
    )
    assert ("_shard" in get_executed_plan(joined_df)) == (n_hot == 900)
