"""Skew handling distributes hot keys across tasks without changing scan, join or ranking results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from editlife.operators import running
from editlife.operators.groups import Groups, salted_join
from editlife.operators.lookback import BLOCK, IS_OWN_BLOCK, overlapping_blocks
from editlife.operators.partitioning import spread
from editlife.operators.ranking import (
    exact_quantile,
    top_n_per_group,
    with_row_numbers,
    with_rank_counts,
)
from editlife.session import session_settings
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows():
    """``(key, step, value)`` rows with two hot keys (one of them null) and long runs of null values."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 300 + [None] * 200 + [f"cold {rng.randrange(60)}" for _ in range(300)]
    )
    return [
        (key, step, rng.randrange(-5, 9) if step % 170 < 20 else None)
        for step, key in enumerate(keys)
    ]


@pytest.fixture(params=["spark", "hot_spark"])
def frame(request, rows):
    return request.getfixturevalue(request.param).createDataFrame(
        rows, "key string, step int, value long"
    )


def group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups.values()


def test_running_columns_match_python_reference(frame, rows):
    actual = Groups.measure(frame, "key").scan(
        frame,
        ["step"],
        position=running.running_row_number(),
        size=running.group_size(),
        so_far=running.running_sum("value"),
        total=running.group_sum("value"),
        preceding=running.lag_value("value"),
        following=running.lead_value("value"),
        last_known=running.previous_non_null("value"),
        next_known=running.next_non_null("value"),
    )

    def drop_nulls(values):
        return [value for value in values if value is not None]

    def sql_sum(values):
        return sum(drop_nulls(values)) if drop_nulls(values) else None

    expected = []
    for group in group_rows(rows):
        values = [None, *(row[2] for row in group), None]
        for n, row in enumerate(group, 1):
            nearest = [None, *drop_nulls(values[:n])][-1], [
                *drop_nulls(values[n + 1 :]),
                None,
            ][0]
            expected.append(
                (
                    *row,
                    n,
                    len(group),
                    sql_sum(values[: n + 1]),
                    sql_sum(values),
                    values[n - 1],
                    values[n + 1],
                    *nearest,
                )
            )
    assert_same_rows(actual, expected)


def test_rank_counts_handle_ties(frame, rows):
    expected = [
        (
            *row,
            sum(other[2] < row[2] for other in group),
            sum(other[2] <= row[2] for other in group),
            len(group),
        )
        for group in group_rows([(key, step, value or 0) for key, step, value in rows])
        for row in group
    ]
    assert_same_rows(with_rank_counts(frame.fillna(0), ["key"], ["value"]), expected)


def test_quantiles_interpolate(frame, rows):
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    actual = (
        with_row_numbers(frame, ["key"], ["step"])
        .groupBy("key")
        .agg(*(exact_quantile("step", float(q)) for q in quantiles))
    )
    expected = [
        (group[0][0], *map(float, np.quantile([row[1] for row in group], quantiles)))
        for group in group_rows(rows)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(frame, how):
    lookup = frame.sparkSession.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold 3", 3), (None, 4)], "key string, found int"
    )
    assert_same_rows(
        salted_join(frame, lookup, ["key"], how),
        frame.join(lookup, "key", how).collect(),
    )


def test_running_min_matches_python_reference(frame, rows):
    expected = [
        (
            *row,
            min(
                (earlier[2] for earlier in group[:n] if earlier[2] is not None),
                default=None,
            ),
        )
        for group in group_rows(rows)
        for n, row in enumerate(group, 1)
    ]
    assert_same_rows(
        Groups.measure(frame, "key").scan(
            frame, ["step"], least=running.running_min("value")
        ),
        expected,
    )


@pytest.mark.parametrize("hot", [[7], [None], [2**62, None]])
def test_scan_preserves_rows_with_hot_ids(hot_spark, hot):
    keys = hot * 100 + [None, 1, 1, 2]
    df = hot_spark.createDataFrame(
        [(key, step) for step, key in enumerate(keys)], "key long, step int"
    )
    groups = Groups.measure(df, "key")
    assert set(groups.hot_ids) == set(hot)
    expected = [
        (key, step, keys[: step + 1].count(key)) for step, key in enumerate(keys)
    ]
    assert_same_rows(
        groups.scan(df, ["step"], position=running.running_row_number()), expected
    )


def test_spread_repartitions_only_small_inputs(spark):
    df = spark.range(100_000_000, numPartitions=1)
    # Disable AQE, which would run the full shuffle just to get the partition count.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            spread(df, enough_per_core=2**30).rdd.getNumPartitions()
            == spark.sparkContext.defaultParallelism
        )
    assert spread(df, enough_per_core=1) is df


def test_only_hot_keys_are_split(hot_spark, rows):
    df = hot_spark.createDataFrame(rows, "key string, step int, value long")
    assert len(Groups.measure(df, "key").slices) == 2
    assert not Groups.measure(df, "step").slices


@pytest.mark.parametrize("step", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_skewed_group_is_split_across_tasks(spark, step):
    df = spark.range(400_000).select(
        F.expr("if(id % 2 = 0, -1, id)").alias("key"), F.expr(step).alias("step")
    )
    numbered = Groups.measure(df, "key").scan(
        df, ["step"], position=running.running_row_number()
    )
    partition_stats = (
        numbered.filter("key = -1")
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("position"))
        .collect()
    )
    assert sum(row[2] for row in partition_stats) == 200_000 * 200_001 // 2
    assert max(row[1] for row in partition_stats) < 0.6 * 200_000


def test_top_n_per_group_limits_rows_before_shuffle(spark, rows):
    top = top_n_per_group(
        spark.createDataFrame(rows, "key string, step int, value long"),
        ["key"],
        [F.desc("step")],
        2,
    )
    assert_same_rows(
        top,
        [
            (*row, rank)
            for group in group_rows(rows)
            for rank, row in enumerate(group[:-3:-1], 1)
        ],
    )
    assert (
        "Partial"
        in top._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("WindowGroupLimit")[-1]
    )
    with pytest.raises(ValueError):
        top_n_per_group(top, ["key"], ["step"], 5000)


@pytest.mark.parametrize("reach", [3, -3])
def test_overlapping_blocks_contain_all_rows_in_window(spark, reach):
    blocks = overlapping_blocks(spark.range(-12, 13), "id", reach, 5).collect()
    assert sorted(row.id for row in blocks if row[IS_OWN_BLOCK]) == list(range(-12, 13))
    for row in (row for row in blocks if row[IS_OWN_BLOCK]):
        expected_ids = {
            other_id
            for other_id in range(-12, 13)
            if 0 <= (row.id - other_id) / reach <= 1
        }
        assert expected_ids <= {
            other.id for other in blocks if other[BLOCK] == row[BLOCK]
        }


def test_small_group_with_high_weight_is_split(spark):
    key = F.when(F.col("id") < 200, -1).otherwise(F.col("id"))
    weight = F.when(F.col("id") < 200, 5000).otherwise(1)
    df = spark.range(100_000).withColumn("key", key)
    assert not Groups.measure(df, "key").slices
    numbered = Groups.measure(df, "key", weight=weight).scan(
        df, ["id"], place=running.running_row_number()
    )
    hot_rows = (
        numbered.select("id", "place", F.spark_partition_id().alias("task"))
        .filter("id < 200")
        .collect()
    )
    assert (
        all(row.place == row.id + 1 for row in hot_rows)
        and max(Counter(row.task for row in hot_rows).values()) < 100
    )


def test_many_to_many_skew_join_emits_each_pair_once_across_tasks(hot_spark):
    skewed_df = hot_spark.range(300).select(
        F.when(F.col("id") < 100, 0).otherwise(F.col("id")).alias("key")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(hot_spark, shuffle_join_conf):
        joined = Groups.measure(skewed_df, "key").join_both_hot(skewed_df, skewed_df)
        rows_per_task = Counter(
            map(tuple, joined.select("key", F.spark_partition_id()).collect())
        )
    assert (
        rows_per_task.total() == 100 * 100 + 200 and max(rows_per_task.values()) < 6000
    )


def test_salted_join_distributes_duplicate_rows_across_tasks(hot_spark):
    duplicates = hot_spark.range(800, numPartitions=16).select(
        F.lit(7).cast("long").alias("key")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(hot_spark, shuffle_join_conf):
        joined = salted_join(duplicates, hot_spark.range(10).toDF("key"), ["key"])
        rows_per_task = Counter(joined.select(F.spark_partition_id()).collect())
    assert rows_per_task.total() == 800 and max(rows_per_task.values()) <= 400
