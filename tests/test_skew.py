"""Skew-handling operators return correct results and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bibliomill.operators import joins
from bibliomill.operators.joins import (
    broadcast_if_small,
    fan_out_join,
    build_key_filter,
    tiled_join,
)
from bibliomill.operators.ranking import SlicedWindow, running_totals, top_per_group
from bibliomill.session import materialize
from tests.support import physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "hot", *"abc"]), row_id, rng.randrange(50))
        for row_id in range(3000)
    ]
    return spark.createDataFrame(
        [*rows, ("lone", -1, 0)], "key string, id int, value int"
    )


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_sliced_window_matches_native_window(skewed):
    sliced_window = SlicedWindow(skewed, ["key"], ["id"])
    window = Window.partitionBy("key").orderBy("id")
    value = F.col("value")
    sums_df = sliced_window.running_sums(sliced_window.rows, {"sum": value})
    actual_df = sliced_window.following(
        sliced_window.previous(sums_df, "before", value), "after", value
    )
    expected_df = skewed.select(
        "id", *(window_fn(value).over(window) for window_fn in (F.sum, F.lag, F.lead))
    )

    assert collect_sorted_rows(
        actual_df.select("id", "sum", "before", "after")
    ) == collect_sorted_rows(expected_df)
    assert largest_partition_share(sums_df.filter("key = 'hot' AND sum >= 0")) < 0.8


def test_running_totals_follow_global_order(skewed):
    numbered_rows = running_totals(
        skewed, [F.desc("value"), "id"], {"position": F.lit(1)}
    ).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.value, row.id))
    assert [row.position for row in sorted_rows] == list(range(1, 3002))


@pytest.mark.parametrize("k", [3, 1200])
def test_top_per_group(skewed, k):
    order_by = [F.desc("value"), "id"]
    ranked_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert collect_sorted_rows(
        top_per_group(skewed, ["key"], order_by, k)
    ) == collect_sorted_rows(ranked_df.filter(F.col("position") <= k))


def test_small_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in physical_plan(top_per_group(skewed, ["key"], ["id"], 3))


def test_tiled_join_matches_native_join(skewed):
    left_df = skewed.filter("id < 150")
    right_df = skewed.filter("id > 2850").toDF("key", "other_id", "other_value")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert collect_sorted_rows(
        fan_out_join(left_df, right_df, ["key"], max_rows=0)
    ) == collect_sorted_rows(joined_df)
    assert largest_partition_share(joined_df.filter("key = 'hot'")) < 0.35


@pytest.mark.parametrize("left_rows, right_rows", [(300, 40), (4, 2500)])
def test_tiled_join_with_many_tiles_keeps_duplicates_and_drops_unmatched_rows(
    skewed, left_rows, right_rows
):
    df = skewed.withColumn("key", F.nullif("key", F.lit("c")))
    left_df = df.filter(F.col("id") < left_rows).select("key", "value")
    right_df = df.filter(F.col("id").between(1, right_rows)).select(
        "key", F.col("value").alias("other_value")
    )

    assert collect_sorted_rows(
        tiled_join(left_df, right_df, ["key"], tile_rows=2)
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_partition_count_scales_with_tile_count_on_fixed_cores(spark):
    def count_partitions(num_rows):
        df = spark.range(num_rows).withColumn("key", F.col("id") % 1)
        return tiled_join(
            df, df.toDF("other", "key"), ["key"], tile_rows=10
        ).rdd.getNumPartitions()

    assert (
        count_partitions(600) >= 3 * count_partitions(300) >= 6 * count_partitions(10)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(skewed, settings, monkeypatch, how):
    monkeypatch.setattr(joins, "SALT_ROWS", 100)
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    df = skewed.withColumn("key", F.nullif("key", F.lit("c"))).repartition(8, "id")
    lookup_df = df.filter("key <> 'a'").groupBy("key").count()
    joined_df = joins.salted_join(df, lookup_df, ["key"], how)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert largest_partition_share(materialize(joined_df)) < 0.45


def test_broadcasts_only_within_row_threshold(skewed):
    ids_df = skewed.select("id")
    assert "BroadcastHashJoin" in physical_plan(
        skewed.join(broadcast_if_small(ids_df, 3001), "id")
    )
    assert "Broadcast" not in physical_plan(
        skewed.join(broadcast_if_small(ids_df, 3000), "id")
    )


@pytest.mark.parametrize("max_pushed", [0, 100])
def test_key_filter(skewed, max_pushed):
    expected_df = skewed.filter("id < 20")
    assert collect_sorted_rows(
        build_key_filter(expected_df.union(expected_df), "id", max_pushed)(skewed)
    ) == collect_sorted_rows(expected_df)
