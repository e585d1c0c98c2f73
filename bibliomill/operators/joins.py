"""Equi-joins that choose a join strategy based on input size and key skew."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.session import materialize, estimate_num_tasks

BROADCAST_ROWS = 500_000
TILE_ROWS = 1024
PUSHED_KEYS = 200
SALT_ROWS = 200_000

_HOT_KEYS = 10_000
_SAMPLED_PER_SALT = 50
_TILES_PER_TASK = 8
_BAND_TILES = 64


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a narrow, materialized DataFrame for broadcast if it is small, otherwise for a sort-merge join."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows.hint("merge")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys in ``rows`` to avoid skew.

    Hot keys are detected from a small sample, so ``rows`` is read twice. Each hot key gets one salt
    per :data:`SALT_ROWS` rows, and its ``lookup`` rows are replicated to every salt. The result
    equals that of a plain join regardless of the sample.
    """
    keys, join_key = list(keys), F.struct(*keys)
    hot_key_col, num_salts_col, salt_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("key", "salts", "salt")
    )
    sampled_keys = rows.select(join_key.alias(hot_key_col)).sample(
        min(1.0, _SAMPLED_PER_SALT / SALT_ROWS), seed=0
    )
    salt_counts = sampled_keys.groupBy(hot_key_col).agg(
        F.ceil(F.count("*") / _SAMPLED_PER_SALT).alias(num_salts_col)
    )
    hot_keys = F.broadcast(
        materialize(
            salt_counts.filter(F.col(num_salts_col) > 1)
            .orderBy(F.desc(num_salts_col))
            .limit(_HOT_KEYS)
        )
    )
    if hot_keys.isEmpty():
        return rows.join(lookup.hint("merge"), keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, join_key == F.col(hot_key_col), "left")
            .withColumn(salt_col, salt)
            .drop(hot_key_col, num_salts_col)
        )

    # Salt by partition ID rather than row content so that duplicate rows are spread out too.
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    left = add_salt(rows, F.spark_partition_id() % num_salts)
    right = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(right.hint("merge"), [*keys, salt_col], how).drop(salt_col)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a narrow, materialized ``lookup`` if it is small, otherwise use :func:`salted_join`."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def build_key_filter(
    allowed_keys: DataFrame, key: str, max_pushdown_keys: int = PUSHED_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose ``key`` occurs in ``allowed_keys``, which should be materialized.

    Small key sets are pushed down as an IN predicate to skip files and row groups; larger ones use a semi-join.
    """
    keys = allowed_keys.select(key)
    num_keys = keys.count()
    if num_keys <= max_pushdown_keys:
        key_values = [value for (value,) in keys.collect()]
        return lambda rows: rows.filter(F.col(key).isin(key_values))
    hinted_keys = (
        F.broadcast(keys)
        if num_keys <= BROADCAST_ROWS
        else keys.distinct().hint("merge")
    )
    return lambda rows: rows.join(hinted_keys, key, "left_semi").select(*rows.columns)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join that spreads the matches of each hot key across tasks.

    Each side of a hot key is hashed into tiles of about ``tile_rows`` rows, and every pair of left
    and right tiles gets its own join key. The result equals that of a plain join.
    Join parallelism scales with the number of matches, and replication parallelism with the replicated rows.
    Both sides are read twice, so they should be cheap to compute.
    """
    spark, keys = left.sparkSession, list(keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    left_tiles = F.ceil(left_count / tile_rows)
    right_tiles = F.ceil(right_count / tile_rows)
    key_stats = materialize(
        tagged_keys.groupBy(*keys).agg(
            left_tiles.alias("_left_tiles"),
            right_tiles.alias("_right_tiles"),
            F.when(right_tiles > 1, left_count * right_tiles).alias("_left_copies"),
            F.when(left_tiles > 1, right_count * left_tiles).alias("_right_copies"),
            ((left_count + 1.0) * (right_count + 1.0)).alias("_work"),
        )
    )
    totals = key_stats.agg(
        *(
            F.sum(name).alias(name)
            for name in ("_left_copies", "_right_copies", "_work")
        )
    ).first()
    num_tasks = estimate_num_tasks(
        spark, totals["_work"], _TILES_PER_TASK * (tile_rows + 1) ** 2
    )
    copies_per_task = _TILES_PER_TASK * _BAND_TILES * tile_rows
    hot_keys = broadcast_if_small(
        key_stats.filter(F.greatest("_left_tiles", "_right_tiles") > 1)
    )
    tile_keys = [*keys, "_left_tile", "_right_tile"]

    def partition_by_tile(
        rows: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        num_tiles, num_other_tiles = (
            F.greatest(f"_{side}_tiles", F.lit(1)) for side in (this_side, other_side)
        )
        tile_col = f"_{this_side}_tile"
        num_copies = totals[f"_{this_side}_copies"] or 0
        tiled = rows.join(hot_keys, keys, "left").withColumn(
            tile_col, F.pmod(F.xxhash64(*rows.columns), num_tiles)
        )
        first_tile = F.lit(0)
        last_tile = num_other_tiles - 1
        if num_copies > copies_per_task:
            # Replication can greatly inflate the row count, so first repartition one copy per band of opposite-side tiles.
            matchable = tiled.filter(~F.col(f"_{other_side}_tiles").eqNullSafe(0))
            banded = matchable.withColumn(
                "_band",
                F.explode(F.sequence(first_tile, last_tile, F.lit(_BAND_TILES))),
            )
            tiled = banded.repartition(
                estimate_num_tasks(spark, num_copies, copies_per_task),
                *keys,
                tile_col,
                "_band",
            )
            first_tile = F.col("_band")
            last_tile = F.least(F.col("_band") + _BAND_TILES - 1, last_tile)
        replicated = tiled.select(
            *rows.columns,
            tile_col,
            F.explode(F.sequence(first_tile, last_tile)).alias(f"_{other_side}_tile"),
        )
        return replicated.repartition(num_tasks, *tile_keys)

    joined = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("_left_tile", "_right_tile")


def fan_out_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join ``rows`` to a narrow, materialized ``lookup`` that has many matches per key.

    A lookup of up to ``max_rows`` rows is broadcast to avoid shuffling ``rows``. A larger
    one uses :func:`tiled_join`.
    """
    if lookup.count() <= max_rows:
        return rows.join(F.broadcast(lookup), list(keys))
    return tiled_join(rows, lookup, keys)
