"""Count each author's distinct followers (out-degree) and influencers (in-degree) without enumerating edges.

An author's followers are the union of the followers of their active years. The exact count stores
those sets as bitmaps with one bit per career, so hundreds of careers are compared in one row. The
approximate count stores them as HyperLogLog sketches and is linear in the number of careers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.operators.influence import (
    WINDOW_YEARS,
    active_years,
    author_careers,
    count_self_loops,
    years_after,
    years_before,
)
from bibliomill.operators.joins import broadcast_if_small, fan_out_join, lookup_join
from bibliomill.operators.ranking import top_per_group
from bibliomill.operators.sketches import HLL_PRECISION
from bibliomill.session import materialize, estimate_num_tasks

TOP_AUTHORS = 5
MAX_BROADCAST_BITMAPS = 200_000

# Number of 64-bit columns per edge direction in a bitmap row.
_LANES = 8
_BROADCAST_SKETCH_BYTES = 64 * 1024 * 1024
_CAREERS_PER_TASK = 100_000
_CAREER_PAIRS_PER_TASK = 500_000_000
_SKETCHES_PER_TASK = 10_000


def author_degrees(
    activity: DataFrame,
    window: int | Column = WINDOW_YEARS,
    by: Sequence[str] = (),
    broadcast_bitmaps: int = MAX_BROADCAST_BITMAPS,
) -> DataFrame:
    """Compute exact ``(*by, author, out_degree, in_degree, mutual)`` for every author with an edge.

    ``mutual`` counts the authors linked in both directions. Each group of the non-null ``by``
    columns is a separate network, and ``window`` may be one of those columns.
    """
    authors = author_careers(activity, window, by)
    careers = authors.groupBy(*by, "career").agg(F.count("*").alias("authors"))
    spark = activity.sparkSession
    career_count = careers.count()
    career_years = careers.repartition(
        estimate_num_tasks(spark, career_count**2, _CAREER_PAIRS_PER_TASK),
        *by,
        "career",
    ).select(*by, "career", F.explode("career").alias("year"))
    bitmaps = materialize(
        _build_year_bitmaps(
            careers,
            window,
            by,
            estimate_num_tasks(spark, career_count, _CAREERS_PER_TASK),
        )
    )
    merged_bitmaps = (
        fan_out_join(career_years, bitmaps, [*by, "year"], broadcast_bitmaps)
        .groupBy(*by, "career", "weight", "block")
        .agg(
            *(
                F.expr(f"bit_or({side}{lane}) AS {side}{lane}")
                for side in ("out", "in")
                for lane in range(_LANES)
            )
        )
    )

    def count_authors(bitmap_template: str) -> Column:
        popcount = " + ".join(
            f"bit_count({bitmap_template.format(lane)})" for lane in range(_LANES)
        )
        return F.expr(f"sum(weight * ({popcount}))")

    templates = {
        "out_degree": "out{0}",
        "in_degree": "in{0}",
        "mutual": "out{0} & in{0}",
    }
    with_self_loops = materialize(
        merged_bitmaps.groupBy(*by, "career").agg(
            _self_loop_indicator(window).alias("own"),
            *(
                count_authors(template).alias(name)
                for name, template in templates.items()
            ),
        )
    )
    degrees = with_self_loops.withColumns(
        {name: F.col(name) - F.col("own") for name in templates}
    ).drop("own")
    nonzero_degrees = degrees.filter(F.col("out_degree") + F.col("in_degree") > 0)
    return lookup_join(authors, nonzero_degrees, [*by, "career"]).drop(
        "career", "active_years"
    )


def _self_loop_indicator(window: int | Column) -> Column:
    """Return 1 if a career is among its own followers and influencers, otherwise 0."""
    return F.least(count_self_loops(F.col("career"), window), F.lit(1))


def _explode_linked_years(year: Column, window: int | Column) -> Column:
    return F.explode(F.concat(years_before(year, window), years_after(year, window)))


def _build_year_bitmaps(
    careers: DataFrame, window: int | Column, by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Build bitmaps of the careers that follow (out) and precede (in) each year, one row per year and block.

    A career's author count is decomposed into powers of two. Each power takes one bit in a block whose
    bits all have that ``weight``, so a million authors with the same career need at most 20 bits.
    """
    powers = F.expr(
        "transform(sequence(0, length(bin(authors)) - 1), bit -> authors & shiftleft(1L, bit))"
    )
    # A full sort on a unique key keeps slot assignment deterministic across task retries.
    slots = (
        careers.select(*by, "career", F.explode(powers).alias("weight"))
        .filter(F.col("weight") > 0)
        .repartitionByRange(*by, "weight", "career")
        .sortWithinPartitions(*by, "weight", "career")
        .withColumn("slot", F.monotonically_increasing_id())
    )
    lane_aggs = (
        F.expr(f"bit_or(if({condition} AND lane = {lane}, bits, 0)) AS {side}{lane}")
        for side, condition in (("out", "active > year"), ("in", "active < year"))
        for lane in range(_LANES)
    )
    return (
        slots.withColumn("active", F.explode("career"))
        .selectExpr(
            "*", f"slot div {64 * _LANES} AS block", f"slot div 64 % {_LANES} AS lane"
        )
        .repartition(num_partitions, *by, "weight", "block")
        .groupBy(*by, "weight", "block", "lane", "active")
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .withColumn("year", _explode_linked_years(F.col("active"), window))
        .groupBy(*by, "year", "weight", "block")
        .agg(*lane_aggs)
    )


def estimate_degrees(
    activity: DataFrame, window: int = WINDOW_YEARS, precision: int = HLL_PRECISION
) -> DataFrame:
    """Return ``(author, active_years, out_degree, in_degree)`` for every author, with approximate degrees."""
    activity = materialize(activity)
    authors = author_careers(activity, window)
    careers = authors.select("career").distinct()
    num_partitions = estimate_num_tasks(
        activity.sparkSession,
        careers.agg(F.sum(F.size("career"))).first()[0],
        _SKETCHES_PER_TASK,
    )
    active_year, year = F.col("active"), F.col("year")
    sketches = materialize(
        activity.groupBy(year.alias("active"))
        .agg(F.hll_sketch_agg("author", precision).alias("sketch"))
        .withColumn("year", _explode_linked_years(active_year, window))
        .repartition(num_partitions, "year")
        .groupBy("year")
        .agg(
            F.hll_union_agg(F.when(active_year > year, F.col("sketch")), True).alias(
                "followers"
            ),
            F.hll_union_agg(F.when(active_year < year, F.col("sketch")), True).alias(
                "influencers"
            ),
        )
    )

    def estimate_degree(sketch_col: str) -> Column:
        return F.greatest(
            F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True))
            - _self_loop_indicator(window),
            F.lit(0),
        )

    degrees = materialize(
        careers.repartition(num_partitions, "career")
        .withColumn("year", F.explode("career"))
        .join(
            broadcast_if_small(sketches, _BROADCAST_SKETCH_BYTES >> (precision + 1)),
            "year",
            "left",
        )
        .groupBy("career")
        .agg(
            estimate_degree("followers").alias("out_degree"),
            estimate_degree("influencers").alias("in_degree"),
        )
    )
    return lookup_join(authors, degrees, ["career"]).drop("career")


def degree_rankings(
    degrees: DataFrame, k: int = TOP_AUTHORS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most ``influential`` and most ``influenced`` authors, excluding zero degrees."""
    unpivoted = degrees.withColumnsRenamed(
        {"out_degree": "influential", "in_degree": "influenced"}
    ).unpivot([*by, "author"], ["influential", "influenced"], "ranking", "degree")
    ranked = top_per_group(
        unpivoted.filter(F.col("degree") > 0),
        [*by, "ranking"],
        [F.desc("degree"), "author"],
        k,
    )
    return ranked.select(*by, "ranking", "position", "author", "degree")


def degree_changes(
    before: DataFrame, after: DataFrame, window: int = WINDOW_YEARS
) -> DataFrame:
    """Compute each author's degrees for the ``after`` activity and their change relative to ``before``."""
    signed_activity = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    sign = F.col("sign")
    is_current = F.greatest("sign", F.lit(0))
    return (
        author_degrees(signed_activity, window, ["sign"])
        .groupBy("author")
        .agg(
            F.sum(is_current * F.col("out_degree")).alias("out_degree"),
            F.sum(is_current * F.col("in_degree")).alias("in_degree"),
            F.sum(sign * F.col("out_degree")).alias("out_change"),
            F.sum(sign * F.col("in_degree")).alias("in_change"),
        )
    )


def sweep_windows(activity: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Count the network's edges, linked author pairs, influencers and followers for each window size."""
    require_positive(window=min(windows))
    window = F.col("window_years")
    exploded_windows = F.explode(F.lit(sorted(set(windows)))).alias("window_years")
    activity_by_window = materialize(activity).select("*", exploded_windows)

    # The edge count is the number of row pairs in linked years, minus self-loops.
    year_counts = activity_by_window.groupBy(window, "year").agg(
        F.count("*").alias("authors")
    )
    earlier_counts = year_counts.select(
        window,
        F.col("authors").alias("earlier"),
        F.explode(years_after(F.col("year"), window)).alias("year"),
    )
    pair_counts = earlier_counts.join(year_counts, ["window_years", "year"]).select(
        window, F.expr("earlier * authors AS edges")
    )
    self_loops = count_self_loops(F.col("years"), window)
    self_loop_corrections = active_years(activity_by_window, ["window_years"]).select(
        window, (-self_loops).alias("edges")
    )
    degree_metrics = author_degrees(
        activity_by_window, window, ["window_years"]
    ).select(
        window,
        F.col("out_degree").alias("linked_pairs"),
        F.least("out_degree", F.lit(1)).alias("influencers"),
        F.least("in_degree", F.lit(1)).alias("followers"),
    )

    metrics = activity.sparkSession.range(1).select(exploded_windows)
    for partial_metrics in (pair_counts, self_loop_corrections, degree_metrics):
        metrics = metrics.unionByName(partial_metrics, allowMissingColumns=True)
    return metrics.groupBy(window).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics.columns[1:])
    )
