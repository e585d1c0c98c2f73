"""Approximate aggregations using mergeable sketches, whose shuffle size per group is independent of group size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.functions import headers, text

# 2**13 registers give a standard error of about 1.2%.
HLL_PRECISION = 13
QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256


def distinct_words(lines: DataFrame, precision: int = HLL_PRECISION) -> DataFrame:
    """Return exact word counts and HyperLogLog distinct counts per file, plus a corpus row with a null path."""
    per_file = (
        lines.select("file_path", F.explode_outer(text.words("line")).alias("word"))
        .groupBy("file_path")
        .agg(
            F.count("word").alias("words"),
            F.hll_sketch_agg("word", precision).alias("sketch"),
        )
    )
    corpus_key = F.lit(None).cast("string")
    rollup_rows = per_file.withColumn(
        "file_path", F.explode(F.array("file_path", corpus_key))
    )
    empty_corpus = lines.sparkSession.range(1).select(
        corpus_key, F.lit(0), F.lit(None).cast("binary")
    )
    return (
        rollup_rows.union(empty_corpus)
        .groupBy("file_path")
        .agg(
            F.sum("words").alias("words"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
        )
    )


def frequent_words(
    lines: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find the words that make up at least ``share`` of the corpus (heavy hitters) in a single pass.

    Estimates are off by at most ``error`` times the total word count. Every word with a relative
    frequency of at least ``share`` is reported, and none below ``share - error``.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"Need 0 < error < share <= 1, got error={error} and share={share}"
        )
    # The sketch never underestimates, and overestimates by less than 3.5 / max_tracked of the total.
    max_tracked = F.lit(math.ceil(3.5 / error))
    max_results = F.lit(math.ceil(1 / (share - error)))
    accumulate = F.call_function("approx_top_k_accumulate", F.col("word"), max_tracked)
    combine = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    # Merge sketches in two stages. The second groups by a constant so that empty input produces no rows.
    merged = (
        lines.select(F.explode(text.words("line")).alias("word"))
        .groupBy(
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")
        )
        .agg(accumulate.alias("sketch"), F.count("*").alias("words"))
        .groupBy(F.lit("corpus"))
        .agg(combine.alias("sketch"), F.sum("words").alias("total_words"))
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return merged.select(
        F.inline(estimates).alias("word", "estimated_count"), "total_words"
    ).filter(F.col("estimated_count") / F.col("total_words") >= share)


def length_quantiles(books: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimate p50, p90 and p99 of terms per book by language, with a relative rank error of ``1 / accuracy``."""
    lengths = books.select(
        headers.language("text").alias("language"),
        F.size(text.body_terms("text")).cast("bigint").alias("length"),
    )
    quantiles = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("language").agg(
        F.count("*").alias("books"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p90"),
        quantiles[2].alias("p99"),
    )
