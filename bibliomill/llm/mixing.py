"""Mix sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.functions.binding import evaluate_once
from bibliomill.llm.columns import join_annotations, text_or_empty
from bibliomill.operators.joins import lookup_join
from bibliomill.session import materialize, create_small_dataframe, estimate_num_tasks

SIZE_EXPONENT = 0.5

# The tail probability beyond this many standard deviations from the mean is negligible at double precision.
_NUM_STD_DEVS = 9
_MAX_LOCAL_COPIES = 16
_CHARS_PER_TASK = 32 << 20


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size_exponent: float = SIZE_EXPONENT,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return ``(source, size, target_share, rate)``, where ``rate`` is the expected copies per document.

    Size is the character count plus one end marker per document. The mixture is ``epochs`` times the
    corpus size. ``weights`` are normalized to sum to 1 over the sources present, and unlisted sources
    get 0. By default, a source's weight is its size raised to ``size_exponent``: 1 preserves the corpus
    distribution, and 0 weights all sources equally. Null is treated as a separate source.
    """
    require_positive(epochs=epochs)
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.sum(F.length(text_or_empty(text)) + 1).alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(size_exponent)))
    else:
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("Weights must be finite and not negative.")
        source_weights = create_small_dataframe(
            docs.sparkSession, weights.items(), "name string, weight double"
        )
        weighted = sizes.join(
            source_weights, F.col("source").eqNullSafe(F.col("name")), "left"
        ).fillna({"weight": 0.0})
    weighted = materialize(weighted)
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size_exponent: float = SIZE_EXPONENT,
    epochs: float = 1.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the result globally.

    The mean is the source's rate from :func:`compute_sampling_rates`. Copy counts and ordering are
    derived from hashes of the seed, id and text, so they are independent of partitioning and retries.
    Adds or replaces three columns: ``rate``, ``copy`` (1-based) and ``shuffle_key``, the sort key.
    Null ids and null, empty or very long texts are sampled normally. Rows with the same id and text
    get the same copy count and end up adjacent, so deduplicate first. The result is empty if the
    input is empty or no source has a positive weight.
    """
    rates = compute_sampling_rates(docs, weights, size_exponent, epochs, source, text)
    rate_lookup = rates.select(F.struct("source").alias("key"), "rate")
    join_key = F.struct(F.col(source).cast("string").alias("source"))
    with_rates = join_annotations(
        docs,
        join_key,
        rate_lookup,
        lambda matched: {"rate": matched["rate"]},
        lookup_join,
    )

    hashed = with_rates.withColumn("shuffle_key", F.xxhash64(F.lit(seed), doc_id, text))
    uniform = (F.shiftrightunsigned("shuffle_key", 12) + 0.5) / float(1 << 52)
    with_counts = hashed.withColumn("copy", poisson_quantile(uniform, F.col("rate")))
    is_high_rate = F.col("rate") > _MAX_LOCAL_COPIES
    copies = _explode_copies(with_counts.filter(~is_high_rate), F.lit(1), F.col("copy"))
    any_high_rate, expected_chars = rates.agg(
        F.bool_or(is_high_rate), F.sum(F.col("size") * F.col("rate"))
    ).first()
    if any_high_rate:
        # A small source in one partition can dominate the mixture, so repartition batches of copies first to avoid skew.
        last_copy = F.when(
            F.col("copy") > 0, F.sequence("copy", F.lit(1), F.lit(-_MAX_LOCAL_COPIES))
        )
        copy_batches = (
            with_counts.filter(is_high_rate)
            .withColumn("copy", F.explode(last_copy))
            .repartition("shuffle_key", "copy")
        )
        first_copy = F.greatest(F.col("copy") - _MAX_LOCAL_COPIES + 1, F.lit(1))
        copies = copies.union(_explode_copies(copy_batches, first_copy, F.col("copy")))
    return _sort_by_shuffle_key(
        copies.withColumn("shuffle_key", F.xxhash64("shuffle_key", "copy")),
        expected_chars,
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF is at least ``uniform``, a value between 0 and 1.

    Probabilities are computed iteratively from the lowest plausible count and normalized by their
    sum to avoid underflow for large means.
    """
    half_width = _NUM_STD_DEVS * (F.sqrt(mean) + 1)
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(mean + half_width))

    def build_state(mass: Column, total: Column, count: Column) -> Column:
        return F.struct(mass.alias("mass"), total.alias("total"), count.alias("count"))

    def accumulate_mass(target: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["mass"]
            quantile = F.when(total < target, count + 1).otherwise(acc["count"])
            return build_state(acc["mass"] * mean / (count + 1), total, quantile)

        return F.aggregate(counts, build_state(F.lit(1.0), F.lit(0.0), min_count), step)

    return evaluate_once(
        uniform * accumulate_mass(F.lit(0.0))["total"],
        lambda target: accumulate_mass(target)["count"],
    )


def _sort_by_shuffle_key(df: DataFrame, expected_chars: float | None) -> DataFrame:
    """Sort globally by ``shuffle_key``, scaling the partition count with the size of the mixture.

    Keys are uniformly distributed, so equal-width ranges give balanced partitions. ``orderBy`` would
    compute the whole mixture a second time just to sample its range boundaries.
    """
    spark = df.sparkSession
    num_partitions = max(
        estimate_num_tasks(spark, expected_chars, _CHARS_PER_TASK),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_id = F.shiftright(
        (F.shiftright("shuffle_key", 32) + (1 << 31)) * num_partitions, 32
    )
    return df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions("shuffle_key")


def _explode_copies(df: DataFrame, first_copy: Column, last_copy: Column) -> DataFrame:
    return df.withColumn(
        "copy", F.explode(F.when(last_copy > 0, F.sequence(first_copy, last_copy)))
    )
