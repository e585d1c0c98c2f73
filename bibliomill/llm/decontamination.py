"""Detect benchmark contamination in training documents with spaced seeds, using only built-in expressions.

A mask such as ``101111`` hashes the words at its ones and ignores those at its zeros, so a seed can
match despite a substitution. Documents and benchmark items are joined on these hashes, and each hit
is verified by comparing the surrounding words. The masks are lossless (Burkhardt and Kärkkäinen,
2003): for any placement of the allowed substitutions in a window, at least one seed still matches.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.functions.binding import evaluate_once
from bibliomill.llm.columns import join_annotations, text_key, text_or_empty
from bibliomill.operators.joins import lookup_join, salted_join
from bibliomill.session import materialize

MAX_BROADCAST_WORDS = 1_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MAX_BLOOM_FILTER_BLOCKS = 1 << 22


class OverlapRule(NamedTuple):
    """An overlap is ``window`` consecutive words of which at most ``substitutions`` differ."""

    window: int = 13
    substitutions: int = 3
    masks: Sequence[str] = ("101111", "111011", "1100001011")

    def tolerance(self, num_words: int) -> int:
        """Return how many of the allowed substitutions the masks always tolerate in ``num_words``; -1 if no mask fits."""
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(num_words - len(mask) + 1)
        ]
        for num_mismatches in range(self.substitutions + 1):
            for mismatch_bits in map(
                sum,
                combinations(
                    [1 << position for position in range(num_words)], num_mismatches
                ),
            ):
                if all(mask & mismatch_bits for mask in shifted_masks):
                    return num_mismatches - 1
        return self.substitutions

    def validate(self) -> None:
        """Raise ``ValueError`` unless the masks find every overlap."""
        require_positive(window=self.window)
        if any(set(mask) - {"0", "1"} or "1" not in mask for mask in self.masks):
            raise ValueError("A mask consists of zeros and at least one 1.")
        if not 0 <= self.substitutions == self.tolerance(self.window):
            raise ValueError(
                f"These masks can miss {self.substitutions} substitutions in {self.window} words."
            )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_words: int = MAX_BROADCAST_WORDS,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add benchmark overlap columns to each document, replacing existing columns of the same name.

    ``contaminated`` flags an overlap with any item, ``n_items`` counts the distinct item texts matched,
    ``overlap_words`` is the maximum number of words covered in a single alignment with an item, and
    ``top_item_id`` identifies that item, with ties broken by lowest id.

    Words are runs of letters and digits; case, punctuation and whitespace are ignored. An item shorter
    than the window must match in full, with as many substitutions as the masks tolerate at that length.
    Items shorter than every mask never match. Texts are never truncated, and null or empty texts match
    nothing. Duplicate rows are preserved and get the same result. Empty input produces empty output,
    and an empty benchmark flags nothing.

    A benchmark of up to ``broadcast_words`` words is broadcast to avoid shuffling seeds. For larger ones,
    only seeds that pass a fixed-size Bloom filter are shuffled, and hot seed and item keys are salted.
    Texts with a hit are deduplicated, so each distinct text is verified once.
    """
    rule.validate()
    items = materialize(
        benchmark.select(
            F.col(item_id).alias("item_id"), _hash_words(item_text).alias("item_words")
        )
        .groupBy("item_words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("item_words"))
    )
    can_broadcast = (
        items.agg(F.sum(F.size("item_words"))).first()[0] or 0
    ) <= broadcast_words

    def join_benchmark(df: DataFrame, benchmark_side: DataFrame, key: str) -> DataFrame:
        return (
            df.join(F.broadcast(benchmark_side), key)
            if can_broadcast
            else salted_join(materialize(df), benchmark_side, [key])
        )

    texts = docs.select(text_key(text).alias("key"), F.col(text).alias("text"))
    item_seeds = _generate_seeds(items.select("item", "item_words"), rule.masks).toDF(
        "item", "item_place", "seed"
    )
    doc_seeds = _generate_seeds(texts.select("key", _hash_words("text")), rule.masks)
    alignments = materialize(
        join_benchmark(
            doc_seeds if can_broadcast else prefilter_seeds(doc_seeds, item_seeds),
            item_seeds,
            "seed",
        )
        .groupBy("key", "item", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(
            F.min("item_place").alias("first_hit"),
            F.max("item_place").alias("last_hit"),
        )
    )

    candidates = lookup_join(
        texts, alignments.select("key"), ["key"], "left_semi"
    ).dropDuplicates(["key"])
    aligned = candidates.select("key", _hash_words("text").alias("words")).join(
        alignments.hint("merge"), "key"
    )
    overlaps = (
        join_benchmark(
            aligned.select("key", "item", *_extract_excerpt(rule.window)), items, "item"
        )
        .groupBy("key", "item", "item_id")
        .agg(F.max(_count_covered_words(rule)).alias("covered"))
        .filter(F.col("covered") > 0)
    )
    overlap_stats = overlaps.groupBy("key").agg(
        F.count("*").alias("items"),
        F.max("covered").alias("covered"),
        F.min_by(
            "item_id", F.struct(-F.col("covered"), F.isnull("item_id"), "item_id")
        ).alias("item_id"),
    )
    return join_annotations(
        docs,
        text_key(text),
        materialize(overlap_stats),
        lambda annotation: {
            "contaminated": annotation.isNotNull(),
            "n_items": F.coalesce(annotation["items"], F.lit(0)),
            "overlap_words": F.coalesce(annotation["covered"], F.lit(0)),
            "top_item_id": annotation["item_id"],
        },
        lookup_join,
    )


def prefilter_seeds(
    seeds: DataFrame,
    target_seeds: DataFrame,
    num_blocks: int = _MAX_BLOOM_FILTER_BLOCKS,
) -> DataFrame:
    """Keep rows whose ``seed`` is in ``target_seeds``, plus some false positives, without shuffling ``seeds``.

    Broadcasts a blocked Bloom filter of at most ``num_blocks`` 64-bit rows. Each seed sets three bits
    in one block. A saturated filter only increases the false positive rate.
    """
    seed, one = F.col("seed"), F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(seed, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    bitmask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    block_index = F.pmod(seed, F.lit(num_blocks))
    bloom_filter = (
        target_seeds.filter(seed.isNotNull())
        .groupBy(block_index.alias("cell"))
        .agg(F.bit_or(bitmask).alias("bits"))
    )
    might_contain = (block_index == F.col("cell")) & (
        F.col("bits").bitwiseAND(bitmask) == bitmask
    )
    return seeds.join(
        F.broadcast(materialize(bloom_filter)), might_contain, "left_semi"
    )


def _hash_words(text: str) -> Column:
    """Tokenize a text into lowercase words and hash each one."""
    words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _generate_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode ``(key, words)`` rows into one ``(key, place, seed)`` row per mask and word position."""
    words, position = F.col("words"), F.col("place")

    def build_seed(mask_index: int, mask: str) -> Column:
        selected_words = (
            F.get(words, position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return F.when(
            position + len(mask) <= F.size(words),
            F.xxhash64(F.lit(mask_index), *selected_words),
        )

    # An inner explode would make Spark tokenize each text again just to filter out empty arrays.
    exploded = df.toDF("key", "words").select(
        "*", F.posexplode_outer(words).alias("place", "word")
    )
    seeds = F.stack(
        F.lit(len(masks)),
        *(build_seed(mask_index, mask) for mask_index, mask in enumerate(masks)),
    )
    return exploded.select("key", position, seeds.alias("seed"))


def _extract_excerpt(window: int) -> tuple[Column, Column]:
    """Return the excerpt around an alignment's hits: its ``start`` offset in the item and the document's ``words``."""
    shift = F.col("shift")
    start = F.greatest(F.col("first_hit") - window, -shift, F.lit(0))
    return start.alias("start"), F.slice(
        "words", start + shift + 1, F.col("last_hit") + window - start
    ).alias("words")


def _count_covered_words(rule: OverlapRule) -> Column:
    """Count the excerpt's words covered by at least one window within the substitution limit."""
    start = F.col("start")
    item_size = F.size("item_words")
    window = F.least(item_size, F.lit(rule.window))
    max_mismatches = F.lit(
        [rule.tolerance(num_words) for num_words in range(rule.window + 1)]
    )[window]
    size = F.least(F.size("words"), item_size - start)
    aligned_slices = F.slice("item_words", start + 1, size), F.slice("words", 1, size)

    def count_covered(mismatches: Column) -> Column:
        def is_match(window_start: Column) -> Column:
            return (
                F.aggregate(
                    F.slice(mismatches, window_start, window),
                    F.lit(0),
                    lambda acc, x: acc + x,
                )
                <= max_mismatches
            )

        match_starts = F.filter(F.sequence(F.lit(1), size - window + 1), is_match)
        spans = F.transform(
            match_starts,
            lambda window_start: F.sequence(window_start, window_start + window - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    return F.when(
        size >= window,
        evaluate_once(
            F.zip_with(*aligned_slices, lambda a, b: (a != b).cast("int")),
            count_covered,
        ),
    ).otherwise(0)
