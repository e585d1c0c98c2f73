"""Test the distributed suffix tree against a dictionary-based reference that scores one token at a time."""

import math
import random
from collections import Counter, defaultdict

import pytest

from bibliomill.llm.suffix_tree import DISCOUNT, fit_suffix_tree, score_texts
from tests.llm.corpus import ascii_words, create_texts_df
from tests.support import assert_same_rows

BOUNDARY_TOKEN = ""


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth, min_count):
        self.following = defaultdict(Counter)
        for text in texts:
            tokens = [BOUNDARY_TOKEN, *ascii_words(text), BOUNDARY_TOKEN]
            for i in range(1, len(tokens)):
                for depth in range(min(i, max_depth) + 1):
                    self.following[tuple(tokens[i - depth : i])][tokens[i]] += 1
        self.counts, self.states = self.following[()], {}
        for context in sorted(filter(None, self.following), key=len):
            total = self.following[context].total()
            frequent_counts = {
                token: count
                for token, count in self.following[context].items()
                if count >= min_count
            }
            parent_probs = [
                self.probability(token, context[1:]) for token in frequent_counts
            ]
            bins = [
                *zip(frequent_counts.values(), parent_probs),
                (total - sum(frequent_counts.values()), 1 - sum(parent_probs)),
            ]
            divergence = sum(
                count * math.log(count / total / parent_prob)
                for count, parent_prob in bins
                if count
            )
            if divergence > len(frequent_counts) + math.log(self.counts.total()):
                discounted_probs = {
                    token: (count - DISCOUNT) / total
                    for token, count in frequent_counts.items()
                }
                self.states[context] = discounted_probs, (
                    1 - sum(discounted_probs.values())
                ) / (1 - sum(parent_probs))

    def probability(self, token, context):
        if not context:
            return (self.counts[token] + 0.5) / (
                self.counts.total() + 0.5 * (len(self.counts) + 1)
            )
        discounted_probs, backoff = self.states.get(context, ({}, 1))
        return discounted_probs.get(token) or backoff * self.probability(
            token, context[1:]
        )

    def scores(self, text):
        tokens = [BOUNDARY_TOKEN, *ascii_words(text), BOUNDARY_TOKEN]
        positions = range(1, len(tokens))
        return (
            len(positions),
            sum(tokens[i] in self.counts for i in positions),
            sum(math.log10(self.probability(tokens[i], ())) for i in positions),
            sum(
                math.log10(
                    self.probability(tokens[i], tuple(tokens[max(i - 9, 0) : i]))
                )
                for i in positions
            ),
        )


def phrases(seed):
    """Generate a text in which some words depend on the previous one, two or three words."""
    rng = random.Random(seed)
    phrase_pool = [
        "a x y b",
        "c x y d",
        "e f",
        "G\tÉ",
        *"abcdefxy",
        *(f"rare{rng.randrange(400)}" for _ in range(3)),
    ]
    return " ".join(rng.choices(phrase_pool, k=rng.randrange(30)))


TRAINING_TEXTS = [*map(phrases, range(300)), None, "", *[phrases(0)] * 5]
REFERENCE_TREE = ReferenceSuffixTree(TRAINING_TEXTS, max_depth=3, min_count=4)


@pytest.fixture(scope="module")
def tree(spark):
    return fit_suffix_tree(
        create_texts_df(spark, TRAINING_TEXTS).repartition(3), max_depth=3, min_count=4
    )


@pytest.mark.parametrize("hot_share", [2, 0.01, 1e-6])
def test_scores_use_longest_matching_context(spark, tree, hot_share):
    texts = [
        *TRAINING_TEXTS[-20:],
        *map(phrases, range(1000, 1020)),
        "never seen",
        "g é",
    ]
    scored = score_texts(create_texts_df(spark, texts), tree, hot_share)
    assert_same_rows(
        scored.collect(),
        [
            (doc_id, text, *REFERENCE_TREE.scores(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_retains_only_informative_contexts_at_each_depth():
    assert {("e",), ("a", "x"), ("a", "x", "y")} <= set(REFERENCE_TREE.states) and (
        "b",
        "e",
    ) not in REFERENCE_TREE.states


def test_state_probabilities_sum_to_one():
    for context in [(), *REFERENCE_TREE.states]:
        assert sum(
            REFERENCE_TREE.probability(token, context)
            for token in [*REFERENCE_TREE.counts, "unknown"]
        ) == pytest.approx(1)


def test_distinguishes_tokens_of_any_length(spark):
    words = [
        f"{'x' * size}{suffix}"
        for size in (*range(19), 500)
        for suffix in ("a", "b", "a\x00", "\x08", "\x0e")
    ]
    tree = fit_suffix_tree(
        create_texts_df(spark, [" ".join(words), "\x0b".join(words).upper()]),
        max_depth=0,
    )
    assert (tree.train_tokens, tree.vocabulary_size) == (
        2 * len(words) + 2,
        len(words) + 1,
    )


def test_empty_training_set_yields_zero_scores(spark):
    docs = create_texts_df(spark, ["a b"])
    assert score_texts(docs, fit_suffix_tree(docs.limit(0))).first()[2:] == (3, 0, 0, 0)
