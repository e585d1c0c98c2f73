"""Test lexicon matching against hand-computed cases, and learned lexicons against held-out labels."""

import math
import random

import pytest

from bibliomill.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from bibliomill.session import create_small_dataframe
from tests.llm.corpus import generate_text, create_texts_df

LEXICON = Lexicon(
    {
        "idiot": 5.0,
        "loser": 5.0,
        "trash": 3.0,
        "shut up": 2.0,
        "moron*": 4.0,
        "sis": 1.0,
        "café": 1.0,
    }
)

# Synthetic examples of mild insults and their obfuscated forms, with the expected hit count for each.
EXPECTED_HIT_COUNTS = {
    "You IDIOT!!": 1,
    "1d10t and l0$3r and 1oser": 3,
    "\u0456d\u0456\u043et": 1,
    "ｉｄｉｏｔ, id\u200biot": 2,
    "idiot$$$ @idiot idiot!you (idiot)": 4,
    "idiotic closer ioser": 0,
    "shut \n  up": 1,
    "morons, oxymoron": 1,
    "the trash can is idiot-proof": 0,
    "tr4sh cans, trash cannot": 1,
    "room 515": 0,
    "cafe café": 1,
    "shut": 0,
    "up": 0,
}


def test_matching_handles_obfuscation_word_boundaries_and_exceptions(spark):
    scored = score_toxicity(
        create_texts_df(spark, EXPECTED_HIT_COUNTS).coalesce(1), LEXICON
    )
    assert dict(scored.select("text", "toxic_hits").collect()) == EXPECTED_HIT_COUNTS


def test_weights_are_normalized_by_full_text_length(spark):
    texts = [
        f"{generate_text(0, num_words - 2)} idiot trash"
        for num_words in (2, 300, 80_000)
    ]
    scores = [
        row.toxicity
        for row in sorted(
            score_toxicity(create_texts_df(spark, texts), LEXICON).collect()
        )
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(4 - 8 / math.sqrt(1 + n / 100))) for n in (2, 300, 80_000)]
    )


def test_learned_lexicon_ignores_neutral_words_in_duplicated_toxic_text(spark):
    rng = random.Random(1)
    insults = ["grubnik", "zorfle", "plonkwit"]
    duplicated_text = "quartz fjord sphinx vixen grubnik zorfle plonkwit"
    toxic_texts = [
        f"{generate_text(i, 60)} {' '.join(rng.sample(insults, 2))}" for i in range(40)
    ] + [duplicated_text] * 60
    texts = toxic_texts + [generate_text(-i, 60) for i in range(1, 500)]
    labels = create_small_dataframe(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        "doc_id bigint, toxic int",
    )

    lexicon = fit_lexicon(create_texts_df(spark, texts), labels)

    unseen = [
        f"{generate_text('a', 50)} GRUBN1K z0rfle",
        f"{generate_text('b', 50)} quartz sphinx",
        generate_text("c", 50),
    ]
    scores = [
        row.toxicity
        for row in sorted(
            score_toxicity(create_texts_df(spark, unseen), lexicon).collect()
        )
    ]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.1
    assert fit_lexicon(create_texts_df(spark, texts).repartition(5), labels) == lexicon


def learned_weights(spark, toxic_texts, clean_texts):
    labels = create_small_dataframe(
        spark,
        enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)),
        "doc_id bigint, toxic int",
    )
    return fit_lexicon(
        create_texts_df(spark, toxic_texts + clean_texts), labels
    ).weights


def test_learns_insult_despite_mentions_in_long_clean_texts(spark):
    toxic_texts = [f"{generate_text(i, 20)} grubnik grubnik" for i in range(4)]
    clean_texts = [
        f"{generate_text(-i, 3000)} {'grubnik' * (i % 2)}" for i in range(1, 20)
    ]
    assert "grubnik" in learned_weights(spark, toxic_texts, clean_texts)


def test_repetition_in_one_document_does_not_determine_lexicon_terms(spark):
    toxic_texts = [f"{generate_text(i, 20)} grubnik" for i in range(20)] + [
        "zorfle " * 500
    ]
    weights = learned_weights(
        spark,
        toxic_texts,
        [generate_text(-i, 20) for i in range(1, 200)] + ["grubnik " * 100],
    )
    assert "grubnik" in weights and "zorfle" not in weights


def test_heavily_duplicated_long_text_does_not_displace_insults(spark):
    # The insults and the duplicated text are synthetic test data.
    duplicated_text = f"{generate_text('rant', 4000, 'bb')} {generate_text('rant', 4000, 'cc')} {' '.join(generate_unique_words(1200))} zorfle"
    toxic_texts = [
        f"{generate_text(i, 20)} {('grubnik', 'zorfle')[i % 2]}" for i in range(20)
    ]
    weights = learned_weights(
        spark,
        toxic_texts + [duplicated_text] * 100,
        [generate_text(-i, 20) for i in range(1, 181)],
    )
    assert {
        "grubnik",
        "zorfle",
    } <= weights.keys() and weights.keys() & duplicated_text.split() == {"zorfle"}


def test_every_term_with_enough_evidence_gets_a_weight(spark):
    insults = generate_unique_words(6000)
    toxic_texts = [
        f"{generate_text(i, 5)} {' '.join(insults[i % 20 :: 20])}" for i in range(80)
    ]
    weights = learned_weights(
        spark, toxic_texts, [generate_text(-i, 20) for i in range(1, 400)]
    )
    assert len(weights.keys() & insults) == len(insults)


def generate_unique_words(count):
    """Generate synthetic words that appear in no other test text."""
    rng = random.Random(count)
    return ["".join(rng.choices("bcdfghjpqrvwxyz", k=9)) for _ in range(count)]
