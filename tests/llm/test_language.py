"""Test naive Bayes language identification over hashed n-grams against an unhashed reference model."""

import math
import re
from collections import Counter

import pytest

from bibliomill.llm.language import fit_language_id_model, identify_language
from bibliomill.session import create_small_dataframe
from tests.llm.corpus import SYLLABLES, generate_text, create_texts_df

BITS = 20


def ngrams(text):
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [
        normalized[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(normalized) - size + 1)
    ]


def create_labelled_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, lang string")


def test_posteriors_match_reference_naive_bayes(spark):
    train_rows = [
        ("Ka lo, ka", "aa"),
        ("lo ka", "aa"),
        ("ko la la", "bb"),
        ("123", "cc"),
        (None, "cc"),
        ("zzz", None),
    ]
    texts = ["ka", "LA!", "k", "o 1 a"]

    def compute_joint_score(text, lang):
        lang_texts = [train_text for train_text, label in train_rows if label == lang]
        counts = Counter(
            gram for train_text in lang_texts for gram in ngrams(train_text)
        )
        return len(lang_texts) * math.prod(
            (counts[gram] + 0.1) / (counts.total() + 0.1 * 2**BITS)
            for gram in ngrams(text)
        )

    model = fit_language_id_model(create_labelled_df(spark, train_rows), hash_bits=BITS)
    assert model.languages == ("aa", "bb")
    for row in identify_language(
        create_texts_df(spark, texts).coalesce(1), model
    ).collect():
        joint_scores = {
            lang: compute_joint_score(row.text, lang) for lang in model.languages
        }
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.lang_score == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
        )
        likelihood = joint_scores[row.lang_pred] / sum(
            label == row.lang_pred for _, label in train_rows
        )
        assert row.lang_fit == pytest.approx(
            math.log(likelihood ** (1 / len(ngrams(row.text))) * 2**BITS), rel=1e-4
        )


def test_prediction_uses_full_text(spark):
    model = fit_language_id_model(
        create_labelled_df(
            spark,
            [
                (generate_text(n, 50, lang), lang)
                for lang in SYLLABLES
                for n in range(5)
            ],
        )
    )
    texts = [
        generate_text("x", 3, "cc"),
        f"{generate_text('y', 20_000)} {generate_text('z', 60_000, 'bb')}",
    ]
    rows = sorted(identify_language(create_texts_df(spark, texts), model).collect())
    assert [row.lang_pred for row in rows] == ["cc", "bb"]


def test_unseen_language_has_negative_fit(spark):
    model = fit_language_id_model(
        create_labelled_df(
            spark,
            [
                (generate_text(n, 2000, lang), lang)
                for lang in ("aa", "bb")
                for n in range(5)
            ],
        )
    )
    known, unseen = sorted(
        identify_language(
            create_texts_df(spark, [generate_text(9, 40), generate_text(9, 40, "cc")]),
            model,
        ).collect()
    )
    assert unseen.lang_score > 0.99 and unseen.lang_fit < 0 < known.lang_fit


def test_breaks_ties_alphabetically(spark):
    model = fit_language_id_model(
        create_labelled_df(spark, [("same", "zz"), ("same", "aa")])
    )
    assert identify_language(create_texts_df(spark, ["same"]), model).first()[2:4] == (
        "aa",
        0.5,
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_id_model(
            create_labelled_df(spark, [("a", "1"), ("b", "2"), ("c", "3")]),
            max_languages=2,
        )
