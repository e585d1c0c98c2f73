"""Tests for the byte-level quality model: gradients, full-text coverage and accuracy on unseen texts."""

import numpy as np
import pytest

from bibliomill.llm import quality
from bibliomill.llm.training import sample_labelled_documents
from bibliomill.session import create_small_dataframe
from tests.llm.corpus import generate_text, create_texts_df
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed, num_words):
    """Generate a deliberately corrupted text."""
    words = generate_text(seed, num_words).split()
    return " | ".join(words) if seed % 2 else "!! ".join(words).upper()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = quality.QualityModel(
        *(rng.normal(0, 0.3, shape) for shape in [(3, 256, 4), (4, 5), 5, 10, 1])
    )
    chunks, bounds = quality._stack_chunks(
        [quality._split_into_chunks(rng.bytes(size)) for size in (0, 200, 500)]
    )
    targets = np.array([1.0, 0.0, 1.0])

    def compute_loss(params):
        pooled = quality._convolve(params[0], chunks).max(axis=0)
        return -np.log(
            np.abs(
                1
                - targets
                - quality._forward_from_pooled(
                    quality.QualityModel(*params), pooled, bounds
                )[-1]
            )
        ).mean()

    for param_index, gradient in enumerate(
        quality._compute_gradients(model, chunks, bounds, targets)
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = [
            param + step if i == param_index else param for i, param in enumerate(model)
        ]
        assert compute_loss(perturbed) - compute_loss(model) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("size", [96, 97, 184, 185, 250])
def test_chunks_cover_every_filter_window(size):
    data = bytes(range(size))
    width = quality.FILTER_WIDTH
    chunks = [chunk.tobytes() for chunk in quality._split_into_chunks(data)]
    assert all(
        any(data[offset : offset + width] in chunk for chunk in chunks)
        for offset in range(size)
    )


def test_classifies_unseen_texts_regardless_of_corruption_position(spark):
    texts = [
        generate_corrupted_text(n, 40) if n < 40 else generate_text(n, 40)
        for n in range(160)
    ]
    model = quality.fit_quality_model(
        create_texts_df(spark, texts),
        create_small_dataframe(
            spark, [(n, int(n >= 40)) for n in range(160)], LABEL_SCHEMA
        ),
        steps=80,
    )
    unseen = [
        generate_text(500, 30),
        generate_text(501, 30_000),
        generate_corrupted_text(502, 30),
        generate_text(503, 2000) + generate_corrupted_text(503, 8000),
    ]
    scored = sorted(
        quality.score_quality(create_texts_df(spark, unseen), model).collect()
    )
    assert [row.quality_score >= 0.5 for row in scored] == [True, True, False, False]


def test_single_class_labels_yield_smoothed_prior(spark):
    docs = create_texts_df(spark, ["a", "b"])
    model = quality.fit_quality_model(
        docs, create_small_dataframe(spark, [(0, 1), (1, 1)], LABEL_SCHEMA)
    )
    assert [
        row.quality_score for row in quality.score_quality(docs, model).collect()
    ] == pytest.approx([0.75] * 2)


def test_labelled_sample_is_bounded_and_reproducible(spark):
    docs = create_texts_df(spark, [(n % 50, generate_text(n, 3)) for n in range(200)])
    labels = create_small_dataframe(
        spark, [(n % 50, n % 3 % 2) for n in range(100)], LABEL_SCHEMA
    )
    sample = collect_sorted_rows(sample_labelled_documents(docs, labels, "quality", 7))
    assert (
        len(sample) == 7
        and collect_sorted_rows(
            sample_labelled_documents(docs.repartition(3), labels, "quality", 7)
        )
        == sample
    )
