"""Predict shelves and authors for books, and report holdout accuracy."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomill.functions import headers
from bibliomill.learning import classify
from bibliomill.operators.tfidf import vectorize
from bibliomill.sources.tables import write_table

MIN_SHELVED_BOOKS = 10
MIN_BOOKS_PER_AUTHOR = 5

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelPredictions:
    """Two output tables: each book's known and predicted label, and the accuracy on held-out books."""

    predictions: DataFrame
    accuracy: DataFrame


def predict_shelves(
    books_df: DataFrame, shelves_df: DataFrame, output_folder: str
) -> LabelPredictions:
    """Predict a shelf for every book, training on books with exactly one shelf in ``shelves_df``."""
    labeled_df = vectorize(books_df).rows.join(
        classify.get_unambiguous_labels(shelves_df, "shelf"), "file_path", "left"
    )
    return _store(
        classify.predict_labels(labeled_df, MIN_SHELVED_BOOKS), "shelf", output_folder
    )


def predict_authors(
    books_df: DataFrame, output_folder: str, min_books: int = MIN_BOOKS_PER_AUTHOR
) -> LabelPredictions:
    """Predict missing authors, choosing among authors with at least ``min_books`` books.

    Books by those authors also get predictions, which are used to measure accuracy.
    """
    labeled_df = books_df.withColumn(
        "label", F.nullif(headers.author("text"), F.lit(""))
    )
    candidates_df = classify.filter_by_label_frequency(
        vectorize(labeled_df).rows, min_books
    )
    return _store(classify.predict_labels(candidates_df), "author", output_folder)


def _store(
    predictions_df: DataFrame, label_name: str, output_folder: str
) -> LabelPredictions:
    renamed_df = predictions_df.toDF(
        "file_path", f"known_{label_name}", f"predicted_{label_name}"
    )
    stored_df = write_table(renamed_df, f"{output_folder}/predictions")
    accuracy_df = write_table(
        classify.compute_holdout_accuracy(stored_df.toDF(*predictions_df.columns)),
        f"{output_folder}/accuracy",
    )
    logger.info("Held-out %s predictions: %s", label_name, accuracy_df.first().asDict())
    return LabelPredictions(stored_df, accuracy_df)
