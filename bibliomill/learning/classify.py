"""Predict a label for every book from its terms with a nearest-centroid classifier.

A label's centroid is the sum of its books' vectors, with no terms pruned, and each book gets the
label with the highest cosine similarity. The sums are raised to a power so that terms shared by
many of a label's books outweigh the long tail of book-specific terms.

Books are hashed into cross-validation folds, and labelled books get out-of-fold predictions that
are valid for evaluation. Duplicates hash to the same fold, which prevents label leakage.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bibliomill.operators.joins import lookup_join
from bibliomill.operators.matching import SCAN_ENTRIES, best_matches
from bibliomill.operators.ranking import mode_with_count
from bibliomill.operators.sparse import SparseRows, batches_by_cost, codes
from bibliomill.session import materialize, estimate_num_tasks

NUM_FOLDS = 5

_SHARPNESS = 1.5
_ENTRIES_PER_TASK = 2_000_000
_FOLD_SUMS_SCHEMA = pa.schema(
    {
        "label": pa.string(),
        "fold": pa.int32(),
        "term_ids": pa.list_(pa.int32()),
        "weights": pa.list_(pa.float64()),
    }
)
_CENTROID_SCHEMA = "label string, model int, term_ids array<int>, weights array<double>"


def get_unambiguous_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(file_path, label)`` for books with exactly one distinct non-null label."""
    min_label = F.min(label_col)
    max_label = F.max(label_col)
    return (
        labels.groupBy("file_path")
        .agg(F.when(min_label == max_label, min_label).alias("label"))
        .dropna()
    )


def filter_by_label_frequency(books: DataFrame, min_books: int) -> DataFrame:
    """Keep unlabelled books and books whose ``label`` occurs at least ``min_books`` times."""
    frequent_labels = materialize(
        books.groupBy("label").count().where(F.col("count") >= min_books)
    )
    books_with_counts = lookup_join(books, frequent_labels, ["label"], "left")
    return books_with_counts.where(
        F.col("label").isNull() | F.col("count").isNotNull()
    ).drop("count")


def predict_labels(
    books: DataFrame, min_labelled: int = 1, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return ``(file_path, label, predicted)`` for book vectors with a nullable ``label``.

    A book that shares no term with any centroid falls back to the most frequent label. With fewer
    than ``min_labelled`` labelled books, all predictions are null.
    """
    if num_folds < 2:
        raise ValueError(f"folds must be at least 2, got {num_folds}")
    # Unlabelled books go in an extra fold, whose model is trained on all labelled books.
    fold = F.when(F.col("label").isNull(), num_folds).otherwise(
        F.pmod(F.hash("term_ids", "counts"), F.lit(num_folds))
    )
    books = materialize(
        books.select("file_path", "label", fold.alias("fold"), "term_ids", "weights")
    )
    labelled = books.dropna(subset=["label"])
    if labelled.count() < max(1, min_labelled):
        return books.select(
            "file_path", "label", F.lit(None).cast("string").alias("predicted")
        )

    centroids = materialize(_compute_label_centroids(labelled, num_folds))
    nearest_centroids = best_matches(
        books.withColumns({"name": F.col("file_path"), "keys": F.array("fold")}),
        centroids.withColumns({"name": F.col("label"), "keys": F.array("model")}),
        k=1,
    )
    fallback_labels = (
        labelled.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(num_folds))))
        .groupBy("model", "label")
        .agg(F.count_if(F.col("model") != F.col("fold")).alias("books"))
        .groupBy(F.col("model").alias("fold"))
        .agg(mode_with_count("label", "books")["value"].alias("fallback"))
    )
    return (
        books.join(F.broadcast(fallback_labels), "fold")
        .join(
            nearest_centroids.withColumnRenamed("query", "file_path"),
            "file_path",
            "left",
        )
        .select("file_path", "label", F.coalesce("item", "fallback").alias("predicted"))
    )


def _compute_label_centroids(labelled: DataFrame, num_folds: int) -> DataFrame:
    """Return centroids as ``(label, model, term_ids, weights)``, where model ``m`` holds out fold ``m``.

    Vectors are pre-aggregated map-side, then shuffled once without being exploded. A label has at
    most one entry per fold and vocabulary term, regardless of its number of books.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in batches_by_cost(
                batch["term_ids"].value_lengths().to_numpy() + 1, SCAN_ENTRIES
            ):
                yield _sum_vectors_by_fold(
                    pa.table(batch.slice(row_indices[0], len(row_indices))), num_folds
                )

    def compute_centroids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fold_sums = reduce(
            lambda *pair: _sum_vectors_by_fold(pa.Table.from_batches(pair), num_folds),
            map(_to_sums_batch, batches),
        )
        yield _compute_fold_centroids(fold_sums, num_folds)

    num_tasks = estimate_num_tasks(
        labelled.sparkSession,
        labelled.agg(F.sum(F.size("term_ids"))).first()[0],
        _ENTRIES_PER_TASK,
    )
    partial_sums = labelled.select(*_FOLD_SUMS_SCHEMA.names).mapInArrow(
        compute_partial_sums, from_arrow_schema(_FOLD_SUMS_SCHEMA)
    )
    return (
        partial_sums.repartition(num_tasks, "label")
        .groupBy("label")
        .applyInArrow(compute_centroids, _CENTROID_SCHEMA)
    )


def _to_sums_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(batch.columns, schema=_FOLD_SUMS_SCHEMA)


def _sum_vectors_by_fold(table: pa.Table, num_folds: int) -> pa.RecordBatch:
    """Sum the vectors in ``table`` by label and fold."""
    keys = codes(table["label"]) * num_folds + table["fold"].to_numpy()
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    key_columns = {
        name: table[name].take(first_indices).combine_chunks()
        for name in ("label", "fold")
    }
    return pa.record_batch(
        key_columns
        | SparseRows.from_arrow(table).sums(group_ids, len(first_indices)).to_arrow(),
        schema=_FOLD_SUMS_SCHEMA,
    )


def _compute_fold_centroids(
    fold_sums: pa.RecordBatch, num_folds: int
) -> pa.RecordBatch:
    """Compute one label's L2-normalized centroid for each fold's model."""
    vectors = SparseRows.from_arrow(fold_sums)
    term_ids, local_term_ids = np.unique(vectors.term_ids, return_inverse=True)
    train_mask = fold_sums["fold"].to_numpy()[:, None] != np.arange(num_folds + 1)
    sums = (
        SparseRows(vectors.lengths, local_term_ids, vectors.weights)
        .transposed_times(train_mask, len(term_ids))
        .T
    )
    model_ids, term_indices = np.nonzero(sums > 0)
    weights = sums[model_ids, term_indices] ** _SHARPNESS
    weights /= np.sqrt(np.bincount(model_ids, weights**2))[model_ids]
    centroids = SparseRows(
        np.bincount(model_ids, minlength=num_folds + 1), term_ids[term_indices], weights
    )
    key_columns = {
        "label": pa.repeat(fold_sums["label"][0], num_folds + 1),
        "model": pa.array(range(num_folds + 1), pa.int32()),
    }
    return pa.record_batch(key_columns | centroids.to_arrow())


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled book count, the accuracy and the majority-class baseline accuracy."""
    per_label = (
        predictions.dropna(subset=["label"])
        .groupBy("label")
        .agg(
            F.count("*").alias("books"),
            F.count_if(F.col("label") == F.col("predicted")).alias("right"),
        )
    )
    return per_label.agg(
        F.coalesce(F.sum("books"), F.lit(0)).alias("labelled_books"),
        (F.sum("right") / F.sum("books")).alias("accuracy"),
        (F.max("books") / F.sum("books")).alias("commonest_label_accuracy"),
    )
