"""Dimensionality reduction of sparse vectors by truncated singular value decomposition (SVD).

Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011), which needs only a few
passes over the vectors, whereas a Lanczos solver needs hundreds. Only a matrix of vocabulary
terms by components is ever collected or broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from bibliomill.errors import require_positive
from bibliomill.operators.sparse import SparseRows
from bibliomill.session import estimate_num_tasks

NUM_DIMENSIONS = 20
NUM_POWER_ITERATIONS = 5

_NUM_OVERSAMPLES = 20
_ENTRIES_PER_TASK = 50_000_000


def compute_singular_vectors(
    vectors: DataFrame,
    vocab_size: int,
    dimensions: int = NUM_DIMENSIONS,
    passes: int = NUM_POWER_ITERATIONS,
    seed: int = 0,
) -> np.ndarray:
    """Return the top right singular vectors as a ``vocab_size`` by ``dimensions`` matrix.

    Columns are orthonormal and sorted by descending singular value; those beyond the input's rank are 0.
    """
    require_positive(dimensions=dimensions, passes=passes)
    components = np.zeros((vocab_size, dimensions))
    if vocab_size == 0:
        return components
    # Use large partitions: a task's partial product is the same size regardless of its row count.
    num_tasks = estimate_num_tasks(
        vectors.sparkSession,
        vectors.agg(F.sum(F.size("term_ids"))).first()[0],
        _ENTRIES_PER_TASK,
    )
    vectors = vectors.select("term_ids", "weights").coalesce(num_tasks)
    sketch = np.random.default_rng(seed).standard_normal(
        (vocab_size, dimensions + _NUM_OVERSAMPLES)
    )
    for _ in range(passes):
        basis = np.linalg.qr(sketch).Q
        sketch = _multiply_by_gram_matrix(vectors, basis)

    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.flatnonzero(eigenvalues > 1e-12 * max(eigenvalues[-1], 1.0))[::-1][
        :dimensions
    ]
    components[:, : len(top_indices)] = basis @ eigenvectors[:, top_indices]
    largest_loadings = components[
        np.abs(components).argmax(axis=0), np.arange(dimensions)
    ]
    return components * np.sign(largest_loadings)


def project(vectors: DataFrame, key_col: str, components: np.ndarray) -> DataFrame:
    """Project each vector onto the columns of ``components`` and return ``(key_col, coordinates)``."""
    broadcast_components = vectors.sparkSession.sparkContext.broadcast(components)

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = SparseRows.from_arrow(batch).times(broadcast_components.value)
            offsets = (
                np.arange(len(coordinates) + 1, dtype=np.int32) * coordinates.shape[1]
            )
            coordinate_lists = pa.ListArray.from_arrays(offsets, coordinates.ravel())
            yield pa.record_batch(
                {key_col: batch[key_col], "coordinates": coordinate_lists}
            )

    schema = StructType([vectors.schema[key_col]]).add(
        "coordinates", ArrayType(DoubleType())
    )
    return vectors.select(key_col, "term_ids", "weights").mapInArrow(
        project_partition, schema
    )


def _multiply_by_gram_matrix(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the matrix ``A`` of all vectors, summing per-partition products by term."""
    broadcast_basis = vectors.sparkSession.sparkContext.broadcast(basis)
    component_cols = [f"direction_{index}" for index in range(basis.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_product = np.zeros_like(broadcast_basis.value)
        for rows in map(SparseRows.from_arrow, batches):
            partial_product += rows.transposed_times(
                rows.times(broadcast_basis.value), len(partial_product)
            )
        nonzero_rows = np.flatnonzero(partial_product.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *partial_product[nonzero_rows].T],
            names=["term_id", *component_cols],
        )

    schema = ", ".join(
        ["term_id bigint", *(f"{name} double" for name in component_cols)]
    )
    sums = (
        vectors.mapInArrow(multiply_partition, schema)
        .groupBy("term_id")
        .sum(*component_cols)
        .toArrow()
    )
    broadcast_basis.unpersist()
    term_ids, *columns = (column.to_numpy() for column in sums.columns)
    product = np.zeros_like(basis)
    product[term_ids] = np.column_stack(columns)
    return product
