"""Evaluate similarity rankings using reader-assigned shelves as relevance labels.

Rankings are never materialized row by row. Each is split into consecutive segments (the ``part``
column): score bands first, then the zero-score books, block by block in path order. Each ranked book
is shuffled to its segment as a two-byte label (in the ``marks`` column), which encodes its score
within the band and a relevance bit.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibliomill.functions.paths import file_name
from bibliomill.functions.vectors import SCORE_DECIMALS
from bibliomill.operators.matching import BLOCK_ENTRIES, family_codes, key_matrices
from bibliomill.operators.packs import meetings, packed, unpacked
from bibliomill.operators.similarity import TOP_BOOKS
from bibliomill.operators.sparse import SparseRows
from bibliomill.operators.tfidf import BookVectors
from bibliomill.session import materialize, estimate_num_tasks

_BAND_BITS = 14
_SCORE_SCALE = 10**SCORE_DECIMALS
_ZERO_BAND = (_SCORE_SCALE >> _BAND_BITS) + 1
_LABELS_PER_TASK = 20_000_000
_LABEL_SCHEMA = (
    "query string, part int, block int, books bigint, relevant bigint, marks binary"
)
_PARTIAL_METRICS_SCHEMA = (
    "query string, books bigint, relevant bigint, leading bigint, precisions double"
)


def evaluate_rankings(
    requests: DataFrame, vectors: BookVectors, shelves: DataFrame, k: int = TOP_BOOKS
) -> DataFrame:
    """Compute precision at ``k`` and average precision for each requested book that has a shelf.

    All shelved books with a different file name are ranked, and those that share a shelf with the target
    are relevant. Average precision needs the full ranking, so the cost is targets times shelved
    books; each ranking is distributed across as many tasks as needed.
    """
    book_shelves = (
        shelves.dropna(subset=["shelf"])
        .groupBy("file_path")
        .agg(F.collect_set("shelf").alias("shelves"))
    )
    books = vectors.rows.withColumns(
        {"name": F.col("file_path"), "family": file_name("file_path")}
    )
    requested = books.join(
        requests.select(F.col("target_name").alias("family")).distinct(),
        "family",
        "left_semi",
    )
    candidates = materialize(books.join(book_shelves, "file_path"))
    targets = materialize(
        candidates.join(
            requested.groupBy("family").agg(F.min("name").alias("name")),
            "name",
            "left_semi",
        )
    )

    labels = _build_relevance_labels(targets, candidates)
    preceding_window = (
        Window.partitionBy("query")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = (
        F.sum(F.sum(name)).over(preceding_window).alias(f"{name}_ahead")
        for name in ("books", "relevant")
    )
    offsets = labels.groupBy("query", "part").agg(*offset_cols).fillna(0)
    num_tasks = estimate_num_tasks(
        labels.sparkSession, targets.count() * candidates.count(), _LABELS_PER_TASK
    )
    segments = labels.repartition(num_tasks, "query", "part").join(
        offsets.hint("merge"), ["query", "part"]
    )
    sorted_segments = segments.sortWithinPartitions("query", "part", "block")
    metrics = (
        sorted_segments.mapInArrow(
            partial(_compute_partial_metrics, k=k), _PARTIAL_METRICS_SCHEMA
        )
        .groupBy("query")
        .agg(
            F.sum("books").alias("ranked_books"),
            F.sum("relevant").alias("relevant_books"),
            (F.sum("leading") / k).alias(f"precision_at_{k}"),
            F.try_divide(F.sum("precisions"), F.sum("relevant")).alias(
                "average_precision"
            ),
        )
    )
    queries = targets.select("name", "family").toDF("query", "target_name")
    return (
        queries.join(metrics, "query", "left")
        .drop("query")
        .fillna(0, metrics.columns[1:-1])
    )


def _build_relevance_labels(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per target, ranking segment and candidate block. Blocks and labels are in path order."""
    columns = ["name", "family", "shelves", "term_ids", "weights"]
    target_entries, candidate_entries = (
        df.agg(F.sum(F.size("term_ids") + 1)).first()[0] or 1
        for df in (targets, candidates)
    )
    target_blocks = targets.select(columns).repartition(
        math.ceil(target_entries / BLOCK_ENTRIES)
    )
    candidate_blocks = candidates.select(columns).repartitionByRange(
        estimate_num_tasks(candidates.sparkSession, candidate_entries, BLOCK_ENTRIES),
        "name",
    )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, candidate_block, target_block in zip(
                batch["left_number"].to_pylist(), batch["left"], batch["right"]
            ):
                yield from _label_block(
                    unpacked(target_block),
                    unpacked(candidate_block).sort_by("name"),
                    block_id,
                )

    return materialize(
        meetings(packed(candidate_blocks), packed(target_blocks)).mapInArrow(
            label_batches, _LABEL_SCHEMA
        )
    )


def _label_block(
    targets: pa.Table, block: pa.Table, block_id: int
) -> Iterator[pa.RecordBatch]:
    names = targets["name"].combine_chunks()
    (target_shelves, block_shelves), (target_codes, block_codes) = key_matrices(
        targets["shelves"], block["shelves"]
    ), family_codes(targets, block)
    for row_indices, scores in SparseRows.from_arrow(targets).dots(
        SparseRows.from_arrow(block)
    ):
        scaled_distances = _SCORE_SCALE - np.floor(scores * _SCORE_SCALE + 0.5).astype(
            np.int32
        )
        bands = np.where(
            scaled_distances == _SCORE_SCALE, _ZERO_BAND, scaled_distances >> _BAND_BITS
        ).astype(np.uint8)
        # Books with the target's file name go in a final sentinel band, which is filtered out below.
        bands[target_codes[row_indices, None] == block_codes] = _ZERO_BAND + 1
        labels = (scaled_distances & ((1 << _BAND_BITS) - 1)).astype("<u2") << 1 | (
            target_shelves[row_indices] @ block_shelves.T > 0
        )

        order = np.argsort(bands, axis=1, kind="stable")
        bands = np.take_along_axis(bands, order, 1)
        labels = np.take_along_axis(labels, order, 1).ravel()
        run_starts = np.flatnonzero(np.diff(bands, prepend=bands[:, :1] + 1))
        offsets = np.append(run_starts, len(labels))
        run_bands = bands.ravel()[run_starts].astype(np.int32)
        buffers = [
            None,
            pa.py_buffer((offsets * labels.itemsize).astype(np.int32)),
            pa.py_buffer(labels),
        ]
        runs = {
            "query": names.take(row_indices[run_starts // block.num_rows]),
            "part": np.where(run_bands == _ZERO_BAND, run_bands + block_id, run_bands),
            "block": np.full(len(run_starts), block_id, np.int32),
            "books": np.diff(offsets),
            "relevant": np.add.reduceat(labels & 1, run_starts, dtype=np.int64),
            "marks": pa.Array.from_buffers(pa.binary(), len(run_starts), buffers),
        }
        yield pa.record_batch(runs).filter(run_bands <= _ZERO_BAND)


def _compute_partial_metrics(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Rank each segment and sum the precision at its relevant books. A stable sort keeps ties in path order."""
    runs = chain.from_iterable(batch.to_pylist() for batch in batches)
    metrics = []
    for (query, _, rank_offset, relevant_offset), segment in groupby(
        runs, itemgetter("query", "part", "books_ahead", "relevant_ahead")
    ):
        labels = np.frombuffer(b"".join(run["marks"] for run in segment), "<u2")
        relevant_ranks = (
            rank_offset
            + 1
            + np.flatnonzero(labels[np.argsort(labels >> 1, kind="stable")] & 1)
        )
        precisions = (
            relevant_offset + 1 + np.arange(len(relevant_ranks))
        ) / relevant_ranks
        metrics.append(
            (
                query,
                len(labels),
                len(relevant_ranks),
                np.count_nonzero(relevant_ranks <= k),
                precisions.sum(),
            )
        )
    if metrics:
        columns = [pa.array(values) for values in zip(*metrics)]
        yield pa.record_batch(
            columns, names=["query", "books", "relevant", "leading", "precisions"]
        )
