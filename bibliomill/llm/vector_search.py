"""Exact top-k search by inner product, with vector-approximation files (Weber, Schek and Blott, 1998).

Each vector is approximated by its grid cell, using one byte per dimension. Scanning the cells gives
bounds on every vector's distance to a query, defined as the negated inner product. Exact vectors
are then read in order of their lower bounds, until no remaining candidate can enter the top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.operators.ranking import top_per_group
from bibliomill.session import available_cores, materialize

SCALE = 1024
CELL_BITS = 8
PAGE_COMPONENTS = 1 << 18
SHARD_BYTES = 32 << 20
BLOCK_COMPONENTS = 1 << 19

_PAGE_SCHEMA = "ids binary, origin binary, step binary, cells binary, exact binary"
_BOUNDS_PER_BATCH = 1 << 20


def quantize(vector: Column | str, scale: int = SCALE) -> Column:
    """Quantize each component to the integer ``floor(scale * x)``, so that inner products are exact.

    The result is null if the vector is null, has a null or non-finite component, or has a norm so
    large that an inner product could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return F.when(
        squared_norm_bound < 2.0**63, F.transform(scaled, lambda x: F.floor(x))
    )


def build_approximation_file(
    vectors: DataFrame,
    cell_bits: int = CELL_BITS,
    page_components: int = PAGE_COMPONENTS,
    vec_id: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Pack integer vectors into pages. Each page is one row with its own grid, cells and exact vectors.

    No shuffle is needed, and the pages can be stored like any table. Rows with a null id or vector
    are dropped, duplicate rows are preserved, and other columns are ignored.
    """
    require_positive(page_components=page_components)
    if not 1 <= cell_bits <= 8:
        raise ValueError(f"cell_bits must be from 1 to 8, got {cell_bits}")

    def pack_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pc.drop_null, batches):
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for dimensions in np.unique(lengths).tolist():
                same_dim_rows = batch.filter(lengths == dimensions)
                page_size = math.ceil(page_components / max(dimensions, 1))
                for start in range(0, len(same_dim_rows), page_size):
                    page = same_dim_rows[start : start + page_size]
                    exact_vectors = (
                        page["vector"]
                        .flatten()
                        .to_numpy()
                        .reshape(len(page), dimensions)
                    )
                    origin = exact_vectors.min(axis=0)
                    step = (np.ptp(exact_vectors, axis=0) >> cell_bits) + 1
                    ids = page["id"].to_numpy()
                    cells = ((exact_vectors - origin) // step).astype(np.uint8)
                    arrays = {
                        "ids": ids,
                        "origin": origin,
                        "step": step,
                        "cells": cells,
                        "exact": exact_vectors,
                    }
                    yield pa.record_batch(
                        {name: [array.tobytes()] for name, array in arrays.items()}
                    )

    pages = _cast_vector_rows(vectors, vec_id, vector).mapInArrow(
        pack_pages, _PAGE_SCHEMA
    )
    return materialize(pages.withColumn("page", F.monotonically_increasing_id()))


def top_k_search(
    pages: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    shard_bytes: int = SHARD_BYTES,
    block_components: int = BLOCK_COMPONENTS,
    vec_id: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner products per query, as ``(query_id, rank, vec_id, score)``.

    Ties are broken by lowest id. With ``exclude_own``, rows with the query's id are excluded. The
    shorter of two vectors is zero-padded. Queries with a null id or vector are dropped, identical
    queries are deduplicated, and an id with two different vectors gets two rankings. If either table
    is empty, so is the result.

    Each query block is cogrouped with each page shard to form a tile of bounded size. Nothing is
    broadcast or collected, and a tile returns at most ``k`` rows per query.
    """
    require_positive(k=k, shard_bytes=shard_bytes, block_components=block_components)
    distinct_queries = _cast_vector_rows(queries, vec_id, vector).dropna().distinct()
    keyed_queries = materialize(
        distinct_queries.withColumn("variant", F.xxhash64("vector"))
    )
    query_components = keyed_queries.agg(F.sum(F.size("vector") + k)).first()[0] or 1
    index_bytes = (
        pages.agg(F.sum(F.octet_length("ids") + F.octet_length("exact"))).first()[0]
        or 1
    )
    num_blocks = math.ceil(query_components / block_components)
    num_shards = max(
        math.ceil(index_bytes / shard_bytes),
        math.ceil(available_cores(pages.sparkSession) / num_blocks),
    )

    def partition_by_tile(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        assigned = df.select("*", block.cast("bigint").alias("block")).select(
            "*", shard.alias("shard")
        )
        return assigned.withColumn(
            "tile", F.col("block") * num_shards + F.col("shard")
        ).repartition(num_blocks * num_shards, "tile")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_own)

    all_shards, all_blocks = (
        F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        for count in (num_shards, num_blocks)
    )
    tiled_queries = partition_by_tile(
        keyed_queries,
        F.pmod(F.xxhash64("id", "variant"), F.lit(num_blocks)),
        all_shards,
    )
    tiled_pages = partition_by_tile(
        pages.withColumn("copy", all_blocks),
        F.col("copy"),
        F.pmod(F.xxhash64("page"), F.lit(num_shards)),
    )
    tiles = tiled_queries.groupBy("tile").cogroup(tiled_pages.groupBy("tile"))
    candidates = tiles.applyInArrow(
        search, "query_id bigint, variant bigint, vec_id bigint, score bigint"
    )
    ranked = top_per_group(
        candidates, ["query_id", "variant"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _cast_vector_rows(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Select ``(id, vector)`` cast to 64-bit integers; a vector with a null component becomes null."""
    valid_vector = F.when(
        ~F.exists(vector, F.isnull), F.col(vector).cast("array<bigint>")
    )
    return vectors.select(
        F.col(vec_id).cast("bigint").alias("id"), valid_vector.alias("vector")
    )


class _TopKSearch:
    """Tracks one query's running top-k results across the pages scanned so far."""

    def __init__(self, vector: np.ndarray, k: int, excluded_id: int | None):
        self.vector = vector
        self.k = k
        self.barred_id = excluded_id
        self.ids = self.distances = np.zeros(0, np.int64)

    @property
    def limit(self) -> float:
        """The pruning threshold: the kth smallest distance so far, or infinity with fewer than k results."""
        return float(self.distances[-1]) if len(self.ids) == self.k else math.inf

    def visit(
        self,
        ids: np.ndarray,
        exact_vectors: np.ndarray,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        width: float,
    ) -> None:
        """Update the top k from a page, pruning by the distance bounds ``[lower_bounds, lower_bounds + width]``."""
        candidates = np.flatnonzero(lower_bounds <= self.limit)
        if self.barred_id is not None:
            candidates = candidates[ids[candidates] != self.barred_id]
        if len(candidates) > self.k:
            candidates = candidates[
                lower_bounds[candidates]
                <= np.partition(lower_bounds[candidates], self.k - 1)[self.k - 1]
                + width
            ]
        candidates = candidates[np.argsort(lower_bounds[candidates])]
        batch_size = self.k
        while len(candidates) and lower_bounds[candidates[0]] <= self.limit:
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            merged_ids = np.append(self.ids, ids[batch])
            distances = np.append(self.distances, -(exact_vectors[batch] @ query))
            top_indices = np.lexsort((merged_ids, distances))[: self.k]
            self.ids, self.distances = merged_ids[top_indices], distances[top_indices]


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return the top ``k`` results in ``shard`` for each query in ``block``."""
    searches = [
        _TopKSearch(vector.values.to_numpy(), k, query_id if exclude_own else None)
        for query_id, vector in zip(block["id"].to_pylist(), block["vector"])
    ]
    for page in range(len(shard)):
        columns = ("ids", "origin", "step", "exact")
        ids, origin, step, exact_vectors = (
            np.frombuffer(shard[name][page].as_buffer(), np.int64) for name in columns
        )
        exact_vectors = exact_vectors.reshape(len(ids), len(origin))
        cells = np.frombuffer(shard["cells"][page].as_buffer(), np.uint8).reshape(
            exact_vectors.shape
        )
        centres = origin + cells * step + (step - 1) / 2
        # Half the cell width, plus a tolerance that exceeds any floating-point rounding error.
        margins = (step - 1) / 2 + 1e-9 * np.abs(centres).max(axis=0)
        batch_size = math.ceil(_BOUNDS_PER_BATCH / max(exact_vectors.shape))
        for start in range(0, len(searches), batch_size):
            batch = searches[start : start + batch_size]
            queries = np.zeros((len(batch), len(origin)), np.int64)
            for query, search in zip(queries, batch):
                query[: len(search.vector)] = search.vector[: len(query)]
            error_bounds = np.abs(queries) @ margins + 1
            lower_bounds = -queries.astype(float) @ centres.T - error_bounds[:, None]
            for search, query, query_bounds, half_width in zip(
                batch, queries, lower_bounds, error_bounds
            ):
                search.visit(ids, exact_vectors, query, query_bounds, 2 * half_width)
    query_indices = np.repeat(
        np.arange(len(searches)),
        np.array([len(search.ids) for search in searches], np.int64),
    )
    return pa.table(
        {
            "query_id": block["id"].take(query_indices),
            "variant": block["variant"].take(query_indices),
            "vec_id": pa.chunked_array(
                [search.ids for search in searches], pa.int64()
            ).combine_chunks(),
            "score": pa.chunked_array(
                [-search.distances for search in searches], pa.int64()
            ).combine_chunks(),
        }
    )
