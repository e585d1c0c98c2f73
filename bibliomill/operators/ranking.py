"""Top-k selection and window functions that avoid processing a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibliomill.errors import require_positive
from bibliomill.session import materialize

SortOrder = Sequence[Column | str]

# Up to this k, Spark applies a map-side limit of k rows per group before the shuffle.
_MAP_SIDE_LIMIT = 1000
_SALT_BUCKETS = 64
_SLICE_COL = "_slice"
_CARRY_COL = "_carry"


def top_rows(
    df: DataFrame, order: SortOrder, k: int, rank_col: str = "position"
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, ranked from 1. Only those rows go through the single-partition window."""
    require_positive(k=k)
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, ranked from 1."""
    require_positive(k=k)
    if not group_cols:
        return top_rows(df, order, k, rank_col)

    def select_top_k(candidates: DataFrame, partition_keys: SortOrder) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)

    if k >= _MAP_SIDE_LIMIT:
        df = select_top_k(
            df, [*group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))]
        )
    return select_top_k(df, group_cols)


def mode_with_count(value: Column | str, count: Column | str) -> Column:
    """Aggregate to the ``struct<value, count>`` with the highest count, breaking ties by lowest value.

    Null values are ignored; the result is null if there are no non-null values.
    """
    pair = F.named_struct(F.lit("value"), value, F.lit("count"), count)
    return F.min_by(
        pair, F.when(F.isnotnull(value), F.struct(F.negative(count), value))
    )


class SlicedWindow:
    """Window functions over groups of any size, or over a whole table.

    Rows are range-partitioned into slices of similar size. Each function runs within each slice, and
    again over one summary row per slice to carry results across partition boundaries.

    ``order`` must be unique within each group, and ``group_cols`` must not contain nulls. The
    methods accept :attr:`rows`, or a DataFrame derived from it by filters or the other methods.
    """

    def __init__(self, df: DataFrame, group_cols: Sequence[str], order: SortOrder):
        self.rows = materialize(
            df.repartitionByRange(*group_cols, *order).withColumn(
                _SLICE_COL, F.spark_partition_id()
            )
        )
        self._has_borders = self.rows.rdd.getNumPartitions() > 1
        self._order = list(order)
        self._keys = [*group_cols, _SLICE_COL]
        self._within = Window.partitionBy(*self._keys).orderBy(*order)
        self._across = Window.partitionBy(*group_cols).orderBy(_SLICE_COL)

    def running_sums(self, df: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
        """Add a per-group cumulative sum, including the current row, for each entry in ``sums``."""
        cumulative_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_sums = df.withColumns(
            {name: F.sum(value).over(cumulative_window) for name, value in sums.items()}
        )
        if not self._has_borders:
            return partial_sums
        preceding_window = self._across.rowsBetween(Window.unboundedPreceding, -1)
        offsets = (
            F.coalesce(F.sum(F.sum(value)).over(preceding_window), F.lit(0)).alias(name)
            for name, value in sums.items()
        )
        with_carry = partial_sums.join(
            self._per_slice(df, F.struct(*offsets)), self._keys
        )
        return with_carry.withColumns(
            {name: F.col(name) + F.col(_CARRY_COL)[name] for name in sums}
        ).drop(_CARRY_COL)

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` (lag). Requires non-null values and an ascending sort order."""
        return self._neighbour(
            df, output_col, value, F.max_by(value, F.struct(*self._order)), lag=1
        )

    def following(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` (lead). Requires non-null values and an ascending sort order."""
        return self._neighbour(
            df, output_col, value, F.min_by(value, F.struct(*self._order)), lag=-1
        )

    def _neighbour(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        boundary_value: Column,
        lag: int,
    ) -> DataFrame:
        shifted = df.withColumn(output_col, F.lag(value, lag).over(self._within))
        if not self._has_borders:
            return shifted
        with_carry = shifted.join(
            self._per_slice(df, F.lag(boundary_value, lag).over(self._across)),
            self._keys,
        )
        return with_carry.withColumn(
            output_col, F.coalesce(output_col, _CARRY_COL)
        ).drop(_CARRY_COL)

    def _per_slice(self, df: DataFrame, carry: Column) -> DataFrame:
        return df.groupBy(*self._keys).agg(carry.alias(_CARRY_COL))


def running_totals(
    df: DataFrame, order: SortOrder, sums: Mapping[str, Column]
) -> DataFrame:
    """Add cumulative sums over a whole table. Sum a literal 1 to get row numbers."""
    window = SlicedWindow(df, [], order)
    return window.running_sums(window.rows, sums).drop(_SLICE_COL)
