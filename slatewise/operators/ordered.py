"""Skew-resistant window functions for groups of any size.

A standard window sorts each group in a single task, which becomes a straggler when one user, player or column holds a
large share of the rows. This module splits such *hot* groups into consecutive chunks that are processed in parallel.
The state each chunk needs from the others (running sum offsets, group totals, a few boundary rows) is small and is
supplied separately. The results are identical to those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.operators.frames import alias_columns, union_all
from slatewise.operators.keyed import broadcast_if_few, lookup, top_per_key
from slatewise.workspace import (
    is_small,
    materialize,
    materialize_measured,
    reusable,
    size_limit,
)

# Chunk IDs are consecutive within a hot group, and null for groups that are not split.
CHUNK_COL = "_piece"

# Split points come from a sample of bounded size. Together these limits allow about 65,000 split points in total,
# which bounds the size of every table broadcast below.
_MAX_SAMPLE_ROWS = 1 << 21
_SAMPLE_ROWS_PER_CHUNK = 32


class OrderedGroups:
    """The rows of ``df``, grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    ``before`` and ``after`` are the numbers of preceding and following rows that a sliding frame needs. The methods
    return DataFrames that include ``CHUNK_COL`` and share one partitioning, so chaining them shuffles the rows once.

    Rows of hot groups are read several times, so only those rows are materialized to scratch storage. Set
    ``is_stored`` to skip this when ``df`` is already stored.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        before: int = 0,
        after: int = 0,
        is_stored: bool = False,
    ):
        self.keys, self.order = list(keys), list(order)
        self.partition = [*keys, CHUNK_COL]
        self.window = Window.partitionBy(*self.partition).orderBy(*order)
        self._sort_columns = list(dict.fromkeys([*keys, *order]))
        self._before = before
        self._after = after
        self._is_stored = is_stored

        self.source, n_splits = df, 0
        if not is_small(df):
            skewed_df, n_rows = self._crowded_rows()
            splits_df, n_splits = self._choose_cuts(skewed_df, n_rows)
        self.any_hot = n_splits > 0
        if self.any_hot:
            hot_keys_df = (
                splits_df.select(F.inline("points"))
                .select(*keys, F.lit(0).alias(CHUNK_COL))
                .distinct()
            )
            self.rows = self._find_pieces(
                self._attach(df, hot_keys_df), splits_df, n_splits
            )
            self.hot_rows = self._find_pieces(
                self._attach(skewed_df, hot_keys_df).dropna(subset=CHUNK_COL),
                splits_df,
                n_splits,
            )
        else:
            self.rows = df.withColumn(CHUNK_COL, F.lit(None).cast("int"))
            self.hot_rows = self.rows.limit(0)

    def _crowded_rows(self) -> tuple[DataFrame, int]:
        """Return the rows of groups larger than one chunk, detected by a map-side count, and their row count."""
        sizes_df = self.source.groupBy(*self.keys).agg(F.count("*").alias("_size"))
        large_df = sizes_df.filter(
            F.col("_size") > size_limit(self.source.sparkSession, "pieceRows")
        )
        large_df, metrics = materialize_measured(
            large_df, groups=F.count("*"), rows=F.coalesce(F.sum("_size"), F.lit(0))
        )
        if not (self.keys and metrics["rows"]):
            return self.source, metrics["rows"]
        skewed_df = lookup(
            self.source,
            broadcast_if_few(large_df.drop("_size"), metrics["groups"]),
            self.keys,
            "semi",
        )
        return (
            (skewed_df, metrics["rows"]) if self._is_stored else materialize(skewed_df)
        )

    def _choose_cuts(
        self, skewed_df: DataFrame, n_rows: int
    ) -> tuple[DataFrame | None, int]:
        """Return one row of sorted split ``points`` (the key and order values that start a chunk), and their count."""
        if not n_rows:
            return None, 0
        rows_per_chunk = size_limit(skewed_df.sparkSession, "pieceRows")
        # A chunk contains at least the sampled rows between its split points, so no frame extends past the next chunk.
        stride = max(_SAMPLE_ROWS_PER_CHUNK, self._before, self._after)
        fraction = min(1.0, stride / rows_per_chunk, _MAX_SAMPLE_ROWS / n_rows)
        sample_df = skewed_df.select(*self._sort_columns).sample(fraction, seed=0)
        row_index = (
            F.row_number().over(Window.partitionBy(*self.keys).orderBy(*self.order)) - 1
        )
        is_split_point = (F.col("_earlier") > 0) & (F.col("_earlier") % stride == 0)
        split_points = F.sort_array(F.collect_list(F.struct(*sample_df.columns))).alias(
            "points"
        )
        splits_df, metrics = materialize_measured(
            sample_df.withColumn("_earlier", row_index)
            .filter(is_split_point)
            .agg(split_points),
            n_cuts=F.max(F.size("points")),
        )
        return splits_df, metrics["n_cuts"]

    def _find_pieces(
        self, df: DataFrame, splits_df: DataFrame, n_splits: int
    ) -> DataFrame:
        """Advance ``CHUNK_COL`` from 0 to the number of split points at or before each row, using binary search."""
        chunk_id = F.col(CHUNK_COL)
        sort_key = F.struct(*self._sort_columns)
        split_points = splits_df.scalar()
        for bit in reversed(range(n_splits.bit_length())):
            candidate = chunk_id + (1 << bit)
            df = df.withColumn(
                CHUNK_COL,
                F.when(
                    F.get(split_points, candidate - 1) <= sort_key, candidate
                ).otherwise(chunk_id),
            )
        # The generator blocks pushdown of chunk ID filters, which would triple in size at each search step.
        return df.withColumn(CHUNK_COL, F.explode(F.array(chunk_id)))

    def _attach(self, df: DataFrame, hot_groups_df: DataFrame) -> DataFrame:
        return lookup(
            df, F.broadcast(hot_groups_df) if self.keys else hot_groups_df, self.keys
        )

    def _lent_rows(self, count: int, chunk_offset: int) -> DataFrame:
        """Return the ``count`` boundary rows at one end of each hot chunk, reassigned to the adjacent chunk."""
        order = [
            F.desc(name) if chunk_offset > 0 else F.asc(name) for name in self.order
        ]
        boundary_df = top_per_key(self.hot_rows, self.partition, order, count, "_lent")
        return boundary_df.withColumn(CHUNK_COL, F.col(CHUNK_COL) + chunk_offset)

    def slide(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform``, which adds lags or bounded frames over ``self.window``."""
        overlaps = [
            (count, offset)
            for count, offset in ((self._before, 1), (self._after, -1))
            if count
        ]
        if not (self.any_hot and overlaps):
            return transform(self.rows)
        padded_df = union_all(
            [self.rows, *[self._lent_rows(count, offset) for count, offset in overlaps]]
        )
        return transform(padded_df).filter(F.col("_lent").isNull()).drop("_lent")

    def with_running_sums(
        self, df: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add an inclusive running sum of each expression, which must be non-null and use the input's columns."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = df.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in exprs.items()}
        )
        if not self.any_hot:
            return df
        chunk_sums_df = self.hot_rows.groupBy(*self.partition).agg(
            *[F.sum(expr).alias(name) for name, expr in exprs.items()]
        )
        preceding_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy(CHUNK_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = chunk_sums_df.select(
            *self.partition,
            *[F.sum(n).over(preceding_chunks).alias(f"_carried_{n}") for n in exprs],
        )
        return (
            lookup(df, F.broadcast(offsets_df), self.partition)
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))
                    for name in exprs
                }
            )
            .drop(*[f"_carried_{name}" for name in exprs])
        )

    def with_totals(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        hot_totals_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add group-level aggregates of the input's columns to each row.

        An aggregate that buffers its input, such as ``percentile``, must not run on a hot group. In that case, pass
        ``hot_totals_df`` with the same aggregates for ``self.hot_rows``, computed by another method.
        """
        partition_window = Window.partitionBy(*self.partition)
        df = df.withColumns(
            {
                name: aggregate.over(partition_window)
                for name, aggregate in aggregates.items()
            }
        )
        if not self.any_hot:
            return df
        if hot_totals_df is None:
            hot_totals_df = self.hot_rows.groupBy(*self.keys).agg(
                *alias_columns(aggregates)
            )
        hot_aliases = {name: f"_hot_{name}" for name in aggregates}
        is_unsplit = F.col(CHUNK_COL).isNull()
        return (
            self._attach(df, hot_totals_df.withColumnsRenamed(hot_aliases))
            .withColumns(
                {
                    name: F.when(is_unsplit, F.col(name)).otherwise(F.col(alias))
                    for name, alias in hot_aliases.items()
                }
            )
            .drop(*hot_aliases.values())
        )


def add_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based row index within each group."""
    groups = OrderedGroups(reusable(df), keys, order, is_stored=True)
    numbered_df = groups.with_running_sums(groups.rows, {index_col: F.lit(1)})
    return numbered_df.withColumn(index_col, F.col(index_col) - 1).drop(CHUNK_COL)


def add_cumulative_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each column's running sum as ``<column>_so_far`` and its group total as ``<column>_total``."""
    groups = OrderedGroups(reusable(df), keys, order, is_stored=True)
    cumulative_df = groups.with_running_sums(
        groups.rows, {f"{name}_so_far": F.col(name) for name in columns}
    )
    return groups.with_totals(
        cumulative_df, {f"{name}_total": F.sum(name) for name in columns}
    ).drop(CHUNK_COL)
