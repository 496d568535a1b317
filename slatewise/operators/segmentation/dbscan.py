"""Exact DBSCAN that avoids enumerating point pairs in dense regions, based on the grid method of Gan and Tao (2015).

Space is divided into cells small enough that any two points in a cell are neighbours. If a cell has at least
``min_samples`` points, they are all core points and need no distance computation, so only points in sparse cells are
compared with nearby points. Clusters are the connected components of the cell graph, in which two cells share an edge
if they contain a pair of neighbouring core points. That pair is found by subdividing bounding boxes, and the search
skips cells that are already known to be connected.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import squared_norm
from slatewise.operators.frames import union_all
from slatewise.operators.keyed import lookup
from slatewise.operators.ordered import add_row_index
from slatewise.operators.segmentation.components import (
    connected_components,
    map_nodes_to_components,
)
from slatewise.operators.segmentation.points import PointSet
from slatewise.workspace import materialize

NOISE_SEGMENT = -1

# Each level splits a box into four along every axis. After the last level, boxes are as small as floating-point
# rounding errors, and any unresolved box pairs are resolved by comparing their distinct points.
_GRID_SPLIT_FACTOR = 4
_MAX_LEVELS = 20


def _add_join_suffix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"{name}_b" for name in df.columns])


@dataclass(frozen=True)
class _Grid:
    axes: list[str]
    eps: float

    @property
    def cells_per_eps(self) -> int:
        return math.isqrt(len(self.axes)) + 1

    def box(self, level: int = 0) -> Column:
        """Return the grid coordinates of a point's box. At level 0, the box is the point's cell."""
        # Widen cells slightly so that rounding errors cannot push neighbours outside the search range.
        cell_size = self.eps / self.cells_per_eps * (1 + 1e-9)
        return F.array(
            *[
                F.floor(F.col(axis) / cell_size * float(_GRID_SPLIT_FACTOR**level))
                for axis in self.axes
            ]
        )

    def bounds(self) -> list[Column]:
        agg_funcs = {"lo": F.min, "hi": F.max}
        return [
            agg_func(axis).alias(f"{axis}_{suffix}")
            for axis in self.axes
            for suffix, agg_func in agg_funcs.items()
        ]

    def points_touch(self) -> Column:
        return (
            squared_norm(F.col(axis) - F.col(f"{axis}_b") for axis in self.axes)
            <= self.eps**2
        )

    def boxes_may_touch(self) -> Column:
        def axis_distance(axis: str) -> Column:
            lo, hi, lo_b, hi_b = (
                F.col(f"{axis}_{suffix}") for suffix in ("lo", "hi", "lo_b", "hi_b")
            )
            return F.greatest(lo - hi_b, lo_b - hi, F.lit(0.0))

        return squared_norm(map(axis_distance, self.axes)) <= self.eps**2

    def nearby_cells(self, cells: DataFrame) -> DataFrame:
        """Return ``cell``, ``cell_b`` pairs that may contain neighbours, by joining adjacent blocks of side ``eps``."""
        cells = cells.withColumn(
            "block",
            F.transform("cell", lambda index: F.floor(index / self.cells_per_eps)),
        )
        blocks_df = cells.select("block").distinct()
        adjacent_df = blocks_df.withColumn("block_b", F.slice("block", 1, 0))
        for axis in range(len(self.axes)):
            prefixes = [
                F.array_append("block_b", F.col("block")[axis] + offset)
                for offset in (-1, 0, 1)
            ]
            adjacent_df = adjacent_df.withColumn(
                "block_b", F.explode(F.array(*prefixes))
            )
            if axis >= 3:
                # In higher dimensions most adjacent blocks are empty; pruning them avoids a 3 ** axes fan-out.
                occupied_df = blocks_df.select(
                    F.slice("block", 1, axis + 1).alias("block_b")
                ).distinct()
                adjacent_df = adjacent_df.join(occupied_df, "block_b", "semi")
        pairs_df = cells.join(adjacent_df, "block").join(
            _add_join_suffix(cells), "block_b"
        )
        return pairs_df.filter(self.boxes_may_touch()).select("cell", "cell_b")

    def neighbours(
        self, few: DataFrame, cell_pairs_df: DataFrame, others: DataFrame
    ) -> DataFrame:
        """Join ``few``, which has fewer than ``min_samples`` points per cell, to its neighbours in ``others``."""
        return (
            few.join(cell_pairs_df, "cell")
            .join(_add_join_suffix(others), "cell_b")
            .filter(self.points_touch())
        )

    def boxes(self, points: DataFrame, level: int, *aggregates: Column) -> DataFrame:
        """Return each non-empty ``box`` with its ``parent``, bounds and the coordinates of a representative point."""
        representative_coords = [F.min_by(axis, "id").alias(axis) for axis in self.axes]
        grouped = points.groupBy(
            self.box(max(level - 1, 0)).alias("parent"), self.box(level).alias("box")
        )
        return materialize(
            grouped.agg(*representative_coords, *self.bounds(), *aggregates)
        )[0]


def _connect_core_cells(
    grid: _Grid, core_df: DataFrame, cell_pairs_df: DataFrame
) -> DataFrame:
    """Return each ``cell`` that contains core points, with their ``lowest_id`` and the cell's ``component``."""
    cells_df = grid.boxes(core_df, 0, F.min("id").alias("lowest_id"))
    pairs_df = (
        cell_pairs_df.toDF("box", "box_b")
        .filter("box < box_b")
        .join(cells_df, "box")
        .join(_add_join_suffix(cells_df), "box_b")
    )
    pairs_df = pairs_df.filter(grid.boxes_may_touch()).withColumnsRenamed(
        {"lowest_id": "a", "lowest_id_b": "b"}
    )
    components_df = connected_components(pairs_df.filter(grid.points_touch()))
    cell_components_df = map_nodes_to_components(
        cells_df.select("box", "lowest_id", F.col("lowest_id").alias("component")),
        "component",
        components_df,
    )

    pairs_df = map_nodes_to_components(
        map_nodes_to_components(
            pairs_df.select("box", "box_b", "a", "b"), "a", components_df
        ),
        "b",
        components_df,
    )
    unresolved_df, n_unresolved = materialize(pairs_df.filter("a != b"))
    edge_dfs = []
    for level in range(1, _MAX_LEVELS + 1):
        if not n_unresolved:
            break
        parent_pairs_df = unresolved_df.toDF("parent", "parent_b", "a", "b")
        parents_df = parent_pairs_df.select(
            F.explode(F.array("parent", "parent_b")).alias("wanted")
        ).distinct()
        boxes_df = grid.boxes(
            core_df.join(parents_df, grid.box(level - 1) == parents_df.wanted, "semi"),
            level,
        )
        pairs_df = (
            parent_pairs_df.join(boxes_df, "parent")
            .join(_add_join_suffix(boxes_df), "parent_b")
            .filter(grid.boxes_may_touch())
        )
        edge_dfs.append(
            pairs_df.filter(grid.points_touch()).select("a", "b").distinct()
        )
        unresolved_df, n_unresolved = materialize(
            pairs_df.join(edge_dfs[-1], ["a", "b"], "anti").select(
                "box", "box_b", "a", "b"
            )
        )
    if n_unresolved:
        distinct_points_df = core_df.select(
            grid.box(_MAX_LEVELS).alias("box"), *grid.axes
        ).distinct()
        pairs_df = unresolved_df.join(distinct_points_df, "box").join(
            _add_join_suffix(distinct_points_df), "box_b"
        )
        edge_dfs.append(pairs_df.filter(grid.points_touch()).select("a", "b"))
    if edge_dfs:
        cell_components_df = map_nodes_to_components(
            cell_components_df, "component", connected_components(union_all(edge_dfs))
        )
    return cell_components_df.withColumnRenamed("box", "cell")


def dbscan(points: PointSet, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """Cluster the points, adding ``is_core`` and ``segment``. Segments are numbered in order of lowest core point ID.

    A non-core point is assigned the lowest segment among its core neighbours, or labelled as noise if it has none.
    """
    if eps <= 0 or min_samples < 1:
        raise ValueError("eps and min_samples must be positive")
    grid = _Grid(points.axes, eps)
    points_df = points.df.withColumn("cell", grid.box())
    cells_df, _ = materialize(
        points_df.groupBy("cell").agg(F.count("*").alias("n"), *grid.bounds())
    )
    cell_pairs_df, _ = materialize(grid.nearby_cells(cells_df))

    sparse_df = points_df.join(
        cells_df.filter(F.col("n") < min_samples), "cell", "semi"
    )
    neighbour_counts_df = (
        grid.neighbours(sparse_df, cell_pairs_df, points_df)
        .groupBy(*points_df.columns)
        .count()
    )
    non_core_df, _ = materialize(
        neighbour_counts_df.filter(F.col("count") < min_samples).drop("count")
    )
    core_df = points_df.join(non_core_df, "id", "anti")

    cell_components_df, _ = materialize(
        _connect_core_cells(grid, core_df, cell_pairs_df)
    )
    clusters_df = cell_components_df.groupBy("component").agg(
        F.min("lowest_id").alias("first_id")
    )
    segments_df = lookup(
        cell_components_df,
        add_row_index(clusters_df, [], ["first_id"], "segment"),
        ["component"],
    )
    core_df = lookup(
        core_df, materialize(segments_df.select("cell", "segment"))[0], ["cell"]
    )

    border_df = (
        grid.neighbours(non_core_df, cell_pairs_df, core_df)
        .groupBy("id")
        .agg(F.min("segment_b").alias("segment"))
    )
    non_core_df = non_core_df.join(border_df, "id", "left").fillna(
        {"segment": NOISE_SEGMENT}
    )
    labelled_df = core_df.withColumn("is_core", F.lit(True)).unionByName(
        non_core_df.withColumn("is_core", F.lit(False))
    )
    return labelled_df.select(*points.df.columns, "segment", "is_core")
