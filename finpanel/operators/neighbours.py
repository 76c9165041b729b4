"""Exact k-nearest-neighbour self-join for low-dimensional points.

A k-d tree partitions the points into cells of roughly equal count. The distance to a point's k-th
nearest neighbour in its own cell bounds the search radius, so the point is replicated only to the
cells within that radius.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, pandas_udf, struct

from finpanel.operators import kd_tree
from finpanel.operators.joins import lookup_join
from finpanel.operators.ranking import top_k_per_group
from finpanel.operators.skew import get_hot_key_threshold
from finpanel.session import pin

# Serialize kd_tree with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(kd_tree)

_CELL_POINTS = 20_000
_KD_CELLS_PER_TASK = 4
_MAX_DEPTH = 16
_SAMPLE_ROWS_PER_CELL = 16


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return ``key``, ``rank``, ``neighbour`` and ``distance`` for each point's nearest neighbours.

    ``key`` must be a unique string and ``axes`` non-null doubles. Points with identical coordinates
    are queried once, and only ``k + 1`` of them are kept as candidates, as the rest could only tie.
    """
    axes = list(axes)
    candidates = pin(top_k_per_group(points.select(key, *axes), axes, [key], k + 1))
    partitioner = _build_kd_tree(candidates, axes)
    axes_schema = ", ".join(f"{axis} double" for axis in axes)

    @pandas_udf("long")
    def locate_cell(coords: pd.DataFrame) -> pd.Series:
        return pd.Series(partitioner.locate(coords.to_numpy()))

    def replicate_queries(cell_points: pd.DataFrame) -> pd.DataFrame:
        coords = cell_points[axes].drop_duplicates()
        distances, _ = kd_tree.find_k_nearest(
            coords.to_numpy(), cell_points[axes].to_numpy(), k + 1
        )
        row_indexes, target_cells = partitioner.within_reach(
            coords.to_numpy(), distances[:, -1]
        )
        return coords.iloc[row_indexes].assign(cell=target_cells)

    def search_cell(
        query_points: pd.DataFrame, cell_points: pd.DataFrame
    ) -> pd.DataFrame:
        if query_points.empty or cell_points.empty:
            return pd.DataFrame()
        coords = query_points[axes].sort_values(axes)
        cell_points = cell_points.sort_values(key)
        distances, indexes = kd_tree.find_k_nearest(
            coords.to_numpy(), cell_points[axes].to_numpy(), k + 1
        )
        found = indexes >= 0
        return coords.iloc[found.nonzero()[0]].assign(
            distance=distances[found],
            neighbour=cell_points[key].to_numpy()[indexes[found]],
        )

    def group_by_cell() -> GroupedData:
        return candidates.withColumn("cell", locate_cell(struct(*axes))).groupBy("cell")

    queries = group_by_cell().applyInPandas(
        replicate_queries, f"{axes_schema}, cell long"
    )
    matches = (
        queries.groupBy("cell")
        .cogroup(group_by_cell())
        .applyInPandas(search_cell, f"{axes_schema}, distance double, neighbour string")
    )
    nearest = (
        top_k_per_group(matches, axes, ["distance", "neighbour"], k + 1)
        .groupBy(*axes)
        .agg(expr("sort_array(collect_list(struct(distance, neighbour))) AS closest"))
    )
    neighbours_sql = (
        f"slice(filter(closest, other -> other.neighbour != {key}), 1, {k})"
    )
    return (
        lookup_join(points, nearest, axes)
        .selectExpr(key, f"posexplode({neighbours_sql}) AS (place, other)")
        .selectExpr(key, "place + 1 AS rank", "other.neighbour", "other.distance")
    )


def _build_kd_tree(candidates: DataFrame, axes: list[str]) -> kd_tree.KdTreePartitioner:
    """Build the partitioner from a bounded sample, which affects load balance but not results."""
    count = candidates.count()
    points_per_cell = min(
        _CELL_POINTS,
        get_hot_key_threshold(candidates.sparkSession, count) / _KD_CELLS_PER_TASK,
    )
    depth = min(_MAX_DEPTH, math.ceil(math.log2(max(count / points_per_cell, 1))))
    sample_size = _SAMPLE_ROWS_PER_CELL * 2**depth
    sample_df = candidates.sample(sample_size / max(count, sample_size), seed=0)
    sample = sample_df.select(*axes).limit(2 * sample_size).collect()
    return kd_tree.KdTreePartitioner(
        np.array(sorted(sample), dtype=float).reshape(-1, len(axes)), depth
    )
