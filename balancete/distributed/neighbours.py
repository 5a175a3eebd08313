"""Approximate nearest neighbour search over unit vectors, at a fixed cost per vector.

K-means on a bounded sample partitions the space into cells of similar size. Each vector is compared
exactly with the vectors in its `N_PROBES` nearest cells, regardless of the number of dimensions or cells.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import materialize_lookup
from balancete.distributed.ranking import get_top_k_per_group
from balancete.distributed.scratch import materialize
from balancete.distributed.sizing import ensure_min_partitions, estimate_task_count
from balancete.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CELL_SIZE = 400
N_PROBES = 40

# Together these cap the training sample at 262,144 vectors.
_MAX_CELLS = 1 << 14
_SAMPLES_PER_CELL = 16

_KMEANS_ITERATIONS = 8
_ASSIGNMENT_BATCH_SIZE = 512


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    cell_size: int = CELL_SIZE,
    n_probes: int = N_PROBES,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return (`id`, `neighbour`, `similarity`, `place`) for the top `k` cosine neighbours of each (`id`, `vector`).

    Candidates come from `among` if given, and self-matches are excluded. Similarities are exact, but a
    neighbour may be missed when there are more cells than probes.
    """
    # Keep only k + 1 copies of identical vectors; more cannot improve any search result.
    candidates = materialize_lookup(
        get_top_k_per_group(
            points if among is None else among, ["vector"], ["id"], k + 1
        ).drop("place")
    )
    n_cells = min(math.ceil(candidates.n_rows / cell_size), _MAX_CELLS)
    n_probes = max(n_probes, k + 1)
    centres = (
        _train_centroids(candidates.rows, candidates.n_rows, n_cells)
        if n_cells > n_probes
        else None
    )

    def route_to_cells(df: DataFrame, n_nearest: int) -> DataFrame:
        if centres is None:
            return df.select("id", "vector", F.lit(0).alias("cell"))
        assign_fn = partial(_assign_to_cells, centres=centres, n_nearest=n_nearest)
        assignments = materialize(
            df.mapInPandas(
                assign_fn, "id string, vector array<double>, cells array<long>"
            )
        )
        return assignments.select("id", "vector", F.explode("cells").alias("cell"))

    return _search_cells(
        route_to_cells(points, n_probes),
        route_to_cells(candidates.rows, 1),
        k,
        5 * cell_size,
    )


def _select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return get_top_k_per_group(matches, ["id"], [F.desc("similarity"), "neighbour"], k)


def _train_centroids(points: DataFrame, n_points: int, n_cells: int) -> np.ndarray:
    """Return unit-length k-means centroids, dropping empty clusters. Only a sample, chosen by id hash, is collected."""
    hash_bucket = F.pmod(F.xxhash64("id"), n_points)
    sample_df = points.select(hash_bucket.alias("draw"), "vector").where(
        F.col("draw") < _SAMPLES_PER_CELL * n_cells
    )
    sample = np.array([row.vector for row in sorted(sample_df.collect())], np.float32)
    centres = sample[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = (
            pd.DataFrame(sample)
            .groupby(_find_nearest_centroids(sample, centres, 1)[:, 0])
            .sum()
            .to_numpy()
        )
        centres = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)
    return centres[np.unique(_find_nearest_centroids(sample, centres, 1))]


def _find_nearest_centroids(
    vectors: np.ndarray, centres: np.ndarray, n_nearest: int
) -> np.ndarray:
    n_nearest = min(n_nearest, len(centres))
    batches = (
        vectors[start : start + _ASSIGNMENT_BATCH_SIZE]
        for start in range(0, len(vectors), _ASSIGNMENT_BATCH_SIZE)
    )
    return np.concatenate(
        [
            np.argpartition(-batch @ centres.T, n_nearest - 1)[:, :n_nearest].copy()
            for batch in batches
        ]
    )


def _assign_to_cells(
    batches: Iterator[pd.DataFrame], centres: np.ndarray, n_nearest: int
) -> Iterator[pd.DataFrame]:
    for points in batches:
        cells = _find_nearest_centroids(
            np.stack(points.vector).astype(np.float32), centres, n_nearest
        )
        yield points[["id", "vector"]].assign(cells=list(cells))


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return each query's top `k` candidates in its assigned cells. Oversized cells are split into a grid of blocks.

    Per-block matches far outnumber the queries, so they determine the task count for comparison and ranking.
    """
    all_points = queries.withColumn("asks", F.lit(True)).unionByName(
        candidates.withColumn("asks", F.lit(False))
    )
    is_query = F.col("asks")
    # One row per cell, so at most _MAX_CELLS rows.
    grids = materialize(
        all_points.groupBy("cell").agg(
            F.count_if(is_query).alias("n_queries"),
            F.ceil(F.count_if(is_query) / block_size).alias("height"),
            F.ceil(F.count_if(~is_query) / block_size).alias("width"),
        )
    )
    n_searches = grids.agg(F.sum(F.col("n_queries") * F.col("width"))).first()[0] or 0
    n_tasks = estimate_task_count(queries.sparkSession, n_searches * (k + 1))

    def assign_buckets(axis: str, is_split_side: Column) -> Column:
        """Hash the side split along this axis into one bucket, and replicate the other side to all buckets."""
        hash_bucket = F.array(F.pmod(F.xxhash64("id"), axis))
        all_buckets = F.sequence(F.lit(0), F.col(axis) - 1)
        return F.explode(F.when(is_split_side, hash_bucket).otherwise(all_buckets))

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        return _find_top_k_in_block(block[block.asks], block[~block.asks], k)

    blocks = (
        all_points.join(
            F.broadcast(grids.where(F.least("height", "width") > 0).drop("n_queries")),
            "cell",
        )
        .withColumn("row", assign_buckets("height", is_query))
        .withColumn("column", assign_buckets("width", ~is_query))
    )
    matches = (
        ensure_min_partitions(blocks, n_tasks, "cell", "row", "column")
        .groupBy("cell", "row", "column")
        .applyInPandas(search_block, "id string, neighbour string, similarity double")
    )
    return _select_top_k_matches(ensure_min_partitions(matches, n_tasks, "id"), k)


def _find_top_k_in_block(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame(columns=["id", "neighbour", "similarity"])
    similarities = np.stack(queries.vector) @ np.stack(candidates.vector).T
    n_top = min(k + 1, len(candidates))
    top_indices = np.argpartition(-similarities, n_top - 1, axis=1)[:, :n_top]
    matches = pd.DataFrame(
        {
            "id": np.repeat(queries.id.to_numpy(), n_top),
            "neighbour": candidates.id.to_numpy()[top_indices.ravel()],
            "similarity": np.take_along_axis(similarities, top_indices, axis=1)
            .ravel()
            .clip(max=1.0),
        }
    )
    return matches[matches.id != matches.neighbour]
