"""Approximate nearest neighbour search over road profiles, using a forest of random projection trees.

Each tree recursively splits the profiles in two, and only profiles in the same small leaf are compared. With
about log2(n) trees this takes O(n log n) comparisons, regardless of the data distribution. Unlike
:mod:`roadflow.models.neighbours`, it gives no per-road approximation guarantee.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.models.neighbours import select_nearest
from roadflow.operators.common import salted_join
from roadflow.scratch import materialize


def find_similar_roads(
    profiles: DataFrame, k: int = 3, leaf_size: int = 16, rows_per_task: int = 50_000
) -> DataFrame:
    """Return each road's ``k`` approximate nearest neighbours, ranked by ascending Euclidean ``distance``."""
    profiles = materialize(profiles)
    # Keep at most k + 1 roads per profile; further duplicates can never be in any road's top k.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("profile").orderBy("road_id")
    )
    points = materialize(
        profiles.withColumn("twin", duplicate_rank)
        .where(f"twin <= {k + 1}")
        .groupBy("profile")
        .agg(F.min("road_id").alias("point"), F.collect_list("road_id").alias("roads"))
    )
    leaf_neighbours = find_leaf_neighbours(points, k, leaf_size, rows_per_task).select(
        "point", "roads", "distance"
    )
    candidates = leaf_neighbours.union(
        points.selectExpr("point", "roads", "0D")
    ).selectExpr("point AS road_id", "explode(roads) AS similar_road_id", "distance")
    top_candidates = (
        select_nearest(candidates.distinct(), k + 1)
        .withColumnRenamed("road_id", "point")
        .join(points.select("point", "profile"), "point")
    )
    return select_nearest(
        salted_join(profiles, top_candidates, "profile").where(
            "road_id <> similar_road_id"
        ),
        k,
    )


def find_leaf_neighbours(
    points: DataFrame, k: int, leaf_size: int, rows_per_task: int
) -> DataFrame:
    """Find the nearest ``roads`` per distinct ``point`` and ``tree``; ``compared`` counts the leaf's other points."""
    num_points, leaf_size = points.count(), max(leaf_size, 3 * (k + 1))
    num_trees = num_points.bit_length() if num_points > leaf_size else 1
    roots = points.selectExpr(
        "*", f"explode(sequence(1, {num_trees})) AS tree"
    ).withColumn("cell", F.xxhash64("tree"))

    def split_into_leaves(
        profiles: np.ndarray, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        stack = [np.arange(len(profiles))]
        while stack:
            if len(indices := stack.pop()) <= leaf_size:
                yield indices
                continue
            centred = profiles[indices] - profiles[indices].mean(axis=0)
            sorted_indices = indices[
                np.argsort(centred @ (rng.normal(size=len(indices)) @ centred))
            ]
            stack += np.split(
                sorted_indices, [int(len(indices) * rng.uniform(0.35, 0.65))]
            )

    def search_cell(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("point")
        profiles = np.stack(cell["profile"])
        leaf_results = []
        for indices in split_into_leaves(
            profiles, np.random.default_rng(abs(int(key[1])))
        ):
            distance_matrix = np.linalg.norm(
                profiles[indices, None] - profiles[indices], axis=2
            )
            np.fill_diagonal(distance_matrix, -1)
            nearest = distance_matrix.argsort(axis=1)[:, 1 : k + 1]
            rows = np.indices(nearest.shape)[0].ravel()
            columns = nearest.ravel()
            leaf_results.append(
                (
                    indices[rows],
                    indices[columns],
                    distance_matrix[rows, columns],
                    rows * 0 + len(indices) - 1,
                )
            )
        query_indices, neighbour_indices, distances, num_compared = map(
            np.concatenate, zip(*leaf_results)
        )
        id_columns = {
            "point": cell["point"].to_numpy()[query_indices],
            "roads": cell["roads"].to_numpy()[neighbour_indices],
        }
        return pd.DataFrame(
            id_columns
            | {"distance": distances, "tree": key[0], "compared": num_compared}
        )

    schema = (
        "point string, roads array<string>, distance double, tree int, compared long"
    )
    return (
        _split_oversized_cells(roots, rows_per_task)
        .groupBy("tree", "cell")
        .applyInPandas(search_cell, schema)
    )


def _split_oversized_cells(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Build the upper tree levels by repeatedly splitting oversized cells midway between two pivot profiles."""

    def squared_distance_sql(pivot_col: str) -> str:
        return f"aggregate(zip_with(profile, {pivot_col}, (x, y) -> (x - y) * (x - y)), 0D, (sum, x) -> sum + x)"

    is_closer_to_a = f"profile = a OR (profile <> b AND {squared_distance_sql('a')} < {squared_distance_sql('b')})"
    sample_key = F.struct(F.xxhash64("point", "cell"), "point")
    finished_df = df.limit(0)
    pivots = F.min_by("profile", sample_key).alias("a"), F.max_by(
        "profile", sample_key
    ).alias("b")
    while True:
        cells = materialize(
            df.groupBy("cell").agg(
                (F.count("*") > rows_per_task).alias("large"), *pivots
            )
        )
        if cells.where("large").isEmpty():
            return finished_df.union(df)
        child_cell = F.expr(f"if(large, xxhash64(cell, {is_closer_to_a}), cell)")
        split_df = materialize(
            salted_join(df, cells, "cell").withColumn("cell", child_cell).drop("a", "b")
        )
        finished_df = finished_df.union(split_df.where("NOT large").select(*df.columns))
        df = split_df.where("large").select(*df.columns)
