"""Nearest neighbour search over road profiles with a guaranteed approximation bound.

Profile space is partitioned into Voronoi cells around sampled profiles. Each road searches its own
cell first, then probes only cells whose boundary is close enough to hold a significantly nearer
neighbour. Candidate lists are never truncated, so the bound holds for every road. :mod:`.forest` is
faster but gives no such guarantee.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.scratch import checkpoint, materialize

TILE_SIZE = 2048


def similar_roads(
    profiles: DataFrame, k: int = 3, approx_factor: float = 1.2, tile: int = TILE_SIZE
) -> DataFrame:
    """Return ``k`` neighbours per road, ranked by ascending Euclidean ``distance`` between profiles.

    The neighbour at each ``position`` is at most ``approx_factor`` times as far as the true one at that
    position; a factor of 1 gives exact results. A task compares about ``tile`` x ``tile`` pairs at a time.
    """
    profiles, metrics = checkpoint(profiles, F.expr("count(*) AS roads"))
    num_cells = math.isqrt(metrics["roads"] // 4) + 1
    sample = (
        profiles.select("profile")
        .distinct()
        .orderBy(F.xxhash64("profile"))
        .limit(num_cells)
    )
    centres = np.array([profile for (profile,) in sample.collect()])

    assignments = materialize(_with_cells(profiles, centres))
    # Keep at most k + 1 roads per profile; further duplicates can never be in any road's top k.
    profile_window = Window.partitionBy("profile").orderBy("road_id")
    targets = materialize(
        assignments.withColumn("twin", F.row_number().over(profile_window))
        .where(f"twin <= {k + 1}")
        .drop("twin")
    )

    local_neighbours = materialize(
        select_nearest(_search_cells(assignments, targets, k, tile), k)
    )
    search_radii = local_neighbours.where(f"position = {k}").selectExpr(
        "road_id", f"distance / {approx_factor} AS reach"
    )
    probes = _with_cells(
        profiles.join(search_radii, "road_id", "left").fillna({"reach": math.inf}),
        centres,
    )
    probed_candidates = _search_cells(materialize(probes), targets, k, tile)
    return select_nearest(
        local_neighbours.drop("position").unionByName(probed_candidates), k
    )


def _with_cells(roads: DataFrame, centres: np.ndarray) -> DataFrame:
    """Assign each road to its nearest ``cell`` or, given a ``reach`` column, to every other cell in that radius."""

    def compute_squared_distances(points: np.ndarray) -> np.ndarray:
        return (
            (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
        )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (
            pdf[start : start + TILE_SIZE]
            for pdf in batches
            for start in range(0, len(pdf), TILE_SIZE)
        ):
            squared_distances = compute_squared_distances(np.stack(batch["profile"]))
            rows = np.arange(len(batch))
            cells = squared_distances.argmin(1)
            if "reach" in batch:
                # Lower-bound the distance to a cell using the hyperplane midway between its centre and the assigned one.
                centre_distances = np.sqrt(
                    compute_squared_distances(centres[cells]).clip(1e-12)
                )
                boundary_distances = (
                    squared_distances - squared_distances[rows, cells][:, None]
                ) / (2 * centre_distances)
                boundary_distances[rows, cells] = np.inf
                rows, cells = np.nonzero(
                    boundary_distances < batch["reach"].to_numpy()[:, None]
                )
            yield batch[["road_id", "profile"]].iloc[rows].assign(cell=cells)

    return roads.mapInPandas(
        assign_cells, "road_id string, profile array<double>, cell bigint"
    )


def _search_cells(
    queries: DataFrame, targets: DataFrame, k: int, tile: int
) -> DataFrame:
    """Find each query road's nearest targets within its ``cell``. Large cells are split into tiles."""

    def assign_tiles(
        roads: DataFrame, side: str, other_roads: DataFrame, other_side: str
    ) -> DataFrame:
        for name, df in ((side, roads), (other_side, other_roads)):
            tile_counts = df.groupBy("cell").agg(
                F.expr(f"ceil(count(*) / {tile}) AS {name}s")
            )
            roads = roads.join(tile_counts, "cell")
        return roads.selectExpr(
            "road_id",
            "profile",
            "cell",
            f"pmod(xxhash64(road_id), {side}s) AS {side}",
            f"explode(sequence(0, {other_side}s - 1)) AS {other_side}",
            f"'{side}' AS side",
        )

    def search_tile(roads: pd.DataFrame) -> pd.DataFrame:
        left = roads[roads["side"] == "row"]
        right = roads[roads["side"] == "column"]
        left_ids = left["road_id"].to_numpy()
        right_ids = right["road_id"].to_numpy()
        left_vectors = np.stack(left["profile"])
        right_vectors = np.stack(right["profile"])
        ranking_scores = (right_vectors**2).sum(1) - 2 * left_vectors @ right_vectors.T
        num_candidates = min(k + 1, len(right))
        rows = np.repeat(np.arange(len(left)), num_candidates)
        columns = ranking_scores.argpartition(num_candidates - 1, axis=1)[
            :, :num_candidates
        ].ravel()
        pairs = pd.DataFrame(
            {
                "road_id": left_ids[rows],
                "similar_road_id": right_ids[columns],
                "distance": np.linalg.norm(
                    left_vectors[rows] - right_vectors[columns], axis=1
                ),
            }
        )
        return pairs[pairs["road_id"] != pairs["similar_road_id"]]

    return (
        assign_tiles(queries, "row", targets, "column")
        .unionByName(assign_tiles(targets, "column", queries, "row"))
        .groupBy("cell", "row", "column")
        .applyInPandas(
            search_tile, "road_id string, similar_road_id string, distance double"
        )
    )


def select_nearest(candidates: DataFrame, k: int) -> DataFrame:
    """Return each road's ``k`` nearest candidates, with their rank as ``position``."""
    rank_window = Window.partitionBy("road_id").orderBy("distance", "similar_road_id")
    return candidates.select(
        "road_id",
        F.row_number().over(rank_window).alias("position"),
        "similar_road_id",
        "distance",
    ).where(f"position <= {k}")
