"""Voronoi partitioning by Jaccard distance, and the similarity join for a region that fits in one task.

A point can belong to several regions, but each pair must be counted exactly once. Points therefore carry
marks, and two points that share a mark are not compared because that pair is handled elsewhere.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Load per point on top of its shingles, accounting for its row and column in a region's matrix.
POINT_OVERHEAD = 2000
# Split a region only if at most this fraction of the comparisons remains.
MAX_SPLIT_COST_RATIO = 0.8

_EPSILON = 1e-9
_RARE_ITEM_THRESHOLD = 8
_DENSE_COLUMNS = 2048


class Point(NamedTuple):
    """A group of ``copies`` documents with ``size`` shingles each. Shingles unique to a document are not listed."""

    node: int
    size: int
    copies: int
    shingles: np.ndarray
    marks: tuple[int, ...]


class Link(NamedTuple):
    """An edge from ``node`` to ``anchor`` that adds ``n_links`` matches to each of the node's documents."""

    node: int
    anchor: int
    n_links: int


class CellAssignment(NamedTuple):
    """Each point's home cell (nearest pivot), its cell memberships, and whether it is in its home cell's core."""

    homes: np.ndarray
    cells: np.ndarray
    in_core: np.ndarray


@dataclass(frozen=True)
class JaccardSpace:
    """A Jaccard metric space in which sets match at a similarity of at least ``percent``.

    The other fields tune performance and never affect the result. Each split samples ``sample`` points to
    select pivots. A task processes regions of up to ``task_load`` shingles, and compares regions of up to
    ``leaf_points`` points by brute force.
    """

    percent: int = 75
    sample: int = 16
    task_load: int = 3_000_000
    leaf_points: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be between 1 and 100")

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100

    def visitor_mark(self, depth: int) -> int:
        """Return the mark for points replicated outside their home cell. The marks below it identify cell cores."""
        return -1 - depth * (self.sample + 1)

    def pivots(self, sample: Sequence[Point]) -> list[np.ndarray]:
        """Cluster the sample and return one pivot per cluster: the shingles found in a majority of its points."""
        pivots = []
        while sample:
            near_mask = (
                _compute_pivot_distances(sample, [sample[0].shingles])[1][:, 0]
                <= 2 * self.radius
            )
            near_mask[0] = True
            cluster = [
                point.shingles for point, is_near in zip(sample, near_mask) if is_near
            ]
            shingles, frequencies = np.unique(
                np.concatenate(cluster), return_counts=True
            )
            pivots.append(shingles[2 * frequencies > len(cluster)])
            sample = [point for point, is_near in zip(sample, near_mask) if not is_near]
        return pivots

    def place(
        self, points: Sequence[Point], pivots: Sequence[np.ndarray]
    ) -> CellAssignment:
        """Assign each point to its Voronoi cell and replicate it to earlier cells that may contain a match.

        If x matches y, then d(x, pivot of y) <= d(x, pivot of x) + 2 * radius. The bound is symmetric, so only
        the point in the later cell needs to be replicated.

        The size of the symmetric difference also satisfies the triangle inequality, and at threshold t two sets
        match when it is at most (1 - t) / (1 + t) of their combined size. Unmarked points that differ from their
        pivot by at most that fraction of their own size therefore all match each other, and form the cell's core.
        """
        differences, distances = _compute_pivot_distances(points, pivots)
        homes = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        in_window = distances <= (min_distances + 2 * self.radius + _EPSILON)[:, None]
        core_thresholds = [
            -1 if point.marks else (100 - self.percent) * point.size for point in points
        ]
        in_core = (100 + self.percent) * differences[
            np.arange(len(points)), homes
        ] <= core_thresholds
        return CellAssignment(
            homes, in_window & (np.arange(len(pivots)) <= homes[:, None]), in_core
        )

    def join(self, points: list[Point], depth: int) -> Iterator[Link]:
        """Yield all links in a region, splitting it recursively while that reduces the number of comparisons."""
        sample = points[:: -(-len(points) // self.sample)]
        homes, cells, in_core = self.place(points, self.pivots(sample))
        replica_mark = self.visitor_mark(depth)
        for home in set(homes[in_core]):
            core = [points[i] for i in np.flatnonzero(in_core & (homes == home))]
            total_copies = sum(point.copies for point in core)
            yield from (
                Link(point.node, core[0].node, total_copies - point.copies)
                for point in core
                if core[1:]
            )
        points = [
            _add_mark_if(point, replica_mark - 1 - homes[i], in_core[i])
            for i, point in enumerate(points)
        ]

        if np.square(cells.sum(axis=0)).sum() > MAX_SPLIT_COST_RATIO * len(points) ** 2:
            yield from self._compare(points)
            return
        for cell, in_cell in enumerate(cells.T):
            members = [
                _add_mark_if(points[i], replica_mark, homes[i] != cell)
                for i in np.flatnonzero(in_cell)
            ]
            yield from (
                self.join(members, depth + 1)
                if len(members) > self.leaf_points
                else self._compare(members)
            )

    def _compare(self, points: list[Point]) -> Iterator[Link]:
        """Compute exact similarity for pairs with no shared mark, yielding link counts and connected components."""
        if len(points) < 2 or set(points[0].marks).intersection(
            *(point.marks for point in points)
        ):
            return
        sizes = np.array([point.size for point in points])
        intersections = _count_intersections([point.shingles for point in points])
        adjacency = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        adjacency &= (
            _count_intersections([np.array(point.marks, np.int64) for point in points])
            == 0
        )
        np.fill_diagonal(adjacency, False)
        n_links = adjacency @ np.array([point.copies for point in points])
        unvisited = n_links > 0
        while unvisited.any():
            anchor = unvisited.argmax()
            frontier = np.array([anchor])
            while len(frontier):
                unvisited[frontier] = False
                yield from (
                    Link(points[i].node, points[anchor].node, int(n_links[i]))
                    for i in frontier
                )
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)


def _add_mark_if(point: Point, mark: int, condition: bool) -> Point:
    return point._replace(marks=(*point.marks, mark)) if condition else point


def _flatten(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated items and the index of each item's source set."""
    return np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(items) for items in sets]
    )


def _compute_pivot_distances(
    points: Sequence[Point], pivots: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symmetric difference size and Jaccard distance for each point-pivot pair."""
    items, point_ids = _flatten([point.shingles for point in points])
    masks = (
        (
            pivot.take(np.searchsorted(pivot, items), mode="clip") == items
            if len(pivot)
            else []
        )
        for pivot in pivots
    )
    intersections = np.column_stack(
        [np.bincount(point_ids[mask], minlength=len(points)) for mask in masks]
    )
    unions = (
        np.add.outer([point.size for point in points], [len(pivot) for pivot in pivots])
        - intersections
    )
    return unions - intersections, 1 - intersections / unions


def _count_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful.

    Rare items are counted pair by pair, and frequent items by dense matrix multiplication.
    """
    n = len(sets)
    items, set_ids = _flatten(sets)
    order = np.argsort(items)
    items, set_ids = items[order], set_ids[order]
    frequencies = np.unique(items, return_counts=True)[1]
    is_rare = np.repeat(frequencies <= _RARE_ITEM_THRESHOLD, frequencies)

    counts = np.zeros((n, n), np.int64)
    rare_items = items[is_rare]
    rare_set_ids = set_ids[is_rare]
    for offset in range(1, min(n, _RARE_ITEM_THRESHOLD)):
        same_item = rare_items[offset:] == rare_items[:-offset]
        np.add.at(
            counts,
            (rare_set_ids[offset:][same_item], rare_set_ids[:-offset][same_item]),
            1,
        )
    counts = counts + counts.T

    set_ids = set_ids[~is_rare]
    frequencies = frequencies[frequencies > _RARE_ITEM_THRESHOLD]
    while len(frequencies):
        columns = np.repeat(
            np.arange(len(frequencies[:_DENSE_COLUMNS])), frequencies[:_DENSE_COLUMNS]
        )
        block = np.zeros((n, columns[-1] + 1), np.float32)
        block[set_ids[: len(columns)], columns] = 1
        counts += (block @ block.T).astype(np.int64)
        set_ids = set_ids[len(columns) :]
        frequencies = frequencies[_DENSE_COLUMNS:]
    return counts
