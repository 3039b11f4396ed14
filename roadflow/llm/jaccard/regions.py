"""Distributed similarity join using recursive Voronoi partitioning.

A region that fits in one task is joined locally. A larger region is partitioned by pivots, block by block, and
its cells become the regions of the next level. A dense cluster of near-duplicates cannot be split this way, but
its core is linked without comparisons and the rest is divided into tiles, which bounds the load per task.
Regions produce link counts and spanning edges rather than all matching pairs.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm.jaccard.metric import (
    POINT_OVERHEAD,
    MAX_SPLIT_COST_RATIO,
    Link,
    Point,
    JaccardSpace,
)
from roadflow.llm.staging import broadcast_if_small, stage
from roadflow.operators.common import salted_join
from roadflow.session import get_shuffle_partitions

_MEMBER_COLUMNS = ("region", *Point._fields)
_LINK_SCHEMA = pa.schema({name: pa.int64() for name in Link._fields})


def join_regions(members: DataFrame, space: JaccardSpace) -> DataFrame:
    """Return the :class:`~.metric.Link` rows for all regions, given one row per ``region`` and point."""
    links = []
    for depth in count():
        members = stage(members)
        loads = members.groupBy("region").agg(
            F.sum(_load()).alias("load"), F.count("*").alias("n")
        )
        oversized = stage(
            loads.where((F.col("load") > space.task_load) & (F.col("n") > 2))
        )
        if oversized.isEmpty():
            return stage(
                reduce(
                    lambda a, b: a.union(b),
                    links,
                    _join_in_tasks(members, space, depth),
                )
            )
        oversized = broadcast_if_small(oversized)
        links.append(
            _join_in_tasks(members.join(oversized, "region", "anti"), space, depth)
        )

        assignments = stage(
            _assign_cells(members.join(oversized, "region"), space, depth)
        )
        links.append(_build_core_links(assignments.where("in_core")))
        replica_mark = space.visitor_mark(depth)
        assignments = assignments.withColumn(
            "marks", _add_mark_if(F.col("in_core"), replica_mark - 1 - F.col("home"))
        )
        splittable = broadcast_if_small(
            stage(_find_splittable_regions(assignments, oversized))
        )
        tiles = _split_into_tiles(
            assignments.join(splittable, "region", "anti"), space, depth + 1
        )
        links.append(_join_in_tasks(tiles, space, depth + 2))
        members = (
            assignments.join(splittable, "region", "semi")
            .withColumn("cell", F.explode("cells"))
            .withColumns(
                {
                    "region": _child_region_id("cell"),
                    "marks": _add_mark_if(F.expr("cell <> home"), F.lit(replica_mark)),
                }
            )
            .select(*_MEMBER_COLUMNS)
        )


def _load() -> Column:
    return F.col("size") + POINT_OVERHEAD


def _child_region_id(*path: Column | str) -> Column:
    return F.concat_ws("/", "region", *path)


def _add_mark_if(condition: Column, mark: Column) -> Column:
    return F.when(condition, F.array_append("marks", mark.cast("long"))).otherwise(
        F.col("marks")
    )


def _to_points(rows: pa.Table) -> list[Point]:
    scalar_columns = (rows[name].to_pylist() for name in ("node", "size", "copies"))
    shingles = (
        np.sort(shingle_list.values.to_numpy()) for shingle_list in rows["shingles"]
    )
    return list(
        map(Point, *scalar_columns, shingles, map(tuple, rows["marks"].to_pylist()))
    )


def _join_in_tasks(members: DataFrame, space: JaccardSpace, depth: int) -> DataFrame:
    def join_region(rows: pa.Table) -> pa.Table:
        links = space.join(_to_points(rows.sort_by("node")), depth)
        return pa.Table.from_pylist([link._asdict() for link in links], _LINK_SCHEMA)

    # Regions are expensive relative to their byte size, so prevent Spark from coalescing the partitions.
    repartitioned = members.select(*_MEMBER_COLUMNS).repartition(
        get_shuffle_partitions(members.sparkSession), "region"
    )
    return repartitioned.groupBy("region").applyInArrow(
        join_region, from_arrow_schema(_LINK_SCHEMA)
    )


def _assign_cells(members: DataFrame, space: JaccardSpace, depth: int) -> DataFrame:
    """Add ``home``, ``cells`` and ``in_core``. Each block of a region derives the same pivots from one sample."""
    sample_hash = F.xxhash64("node", F.lit(depth))
    members = members.withColumn(
        "blocks", F.least(F.ceil(F.col("load") / space.task_load), "n")
    )
    sample = (
        members.groupBy("region", "blocks", F.pmod(sample_hash, F.lit(space.sample)))
        .agg(F.min_by(F.struct(*Point._fields), sample_hash).alias("point"))
        .selectExpr(
            "region AS sampled",
            "explode(sequence(0L, blocks - 1)) AS for_block",
            "point.*",
        )
    )
    blocks = members.select(
        *_MEMBER_COLUMNS, F.pmod(F.xxhash64(sample_hash), "blocks").alias("block")
    )

    def assign_block_cells(rows: pa.Table, sample_rows: pa.Table) -> pa.Table:
        pivots = space.pivots(_to_points(sample_rows.sort_by("node")))
        homes, cells, in_core = (
            space.place(_to_points(rows), pivots) if rows else ([], [], [])
        )
        return (
            rows.append_column("home", pa.array(homes, pa.int64()))
            .append_column(
                "cells", pa.array(map(np.flatnonzero, cells), pa.list_(pa.int64()))
            )
            .append_column("in_core", pa.array(in_core, pa.bool_()))
        )

    cogrouped = blocks.groupBy("region", "block").cogroup(
        sample.groupBy("sampled", "for_block")
    )
    return cogrouped.applyInArrow(
        assign_block_cells,
        f"{blocks.schema.toDDL()}, home long, cells array<long>, in_core boolean",
    )


def _build_core_links(cores: DataFrame) -> DataFrame:
    points = cores.select(_child_region_id("home").alias("core"), "node", "copies")
    totals = points.groupBy("core").agg(
        F.min("node").alias("anchor"), F.sum("copies").alias("total")
    )
    return salted_join(points, totals, "core").selectExpr(
        "node", "anchor", "total - copies AS n_links"
    )


def _find_splittable_regions(assignments: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the regions whose comparison cost after splitting, replicas included, meets ``MAX_SPLIT_COST_RATIO``."""
    cell_counts = (
        assignments.select("region", F.explode("cells").alias("cell"))
        .groupBy("region", "cell")
        .count()
    )
    costs = cell_counts.groupBy("region").agg(F.sum(F.pow("count", 2)).alias("work"))
    return (
        costs.join(regions, "region")
        .where(F.col("work") <= MAX_SPLIT_COST_RATIO * F.pow("n", 2))
        .select("region")
    )


def _split_into_tiles(members: DataFrame, space: JaccardSpace, depth: int) -> DataFrame:
    """Split regions into blocks of half the task load, and create a region for each block pair to compare.

    Pairs that share a region's most frequent mark, usually that of its core, are already handled, so blocks
    of those points are paired only with blocks of the remaining points.
    """
    marks = members.select("region", F.explode_outer("marks").alias("mark")).groupBy(
        "region", "mark"
    )
    top_mark = F.max_by("mark", F.struct("holders", "mark")).alias("commonest")
    top_marks = stage(
        marks.agg(F.count("mark").alias("holders")).groupBy("region").agg(top_mark)
    )
    has_top_mark = F.array_contains("marks", F.col("commonest")).eqNullSafe(True)
    flagged_members = members.join(broadcast_if_small(top_marks), "region").withColumn(
        "settled", has_top_mark
    )

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(
                F.sum(F.when(condition, _load()).otherwise(0)) * 2 / space.task_load
            ),
            F.count_if(condition),
        )

    count_exprs = count_blocks(~F.col("settled")).alias("n_open"), count_blocks(
        F.col("settled")
    ).alias("n_settled")
    block_counts = stage(
        flagged_members.groupBy("region").agg(*count_exprs).where("n_open > 0")
    )
    side_mark = space.visitor_mark(depth) - F.expr("int(block < other)")
    return (
        flagged_members.join(broadcast_if_small(block_counts), "region")
        .withColumn(
            "block",
            F.expr(
                "if(settled, n_open, 0) + pmod(xxhash64(node), if(settled, n_settled, n_open))"
            ),
        )
        .withColumn(
            "other",
            F.expr("explode(sequence(0L, n_open + if(settled, 0, n_settled) - 1))"),
        )
        .withColumns(
            {
                "region": _child_region_id(
                    F.least("block", "other"), F.greatest("block", "other")
                ),
                "marks": _add_mark_if(F.expr("block <> other"), side_mark),
            }
        )
    )
