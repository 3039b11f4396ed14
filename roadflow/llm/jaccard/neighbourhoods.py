"""Assign points to the root regions of the similarity join using prefix filtering.

Matching sets share at least one of their rarest shingles (Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006). No match is missed if each prefix shingle is assigned to one region
and each set is replicated to the regions of all its prefix shingles. A shingle's region is the minimum node ID
within two hops: far enough that a cluster of near-duplicates has a single region, but not so far that
transitive overlaps merge the whole corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.staging import stage
from roadflow.operators.common import salted_join


def assign_root_regions(points: DataFrame) -> DataFrame:
    """Return one row per point and ``region``.

    ``marks`` lists the point's earlier regions, so a pair is counted only in the first region it shares.
    """
    probes = points.select(
        "node", F.explode(F.slice("shingles", 1, F.col("n_probes"))).alias("shingle")
    )
    leaders = probes.groupBy("shingle").agg(
        F.min("node").alias("leader"), F.count("*").alias("holders")
    )
    edges = stage(
        salted_join(probes, leaders.filter("holders > 1"), "shingle")
        .select("node", "leader")
        .distinct()
    )
    min_leaders = edges.groupBy("node").agg(F.min("leader").alias("home"))
    leader_regions = (
        edges.join(min_leaders, "node")
        .groupBy("leader")
        .agg(F.min("home").alias("region"))
    )
    regions = F.sort_array(F.collect_set("region")).alias("regions")
    return (
        points.join(
            salted_join(edges, leader_regions, "leader").groupBy("node").agg(regions),
            "node",
        )
        .select("*", F.posexplode("regions").alias("earlier", "region"))
        .select(
            "region",
            "node",
            "size",
            "copies",
            "shingles",
            F.expr("slice(regions, 1, earlier) AS marks"),
        )
    )
