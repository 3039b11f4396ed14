"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so :mod:`.regions` uses a metric-space join: pivots define Voronoi regions, the
triangle inequality determines which documents to replicate across boundaries, and regions are split
recursively until they can be compared directly. This alone cannot separate unrelated texts, which are at
distance 1 from every pivot, so the recursion starts from the regions of :mod:`.neighbourhoods` instead of
the whole corpus.

No matches are lost to sampling or caps, and text is shingled without truncation. Shingles are compared as
64-bit hashes. Extra columns have no effect regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.jaccard.frequencies import FAN_OUT
from roadflow.llm.jaccard.metric import JaccardSpace
from roadflow.llm.jaccard.neighbourhoods import assign_root_regions
from roadflow.llm.jaccard.regions import join_regions
from roadflow.llm.jaccard.shingles import BATCH_BYTES, build_shingle_profiles
from roadflow.llm.staging import select_kept_rows, stage
from roadflow.operators.common import salted_join
from roadflow.operators.graphs import component_roots


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    space: JaccardSpace = JaccardSpace(),
    batch_bytes: int = BATCH_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id``, ``n_links``, ``kept`` flag and ``row_key``.

    Each document is represented by its distinct ``width``-word shingles after ASCII lowercasing; a shorter
    text is a single shingle. Two documents are linked if their similarity is at least ``space.percent``.
    Null or blank texts are never linked. ``component_id`` is the smallest ``doc_id`` in the connected
    component (null only if all IDs are null), and that document is ``kept``. Identical rows are separate
    documents that link like any other duplicates and share the same flag. ``batch_bytes`` and ``fan_out``
    tune shingle counting and do not affect the result.
    """
    profiles = build_shingle_profiles(docs, width, space.percent, batch_bytes, fan_out)
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    candidates = profiles.filter("digest IS NOT NULL")
    # Documents that differ only in shingles unique to them are equidistant from any other document, so they
    # collapse to one point. This covers duplicates and any number of pages generated from the same template.
    points = stage(
        candidates.groupBy("digest", F.col("n_shingles").alias("size"), "n_probes")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            F.first("shingles", ignorenulls=True).alias("shingles"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _assign_components(
        points, join_regions(assign_root_regions(points), space), space.percent
    )
    joined_df = salted_join(
        candidates.select("doc_id", "row_key", "n_shingles", "digest"),
        components,
        "digest",
    )
    clustered_df = joined_df.withColumn(
        "keeper", F.when(F.col("n_links") > 0, F.col("keeper")).otherwise(sort_key)
    )
    singletons_df = profiles.filter("digest IS NULL").withColumns(
        {"keeper": sort_key, "n_links": F.lit(0)}
    )
    output_exprs = (
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "n_links",
        "row_key = keeper.row_key AS kept",
        "row_key",
    )
    return clustered_df.selectExpr(*output_exprs).union(
        singletons_df.selectExpr(*output_exprs)
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the row that :func:`find_near_duplicates` keeps for each component, with all its columns."""
    return select_kept_rows(docs, find_near_duplicates(docs, **options))


def _assign_components(
    points: DataFrame, links: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return each point's ``digest``, ``n_links`` and component representative (``keeper``).

    The region join has already linked points to anchors, so connected components are computed on anchors only.
    """
    node_links = links.groupBy("node").agg(
        F.sum("n_links").alias("outside"), F.collect_set("anchor").alias("anchors")
    )
    meets_threshold = (
        f"100L * size(shingles) >= {threshold_percent} * (2 * size - size(shingles))"
    )
    anchored_points = stage(
        points.selectExpr(
            "node", "digest", "first", f"if({meets_threshold}, copies - 1, 0) AS inside"
        )
        .join(node_links, "node", "left")
        .withColumn("anchor", F.coalesce(F.array_min("anchors"), "node"))
        .selectExpr(
            "digest",
            "first",
            "anchors",
            "anchor",
            "inside + coalesce(outside, 0) AS n_links",
        )
    )
    anchor_edges = anchored_points.selectExpr(
        "anchor AS source", "explode(anchors) AS target"
    ).filter("source <> target")
    anchors = stage(
        anchored_points.groupBy("anchor")
        .agg(F.min("first").alias("first"))
        .join(component_roots(anchor_edges.distinct()), F.expr("anchor = node"), "left")
        .selectExpr("anchor", "first", "coalesce(root, anchor) AS root")
    )
    representatives = anchors.groupBy("root").agg(F.min("first").alias("keeper"))
    anchor_representatives = salted_join(
        anchors.drop("first"), representatives, "root"
    ).drop("root")
    return salted_join(
        anchored_points.select("digest", "n_links", "anchor"),
        anchor_representatives,
        "anchor",
    )
