"""Graph analytics on the road network, with roads as nodes and links as edges.

``current_df`` is always the output of :func:`roadflow.operators.readings.deduplicate`, and ``links_df``
is the output of :func:`clean_links`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import clock
from roadflow.operators import graphs
from roadflow.operators.common import salted_join
from roadflow.scratch import materialize


def clean_links(raw_links_df: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate links."""
    return raw_links_df.filter("from_road_id <> to_road_id").distinct()


def _to_edges(links_df: DataFrame) -> DataFrame:
    return links_df.selectExpr("from_road_id AS source", "to_road_id AS target")


def _get_registered_edges(links_df: DataFrame, roads_df: DataFrame) -> DataFrame:
    edges_df = _to_edges(links_df)
    for endpoint in ("source", "target"):
        edges_df = edges_df.join(
            roads_df.selectExpr(f"road_id AS {endpoint}"), endpoint, "semi"
        )
    return edges_df.select("source", "target")


def _filter_morning_peak(current_df: DataFrame) -> DataFrame:
    return current_df.filter(F.col("hour_of_day").between(*clock.MORNING_PEAK))


def congestion_clusters(hourly_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Find the connected components of congested roads for each hour of an hourly series."""
    congested_df = materialize(
        hourly_df.filter("is_congested").select(
            "hour_start", "road_id", "congested_readings"
        )
    )
    edges_df = salted_join(
        _to_edges(links_df),
        congested_df.selectExpr("hour_start", "road_id AS source"),
        "source",
    )
    edges_df = edges_df.join(
        congested_df.selectExpr("hour_start", "road_id AS target"),
        ["hour_start", "target"],
        "semi",
    )
    roots_df = graphs.component_roots(edges_df, ["hour_start"]).withColumnRenamed(
        "node", "road_id"
    )
    members_df = congested_df.join(
        roots_df, ["hour_start", "road_id"], "left"
    ).withColumn("cluster_id", F.coalesce("root", "road_id"))
    cluster_sizes_df = members_df.groupBy("hour_start", "cluster_id").agg(
        F.expr("count(*) AS cluster_roads"),
        F.expr("sum(congested_readings) AS cluster_congested_readings"),
    )
    return members_df.join(cluster_sizes_df, ["hour_start", "cluster_id"]).select(
        "hour_start", "road_id", *cluster_sizes_df.columns[1:]
    )


def peak_travel_times(
    current_df: DataFrame, roads_df: DataFrame, links_df: DataFrame, origin_id: str
) -> DataFrame:
    """Compute the shortest morning-peak travel time from road ``origin_id`` to every reachable road.

    Uses each road's mean measured peak speed, falling back to its speed limit.
    """
    speeds_df = (
        _filter_morning_peak(current_df)
        .filter("average_speed > 0")
        .groupBy("road_id")
        .agg(F.avg("average_speed").alias("measured"))
    )
    durations_df = (
        roads_df.join(speeds_df, "road_id", "left")
        .withColumn("speed", F.coalesce("measured", "speed_limit"))
        .filter("length_m > 0 AND speed > 0")
        .selectExpr("road_id AS target", "3.6D * length_m / speed AS weight")
    )
    origin_df = roads_df.sparkSession.range(0, 1, 1, 1).select(
        F.col("id").alias("origin"),
        F.lit(origin_id).alias("node"),
        F.lit(0.0).alias("cost"),
        F.expr("string(NULL) AS previous"),
    )
    return graphs.shortest_paths(
        origin_df, _to_edges(links_df).join(durations_df, "target")
    ).selectExpr(
        "node AS road_id", "cost AS travel_seconds", "previous AS previous_road_id"
    )


def road_importance(
    current_df: DataFrame,
    roads_df: DataFrame,
    links_df: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Score every registered road using PageRank weighted by measured traffic volume."""
    traffic_df = current_df.filter("vehicle_count > 0")
    volumes_df = traffic_df.groupBy("road_id").agg(
        F.avg("vehicle_count").alias("volume")
    )
    nodes_df = materialize(
        roads_df.join(volumes_df, "road_id", "left").selectExpr(
            "road_id AS node", "coalesce(volume, 0) AS weight"
        )
    )
    scores_df = graphs.page_rank(
        nodes_df, _get_registered_edges(links_df, roads_df), damping, iterations
    )
    return nodes_df.join(scores_df, "node").selectExpr(
        "node AS road_id", "weight > 0 AS is_measured", "score AS importance"
    )


def upstream_reach(
    incidents_df: DataFrame,
    roads_df: DataFrame,
    links_df: DataFrame,
    radius_m: int = 2000,
) -> DataFrame:
    """Find roads within ``radius_m`` metres upstream of each incident, summing intermediate road lengths.

    Traverses the reversed graph once per road, regardless of how many incidents the road has.
    """
    reversed_df = links_df.selectExpr("to_road_id AS source", "from_road_id AS target")
    seeds_df = reversed_df.join(
        incidents_df.selectExpr("road_id AS source").distinct(), "source"
    ).selectExpr(
        "source AS origin", "target AS node", "0L AS cost", "source AS previous"
    )
    eligible_df = roads_df.filter(f"length_m BETWEEN 0 AND {radius_m}")
    edges_df = reversed_df.join(
        eligible_df.selectExpr("road_id AS source", "bigint(length_m) AS weight"),
        "source",
    )
    paths_df = graphs.shortest_paths(seeds_df, edges_df, limit=radius_m)
    upstream_df = paths_df.filter("node <> origin").selectExpr(
        "origin AS road_id", "node AS upstream_road_id", "cost AS distance_m"
    )
    return salted_join(
        incidents_df.select("incident_id", "road_id"), upstream_df, "road_id"
    ).drop("road_id")


def peak_occupancy(
    current_df: DataFrame, roads_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Compute morning-peak occupancy per registered road, imputing missing values from neighbouring roads."""
    measured_df = materialize(
        _filter_morning_peak(current_df)
        .filter("occupancy_rate IS NOT NULL")
        .groupBy(F.col("road_id").alias("node"))
        .agg(F.avg("occupancy_rate").alias("value"))
    )
    undirected = "stack(2, source, target, target, source) AS (source, target)"
    imputed_df = graphs.harmonic_fill(
        measured_df,
        _get_registered_edges(links_df, roads_df).selectExpr(undirected).distinct(),
    )
    occupancy_df = measured_df.selectExpr(
        "node AS road_id", "'measured' AS basis", "value AS occupancy"
    ).union(imputed_df.selectExpr("node", "'estimated'", "value"))
    return (
        roads_df.select("road_id")
        .join(occupancy_df, "road_id", "left")
        .fillna({"basis": "unknown"})
    )
