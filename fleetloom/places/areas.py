"""Spatial clustering of nearby stops into hubs and adjacent grid cells into service areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    min_by,
    struct,
)

from fleetloom.functions.geo import encode_cell_id, decode_cell_id
from fleetloom.functions.time import seconds_between
from fleetloom.operators.graphs import connected_components
from fleetloom.operators.linkage import cluster_within_radius
from fleetloom.operators.sizing import sized_for
from fleetloom.places.cells import CELL, cell_counts
from fleetloom.sources.scratch import materialize

WALKING_DISTANCE_KM = 0.3


def find_hubs(stops: DataFrame, radius_km: float = WALKING_DISTANCE_KM) -> DataFrame:
    """Group each organization's stops into hubs by single-linkage clustering. A hub is identified by its first stop."""
    materialized_stops = materialize(stops)
    with sized_for(materialized_stops):
        return materialize(
            _aggregate_hubs(
                cluster_within_radius(materialized_stops, "organization_id", radius_km)
            )
        )


def _aggregate_hubs(clustered_stops: DataFrame) -> DataFrame:
    # Pre-aggregate per vehicle to avoid a distinct count that would carry every other measure along.
    by_vehicle = clustered_stops.groupBy(
        "organization_id", "cluster", "vehicle_id"
    ).agg(
        F.min("arrived_at").alias("arrived_at"),
        count("*").alias("stops"),
        F.sum(seconds_between("arrived_at", "left_at")).alias("seconds"),
        F.sum("lat").alias("lat"),
        F.sum("lng").alias("lng"),
    )
    return (
        by_vehicle.groupBy("organization_id", "cluster")
        .agg(
            F.min("arrived_at").alias("first_arrived_at"),
            min_by("vehicle_id", struct("arrived_at", "vehicle_id")).alias(
                "first_vehicle_id"
            ),
            F.sum("stops").alias("stop_count"),
            count("*").alias("vehicle_count"),
            F.sum("seconds").alias("dwell_seconds"),
            expr("sum(lat) / sum(stops) AS lat"),
            expr("sum(lng) / sum(stops) AS lng"),
        )
        .drop("cluster")
    )


def find_served_areas(
    track: DataFrame, cells_per_degree: int = 500, min_positions: int = 3
) -> DataFrame:
    """Label each cell an organization serves with its area, a connected component of adjacent served cells.

    An area is identified by its southernmost cell, with ties going to the westernmost.
    """
    dense_cells = cell_counts(track, cells_per_degree).filter(
        col("position_count") >= min_positions
    )
    nodes = materialize(
        dense_cells.withColumnRenamed("organization_id", "graph").withColumn(
            "node", encode_cell_id(*CELL)
        )
    )

    forward_neighbors = [
        encode_cell_id(f"cell_y + {dy}", f"cell_x + {dx}")
        for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    candidate_edges = nodes.select(
        "graph",
        col("node").alias("src"),
        explode(array(*forward_neighbors)).alias("dst"),
    )
    edges = candidate_edges.join(
        nodes.selectExpr("graph", "node AS dst"), ["graph", "dst"], "left_semi"
    )
    labelled = nodes.join(connected_components(edges), ["graph", "node"], "left")
    labelled = materialize(labelled.withColumn("area", coalesce("component", "node")))

    areas = labelled.groupBy("graph", "area").agg(
        F.min("node").alias("corner"), count("*").alias("area_cells")
    )
    return labelled.join(areas, ["graph", "area"]).select(
        col("graph").alias("organization_id"),
        *CELL,
        "position_count",
        *decode_cell_id("corner", "area_y", "area_x"),
        "area_cells",
    )
