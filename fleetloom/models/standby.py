"""Choose standby points by k-means clustering of vehicle stops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from fleetloom.operators.kmeans import assign_centres
from fleetloom.operators.sizing import sized_for
from fleetloom.sources.scratch import materialize
from fleetloom.tracks.positions import VEHICLE_KEYS

# A centroid has converged once it is within this many degrees (about five metres) of the mean of its stops.
REST_TOLERANCE = 0.00005


def assign_standby_points(stops: DataFrame, points_per_region: int = 5) -> DataFrame:
    """Assign each stop to the nearest standby point in its region, a one-degree grid cell per organization."""
    stop_cols = [*VEHICLE_KEYS, "arrived_at", "lat", "lng"]
    region_stops = materialize(
        stops.select(
            *stop_cols, floor("lat").alias("region_y"), floor("lng").alias("region_x")
        )
    )
    with sized_for(region_stops):
        assigned = assign_centres(
            region_stops,
            ["organization_id", "region_y", "region_x"],
            points_per_region,
            REST_TOLERANCE,
        )
        return materialize(
            assigned.selectExpr(
                *stop_cols, "centre.lat AS point_lat", "centre.lng AS point_lng"
            )
        )
