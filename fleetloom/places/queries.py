"""Geospatial queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.places import areas, traffic
from fleetloom.places.encounters import find_encounters
from fleetloom.places.routes import find_similar_daily_routes
from fleetloom.tracks.positions import read_steps, read_tracks
from fleetloom.tracks.queries import vehicle_positions, vehicle_stops, vehicle_trips


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of vehicles that were close in both space and time (vehicle bunching)."""
    return find_encounters(read_tracks(spark, data_dir))


def stop_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depots and busy pick-up locations by clustering stops within walking distance."""
    return areas.find_hubs(vehicle_stops(spark, data_dir))


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells each organization serves, labelled by contiguous service area."""
    return areas.find_served_areas(vehicle_positions(spark, data_dir))


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time to each reachable cell from an organization's busiest cell."""
    return traffic.travel_times_from_busiest_cell(
        traffic.extract_cell_moves(read_steps(spark, data_dir))
    )


def cell_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of cells in each organization's traffic graph, for siting chargers and transfer points."""
    return traffic.rank_cells(traffic.extract_cell_moves(read_steps(spark, data_dir)))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of daily routes similar enough to be candidates for a fixed line or for pooling."""
    return find_similar_daily_routes(read_tracks(spark, data_dir))
