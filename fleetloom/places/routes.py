"""Similarity of daily routes, based on the grid cells they visit."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from fleetloom.functions.geo import encode_cell_id
from fleetloom.functions.time import utc_day
from fleetloom.operators.set_similarity import find_similar_sets
from fleetloom.places.cells import with_cell

MIN_SIMILARITY = Fraction(7, 10)


def find_similar_daily_routes(
    track: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    cells_per_degree: int = 200,
    min_cells: int = 5,
) -> DataFrame:
    """Return all pairs of an organization's vehicle-days whose cell sets have Jaccard similarity >= `threshold`."""
    # Number cells in 8x8 blocks so that a town occupies only a few bitmaps in the similarity join.
    block_id = encode_cell_id("shiftright(cell_y, 3)", "shiftright(cell_x, 3)")
    visits = with_cell(track, cells_per_degree).select(
        col("organization_id").alias("group"),
        struct("vehicle_id", utc_day("updated_at").alias("day")).alias("name"),
        (block_id * 64 + expr("(cell_y & 7) * 8 + (cell_x & 7)")).alias("item"),
    )
    return find_similar_sets(visits, threshold, min_cells).selectExpr(
        "group AS organization_id",
        "a.vehicle_id AS vehicle_a",
        "a.day AS day_a",
        "b.vehicle_id AS vehicle_b",
        "b.day AS day_b",
        "similarity",
    )
