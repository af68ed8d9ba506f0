"""Each organization's traffic as a graph: cells are nodes, and observed moves between them are edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from fleetloom.functions.geo import encode_cell_id, decode_cell_id, grid_index
from fleetloom.operators.graphs import pagerank
from fleetloom.operators.shortest_paths import least_costs
from fleetloom.places.cells import CELL
from fleetloom.sources.scratch import materialize
from fleetloom.tracks.positions import IS_OBSERVED, MAX_PLAUSIBLE_KMH

NEXT_CELL_COLUMNS = ("next_y", "next_x")
TILE_CELLS = 64


def extract_cell_moves(steps: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return the observed legs that move from one cell to another at a plausible speed."""
    coordinate_columns = dict(
        zip((*CELL, *NEXT_CELL_COLUMNS), ("from_lat", "from_lng", "lat", "lng"))
    )
    cells = [
        grid_index(source, cells_per_degree).alias(name)
        for name, source in coordinate_columns.items()
    ]
    return (
        steps.select(
            "organization_id",
            *cells,
            col("updated_at").alias("to_at"),
            "seconds",
            "speed_kmh",
        )
        .filter(
            f"(cell_y != next_y OR cell_x != next_x) AND {IS_OBSERVED} AND speed_kmh <= {MAX_PLAUSIBLE_KMH}"
        )
        .drop("speed_kmh")
    )


def rank_cells(cell_moves: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each cell, with edges weighted by move count."""
    scores = pagerank(_build_edges(cell_moves), iterations)
    return scores.select(
        col("graph").alias("organization_id"), *decode_cell_id("node", *CELL), "score"
    )


def travel_times_from_busiest_cell(
    cell_moves: DataFrame, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Compute the shortest driving time to each cell from the cell with the most outgoing moves.

    An edge's cost is the mean duration of its moves. Tiles are centred on the origin, so that a town
    usually fits in one tile and converges in one pass.
    """
    edges = materialize(_build_edges(cell_moves))
    departures = edges.groupBy("graph", "src", *CELL).agg(
        (-F.sum("weight")).alias("rank")
    )
    busiest = departures.groupBy("graph").agg(
        F.min(struct("rank", *CELL, "src")).alias("origin")
    )
    origins = materialize(busiest)

    def compute_tile_id(y: str, x: str) -> Column:
        half = tile_cells // 2
        row, column = (
            f"floor(({index} - origin.{axis} + {half}) / {tile_cells})"
            for index, axis in zip((y, x), CELL)
        )
        return encode_cell_id(row, column)

    tiled_edges = edges.join(origins, "graph").select(
        "graph",
        compute_tile_id(*CELL).alias("tile"),
        "src",
        "dst",
        compute_tile_id(*NEXT_CELL_COLUMNS).alias("dst_tile"),
        "cost",
    )
    costs = least_costs(
        tiled_edges, origins.selectExpr("graph", "0L AS tile", "origin.src AS node")
    )
    return costs.select(
        col("graph").alias("organization_id"),
        *decode_cell_id("node", *CELL),
        col("cost").alias("reach_seconds"),
    )


def _build_edges(cell_moves: DataFrame) -> DataFrame:
    return (
        cell_moves.groupBy(
            col("organization_id").alias("graph"), *CELL, *NEXT_CELL_COLUMNS
        )
        .agg(count("*").alias("weight"), avg("seconds").alias("cost"))
        .withColumns(
            {"src": encode_cell_id(*CELL), "dst": encode_cell_id(*NEXT_CELL_COLUMNS)}
        )
    )
