"""Predict a vehicle's next map cell from historical cell transitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from fleetloom.places.cells import CELL
from fleetloom.places.traffic import NEXT_CELL_COLUMNS


def predict_next_cells(cell_moves: DataFrame, training_end: datetime) -> DataFrame:
    """Find each cell's most frequent next cell before `training_end` and evaluate it on later moves.

    Ties are broken by the southernmost, then westernmost cell.
    """
    is_training = col("to_at") < training_end
    transitions = cell_moves.groupBy("organization_id", *CELL, *NEXT_CELL_COLUMNS).agg(
        count_if(is_training).alias("trained"), count_if(~is_training).alias("tested")
    )
    cell_stats = transitions.groupBy("organization_id", *CELL).agg(
        F.min(struct(-col("trained"), *NEXT_CELL_COLUMNS, "trained", "tested")).alias(
            "best"
        ),
        F.sum("trained").alias("train_moves"),
        F.sum("tested").alias("test_moves"),
    )
    return cell_stats.filter("train_moves > 0").selectExpr(
        "organization_id",
        *CELL,
        "best.next_y",
        "best.next_x",
        "train_moves",
        "best.trained / train_moves AS probability",
        "test_moves",
        "best.tested AS test_hits",
    )
