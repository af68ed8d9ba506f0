"""Data quality metrics for tracker clock and GPS faults, per vehicle.

These faults affect more than one vehicle: a clock that runs ahead advances the append-only fact table's
high-water mark past all other vehicles' events, and one fix at (0, 0) adds thousands of kilometres to a period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from fleetloom.functions.evaluation import once
from fleetloom.functions.geo import is_valid_coordinate
from fleetloom.functions.time import DAY, MINUTE, SECOND, micros_between
from fleetloom.tracks.positions import VEHICLE_KEYS, filter_vehicle_events
from fleetloom.warehouse.staging import stage_events

# No delivery takes this long, so a greater delay indicates a clock reset.
MAX_DELAY = 365 * DAY
# A GPS fix further than this from its event time is stale: it doesn't reflect the position at that time.
MAX_FIX_AGE = MINUTE


def count_faults(raw: DataFrame) -> DataFrame:
    """Return each vehicle's row count, count per fault type, and fraction of rows with any fault."""
    delay = micros_between("updated_at", "loaded_at")
    has_fix = coalesce(
        is_valid_coordinate("lat", "lng") & expr("lat != 0 OR lng != 0"), lit(False)
    )
    fault_conditions = {
        "no_time": isnull("updated_at"),
        "clock_ahead": delay < 0,
        "clock_reset": delay > MAX_DELAY,
        "no_fix": (col("event_type") == "update") & ~has_fix,
        "stale_fix": F.abs(micros_between("entity_location_updated_at", "updated_at"))
        > MAX_FIX_AGE,
    }
    events = filter_vehicle_events(
        stage_events(raw, "loaded_at"), "entity_location_updated_at", "loaded_at"
    )
    return (
        events.withColumn("updated_at", once("updated_at"))
        .groupBy(*VEHICLE_KEYS)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(f"{fault}_rows")
                for fault, condition in fault_conditions.items()
            ),
            (count_if(greatest(*fault_conditions.values())) / count("*")).alias(
                "faulty_share"
            ),
            (F.max(when(delay < 0, -delay)) / SECOND).alias("max_ahead_seconds"),
        )
    )
