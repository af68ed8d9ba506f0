"""Slowly changing dimension (SCD Type 2) tracking which organization operated each vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.timeline import Timeline
from fleetloom.operators.versions import versions
from fleetloom.tracks.positions import vehicle_events


def build_organization_history(staged: DataFrame) -> DataFrame:
    """Return one version per change of a vehicle's organization. Timestamp ties go to the smallest organization ID."""
    assignments = (
        vehicle_events(staged)
        .groupBy("updated_at", "vehicle_id")
        .agg(F.min("organization_id").alias("organization_id"))
    )
    return versions(
        assignments, Timeline(("vehicle_id",), "updated_at"), ["organization_id"]
    )
