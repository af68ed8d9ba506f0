"""Forecast the number of active vehicles per organization and hour.

The forecast multiplies the organization's mean activity by hour-of-day and day-of-week seasonal factors.
Each factor is the ratio of observed activity to the activity expected from the mean. Where data is sparse,
the hour-of-day factor shrinks towards 1, because time zones differ between organizations. The day-of-week
factor shrinks towards the factor pooled across all organizations, because most share the same weekend.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    timestamp_micros,
    zeroifnull,
)

from fleetloom.functions.time import HOUR, as_utc, time_bucket
from fleetloom.sources.scratch import materialize


@dataclass(frozen=True)
class _Season:
    """A seasonal cycle of `slots` intervals, each `slot_hours` long. `prior_weight` is measured in vehicle-hours."""

    name: str
    slot_hours: int
    slots: int
    prior_weight: float
    is_shared: bool

    def slot(self) -> Column:
        return pmod(floor(col("hour") / self.slot_hours), lit(self.slots)).cast("int")

    def factors(
        self, training: DataFrame, means: DataFrame, training_hours: range
    ) -> DataFrame:
        """Compute the seasonal factor for each organization and `slot`."""
        hour_counts = Counter(
            hour // self.slot_hours % self.slots for hour in training_hours
        )
        slot_lengths = posexplode(
            lit([hour_counts[slot] for slot in range(self.slots)])
        ).alias("slot", "length")
        observed = training.groupBy("organization_id", self.slot().alias("slot")).agg(
            F.sum("vehicles").alias("seen")
        )
        slots = (
            means.select("*", slot_lengths)
            .join(observed, ["organization_id", "slot"], "left")
            .selectExpr(
                "organization_id",
                "slot",
                "coalesce(seen, 0) AS seen",
                "mean * length AS expected",
            )
        )
        prior = lit(1)
        if self.is_shared:
            pooled = self._ratio(
                F.sum("seen"), F.round(F.sum("expected"), 6), prior
            ).alias("pooled")
            slots = slots.join(materialize(slots.groupBy("slot").agg(pooled)), "slot")
            prior = col("pooled")
        factor = self._ratio(col("seen"), col("expected"), prior)
        return slots.select("organization_id", "slot", factor.alias(self.name))

    def _ratio(self, observed: Column, expected: Column, prior: Column) -> Column:
        return (observed + self.prior_weight * prior) / (expected + self.prior_weight)


_SEASONS = (
    _Season("hour_of_day", slot_hours=1, slots=24, prior_weight=1, is_shared=False),
    _Season("day_of_week", slot_hours=24, slots=7, prior_weight=100, is_shared=True),
)


def forecast_activity(
    positions: DataFrame,
    training_start: datetime,
    training_end: datetime,
    horizon_hours: int = 168,
) -> DataFrame:
    """Return forecast and actual active vehicles for `horizon_hours` after training.

    Only organizations present in the training period are included.
    """
    start_hour, end_hour = (
        int(as_utc(dt).timestamp() // 3600) for dt in (training_start, training_end)
    )
    activity = materialize(
        positions.withColumn("hour", time_bucket("updated_at", HOUR))
        .filter(col("hour").between(start_hour, end_hour + horizon_hours - 1))
        .groupBy("organization_id", "hour")
        .agg(count_distinct("vehicle_id").alias("vehicles"))
    )
    training = activity.filter(col("hour") < end_hour)
    means = training.groupBy("organization_id").agg(
        (F.sum("vehicles") / (end_hour - start_hour)).alias("mean")
    )
    horizon = means.withColumn(
        "hour",
        explode(
            sequence(lit(end_hour), lit(end_hour + horizon_hours - 1)).cast(
                "array<long>"
            )
        ),
    )

    forecast = col("mean")
    for season in _SEASONS:
        factors = season.factors(training, means, range(start_hour, end_hour))
        horizon = horizon.withColumn("slot", season.slot()).join(
            factors, ["organization_id", "slot"]
        )
        forecast *= col(season.name)

    return horizon.join(activity, ["organization_id", "hour"], "left").select(
        "organization_id",
        timestamp_micros(col("hour") * HOUR).alias("hour_at"),
        zeroifnull("vehicles").alias("actual_vehicles"),
        forecast.alias("forecast_vehicles"),
    )
