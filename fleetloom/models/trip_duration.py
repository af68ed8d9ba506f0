"""Predict trip duration from origin, destination and start time.

The model is a median polish on log duration: a baseline duration multiplied by factors for great-circle
distance, organization, and each organization's hour of day and route, in that order. Medians minimize
absolute error and are robust to GPS faults. Factors based on few trips shrink towards 1, and unseen levels
get a factor of 1. Fitting uses integers, so the model is deterministic regardless of how the trips are
partitioned.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, exp, floor, lit, log, log2, zeroifnull

from fleetloom.functions.geo import great_circle_km, grid_index
from fleetloom.functions.time import seconds_between, utc_hour_of_day
from fleetloom.sources.scratch import materialize

# Log values are quantized to 0.5% steps, which also bounds the number of histogram bins used for each median.
_STEPS_PER_UNIT = 200

# Effects in fitting order, each with its prior weight: the trip count at which the effect is shrunk by half.
_EFFECTS = {"distance": 0.5, "organization": 5, "hour": 10, "route": 2}


def train(trips: DataFrame) -> DataFrame:
    """Fit the model and return it as a table with one `log_factor` per `effect` and `level`."""
    log_duration = F.round(
        log(seconds_between("started_at", "ended_at")) * _STEPS_PER_UNIT
    ).cast("long")
    samples = materialize(
        trips.withColumns(_effect_levels()).select(
            *_EFFECTS, log_duration.alias("residual")
        )
    )

    fitted_effects = [
        materialize(_fit_effect(samples.withColumn("base", lit("")), "base", 0))
    ]
    samples = samples.withColumn(
        "residual", col("residual") - _base_log_factor(fitted_effects[0])
    )
    for effect, prior_weight in _EFFECTS.items():
        fitted_effects.append(materialize(_fit_effect(samples, effect, prior_weight)))
        samples = _apply(samples, fitted_effects[-1], effect, "residual", sign=-1)
    return reduce(DataFrame.union, fitted_effects)


def predict(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `predicted_seconds`, which is null only if the training set was empty."""
    scored = trips.withColumns(
        {**_effect_levels(), "log_duration": _base_log_factor(model)}
    )
    for effect in _EFFECTS:
        scored = _apply(scored, model, effect, "log_duration", sign=1)
    return scored.select(
        *trips.columns,
        exp(col("log_duration") / _STEPS_PER_UNIT).alias("predicted_seconds")
    )


def _effect_levels() -> dict[str, Column]:
    endpoint_cols = ("start_lat", "start_lng", "end_lat", "end_lng")
    features = {
        "distance": [floor(3 * log2(great_circle_km(*endpoint_cols) + 0.02))],
        "organization": ["organization_id"],
        "hour": [utc_hour_of_day("started_at"), "organization_id"],
        "route": [
            *(grid_index(coordinate, 500) for coordinate in endpoint_cols),
            "organization_id",
        ],
    }
    return {effect: concat_ws(" ", *columns) for effect, columns in features.items()}


def _fit_effect(samples: DataFrame, effect: str, prior_weight: float) -> DataFrame:
    histogram = samples.groupBy(col(effect).alias("level"), "residual").count()
    level_window = Window.partitionBy("level")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(level_window.orderBy("residual")),
            "trips": F.sum("count").over(level_window),
        }
    )
    log_factor = F.round(
        col("residual") * col("trips") / (col("trips") + prior_weight)
    ).cast("long")
    return cumulative_counts.filter(
        "2 * up_to >= trips AND 2 * (up_to - count) < trips"
    ).select(
        lit(effect).alias("effect"), "level", log_factor.alias("log_factor"), "trips"
    )


def _base_log_factor(model: DataFrame) -> Column:
    return model.filter("effect = 'base'").agg(F.max("log_factor")).scalar()


def _apply(
    df: DataFrame, model: DataFrame, effect: str, target_col: str, sign: int
) -> DataFrame:
    factors = model.filter(col("effect") == effect).select(
        col("level").alias(effect), "log_factor"
    )
    adjusted = col(target_col) + sign * zeroifnull("log_factor")
    return (
        df.join(factors, effect, "left")
        .withColumn(target_col, adjusted)
        .drop("log_factor")
    )
