"""Default run times and cutoffs for the built-in queries. Each query accepts overrides."""

from fleetloom.functions.time import utc

# When the hourly load runs, and when the lake's retention policy is applied.
LOAD_TIME = utc("2024-01-07 18:00")
RETENTION_TIME = utc("2024-01-08 12:00")
CYCLE_TIMES = (
    utc("2024-01-07 17:00"),
    utc("2024-01-07 18:00"),
    utc("2024-01-07 19:00"),
)

# Undeclared JSON fields that are promoted to typed columns when loading with schema evolution.
TYPED_FIELDS = {
    "data.location.accuracy": "double",
    "data.battery.level": "double",
    "data.battery.charging": "boolean",
    "data.tags": "array<string>",
    "data.note": "string",
}

# Times of previous warehouse runs. Incremental jobs replay the raw table in batches split at these cutoffs.
RUN_CUTOFFS = (utc("2023-12-14 12:00"), utc("2023-12-27 12:00"))

# Training window for the models. Later data is used as the test set.
TRAINING_START = utc("2023-12-04 00:00")
TRAINING_END = utc("2023-12-27 00:00")
