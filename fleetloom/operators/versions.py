"""SCD Type 2 history tables: one row per interval in which a key's attributes are unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from fleetloom.operators.timeline import Timeline
from fleetloom.sources.scratch import materialize


def versions(
    observations: DataFrame, timeline: Timeline, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions from `observations`, which must have one row per key and timestamp.

    Returns the keys, `version_no` starting at 1, the attributes, `valid_from`, and `valid_to`, which is
    null for the current version. Attributes are compared with null-safe equality.
    """
    states = observations.select(
        *timeline.keys, timeline.at, struct(*attributes).alias("state")
    )
    changed = timeline.lag(states, before="state").filter("NOT state <=> before")
    changes = materialize(changed.select(*states.columns))
    numbered = timeline.running_sum(
        timeline.lead(changes, valid_to=timeline.at), "version_no", lit(1)
    )
    return numbered.select(
        *timeline.keys,
        "version_no",
        "state.*",
        col(timeline.at).alias("valid_from"),
        "valid_to"
    )
