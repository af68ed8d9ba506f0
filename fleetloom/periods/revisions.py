"""Current bounds and revision history of operating periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from fleetloom.operators.intervals import Span
from fleetloom.operators.timeline import Timeline
from fleetloom.operators.versions import versions
from fleetloom.sources.tables import BatchTable, KeyedTable

PERIOD_SPAN = Span("period_start", "period_finish")
REVISION_SCHEMA = "period_id string, updated_at timestamp, period_start timestamp, period_finish timestamp, organization_id string"

# Among revisions with the same timestamp, the one that sorts last by these columns wins. Nulls sort first.
_TIE_BREAKERS = ("period_start", "period_finish", "organization_id")
_TRACKED_COLUMNS = ("organization_id", "period_start", "period_finish")
_HISTORY_SCHEMA = (
    "period_id string, version_no bigint, organization_id string, period_start timestamp, period_finish timestamp, "
    "valid_from timestamp, valid_to timestamp"
)


def extract_revisions(staged: DataFrame) -> DataFrame:
    """Return operating-period events of any type that have a period id, an organization and a start."""
    return staged.filter(
        "entity_type = 'operating_period' AND entity_id IS NOT NULL AND organization_id IS NOT NULL"
        " AND operating_period_start IS NOT NULL"
    ).selectExpr(
        "entity_id AS period_id",
        "updated_at",
        "operating_period_start AS period_start",
        "operating_period_finish AS period_finish",
        "organization_id",
    )


def get_current_periods(period_revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each period. A null finish means that the period is still open."""
    latest = period_revisions.groupBy("period_id").agg(
        F.max(struct("updated_at", *_TIE_BREAKERS)).alias("latest")
    )
    return latest.select(
        "period_id", *(f"latest.{column}" for column in _TRACKED_COLUMNS)
    )


def build_period_versions(period_revisions: DataFrame) -> DataFrame:
    """Build a version for each timestamped revision that changed a period's organization or bounds."""
    deduplicated = (
        period_revisions.filter("updated_at IS NOT NULL")
        .groupBy("period_id", "updated_at")
        .agg(F.max(struct(*_TIE_BREAKERS)).alias("winner"))
        .select("period_id", "updated_at", "winner.*")
    )
    return versions(
        deduplicated,
        Timeline(("period_id",), "updated_at").fitted_to(period_revisions),
        _TRACKED_COLUMNS,
    )


class PeriodHistory:
    """Persisted SCD Type 2 history of all periods, with support for late-arriving revisions.

    Revisions are stored alongside the versions because one that was a no-op on arrival can start a
    new version once a late-arriving revision precedes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._revisions = BatchTable(spark, f"{path}/revisions", REVISION_SCHEMA)
        self._versions = KeyedTable(
            spark, f"{path}/versions", _HISTORY_SCHEMA, ["period_id", "version_no"]
        )

    def merge(self, staged: DataFrame, batch_id: int) -> None:
        """Ingest the next batch and rebuild the versions of the affected periods. Idempotent per `batch_id`."""
        if self._versions.has(batch_id):
            return
        self._revisions.append(extract_revisions(staged).distinct(), batch_id)
        affected_ids = self._revisions.read([batch_id]).select("period_id").distinct()
        rebuilt_versions = build_period_versions(
            self._revisions.read().join(affected_ids, "period_id", "left_semi")
        )
        self._versions.revise(
            self.read().join(affected_ids, "period_id", "left_semi"),
            rebuilt_versions,
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._versions.read()
