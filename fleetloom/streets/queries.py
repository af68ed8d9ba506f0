"""Street query entry points that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.operators.sizing import sized_for
from fleetloom.periods.queries import operating_periods
from fleetloom.session import run_concurrently
from fleetloom.sources.scratch import materialize, scratch_folder
from fleetloom.sources.tables import Table
from fleetloom.tracks.positions import read_reports
