"""The command line: `python -m fleetloom <command>`. A scheduler calls these; none of them schedules itself."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetloom.functions.time import utc
from fleetloom.plans import load, upkeep
from fleetloom.plans.cycle import HourlyCycle
from fleetloom.plans.merge import merge_new_batches
from fleetloom.plans.report import run_distance_report
from fleetloom.plans.warehouse import Warehouse
from fleetloom.session import build_session
from fleetloom.sources.buckets import FolderBucket, modified_in_last_interval
from fleetloom.sources.lake import Lake
from fleetloom.sources.tables import Table
from fleetloom.streaming.contact import ReportingSessions, SilenceAlerts
from fleetloom.streaming.distance import PeriodDistances
from fleetloom.streaming.events import CorrectedFact, DistinctEvents
from fleetloom.streaming.fleet import FleetWindows, LiveFleetState
from fleetloom.streaming.ingest import RawIngest
from fleetloom.warehouse.dates import CALENDAR_END, CALENDAR_START, build_calendar
from fleetloom.warehouse.merge import KeyedFact

_QUERY_PACKAGES = (
    "ingest",
    "warehouse",
    "tracks",
    "periods",
    "places",
    "models",
    "streets",
    "streaming",
)
_STREAM_JOBS = {
    "ingest": RawIngest,
    "dedup": DistinctEvents,
    "fact": CorrectedFact,
    "distance": PeriodDistances,
    "fleet-state": LiveFleetState,
    "windows": FleetWindows,
    "sessions": ReportingSessions,
    "alerts": SilenceAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return (
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
        or 0
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's `queries` module, by name."""
    modules = [
        importlib.import_module(f"fleetloom.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy event files from the bucket into the lake, byte for byte."""
    bucket = FolderBucket(spark, args.bucket)
    lake = _get_lake(spark, args)
    selected = bucket.listing().filter(col("object_key").endswith(args.suffix))
    if args.last_hour:
        selected = selected.filter(modified_in_last_interval(args.now))
    print(f"copied {bucket.copy(selected, lake).count()} files")


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the event files that the lake lacks or holds other content for. This reads both sides in full."""
    print(
        f"copied {load.sync_lake(FolderBucket(spark, args.bucket), _get_lake(spark, args)).count()} files"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring event files through the lake into the raw table."""
    zone = load.RawZone(
        spark, f"{args.home}/raw", args.all_fields, dict(args.column or [])
    )
    places = FolderBucket(spark, args.bucket), _get_lake(spark, args), zone
    if args.keys:
        account = load.load_listed(
            spark.read.text(args.keys).toDF("object_key"), *places, args.now
        )
        account.groupBy("found").agg(
            count("*").alias("files"), F.sum("loaded_rows").alias("rows")
        ).show()
    elif args.unseen:
        load.load_unseen(*places, args.now)
    else:
        load.load_hourly(*places, args.now)


def _recent(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the table of recent events by those in the lake files of the last hour."""
    load.replace_with_recent(
        _get_lake(spark, args), Table(spark, f"{args.home}/recent_events"), args.now
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the dimensions and extend the fact."""
    warehouse = _get_warehouse(spark, args)
    zone = _get_raw_zone(spark, args)
    build = warehouse.refresh if args.full_refresh else warehouse.build
    build(
        zone.read(),
        dim_date=build_calendar(spark, args.calendar_start, args.calendar_end),
    )
    if args.database:
        warehouse.publish(
            args.database, zone.table if zone.table.batches() else zone.declared
        )


def _cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the last hour's files, build and test, and add the run to the ledger."""
    HourlyCycle(spark, args.home).run(FolderBucket(spark, args.bucket), args.now).show(
        truncate=False
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the raw table's small files within each load day but the latest."""
    print(f"merged {upkeep.compact_small_files(_get_raw_zone(spark, args))} days")


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the listed vehicles or periods from the raw table and the star."""
    upkeep.erase_entities(
        spark.read.text(args.ids).toDF("id"),
        _get_raw_zone(spark, args),
        _get_warehouse(spark, args),
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the new raw batches into the keyed fact, which takes late events and stores none twice."""
    batches = merge_new_batches(
        _get_raw_zone(spark, args), KeyedFact(spark, f"{args.home}/keyed_warehouse")
    )
    print(f"merged {len(batches)} batches")


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data tests. The exit status is 1 if any fails."""
    warehouse = _get_warehouse(spark, args)
    passed = warehouse.test(_get_raw_zone(spark, args).read())
    results = warehouse.test_results.read().orderBy("passed", "model", "column_name")
    results.show(results.count(), truncate=False)
    return 0 if passed else 1


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, build, test, and report the average distance per operating period."""
    run_distance_report(
        spark, FolderBucket(spark, args.bucket), args.home, args.now
    ).show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job: 'ingest' feeds the raw table from event files, and the others follow that table."""
    zone = _get_raw_zone(spark, args)
    if args.job == "ingest" and not args.inbox:
        raise SystemExit(
            "ingest needs --inbox, the folder that the event files arrive in"
        )
    job = _STREAM_JOBS[args.job](
        spark, zone.path if args.job == "ingest" else f"{args.home}/streams/{args.job}"
    )
    job.start(
        args.inbox or zone.table.folder.path, args.files_per_batch, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _get_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, f"{args.home}/lake")


def _get_raw_zone(spark: SparkSession, args: argparse.Namespace) -> load.RawZone:
    return load.RawZone(spark, f"{args.home}/raw")


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, f"{args.home}/warehouse")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetloom")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "bucket": {"required": True, "help": "folder that the event files arrive in"},
        "home": {
            "required": True,
            "help": "folder that holds the job's files and tables",
        },
        "now": {
            "type": utc,
            "default": datetime.now(UTC),
            "help": "time of the run; give it again to resume the run",
        },
    }

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        for option in options:
            added.add_argument(f"--{option}", **shared[option])
        return added

    copy = add(_copy, "bucket", "home", "now")
    copy.add_argument("--suffix", default=".json", help="ending of the keys to copy")
    copy.add_argument(
        "--last-hour",
        action="store_true",
        help="copy only the files modified in the last hour",
    )

    loading = add(_load, "bucket", "home", "now")
    loading.add_argument(
        "--all-fields",
        action="store_true",
        help="keep every undeclared JSON field in a map column",
    )
    loading.add_argument(
        "--column",
        nargs=2,
        action="append",
        metavar=("PATH", "TYPE"),
        help="give one a column too",
    )
    selection = loading.add_mutually_exclusive_group()
    selection.add_argument(
        "--unseen",
        action="store_true",
        help="take every file not loaded yet, not the last hour's",
    )
    selection.add_argument(
        "--keys", help="text file that lists the object keys to load"
    )

    add(_sync, "bucket", "home")
    add(_recent, "home", "now")

    build = add(_build, "home")
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="build the fact anew, with its late events",
    )
    build.add_argument(
        "--database", help="also register the tables in this catalog database"
    )
    build.add_argument(
        "--calendar-start",
        type=date.fromisoformat,
        default=CALENDAR_START,
        help="first day",
    )
    build.add_argument(
        "--calendar-end",
        type=date.fromisoformat,
        default=CALENDAR_END,
        help="day after the last",
    )

    add(_cycle, "bucket", "home", "now")
    add(_compact, "home")
    add(_erase, "home").add_argument(
        "--ids", required=True, help="text file that lists the ids to erase"
    )
    add(_merge, "home")
    add(_test, "home")
    add(_report, "bucket", "home", "now")

    stream = add(_stream, "home")
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--inbox",
        help="folder to watch: event files for ingest, else Parquet files of raw rows",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = add(_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--output",
        help="new folder to write the result to; without it, the first rows are shown",
    )
    return parser
