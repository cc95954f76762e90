"""Build, update and query a climate data lake."""

import argparse
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.filesystem import AnyPath, Location
from isotherm.lake import Lake
from isotherm.loads import (
    analysis_run,
    disasters,
    energy,
    policies,
    stored_views,
    temperature,
    whole_lake,
)
from isotherm.plans.views import register_views
from isotherm.reports import discover_reports
from isotherm.session import build_session
from isotherm.sinks.keyed import COMPACTION_INTERVAL
from isotherm.sinks.partitioned import JOURNAL_DIR
from isotherm.sources.change_feed import (
    LiveFeed,
    Position,
    Store,
    parse_sequence_number,
    parse_position,
)
from isotherm.sources.databases import Connection
from isotherm.sources.export_files import read_export
from isotherm.sources.landing import FILES_PER_BATCH, read_file_stream
from isotherm.sources.policy_file import read_policy_file
from isotherm.sources.text_files import read_lines, read_numbered_lines
from isotherm.streaming import summaries
from isotherm.streaming.energy_appends import append_changes
from isotherm.streaming.energy_revisions import REVISIONS_VIEW, LargeRevisions
from isotherm.streaming.energy_state import (
    DOCUMENTS_VIEW,
    CurrentDocuments,
    RegionTotals,
)
from isotherm.streaming.job import POLL_SECONDS, ProgressLogger, StreamJob
from isotherm.streaming.policies import STORE_VIEW, upsert_policies


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, os.path.expandvars(value)


_KEY_VALUE_OPTIONS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder to write"},
    "snapshot": {"help": "file or folder of energy documents"},
    "feed": {"help": "folder of landed changes, or the URL of the live database"},
    "store": {"help": "folder of the policy store"},
    "rejects": {"help": "folder for the skipped records"},
    "connector": {"help": "Spark source format, such as jdbc"},
    "table": {"help": "name of a table in the lake"},
    "statement": {"help": "Spark SQL"},
    "report": {
        "choices": sorted(discover_reports()),
        "metavar": "report",
        "help": "see `reports`",
    },
    "--format": {
        "default": "parquet",
        "help": "format of the input files (default: parquet)",
    },
    "--export-at": {
        "type": parse_position,
        "help": "the snapshot is an export at this position",
    },
    "--option": {
        **_KEY_VALUE_OPTIONS,
        "help": "option of the source; $NAME is read from the environment",
    },
    "--rename": {
        **_KEY_VALUE_OPTIONS,
        "help": "give a source table another name in the lake",
    },
    "--set": {**_KEY_VALUE_OPTIONS, "help": "parameter of the report"},
    "--tables": {"nargs": "+", "help": "tables to copy, in place of the usual ones"},
    "--view": {"help": "name of the lake's view of the current rows"},
    "--raw": {"help": "read this folder of raw tables and not the lake"},
    "--rows": {"type": int, "default": 20, "help": "number of rows to show"},
    "--save": {
        "help": "write the whole result to this new Parquet folder and show nothing"
    },
    "--save-table": {
        "help": "write the whole result to this table of the lake and show nothing"
    },
    "--in-place": {
        "action": "store_true",
        "help": "rewrite the table and make no second one",
    },
    "--keep-copies": {
        "action": "store_true",
        "help": "append a change as often as it lands",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when all that has arrived is processed",
    },
    "--poll-seconds": {
        "type": float,
        "default": POLL_SECONDS,
        "help": "pause between polls",
    },
    "--fold-every": {
        "type": int,
        "default": COMPACTION_INTERVAL,
        "help": "batches between folds",
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "size of a batch",
    },
}
_RESULT_ARGUMENTS = ("--rows", "--save", "--save-table")
_STREAM_ARGUMENTS = (
    "--format",
    "--files-per-batch",
    "--poll-seconds",
    "--fold-every",
    "--once",
)

Command = Callable[[SparkSession, Namespace], DataFrame | StreamJob | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _command(*arguments: str) -> Callable[[Command], Command]:
    """Register a subcommand. The CLI shows a returned DataFrame or runs a returned stream job."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = arguments
        return function

    return register


def _open_lake(spark: SparkSession, given: Namespace) -> Lake:
    return Lake(spark, given.database, given.location)


def _read_snapshot(spark: SparkSession, given: Namespace) -> DataFrame:
    if given.export_at is None:
        return spark.read.load(given.snapshot, given.format, schemas.ENERGY_DOCS)
    watermark = F.lit(parse_sequence_number(given.export_at))
    return read_export(spark, given.snapshot).withColumn("update_seq", watermark)


def _build_change_feed_job(
    spark: SparkSession,
    given: Namespace,
    build_job: Callable[[DataFrame], StreamJob],
    table_path: AnyPath,
    since: Position = 0,
) -> StreamJob:
    """Build a job over landed changes, or a live feed staged in the journal under `table_path`."""
    files_per_batch = given.files_per_batch
    if not given.feed.startswith(("http://", "https://")):
        return build_job(
            read_file_stream(
                spark, given.feed, schemas.ENERGY_CHANGES, given.format, files_per_batch
            )
        )
    store = Store({**dict(given.option), "url": given.feed})
    poller = LiveFeed(
        spark, store, Location.of(spark, table_path) / JOURNAL_DIR / "feed", since
    )
    return build_job(poller.changes(files_per_batch)).fed_by(poller)


def _build_job_from_snapshot(
    spark: SparkSession, given: Namespace, target: CurrentDocuments | RegionTotals
) -> StreamJob:
    build_job = partial(target.follow, _read_snapshot(spark, given))
    # Only the first run's snapshot seeds the table, so the feed may only skip to that position.
    position_file = Location.of(spark, given.output) / JOURNAL_DIR / "first_position"
    if not position_file.exists():
        position_file.write_text(str(given.export_at or 0))
    return _build_change_feed_job(
        spark, given, build_job, given.output, parse_position(position_file.read_text())
    )


def _read_input_stream(spark: SparkSession, given: Namespace, schema: str) -> DataFrame:
    return read_file_stream(
        spark, given.input, schema, given.format, given.files_per_batch
    )


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value


@_command("input", "output")
def yearly_mean(spark, given):
    """Aggregate text files of daily temperatures into a new CSV folder of yearly means."""
    temperature.average_by_year(spark, given.input, given.output)


@_command("input", *_RESULT_ARGUMENTS)
def register_means(spark, given):
    """Register a table over a CSV folder of yearly means."""
    return temperature.register_mean_files(_open_lake(spark, given), given.input)


@_command("input")
def load_temperatures(spark, given):
    """Refresh the lake's yearly means and readings from text files."""
    lake = _open_lake(spark, given)
    temperature.load_yearly_means(lake, read_lines(spark, given.input))
    temperature.load_readings(lake, read_numbered_lines(spark, given.input))


@_command("snapshot", "--format", "--export-at")
def load_snapshot(spark, given):
    """Append a snapshot of energy documents to the lake and save its feed position."""
    token = given.export_at if isinstance(given.export_at, str) else None
    energy.load_snapshot(_open_lake(spark, given), _read_snapshot(spark, given), token)


@_command("snapshot", "--format", "--export-at")
def merge_snapshot(spark, given):
    """Upsert a snapshot into the lake's energy table by country and year."""
    energy.merge_snapshot(_open_lake(spark, given), _read_snapshot(spark, given))


@_command("--in-place")
def compact_energy(spark, given):
    """Compact the energy table, removing duplicate and empty rows."""
    lake = _open_lake(spark, given)
    if given.in_place:
        energy.compact_in_place(lake)
    else:
        energy.compact(lake, lake.energy)


@_command("snapshot", "input", "--format", "--export-at")
def quarantine(spark, given):
    """Quarantine invalid documents from a snapshot and from landed changes."""
    changes = spark.read.load(given.input, given.format, schemas.ENERGY_CHANGES)
    energy.quarantine(_open_lake(spark, given), _read_snapshot(spark, given), changes)


@_command("input", "store", *_RESULT_ARGUMENTS)
def import_policies(spark, given):
    """Upsert a CSV file of policies into the store and return the rejected records."""
    store = policies.policy_store(spark, given.store)
    return policies.import_policies(read_policy_file(spark, given.input), store)


@_command("input", "store", "rejects", *_RESULT_ARGUMENTS)
def audit_policies(spark, given):
    """Dry-run a policy import and report the outcome for each record."""
    existing_policies = policies.policy_store(spark, given.store).read()
    return policies.audit_import(
        read_policy_file(spark, given.input), existing_policies, given.rejects
    )


@_command("connector", "output", "--option")
def export_policies(spark, given):
    """Export a policy store to a Parquet folder and register it as the lake's policy table."""
    store = Connection(given.connector, dict(given.option))
    policies.export_policies(_open_lake(spark, given), store, given.output)


@_command("connector", "--option", "--tables", "--rename")
def copy_database(spark, given):
    """Refresh the lake's copies of the disaster database's tables."""
    database = Connection(given.connector, dict(given.option))
    disasters.copy_database(
        _open_lake(spark, given), database, given.tables, dict(given.rename)
    )


@_command("input", *_RESULT_ARGUMENTS)
def build_lake(spark, given):
    """Build the entire lake from a folder of raw tables and return both final reports."""
    whole_lake.build_lake(_open_lake(spark, given), given.input)
    return whole_lake.final_reports(spark)


@_command()
def store_views(spark, given):
    """Create the four permanent views in the lake's catalog so other sessions can query them."""
    stored_views.store_views(_open_lake(spark, given))


@_command("input", *_RESULT_ARGUMENTS)
def run_analyses(spark, given):
    """Publish the eight analyses as tables, with temperatures from a folder of yearly means."""
    return analysis_run.run_analyses(_open_lake(spark, given), given.input)


@_command("feed", "--option", "--keep-copies", *_STREAM_ARGUMENTS)
def follow_changes(spark, given):
    """Append the changes made since the loaded snapshot to the lake."""
    lake = _open_lake(spark, given)
    build_job = partial(append_changes, lake, keep_copies=given.keep_copies)
    table = lake.energy_table()
    return _build_change_feed_job(
        spark, given, build_job, table.folder, energy.get_saved_position(table)
    )


@_command(
    "snapshot",
    "feed",
    "output",
    "--export-at",
    "--option",
    "--view",
    *_STREAM_ARGUMENTS,
)
def follow_documents(spark, given):
    """Maintain a table of the current energy documents."""
    documents = CurrentDocuments(spark, given.output)
    documents.table.publish(_open_lake(spark, given), given.view or DOCUMENTS_VIEW)
    return _build_job_from_snapshot(spark, given, documents)


@_command("snapshot", "feed", "output", "--export-at", "--option", *_STREAM_ARGUMENTS)
def follow_totals(spark, given):
    """Maintain a table of energy totals per continent and year."""
    return _build_job_from_snapshot(spark, given, RegionTotals(spark, given.output))


@_command("feed", "output", "--option", "--view", *_STREAM_ARGUMENTS)
def follow_revisions(spark, given):
    """Maintain a table of revisions that change emissions by more than five percent."""
    revisions = LargeRevisions(spark, given.output)
    revisions.table.publish(_open_lake(spark, given), given.view or REVISIONS_VIEW)
    return _build_change_feed_job(spark, given, revisions.follow, given.output)


@_command("input", "output", *_STREAM_ARGUMENTS)
def follow_yearly_means(spark, given):
    """Maintain a table of yearly mean temperatures."""
    return summaries.yearly_means(
        _read_input_stream(spark, given, "line string"), given.output
    ).job


@_command("input", "output", *_STREAM_ARGUMENTS)
def follow_weeks(spark, given):
    """Maintain a table of temperatures per country and week."""
    return summaries.weekly_temperatures(
        _read_input_stream(spark, given, "line string"), given.output
    ).job


@_command("input", "output", *_STREAM_ARGUMENTS)
def follow_disasters(spark, given):
    """Maintain a table of disaster counts, enriched with names from the lake's lookup tables."""
    events = _read_input_stream(spark, given, schemas.DISASTER)
    return summaries.disaster_counts(events, _open_lake(spark, given), given.output).job


@_command("input", "store", "rejects", "--view", *_STREAM_ARGUMENTS)
def follow_policies(spark, given):
    """Upsert numbered policy records into the store as they arrive."""
    store = policies.policy_store(spark, given.store)
    store.publish(_open_lake(spark, given), given.view or STORE_VIEW)
    return upsert_policies(
        _read_input_stream(spark, given, schemas.POLICY_RECORDS), store, given.rejects
    )


@_command("report", "--raw", "--set", *_RESULT_ARGUMENTS)
def report(spark, given):
    """Run an analysis or a model."""
    parameters = {name: _parse_json_or_text(value) for name, value in given.set}
    return discover_reports()[given.report](
        spark, given.raw or _open_lake(spark, given), **parameters
    )


@_command()
def reports(spark, given):
    """List the analyses and models."""
    for name, function in sorted(discover_reports().items()):
        print(f"{name}: {function.__doc__.splitlines()[0]}")


@_command("table")
def preview(spark, given):
    """Show ten rows of a table."""
    _open_lake(spark, given).preview(given.table).show(truncate=60)


@_command("statement", *_RESULT_ARGUMENTS)
def sql(spark, given):
    """Run SQL over the lake's tables and views."""
    lake = _open_lake(spark, given)
    register_views(spark, lake)
    lake.use()
    return spark.sql(given.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="isotherm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument("--database", default="climate", help="the lake's database")
    parser.add_argument(
        "--location", help="the lake's folder, when the database is created"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function, arguments in _COMMANDS.items():
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=function)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _run_stream_job(spark: SparkSession, job: StreamJob, given: Namespace) -> None:
    if job.table:
        job.table.fold_every = given.fold_every
    spark.streams.addListener(listener := ProgressLogger())
    try:
        if given.once:
            job.catch_up()
        else:
            job.run(given.poll_seconds)
    finally:
        spark.streams.removeListener(listener)
    if job.table:
        job.table.fold()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("isotherm").setLevel(logging.INFO)
    spark = build_session(args.master, args.hive)
    match args.run(spark, args):
        case StreamJob() as job:
            _run_stream_job(spark, job, args)
        case DataFrame() as df if args.save:
            df.write.parquet(args.save)
        case DataFrame() as df if args.save_table:
            _open_lake(spark, args).replace(args.save_table, df)
        case DataFrame() as df:
            df.show(args.rows, truncate=60)
