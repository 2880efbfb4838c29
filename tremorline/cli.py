"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tremorline import catalog
from tremorline.functions.dates import DateRange
from tremorline.plans import ingest, loads, maintenance, runs
from tremorline.plans.refresh import refresh_warehouse
from tremorline.plans.staging import build_staging, register_staging
from tremorline.plans.watch_lists import create_watch_lists
from tremorline.reports import publishing
from tremorline.session import build_session
from tremorline.storage.warehouse import TableError, Warehouse
from tremorline.streaming import events, responses

STREAMING_JOBS = {
    job.name: job
    for job in (
        events.CONFLICT_INGEST_JOB,
        events.HOTSPOT_WINDOWS_JOB,
        responses.RESPONSE_LOADS_JOB,
        responses.LATEST_PRICES_JOB,
        responses.ALERT_ESCALATIONS_JOB,
        responses.ENERGY_FALLBACK_JOB,
    )
}

ARGUMENTS = {
    "--inputs": {"required": True, "help": "folder with the feeds and the watch lists"},
    "--warehouse": {
        "required": True,
        "help": "folder with the raw and reporting tables",
    },
    "--tables": {
        "required": True,
        "help": "folder with all tables that the query reads",
    },
    "--files": {"required": True, "help": "folder in which the files arrive"},
    "--date": {
        "type": date.fromisoformat,
        "help": "the run date; yesterday in UTC by default",
    },
    "--first": {"type": date.fromisoformat, "required": True, "help": "the first date"},
    "--last": {"type": date.fromisoformat, "required": True, "help": "the last date"},
    "--arrived": {
        "type": DateRange.fromisoformat,
        "metavar": "FIRST..LAST",
        "help": "by default the whole feed",
    },
    "--task": {
        "action": "append",
        "choices": [task.name for task in runs.DAILY_TASKS],
        "help": "run only these",
    },
    "--retry-minutes": {
        "type": float,
        "default": 5,
        "help": "pause before a failed task is tried again",
    },
    "--interval": {
        "help": 'keep looking for files, such as "5 minutes"; by default stop when done'
    },
    "--sql": {"help": "a statement to run over the raw tables and staging views"},
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a date, a time, or a range as FIRST..LAST",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; by default its first rows are shown"
    },
    "stream": {"choices": STREAMING_JOBS},
    "query": {"choices": catalog.discover_queries(), "metavar": "NAME"},
}


class CommandError(Exception):
    """Raised when a command fails or only partially completes."""


class Call:
    """The Spark session and parsed arguments of a CLI invocation, converted to the types the jobs expect."""

    def __init__(self, args: Namespace):
        self.args = args

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.args.local_cores)

    @property
    def inputs(self) -> Warehouse:
        return Warehouse(self.spark, self.args.inputs)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def run_date(self) -> date:
        return self.args.date or datetime.now(timezone.utc).date() - timedelta(1)

    @property
    def dates(self) -> DateRange:
        return DateRange(self.args.first, self.args.last)

    @property
    def retry(self) -> runs.RetryPolicy:
        return runs.RetryPolicy(delay=timedelta(minutes=self.args.retry_minutes))

    def deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(truncate=40)


def _report_load_results(reports: Iterable[loads.LoadReport]) -> None:
    failed_tables = []
    for report in reports:
        print(f"{report}; {report.table_rows()} rows in the table")
        if report.status in (loads.FAILED, loads.REFUSED):
            failed_tables.append(report.table.spec.name)
    if failed_tables:
        raise CommandError(f"not loaded: {', '.join(failed_tables)}")


def _show_totals(summary_df: DataFrame, group_col: str) -> None:
    summary_df.groupBy(group_col).sum().orderBy(group_col).show()


def init(call: Call) -> None:
    """Create the default watch lists if they do not exist."""
    print("created:", ", ".join(create_watch_lists(call.inputs)) or "nothing")


def ingest_responses(call: Call) -> None:
    """Load landed response files into the landing table."""
    ingest.ingest_landing_files(call.args.files, call.inputs, call.dates)
    _show_totals(
        ingest.summarize_landing(call.inputs).filter(call.dates.contains("ds")),
        "source",
    )


def ingest_events(call: Call) -> None:
    """Load event export files into the feed table."""
    ingest.ingest_event_files(call.args.files, call.inputs, call.dates)
    _show_totals(
        ingest.summarize_event_ingest(call.inputs).filter(
            call.dates.contains("arrival_date")
        ),
        "outcome",
    )


def daily(call: Call) -> None:
    """Run the five daily loads for one run date."""
    tasks = [
        task
        for task in runs.DAILY_TASKS
        if not call.args.task or task.name in call.args.task
    ]
    _report_load_results(
        runs.run_daily(
            call.inputs, call.warehouse, call.run_date, call.retry, tasks
        ).values()
    )


def weekly(call: Call) -> None:
    """Refresh the country table."""
    _report_load_results(
        [runs.run_weekly(call.inputs, call.warehouse, call.run_date, call.retry)]
    )


def catch_up(call: Call) -> None:
    """Backfill missing daily loads for a range of run dates; safe to restart."""
    _report_load_results(
        runs.catch_up(call.inputs, call.warehouse, call.dates, call.retry)
    )


def refresh(call: Call) -> None:
    """Backfill missing run dates in the raw tables, then publish the staging views and reporting tables."""
    _report_load_results(
        refresh_warehouse(call.inputs, call.warehouse, call.dates, call.retry)
    )


def reload_conflicts(call: Call) -> None:
    """Reload run dates of the conflict table and refresh the affected country-days."""
    publishing.reload_and_refresh(call.inputs, call.warehouse, call.dates)


def merge_conflicts(call: Call) -> None:
    """Upsert late-arriving and updated events into the conflict table."""
    maintenance.merge_conflicts(call.inputs, call.warehouse, call.args.arrived).groupBy(
        "merge_action"
    ).count().show()


def replace_prices(call: Call) -> None:
    """Reload run dates of the price table from the latest response to each request."""
    maintenance.replace_prices(call.inputs, call.warehouse, call.dates)


def compact_weather(call: Call) -> None:
    """Deduplicate the readings in the weather table."""
    maintenance.compact_weather(call.warehouse)


def quarantine(call: Call) -> None:
    """Copy responses that cannot be decoded to the quarantine table."""
    ingest.quarantine_responses(call.inputs, call.warehouse, call.dates)


def publish(call: Call) -> None:
    """Rebuild the three reporting tables."""
    print("published:", ", ".join(publishing.publish_marts(call.warehouse)))


def register(call: Call) -> None:
    """Register the raw tables and staging views in the Spark catalog, where they reflect subsequent loads."""
    print("registered:", ", ".join(register_staging(call.warehouse)))


def staging(call: Call) -> None:
    """Publish the staging views, then count their rows or run a SQL statement against them."""
    row_counts_df = build_staging(call.warehouse)
    call.deliver(call.spark.sql(call.args.sql) if call.args.sql else row_counts_df)


def stream(call: Call) -> None:
    """Run a streaming job on incoming Parquet files."""
    job = STREAMING_JOBS[call.args.stream]
    job.start(
        call.args.files, call.inputs, call.warehouse, call.args.interval
    ).awaitTermination()


def queries(call: Call) -> None:
    """List the available queries."""
    for name, query_fn in catalog.discover_queries().items():
        options_usage = "".join(
            f" [--set {option}=...]" for option in _get_query_options(query_fn)
        )
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}{options_usage}")


def query(call: Call) -> None:
    """Run a query by name, without changing any table."""
    query_fn = catalog.discover_queries()[call.args.query]
    option_types = _get_query_options(query_fn)
    overrides = {}
    for name, _, raw_value in (
        setting.partition("=") for setting in call.args.set or ()
    ):
        if name not in option_types:
            raise CommandError(f"{call.args.query} has no option {name}")
        overrides[name] = option_types[name].fromisoformat(raw_value)
    call.deliver(query_fn(call.spark, call.args.tables, **overrides))


def _get_query_options(query_fn: Callable[..., DataFrame]) -> dict[str, type]:
    """Map each optional query parameter to the type of its default value."""
    parameters = inspect.signature(query_fn).parameters.values()
    return {
        param.name: type(param.default)
        for param in parameters
        if param.default is not param.empty
    }


_FOLDER_ARGS = ("--inputs", "--warehouse")
_DATE_RANGE_ARGS = ("--first", "--last")

COMMANDS: dict[Callable[[Call], None], tuple[str, ...]] = {
    init: ("--inputs",),
    ingest_responses: ("--files", "--inputs", *_DATE_RANGE_ARGS),
    ingest_events: ("--files", "--inputs", *_DATE_RANGE_ARGS),
    daily: (*_FOLDER_ARGS, "--date", "--task", "--retry-minutes"),
    weekly: (*_FOLDER_ARGS, "--date", "--retry-minutes"),
    catch_up: (*_FOLDER_ARGS, *_DATE_RANGE_ARGS, "--retry-minutes"),
    refresh: (*_FOLDER_ARGS, *_DATE_RANGE_ARGS, "--retry-minutes"),
    reload_conflicts: (*_FOLDER_ARGS, *_DATE_RANGE_ARGS),
    merge_conflicts: (*_FOLDER_ARGS, "--arrived"),
    replace_prices: (*_FOLDER_ARGS, *_DATE_RANGE_ARGS),
    compact_weather: ("--warehouse",),
    quarantine: (*_FOLDER_ARGS, *_DATE_RANGE_ARGS),
    publish: ("--warehouse",),
    register: ("--warehouse",),
    staging: ("--warehouse", "--sql", "--output"),
    stream: ("stream", "--files", *_FOLDER_ARGS, "--interval"),
    queries: (),
    query: ("query", "--tables", "--set", "--output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tremorline")
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit points",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a table is missing or a load failed or was refused."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "first" in args and args.last < args.first:
        parser.error("--last lies before --first")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        args.command(Call(args))
    except (CommandError, TableError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    return 0
