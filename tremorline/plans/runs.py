"""Scheduler entry points for the daily run, the weekly run and date-range backfills."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql.functions import col, current_timestamp, explode, lit

from tremorline import schemas
from tremorline.concurrency import map_concurrently
from tremorline.functions.dates import DateRange, Dates, DateSpans
from tremorline.plans import loads
from tremorline.plans.loads import LoadReport
from tremorline.schemas import DATE, STRING, TIMESTAMP, TableSpec
from tremorline.sources import services
from tremorline.storage.warehouse import Table, Warehouse, distinct_values

logger = logging.getLogger(__name__)

RUN_LOG = TableSpec(
    "run_log", {"task": STRING, "run_date": DATE, "finished_at": TIMESTAMP}
)

# Logged for a run date once all of its daily tasks have succeeded.
RUN_COMPLETE = "run_complete"

Load = Callable[[Warehouse, Warehouse, Dates], LoadReport]


@dataclass(frozen=True)
class DailyTask:
    """A daily load task. The daily run calls ``load``; ``reload`` overwrites run dates and is idempotent."""

    name: str
    target: TableSpec
    load: Load
    reload: Load

    @property
    def start_mark(self) -> str:
        """The run log marker recorded before a backfill writes a run date."""
        return f"{self.name}_started"


DAILY_TASKS = (
    DailyTask(
        "conflicts", schemas.RAW_CONFLICTS, loads.load_conflicts, loads.load_conflicts
    ),
    DailyTask("prices", schemas.RAW_PRICES, loads.PRICES.append, loads.PRICES.replace),
    DailyTask(
        "disasters",
        schemas.RAW_DISASTERS,
        loads.DISASTERS.append,
        loads.DISASTERS.replace,
    ),
    DailyTask(
        "weather", schemas.RAW_WEATHER, loads.WEATHER.append, loads.WEATHER.replace
    ),
    DailyTask("energy", schemas.RAW_ENERGY, loads.ENERGY.append, loads.ENERGY.replace),
)


@dataclass(frozen=True)
class RetryPolicy:
    """The number of retries for a failed task and the delay between attempts."""

    retries: int = 2
    delay: timedelta = timedelta(minutes=5)

    def run(self, name: str, load_fn: Callable[[], LoadReport]) -> LoadReport:
        """Call ``load_fn``, retrying on failure. Raise the last error if every attempt fails."""
        for _ in range(self.retries):
            try:
                return load_fn()
            except Exception:
                logger.exception("task %s failed; trying again in %s", name, self.delay)
                time.sleep(self.delay.total_seconds())
        return load_fn()


class RunLog:
    """A persistent log of the tasks completed for each run date, stored in the warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.open(RUN_LOG)
        self._table.create()

    def finished(self, dates: DateRange) -> set[tuple[str, date]]:
        entries = (
            self._table.read()
            .filter(dates.contains("run_date"))
            .select("task", "run_date")
        )
        return set(map(tuple, entries.distinct().collect()))

    def record(self, tasks: Sequence[str], dates: Dates) -> None:
        entries = dates.to_frame(self._table.spark, "run_date").withColumn(
            "task", explode(lit(list(tasks)))
        )
        self._table.append(entries.withColumn("finished_at", current_timestamp()))


def run_daily(
    inputs: Warehouse,
    warehouse: Warehouse,
    run_date: date,
    retry: RetryPolicy = RetryPolicy(),
    tasks: Sequence[DailyTask] = DAILY_TASKS,
) -> dict[str, LoadReport]:
    """Run the daily loads concurrently and return each task's report.

    A task that exhausts its retries is reported as failed and does not stop the others. The run date
    is logged as complete once all five tasks have succeeded, so a failed task can be rerun on its own.
    """
    dates = DateRange.single(run_date)

    def run_task(task: DailyTask) -> LoadReport:
        return _run_isolated(
            task.name,
            warehouse.table(task.target),
            partial(task.load, inputs, warehouse, dates),
            retry,
        )

    reports = dict(
        zip(
            (task.name for task in tasks),
            map_concurrently(warehouse.spark, run_task, tasks),
        )
    )
    succeeded = [
        name for name, report in reports.items() if report.status != loads.FAILED
    ]
    if succeeded:
        run_log = RunLog(warehouse)
        remaining = {
            (task.name, run_date) for task in DAILY_TASKS if task.name not in succeeded
        }
        is_complete = not remaining or remaining <= run_log.finished(dates)
        run_log.record([*succeeded, RUN_COMPLETE] if is_complete else succeeded, dates)
    return reports


def run_weekly(
    inputs: Warehouse,
    warehouse: Warehouse,
    run_date: date,
    retry: RetryPolicy = RetryPolicy(),
) -> LoadReport:
    """Refresh the country table, keeping the last good snapshot if the country list failed."""
    return retry.run(
        "countries", partial(loads.load_countries, inputs, warehouse, run_date)
    )


def catch_up(
    inputs: Warehouse,
    warehouse: Warehouse,
    dates: DateRange,
    retry: RetryPolicy = RetryPolicy(),
    days_per_job: int = 31,
    on_written: Callable[[LoadReport], None] | None = None,
    repeat_empty: bool = False,
) -> list[LoadReport]:
    """Backfill each daily table's missing run dates in batches, leaving already loaded dates unchanged.

    Each write is logged on start and on completion; ``on_written`` is called just before completion is logged. Only
    dates that were started but not completed are rewritten, so a restart neither duplicates nor loses rows. Dates
    that completed with no rows are retried only if ``repeat_empty`` is set. A failed task does not stop the others.

    Short gaps are batched into one Spark job to share a single input scan. Each gap still gets its own report.
    """
    run_log = RunLog(warehouse)
    log_entries = run_log.finished(dates)
    reports = []
    failed_days = set()
    for task in DAILY_TASKS:
        table = warehouse.table(task.target)
        table.create()
        finished, started = (
            {day for name, day in log_entries if name == marker}
            for marker in (task.name, task.start_mark)
        )
        candidate_days = (
            set(dates.days()) if repeat_empty else set(dates.days()) - finished
        )
        with table.row_counts(candidate_days) as counts:
            loaded_days = set(distinct_values(counts, "pipeline_date")) - (
                started - finished
            )
        for gaps in _batch_date_ranges(
            _to_date_ranges(sorted(candidate_days - loaded_days), days_per_job),
            days_per_job,
        ):
            run_log.record([task.start_mark], gaps)
            written_spans = []
            for span, report in zip(
                gaps.spans,
                _backfill_gaps(task, inputs, warehouse, gaps, retry),
                strict=True,
            ):
                reports.append(report)
                if report.status == loads.FAILED:
                    failed_days.update(span.days())
                    continue
                if on_written:
                    on_written(report)
                written_spans.append(span)
            if written_spans:
                run_log.record([task.name], DateSpans(tuple(written_spans)))
    completed_days = (
        day
        for day in dates.days()
        if day not in failed_days and (RUN_COMPLETE, day) not in log_entries
    )
    for span in _to_date_ranges(completed_days, len(dates.days())):
        run_log.record([RUN_COMPLETE], span)
    return reports


def get_weekly_run_dates(
    inputs: Warehouse, dates: DateRange | None = None
) -> list[date]:
    """Return the sorted run dates that have a landed response from a weekly service."""
    responses = loads.read_landed_responses(inputs, dates)
    return distinct_values(
        responses.filter(
            col("source").isin(services.COUNTRIES_SOURCE, services.INDICATORS_SOURCE)
        ),
        "ds",
    )


def catch_up_weekly(
    inputs: Warehouse,
    warehouse: Warehouse,
    dates: DateRange,
    retry: RetryPolicy = RetryPolicy(),
) -> list[LoadReport]:
    """Run the weekly load for each landed week in ``dates`` that is not older than the stored snapshot."""
    table = warehouse.open(schemas.RAW_COUNTRIES)
    table.create()
    snapshot_date = max(
        distinct_values(table.read(), "pipeline_date"), default=date.min
    )
    run_dates = [
        day for day in get_weekly_run_dates(inputs, dates) if day >= snapshot_date
    ]
    load_fns = (
        partial(loads.load_countries, inputs, warehouse, day) for day in run_dates
    )
    return [_run_isolated("countries", table, load_fn, retry) for load_fn in load_fns]


def _backfill_gaps(
    task: DailyTask,
    inputs: Warehouse,
    warehouse: Warehouse,
    gaps: DateSpans,
    retry: RetryPolicy,
) -> Sequence[LoadReport]:
    """Load the gaps and return one report each. If the batch fails, load them separately to isolate the failure."""
    reload = partial(task.reload, inputs, warehouse)
    if len(gaps.spans) > 1:
        try:
            return reload(gaps).parts
        except Exception:
            logger.exception("task %s failed; trying its gaps one by one", task.name)
    return [
        _run_isolated(
            task.name, warehouse.table(task.target), partial(reload, span), retry
        )
        for span in gaps.spans
    ]


def _run_isolated(
    name: str, table: Table, load_fn: Callable[[], LoadReport], retry: RetryPolicy
) -> LoadReport:
    """Run ``load_fn`` and return its report, or a failed report once the retries are exhausted."""
    try:
        return retry.run(name, load_fn)
    except Exception:
        logger.exception("task %s failed", name)
        return LoadReport(table, loads.FAILED)


def _batch_date_ranges(
    spans: Iterable[DateRange], max_days: int
) -> Iterator[DateSpans]:
    """Group spans into batches of at most ``max_days`` days, without reordering or splitting them."""
    batch: list[DateRange] = []
    for span in spans:
        if batch and len(DateSpans((*batch, span)).days()) > max_days:
            yield DateSpans(tuple(batch))
            batch = []
        batch.append(span)
    if batch:
        yield DateSpans(tuple(batch))


def _to_date_ranges(days: Iterable[date], max_days: int) -> Iterator[DateRange]:
    """Collapse ascending dates into contiguous ranges of at most ``max_days`` days."""
    span: list[date] = []
    for day in days:
        if span and (len(span) == max_days or day - span[-1] > timedelta(1)):
            yield DateRange(span[0], span[-1])
            span = []
        span.append(day)
    if span:
        yield DateRange(span[0], span[-1])
