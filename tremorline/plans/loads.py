"""The six load jobs. Each reads from ``inputs``, writes one raw table in ``warehouse`` and returns a report."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull, when

from tremorline import schemas
from tremorline.functions.dates import DateRange, Dates
from tremorline.schemas import DATE, INT, LONG, STRING, TableSpec
from tremorline.sources import services
from tremorline.sources.countries import (
    build_country_snapshot,
    decode_country_list,
    decode_indicators,
)
from tremorline.sources.disasters import decode_disasters
from tremorline.sources.energy import decode_energy
from tremorline.sources.events import extract_conflicts
from tremorline.sources.feed_store import events_around
from tremorline.sources.prices import decode_prices
from tremorline.sources.responses import accepted
from tremorline.sources.weather import decode_weather
from tremorline.storage.warehouse import Table, Warehouse
from tremorline.storage.workspace import cached

logger = logging.getLogger(__name__)

SUCCESS = "success"
NO_DATA = "no_data"
REFUSED = "refused"
FAILED = "failed"


@dataclass(frozen=True)
class LoadReport:
    """The result of a load: rows written, accepted counts by source, and skipped counts by source and problem.

    If the load covers multiple date ranges, ``parts`` holds one report per range.
    """

    table: Table
    status: str
    records: int = 0
    found: Mapping[str, int] = field(default_factory=dict)
    skipped: Mapping[tuple[str, str], int] = field(default_factory=dict)
    parts: Sequence[LoadReport] = ()

    def table_rows(self) -> int:
        """Return the table's current row count. This opens every file, so it is computed only on demand."""
        return self.table.read().count() if self.table.location.exists() else 0

    def __str__(self) -> str:
        details = [f"{source}: {count}" for source, count in sorted(self.found.items())]
        details += [
            f"{source} {problem}: {count}"
            for (source, problem), count in sorted(self.skipped.items())
        ]
        return "; ".join(
            [
                f"{self.table.spec.name}: {self.status}",
                f"{self.records} records",
                *details,
            ]
        )


def get_skipped_table_spec(raw_spec: TableSpec) -> TableSpec:
    """Return the spec of a raw table's audit table, which lists responses and list elements that produced no row."""
    columns = {
        "response_id": LONG,
        "source": STRING,
        "request_key": STRING,
        "position": INT,
        "problem": STRING,
    }
    return TableSpec(f"{raw_spec.name}_skipped", {**columns, "ds": DATE}, ("ds",))


def read_landed_responses(inputs: Warehouse, dates: DateRange | None) -> DataFrame:
    """Read the responses for ``dates``, or all if None. For a partitioned table, list only the matching partitions."""
    table = inputs.table(schemas.API_RESPONSES)
    if dates is None:
        return table.read()
    return (
        table.read(dates.days())
        if table.partitions()
        else table.read().filter(dates.contains("ds"))
    )


def load_conflicts(
    inputs: Warehouse, warehouse: Warehouse, dates: Dates | None = None
) -> LoadReport:
    """Overwrite the conflict table's partitions for ``dates`` from the event feed, clearing any with no events.

    Without ``dates``, every date in the feed is loaded. Other partitions are left unchanged.
    """
    table = warehouse.open(schemas.RAW_CONFLICTS)
    conflicts = extract_conflicts(
        events_around(inputs, dates), inputs.read(schemas.TRACKED_COUNTRIES), dates
    )
    rows_written = table.replace(conflicts, dates.days() if dates else ())
    parts = ()
    if dates and len(dates.spans) > 1:
        with table.row_counts(dates.days()) as counts_df:
            counts = dict(counts_df.collect())
        parts = [
            LoadReport(table, SUCCESS, sum(counts.get(day, 0) for day in span.days()))
            for span in dates.spans
        ]
    return _log_report(LoadReport(table, SUCCESS, rows_written, parts=parts))


@dataclass(frozen=True)
class ResponseLoad:
    """A load job that decodes landed responses into a raw table, using ``watch_lists`` as lookup tables."""

    target: TableSpec
    decoder: Callable[..., DataFrame]
    watch_lists: tuple[TableSpec, ...] = ()

    def decode(self, responses: DataFrame, inputs: Warehouse) -> DataFrame:
        return self.decoder(responses, *map(inputs.read, self.watch_lists))

    def append(
        self, inputs: Warehouse, warehouse: Warehouse, dates: DateRange | None = None
    ) -> LoadReport:
        """Append the decoded rows for ``dates``, or for all responses if None. Rerunning creates duplicates."""
        table = warehouse.open(self.target)
        with cached(self._entries(inputs, dates)) as entries:
            report = self._account_for(entries, table, warehouse, dates)
            # Append last so that retrying after a failure does not duplicate rows.
            if report.records:
                table.append(accepted(entries, self.target.columns))
        return _log_report(report)

    def replace(
        self, inputs: Warehouse, warehouse: Warehouse, dates: Dates
    ) -> LoadReport:
        """Overwrite only the partitions in ``dates`` whose responses produce rows. Reruns are idempotent."""
        table = warehouse.open(self.target)
        with cached(self._entries(inputs, dates)) as entries:
            report = self._account_for(entries, table, warehouse, dates)
            if report.records:
                table.overwrite_partitions(accepted(entries, self.target.columns))
        return _log_report(report)

    def _entries(self, inputs: Warehouse, dates: Dates | None) -> DataFrame:
        entries = self.decode(read_landed_responses(inputs, dates), inputs)
        return entries.select(
            *{**self.target.columns, **get_skipped_table_spec(self.target).columns}
        )

    def _account_for(
        self,
        entries: DataFrame,
        table: Table,
        warehouse: Warehouse,
        dates: Dates | None,
    ) -> LoadReport:
        """Build a report from the entry counts, and overwrite the audit table's skipped entries for these dates."""
        counts = (
            entries.groupBy("ds", "source", "problem")
            .agg(F.count("*").alias("amount"))
            .collect()
        )
        parts = ()
        skipped_table = warehouse.open(get_skipped_table_spec(self.target))
        skipped_entries = entries.filter(isnotnull("problem")).select(
            *skipped_table.spec.columns
        )
        skipped_table.replace(
            skipped_entries, dates.days() if dates else skipped_table.partitions()
        )
        if dates and len(dates.spans) > 1:
            counts_by_span = (
                [row for row in counts if span.first <= row.ds <= span.last]
                for span in dates.spans
            )
            parts = [
                _build_load_report(table, span_counts) for span_counts in counts_by_span
            ]
        return _build_load_report(table, counts, parts)


PRICES = ResponseLoad(schemas.RAW_PRICES, decode_prices, (schemas.TRACKED_SERIES,))
DISASTERS = ResponseLoad(schemas.RAW_DISASTERS, decode_disasters)
WEATHER = ResponseLoad(
    schemas.RAW_WEATHER, decode_weather, (schemas.MONITORED_REGIONS,)
)
ENERGY = ResponseLoad(schemas.RAW_ENERGY, decode_energy, (schemas.TRACKED_SERIES,))


def load_countries(
    inputs: Warehouse, warehouse: Warehouse, run_date: date, force: bool = False
) -> LoadReport:
    """Overwrite the country table with the ``run_date`` snapshot. ``found`` counts distinct countries per source.

    If the country list failed, every country would become "Unknown", so the load is refused unless ``force`` is set.
    """
    table = warehouse.open(schemas.RAW_COUNTRIES)
    responses = read_landed_responses(inputs, DateRange.single(run_date))
    decoded = decode_country_list(responses).unionByName(
        decode_indicators(responses), allowMissingColumns=True
    )
    with cached(decoded) as entries:
        count = when(isnull("problem"), count_distinct("country_code")).otherwise(
            F.count("*")
        )
        found, skipped = _sum_entry_counts(
            entries.groupBy("source", "problem").agg(count.alias("amount")).collect()
        )
        if services.COUNTRIES_SOURCE not in found and not force:
            return _log_report(LoadReport(table, REFUSED, 0, found, skipped))
        countries = accepted(entries).filter(col("source") == services.COUNTRIES_SOURCE)
        indicators = accepted(entries).filter(
            col("source") == services.INDICATORS_SOURCE
        )
        table.rewrite(
            build_country_snapshot(
                inputs.read(schemas.TRACKED_COUNTRIES), countries, indicators, run_date
            )
        )
    return _log_report(LoadReport(table, SUCCESS, table.read().count(), found, skipped))


def _build_load_report(
    table: Table, counts: Iterable[Row], parts: Sequence[LoadReport] = ()
) -> LoadReport:
    found, skipped = _sum_entry_counts(counts)
    record_count = sum(found.values())
    return LoadReport(
        table, SUCCESS if record_count else NO_DATA, record_count, found, skipped, parts
    )


def _sum_entry_counts(
    counts: Iterable[Row],
) -> tuple[dict[str, int], dict[tuple[str, str], int]]:
    """Sum pre-aggregated (source, problem, amount) rows into accepted and skipped totals."""
    found, skipped = Counter(), Counter()
    for row in counts:
        if row.problem is None:
            found[row.source] += row.amount
        else:
            skipped[row.source, row.problem] += row.amount
    return dict(found), dict(skipped)


def _log_report(report: LoadReport) -> LoadReport:
    logger.info("%s", report)
    return report
