"""Strict date parsing and calendar helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    regexp_replace,
    rpad,
    sequence,
    substring_index,
    timestamp_add,
    timestamp_millis,
    translate,
    trunc,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from tremorline.functions import as_column

SECONDS_PER_DAY = 86_400

# The first and last millisecond of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_RSS_DATE_PATTERN = r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4}"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def single(cls, day: date) -> DateRange:
        return cls(day, day)

    @classmethod
    def fromisoformat(cls, text: str) -> DateRange:
        """Parse a range such as ``2025-07-01..2025-07-07``, or a single date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @property
    def spans(self) -> tuple[DateRange, ...]:
        return (self,)

    def days(self) -> list[date]:
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def contains(self, date_col: Column | str) -> Column:
        return as_column(date_col).between(self.first, self.last)

    def calendar(self) -> Column:
        """Return the dates in the range as an array column."""
        return sequence(lit(self.first), lit(self.last))

    def to_frame(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return a DataFrame with one row per date in the column ``col_name``."""
        return spark.range(1, numPartitions=1).select(
            explode(self.calendar()).alias(col_name)
        )


@dataclass(frozen=True)
class DateSpans:
    """A collection of date ranges, excluding the gaps between them."""

    spans: tuple[DateRange, ...]

    def days(self) -> list[date]:
        return [day for span in self.spans for day in span.days()]

    def contains(self, date_col: Column | str) -> Column:
        return reduce(operator.or_, (span.contains(date_col) for span in self.spans))

    def to_frame(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return a DataFrame with one row per date in the column ``col_name``."""
        return reduce(
            DataFrame.unionByName,
            (span.to_frame(spark, col_name) for span in self.spans),
        )


Dates = DateRange | DateSpans


def iso_date(text: Column | str) -> Column:
    """Strictly parse a yyyy-MM-dd date; return null for invalid input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def period_date(text: Column | str) -> Column:
    """Strictly parse a yyyy-MM-dd or yyyyMMdd date; return null for invalid input."""
    return iso_date(regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"))


def date_from_number(number: Column | str) -> Column:
    """Convert an eight-digit yyyymmdd number to a date; return null for invalid values such as 0 or 20250631."""
    number = as_column(number)
    date_key = when(number.between(10_000_000, 99_999_999), number.cast("int"))
    year = (date_key / 10_000).cast("int")
    month = (date_key / 100).cast("int") % 100
    day = date_key % 100
    zero = lit(0)
    return try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def to_date_key(day: date) -> int:
    """Convert a date to a yyyymmdd integer key."""
    return day.year * 10_000 + day.month * 100 + day.day


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday on or before it."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; return null outside the years 1 to 9999."""
    return timestamp_millis(when(millis.between(*_EPOCH_MILLIS_RANGE), millis))


def format_iso_timestamp(moment: Column | str) -> Column:
    """Format a timestamp as UTC yyyy-MM-ddTHH:mm:ss, with six fractional digits unless they are all zero."""
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(moment), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    text = translate(utc_timestamp.cast("string"), " ", "T")
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def iso_time(text: Column | str) -> Column:
    """UTC text exactly like ``2025-05-01T08:20:35``, fraction optional, as a timestamp; else null."""
    text = as_column(text)
    matches = text.rlike(rf"\A{_ISO_DATE_PATTERN}T{_TIME_PATTERN}(\.\d+)?\z")
    return when(matches, concat(text, lit("Z")).try_cast("timestamp"))


def rss_time(text: Column | str) -> Column:
    """Text exactly like ``Thu, 01 May 2025 08:20:35 GMT`` as a timestamp; else null."""
    text = as_column(text)
    matches = text.rlike(rf"\A{_RSS_DATE_PATTERN} {_TIME_PATTERN} GMT\z")
    without_weekday = substring_index(text, ", ", -1)
    return when(
        matches, try_to_timestamp(without_weekday, lit("dd MMM yyyy HH:mm:ss z"))
    )
