"""Default date parameters for queries. The jobs themselves have no default dates."""

from __future__ import annotations

from datetime import date, datetime, timezone

from tremorline.functions.dates import DateRange

# Run dates loaded into the raw tables, run dates landed in the feeds, and their intersection and union.
LOADED_RANGE = DateRange(date(2025, 1, 1), date(2025, 6, 30))
LANDED_RANGE = DateRange(date(2025, 6, 28), date(2025, 7, 18))
LANDED_AND_LOADED_RANGE = DateRange(LANDED_RANGE.first, LOADED_RANGE.last)
ALL_RUNS_RANGE = DateRange(LOADED_RANGE.first, LANDED_RANGE.last)

NEXT_DAILY_RUN = date(2025, 7, 1)
NEXT_WEEKLY_RUN = date(2025, 7, 6)

# Train/test split of the raw tables: models are trained on the earlier months and evaluated on the last.
EARLIER_MONTHS = DateRange(LOADED_RANGE.first, date(2025, 5, 31))
LAST_MONTH = DateRange(date(2025, 6, 1), LOADED_RANGE.last)

# Train/test cutoff for the event feed.
LAST_FEED_WEEK_START = datetime(2025, 7, 12, tzinfo=timezone.utc)
