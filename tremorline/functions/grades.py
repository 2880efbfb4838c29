"""Classification rules for the grades and categories of the staging layer.

The first matching rule applies and null inputs get the fallback, so missing rainfall is graded HEAVY and a
missing impact score LOW. The raw data quality checks count how often that happens.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import like, lit, when

from tremorline.functions import as_column
from tremorline.functions.text import sql_literal

# Root codes of the event feed that count as conflict, mapped to their event types.
CONFLICT_TYPES = {
    "14": "PROTEST",
    "17": "COERCE",
    "18": "ASSAULT",
    "19": "FIGHT",
    "20": "MASS_VIOLENCE",
}
VIOLENT_TYPES = ("ASSAULT", "FIGHT", "MASS_VIOLENCE")

# Scores of the recognized alert levels.
ALERT_SCORES = {"RED": 3, "ORANGE": 2, "GREEN": 1}

# Thresholds shared by the reports and the classifiers below.
EXTREME_IMPACT_THRESHOLD = -8
HEAVY_RAIN_MM = 20
HIGH_WIND_KMH = 60

_COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    "LIKE": like,
}


@dataclass(frozen=True)
class RuleClassifier:
    """Labels a value using the first matching rule. Each rule is an ``(operator, operand, label)`` tuple."""

    rules: Sequence[tuple[str, Any, Any]]
    fallback: Any

    def __call__(self, value: Column | str) -> Column:
        first, *rest = (
            (_COMPARISONS[op](as_column(value), lit(operand)), label)
            for op, operand, label in self.rules
        )
        return reduce(
            lambda acc, branch: acc.when(*branch), rest, when(*first)
        ).otherwise(self.fallback)

    def sql(self, value: str) -> str:
        """Return the equivalent SQL CASE expression, for use in a catalog view."""
        cases = (
            f"WHEN {value} {op} {sql_literal(operand)} THEN {sql_literal(label)}"
            for op, operand, label in self.rules
        )
        return f"CASE {' '.join(cases)} ELSE {sql_literal(self.fallback)} END"


def is_conflict(root_code: Column | str) -> Column:
    return as_column(root_code).isin(*CONFLICT_TYPES)


def is_extreme(goldstein_scale: Column | str) -> Column:
    return as_column(goldstein_scale) <= EXTREME_IMPACT_THRESHOLD


# Maps a root code to its event type.
conflict_type = RuleClassifier(
    [("=", code, event_type) for code, event_type in CONFLICT_TYPES.items()], "OTHER"
)

# Grades an event by its impact score, which ranges from -10 (most severe) to 10.
severity_level = RuleClassifier(
    [
        ("<=", EXTREME_IMPACT_THRESHOLD, "EXTREME"),
        ("<=", -5, "HIGH"),
        ("<=", -2, "MODERATE"),
    ],
    "LOW",
)

# Maps a trimmed, uppercase alert level to its score.
alert_score = RuleClassifier(
    [("=", level, score) for level, score in ALERT_SCORES.items()], 0
)

# Categorizes a price by name (case-sensitive). The underscore in the last pattern is a single-character wildcard.
price_category = RuleClassifier(
    [
        ("LIKE", "%crude%", "OIL"),
        ("LIKE", "%oil%", "OIL"),
        ("LIKE", "%gas%", "GAS"),
        ("LIKE", "%usd_to%", "CURRENCY"),
    ],
    "OTHER",
)

# Categorizes an energy metric by name (case-sensitive).
metric_category = RuleClassifier(
    [
        ("LIKE", "%stocks%", "INVENTORY"),
        ("LIKE", "%production%", "PRODUCTION"),
        ("LIKE", "%utilization%", "UTILIZATION"),
        ("LIKE", "%imports%", "IMPORTS"),
    ],
    "OTHER",
)

# Grades daily rainfall, in millimetres.
precipitation_level = RuleClassifier(
    [("=", 0, "DRY"), ("<", 5, "LIGHT"), ("<", HEAVY_RAIN_MM, "MODERATE")], "HEAVY"
)

# Grades the daily maximum wind speed, in kilometres per hour.
wind_severity = RuleClassifier(
    [(">", 90, "EXTREME"), (">", HIGH_WIND_KMH, "HIGH"), (">", 30, "MODERATE")], "LOW"
)

# Grades a country by its trade as a percentage of GDP.
trade_vulnerability = RuleClassifier(
    [(">", 100, "EXTREME"), (">", 60, "HIGH"), (">", 30, "MODERATE")], "LOW"
)
