"""Discover queries by name and load the reference SQL that defines their results.

A query is a public function taking (spark, data_dir) in a package's ``queries`` module. If its result can be
expressed in plain SQL, ``sql/<name>.sql`` next to that module holds the DuckDB equivalent, and tests compare the two.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGES = ("sources", "plans", "monitoring", "reports", "models", "streaming")

_PLACEHOLDER = re.compile(r"\$\{(\w+)(?::([^{}]*))?\}")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for package in PACKAGES:
        module = import_module(f"tremorline.{package}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _sql_files()


def load_sql(name: str) -> str:
    """Return the statement in ``<name>.sql`` with all placeholders expanded."""
    return expand_sql(f"${{{name}}}")


def expand_sql(text: str) -> str:
    """Recursively expand ``${name}`` to the SQL in ``<name>.sql``; ``${name:x}`` also replaces its ``$1`` with ``x``."""
    files = _sql_files()

    def resolve_placeholder(placeholder: re.Match) -> str:
        body = files[placeholder[1]].read_text(encoding="utf-8")
        return (
            re.sub(r"(?m)^--.*\n", "", body).strip().replace("$1", placeholder[2] or "")
        )

    while _PLACEHOLDER.search(text):
        text = _PLACEHOLDER.sub(resolve_placeholder, text)
    return text
