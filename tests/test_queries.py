"""Compare each query that has an exact result with its reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from tests.expectations import assert_same_table, compute_expected_table
from tremorline import catalog

QUERIES = catalog.discover_queries()

UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def outcomes(run_queries, data_dir):
    return run_queries(data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if name.startswith("stg_")])
def test_staging_views_push_down_filters_and_do_not_shuffle(
    spark, data_dir, capsys, name
):
    plan = capture_plan(QUERIES[name](spark, data_dir), capsys)
    assert "PushedFilters: [IsNotNull(" in plan
    assert "Exchange" not in plan


def test_feed_filters_are_pushed_down_to_scan(spark, data_dir, capsys):
    plan = capture_plan(QUERIES["conflict_reconciliation"](spark, data_dir), capsys)
    for pushed_filter in (
        "GreaterThanOrEqual(sqldate,20250628)",
        "In(eventrootcode",
        "Or(Or(In(actor1countrycode",
    ):
        assert pushed_filter in plan
    assert "sourceurl" not in plan


def test_feed_reliability_prunes_payload_column(spark, data_dir, capsys):
    assert "payload" not in capture_plan(
        QUERIES["feed_reliability"](spark, data_dir), capsys
    )


def test_top_conflict_events_applies_group_limit_before_shuffle(
    spark, data_dir, capsys
):
    assert "row_number(), 10, Partial" in capture_plan(
        QUERIES["top_conflict_events"](spark, data_dir), capsys
    )


@pytest.mark.parametrize(
    "name", ["significant_quakes", "quake_cross_feed_match", "price_calendar_fill"]
)
def test_results_do_not_depend_on_the_session_time_zone(
    spark, data_dir, configure, name
):
    configure({"spark.sql.session.timeZone": "America/Santiago"})
    assert_same_table(
        QUERIES[name](spark, data_dir).toArrow(), compute_expected_table(data_dir, name)
    )
