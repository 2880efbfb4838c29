"""Check that approximate results match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests import brute_force
from tests.builders import conflict, day, feed_event, make_df, records, values
from tests.expectations import compute_expected_table
from tremorline.reports import queries, sketches
from tremorline.schemas import RAW_CONFLICTS, WORLD_EVENTS


def compute_exact_rows(data_dir: str, name: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in compute_expected_table(data_dir, name).to_pylist()
    )


def roughly(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_country_reach(spark, large_data_dir):
    exact = compute_exact_rows(large_data_dir, "exact_country_reach")
    expected = [
        (area, row_count, *map(roughly, distinct_counts))
        for area, row_count, *distinct_counts in exact
    ]
    assert values(queries.approx_country_reach(spark, large_data_dir)) == expected


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    events = make_df(
        spark,
        WORLD_EVENTS,
        [feed_event(1, sourceurl="", actiongeo_countrycode=" ")] * 2,
    )
    assert values(sketches.estimate_country_reach(events)) == [
        ("Unknown", 2, 1, 0, 0),
        ("World", 2, 1, 0, 0),
    ]


def test_rolling_locations(spark, large_data_dir):
    exact = compute_exact_rows(large_data_dir, "exact_rolling_locations")
    expected = [(*row[:3], roughly(row[3])) for row in exact]
    assert values(queries.approx_rolling_locations(spark, large_data_dir)) == expected


def test_location_expires_from_rolling_window_after_28_days(spark):
    rows = [
        conflict(on=day(0), action_location_name="Port"),
        conflict(on=day(27)),
        conflict(on=day(28)),
    ]
    rolling_df = sketches.estimate_rolling_locations(
        make_df(spark, RAW_CONFLICTS, rows)
    )
    assert values(rolling_df.drop("country_code")) == [
        (day(0), 1, 1),
        (day(27), 2, 1),
        (day(28), 2, 0),
    ]


def test_tone_quantiles(spark, large_data_dir):
    exact = compute_exact_rows(large_data_dir, "sorted_tones_and_mentions")

    def is_within_rank_error(
        estimate, quantile: float, sorted_values: list | None
    ) -> bool:
        if not sorted_values:
            return estimate is None
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        return (
            lower_rank < upper_rank
            and lower_rank / len(sorted_values) <= quantile + 0.005
            and upper_rank / len(sorted_values) >= quantile - 0.005
        )

    actual = values(queries.approx_tone_quantiles(spark, large_data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for row, (*_, tones, mentions) in zip(actual, exact):
        assert all(
            map(
                is_within_rank_error,
                row[3:],
                (0.05, 0.5, 0.95, 0.99),
                (tones, tones, tones, mentions),
            )
        ), row


def test_frequent_actors(spark, large_data_dir):
    exact = compute_exact_rows(large_data_dir, "exact_actor_appearances")
    actual = {
        row[:2]: row[2:]
        for row in values(queries.approx_frequent_actors(spark, large_data_dir))
    }
    assert actual and set(actual) <= {row[:2] for row in exact}
    for arrival_date, actor, count, day_total in exact:
        if (arrival_date, actor) in actual:
            assert count >= 0.005 * day_total
            assert actual[arrival_date, actor] == (
                pytest.approx(count, abs=max(1, 0.002 * day_total)),
                day_total,
            )
        else:
            assert count < 0.01 * day_total


def test_frequent_actors_when_cardinality_exceeds_sketch_capacity(spark):
    names = ["ALWAYS"] * 1_000 + ["NEVER"] * 499 + [f"guild {i}" for i in range(98_501)]
    events = make_df(
        spark,
        WORLD_EVENTS,
        [feed_event(event_id, actor1name=name) for event_id, name in enumerate(names)],
    )
    assert values(sketches.estimate_frequent_actors(events)) == [
        (day(), "ALWAYS", pytest.approx(1_000, abs=200), 100_000)
    ]


def test_actor_influence(spark, data_dir):
    edges = compute_exact_rows(data_dir, "actor_links")
    outgoing, incoming = Counter(), Counter()
    for src, dst, event_count in edges:
        outgoing[src] += event_count
        incoming[dst] += event_count
    expected_scores = brute_force.page_rank(
        {(src, dst): event_count for src, dst, event_count in edges}
    )
    actual = records(queries.actor_influence_rank(spark, data_dir))
    assert {row["actor"]: row["score"] for row in actual} == pytest.approx(
        expected_scores, rel=1e-3
    )
    for row in actual:
        assert (row["events_out"], row["events_in"]) == (
            outgoing[row["actor"]],
            incoming[row["actor"]],
        )
