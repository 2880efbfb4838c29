"""Tests for reports on synthetic tables containing nulls, duplicates, ties and boundary values."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import floor

import pytest

from tests import brute_force
from tests.builders import (
    WATCH_LISTS,
    conflict,
    country,
    day,
    disaster,
    energy,
    feed_event,
    timestamp_at,
    price,
    weather_reading,
    region,
    values,
    write_tables,
)
from tests.expectations import compute_expected_table
from tremorline import schemas
from tremorline.reports import queries

CODES = ["HOT", "HOT", "HOT", " hot\xa0", "CLM", "FAR", "ISL", "XX", "", " ", None]
POSITIONS = [
    (0.1, 179.9),
    (0.3, -180.0),
    (-0.3, 180.0),
    (90.0, 0.0),
    (90.5, 0.0),
    (89.9, 170.0),
    (None, 1.0),
    (5.0, 1e30),
]
ACTORS = (
    [f"guild {number}" for number in range(300)]
    + [" Guild 1\t", "ÉLITE", "élite"]
    + ["", None] * 100
)

COMPARED_QUERIES = """
    stg_conflict_events stg_country_reference load_metrics raw_quality_checks series_freshness daily_disruption_panel
    conflict_region_rollup conflict_spike_days top_conflict_events country_pair_tension country_trade_exposure
    border_shock_distance conflict_map_cells conflict_episodes protest_escalation price_returns_volatility
    price_calendar_fill price_monthly_summary commodity_local_prices price_shock_study conflict_price_correlation
    energy_latest_period energy_weekly_change weather_dry_spells weather_anomalies commodity_weather_stress
    disaster_latest_state disaster_alert_history disaster_nearest_region quake_cross_feed_match
    conflict_around_disasters country_daily_conflict country_daily_disasters commodity_conflict_exposure
    late_event_profile price_revisions missed_run_dates category_price_index news_outlet_profile
    hotspot_list_coverage price_shock_recovery commodity_supply_stress
""".split()


def make_edge_case_conflicts(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(500):
        latitude, longitude = rng.choice(POSITIONS)
        row = conflict(
            n - 100,
            rng.choice([day(rng.randrange(70))] * 9 + [day(45), None]),
            event_type=rng.choice(
                ["PROTEST", "FIGHT", "ASSAULT", "COERCE", "protest", None]
            ),
            action_country=rng.choice(CODES),
            action_location_name=rng.choice(["Port", "port", "Ford", "", None]),
            actor1_name=rng.choice(ACTORS),
            actor2_name=rng.choice(ACTORS),
            goldstein_scale=rng.choice([-10.0, -8.0, -5.0, 0.0, None]),
            num_mentions=rng.choice([0, 3, 3, 40, -1, None]),
            avg_tone=rng.choice([-2.5, 1.0, None]),
            action_lat=latitude,
            action_lon=longitude,
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows + [conflict(999, day(50), num_mentions=99)] * 300


def make_edge_case_prices(rng: random.Random) -> list[dict]:
    sources = {"OIL": "FRED", "FX_USD_EUR": "FRANKFURTER", "FX_USD_JPY": "FRED"}
    rows = [
        price(
            series_id,
            rng.choice(
                [day(rng.randrange(5 if source == "FRED" else 15, 70))] * 9 + [None]
            ),
            rng.choice([rng.uniform(1, 9)] * 12 + [0.0, -1.0, None]),
            source=source,
            series_name=rng.choice(["crude", "gas", None]),
            ingested_at=timestamp_at(rng.randrange(2)),
        )
        for series_id, source in sources.items()
        for _ in range(120)
    ]
    constant_prices = [price("FLAT", day(offset), 2.0) for offset in range(30)]
    return (
        rows
        + constant_prices
        + [
            price("NEGATIVE", day(3), -4.0, pipeline_date=day(-4)),
            price("EMPTY", day(90), None),
        ]
    )


def make_edge_case_weather(rng: random.Random) -> list[dict]:
    rows = [
        weather_reading(
            rng.choice([day(rng.randrange(60))] * 20 + [None]),
            region_id=rng.choice(["plain", "coast"]),
            commodities_affected=rng.choice(["Wheat, wheat,,tea ", "\xa0TEA", ""]),
            temp_max_c=rng.choice([rng.uniform(-5, 30)] * 9 + [None]),
            temp_min_c=rng.choice([4.0, None]),
            precipitation_mm=rng.choice([0.0] * 20 + [-0.0, -1.0, 20.0, None]),
            wind_max_kmh=rng.choice([10.0] * 20 + [60.0, 60.1, None]),
            ingested_at=timestamp_at(rng.randrange(2)),
        )
        for _ in range(400)
    ]
    return rows + [
        weather_reading(
            day(n), region_id="steady", temp_max_c=0.1, precipitation_mm=0.0
        )
        for n in range(25)
    ]


def make_edge_case_disasters(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        latitude, longitude = rng.choice(POSITIONS)
        published_at = timestamp_at(rng.randrange(8) / 2).replace(tzinfo=None)
        rows.append(
            disaster(
                rng.choice([*map(str, range(25)), "", "UNKNOWN", "USGS_UNKNOWN", None]),
                source=rng.choice(["GDACS", "USGS"]),
                event_type=rng.choice(["EQ", " eq", "FL", None]),
                alert_level=rng.choice(["Red ", "orange", "GREEN", "yellow", None]),
                event_name=rng.choice(["a", "B", None]),
                country=rng.choice(
                    [
                        "Hotland",
                        "5 km from Port, hotland ",
                        "Isles, The",
                        "Unknown",
                        None,
                    ]
                ),
                pub_date=rng.choice(
                    [
                        f"{published_at:%a, %d %b %Y %H:%M:%S} GMT",
                        published_at.isoformat(),
                        "soon",
                        None,
                    ]
                ),
                latitude=latitude,
                longitude=longitude,
                pipeline_date=day(rng.randrange(10, 40, 5)),
            )
        )
    return rows


def make_edge_case_energy(rng: random.Random) -> list[dict]:
    weeks = [day(offset) for offset in (-60, 0, 7, 13, 14, 27, 28)]
    periods = [
        *map(str, weeks),
        *(f"{week:%Y%m%d}" for week in weeks),
        "",
        "202507",
        " 20250701",
        "20250631",
        None,
    ]
    return [
        energy(
            rng.choice(periods),
            rng.choice([1.0, 2.5, None]),
            series_id=series_id,
            ingested_at=timestamp_at(rng.randrange(2)),
        )
        for series_id in ["STOCKS"] * 60 + ["RARE"] * 5
    ]


def make_edge_case_feed(rng: random.Random) -> list[dict]:
    rows = [
        feed_event(
            event_id,
            sqldate=rng.choice(
                [20250706, 20250707, 20250721, 20241231, 20250631, 0, None]
            ),
            actor1countrycode=rng.choice(CODES),
            actor2countrycode=rng.choice(CODES),
            eventrootcode=rng.choice(["14", "01", " 14", None]),
            goldsteinscale=rng.choice([-3.0, 7.0, None]),
            avgtone=rng.choice([-4.0, 0.5, None]),
            sourceurl=rng.choice(
                [
                    "HTTP://WWW.A.example/x",
                    "https://a.example:80",
                    "https://b.example",
                    "wire",
                    None,
                ]
            ),
        )
        for event_id in range(300)
    ]
    return rows + rows[:40]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    rng = random.Random(7)
    output_dir = tmp_path_factory.mktemp("odd")
    countries = [
        country(
            "HOT",
            country_name="Hotland",
            borders="CLM, clm,,HOT,FAR",
            region="East",
            population=2_000,
        ),
        country(
            "CLM",
            region="East",
            subregion="Coast",
            population=0,
            trade_pct_of_gdp=60.0,
            gdp_usd=-2.675e9,
        ),
        country("END", country_name="Unknown", borders=" far", gdp_usd=2.125e9),
        country("ISL", country_name="Isles, The", gdp_usd=1.005e9),
    ]
    regions = [region(name, latitude=0.0, longitude=-179.0) for name in ("b", "a")] + [
        region("pole", latitude=88.0)
    ]
    tables = {
        **WATCH_LISTS,
        schemas.MONITORED_REGIONS: [region(), *regions],
        schemas.API_RESPONSES: [],
        schemas.WORLD_EVENTS: make_edge_case_feed(rng),
        schemas.RAW_CONFLICTS: make_edge_case_conflicts(rng),
        schemas.RAW_PRICES: make_edge_case_prices(rng),
        schemas.RAW_WEATHER: make_edge_case_weather(rng),
        schemas.RAW_DISASTERS: make_edge_case_disasters(rng),
        schemas.RAW_ENERGY: make_edge_case_energy(rng),
        schemas.RAW_COUNTRIES: countries,
    }
    write_tables(output_dir, tables)
    return str(output_dir)


@pytest.fixture(scope="module")
def outcomes(run_queries, odd_dir):
    return run_queries(odd_dir)


def test_spread_clusters_match_brute_force_pairwise_comparison(spark, odd_dir):
    events = {
        row["global_event_id"]: (
            floor(row["action_lat"] * 4),
            floor(row["action_lon"] * 4),
            row["event_date"],
        )
        for row in compute_expected_table(odd_dir, "conflict_events").to_pylist()
        if row["action_lat"] is not None
        and abs(row["action_lat"]) <= 90
        and abs(row["action_lon"]) <= 180
    }

    def are_adjacent(left: tuple, right: tuple) -> bool:
        lon_cell_offset = (left[1] - right[1]) % 1440
        return (
            abs(left[0] - right[0]) <= 1
            and lon_cell_offset in (0, 1, 1439)
            and abs((left[2] - right[2]).days) <= 1
        )

    edges = [
        (a, b) for a, b in combinations(events, 2) if are_adjacent(events[a], events[b])
    ] + [(a, a) for a in events]
    expected = []
    for cluster in brute_force.connected_components(edges):
        dates = [events[event_id][2] for event_id in cluster]
        expected += [
            (event_id, min(cluster), len(cluster), min(dates), max(dates))
            for event_id in cluster
        ]
    assert values(queries.conflict_spread_clusters(spark, odd_dir)) == sorted(expected)


def test_actor_networks_match_brute_force_connected_components(spark, odd_dir):
    actor_rows = (
        compute_expected_table(odd_dir, "conflict_events")
        .select(["actor1_name", "actor2_name"])
        .to_pylist()
    )
    actors_per_event = [
        {(name or "").strip().upper() for name in row.values()} - {""}
        for row in actor_rows
    ]
    event_counts = Counter(actor for actors in actors_per_event for actor in actors)
    networks = brute_force.connected_components(
        (min(actors), max(actors)) for actors in actors_per_event if actors
    )
    expected = [
        (actor, min(network), len(network), event_counts[actor])
        for network in networks
        for actor in network
    ]
    assert values(queries.actor_conflict_networks(spark, odd_dir)) == sorted(expected)
