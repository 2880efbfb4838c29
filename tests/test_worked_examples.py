"""Test reports on small inputs against hand-calculated results."""

from __future__ import annotations

import math
import random

from tests.builders import (
    conflict,
    country,
    day,
    disaster,
    energy,
    feed_event,
    make_df,
    timestamp_at,
    price,
    weather_reading,
    values,
    write_tables,
)
from tests.expectations import (
    INPUT_TABLES,
    assert_same_rows,
    assert_same_table,
    compute_expected_table,
)
from tremorline.functions.dates import DateRange
from tremorline.monitoring import feeds, raw_layer
from tremorline.reports import aftershocks, disasters, outlets, prices, regions, supply
from tremorline.schemas import (
    MONITORED_REGIONS,
    RAW_CONFLICTS,
    RAW_COUNTRIES,
    RAW_DISASTERS,
    RAW_ENERGY,
    RAW_PRICES,
    RAW_WEATHER,
    SERIES_COMMODITIES,
    TRACKED_COUNTRIES,
    WORLD_EVENTS,
)


def quake(
    event_id: str,
    hours: float,
    magnitude: float,
    latitude: float,
    longitude: float,
    **fields,
) -> dict:
    quake_fields = {
        "pub_date": timestamp_at(hours).replace(tzinfo=None).isoformat(),
        "severity_value": str(magnitude),
    }
    return disaster(
        event_id,
        source="USGS",
        latitude=latitude,
        longitude=longitude,
        **quake_fields,
        **fields,
    )


def test_missed_run_dates(spark):
    tables = {
        RAW_CONFLICTS: make_df(
            spark, RAW_CONFLICTS, [conflict(on=day(n)) for n in (-3, 1, 1, 4)]
        ),
        RAW_PRICES: make_df(spark, RAW_PRICES, []),
    }
    assert values(raw_layer.missed_run_dates(tables, DateRange(day(), day(4)))) == [
        ("raw_commodity_prices", day(), day(4), 5),
        ("raw_conflict_events", day(), day(), 1),
        ("raw_conflict_events", day(2), day(3), 2),
    ]


def test_late_events(spark):
    # Each daily run starts 31 hours after the start of the day it processes.
    feed = [
        feed_event(n, dateadded=timestamp_at(hours), nummentions=2)
        for n, hours in enumerate((12, 31, 31.25, 80))
    ] * 2
    delays_df = feeds.compute_arrival_delays(
        make_df(spark, WORLD_EVENTS, feed), make_df(spark, TRACKED_COUNTRIES)
    )
    assert values(delays_df) == [
        ("FIGHT", 0, 2, 4, 0.5),
        ("FIGHT", 1, 1, 2, 0.75),
        ("FIGHT", 3, 1, 2, 1.0),
    ]


def test_hotspot_coverage(spark):
    feed = [
        *[feed_event(1, goldsteinscale=-10.0)] * 2,
        feed_event(2, actiongeo_countrycode=" hot", goldsteinscale=-8.0),
        feed_event(3, actiongeo_countrycode="", actor2countrycode="HOT"),
        feed_event(4, actiongeo_countrycode=None),
        feed_event(5, sqldate=20250631),
        feed_event(6, eventrootcode="01"),
    ]
    assert values(
        feeds.compute_hotspot_coverage(
            make_df(spark, WORLD_EVENTS, feed), make_df(spark, TRACKED_COUNTRIES)
        )
    ) == [
        ("CLM", "tracked", 0, 0, 0, 0, 0),
        ("HOT", "hotspot", 2, 1, 1, 0, 1),
        ("Unknown", "unlisted", 2, 1, 0, 1, 0),
    ]


def test_price_revisions(spark):
    revised_prices = [
        price("OIL", day(), value, ingested_at=timestamp_at(n))
        for n, value in enumerate((80.0, 120.0, 100.0))
    ]
    revisions_df = raw_layer.price_revisions(
        make_df(spark, RAW_PRICES, revised_prices + [price("GAS", day(), 3.0)] * 2)
    )
    assert values(revisions_df) == [
        ("OIL", day(), 3, 80.0, 100.0, 0.25, timestamp_at(2))
    ]


def test_category_price_index(spark):
    rows = [
        ("A", 0, 10.0),
        ("B", 0, 500.0),
        ("A", 1, 40.0),
        ("A", 2, 20.0),
        ("B", 2, 250.0),
    ]
    raw_df = make_df(
        spark,
        RAW_PRICES,
        [price(name, day(n), value, series_name="crude") for name, n, value in rows],
    )
    expected = [
        ("OIL", day(), 2, 2, 100.0),
        ("OIL", day(1), 2, 1, 200.0),
        ("OIL", day(2), 2, 2, 100.0),
    ]
    assert_same_rows(values(prices.compute_category_index(raw_df)), expected)


def test_price_shock_recovery(spark):
    price_series = {
        "UP": [100] * 5 + [150, 160, 160, -1, 130, 115, 100, 105],
        "DOWN": [100] * 5 + [50, 45, 0, 48],
    }
    rows = [
        price(name, day(n), float(value))
        for name, series in price_series.items()
        for n, value in enumerate(series)
    ]
    assert values(
        prices.compute_shock_recovery(make_df(spark, RAW_PRICES, rows * 2))
    ) == [
        ("DOWN", day(5), -0.5, 100.0, None, None, 45.0, day(6)),
        ("UP", day(5), 0.5, 100.0, day(11), 6, 160.0, day(6)),
    ]


def test_country_daily_disasters(spark):
    rows = [
        *(
            disaster("1", country="Elsewhere, hotland", alert_level=level)
            for level in ("Green", " red")
        ),
        disaster("2", country="Hotland", alert_level="Yellow"),
        *(
            disaster(
                "UNKNOWN", country="Hotland", alert_level="Orange", event_name=name
            )
            for name in "aab"
        ),
    ]
    countries_df = make_df(
        spark, RAW_COUNTRIES, [country("HOT", country_name="Hotland")]
    )
    assert values(
        disasters.country_days(make_df(spark, RAW_DISASTERS, rows), countries_df)
    ) == [("HOT", day(), 2, 1, 2, 8)]


def test_commodity_conflict_exposure(spark):
    events = [
        (1, 11.0, "PROTEST"),
        (2, 12.0, "FIGHT"),
        (2, 12.0, "FIGHT"),
        (3, 13.0, "FIGHT"),
    ]
    rows = [
        conflict(event_id, action_lat=latitude, action_lon=20.0, event_type=event_type)
        for event_id, latitude, event_type in events
    ]
    exposure_df = regions.compute_conflict_exposure(
        make_df(spark, RAW_CONFLICTS, rows), make_df(spark, MONITORED_REGIONS)
    )
    assert_same_rows(
        values(exposure_df), [("wheat", day(-1), 1, 2, 1, 6371 * math.pi / 180)]
    )


def test_news_outlet_profile(spark):
    articles = [
        ("https://www.Grim.example/a", "19", -8.0),
        ("http://calm.example", "19", -4.0),
    ]
    articles += [("http://calm.example/b", "01", 2.0), ("no address", "19", 9.0)]
    feed = [
        feed_event(n, sourceurl=url, eventrootcode=root_code, avgtone=tone)
        for n, (url, root_code, tone) in enumerate(articles)
    ]
    profiles_df = outlets.build_outlet_profiles(make_df(spark, WORLD_EVENTS, feed * 2))
    assert values(profiles_df) == [
        ("calm.example", 2, 0.5, -1.0, 1.0),
        ("grim.example", 1, 1.0, -8.0, -2.0),
    ]


def test_aftershock_sequences(spark):
    rows = [
        quake("fore", -1, 5.5, 0.0, 179.9),
        quake("main", 0, 5.1, 0.0, 179.9, ingested_at=timestamp_at(1)),
        quake("main", 0, 7.0, 0.0, 179.9),
        quake("twin", 0, 7.0, 0.0, 179.9),
        quake("next", 168, 6.0, 0.0, -179.5),
        quake("last", 200, 6.0, 0.0, -179.0),
        quake("weak", 201, 4.9, 0.0, -179.0),
        quake("away", 202, 5.0, 1.0, -179.0),
    ]
    sequences_df = aftershocks.find_aftershock_sequences(
        make_df(spark, RAW_DISASTERS, rows)
    )
    assert values(
        sequences_df, "event_id", "parent_id", "main_id", "sequence_size"
    ) == [
        ("away", None, "away", 1),
        ("fore", None, "fore", 1),
        ("last", "next", "main", 3),
        ("main", None, "main", 3),
        ("next", "main", "main", 3),
        ("twin", None, "twin", 1),
    ]


def test_polar_quake_swarm_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    swarm = [
        quake(
            f"q{n}",
            rng.randrange(500),
            rng.randrange(50, 60) / 10,
            rng.uniform(88, 90),
            rng.uniform(-180, 180),
        )
        for n in range(1_500)
    ]
    write_tables(tmp_path, dict.fromkeys(INPUT_TABLES, ()) | {RAW_DISASTERS: swarm})
    sequences_df = aftershocks.find_aftershock_sequences(
        make_df(spark, RAW_DISASTERS, swarm)
    )
    assert_same_table(
        sequences_df.toArrow(),
        compute_expected_table(str(tmp_path), "quake_aftershock_sequences"),
    )


def test_dense_quake_swarm_resolves_without_subdividing_cells(spark, monkeypatch):
    rng = random.Random(4)
    swarm = [
        quake(
            f"q{n}",
            rng.randrange(100),
            rng.randrange(50, 70) / 10,
            rng.uniform(9, 10),
            rng.uniform(9, 10),
        )
        for n in range(500)
    ]
    swarm += [
        quake("first", -1, 7.0, 9.5, 9.5),
        quake("mid", 5, 7.5, 9.5, 9.5),
        quake("last", 100, 8.0, 9.5, 9.5),
    ]
    levels = []
    original_outlines = aftershocks._outlines
    monkeypatch.setattr(
        aftershocks,
        "_outlines",
        lambda df, level: levels.append(level) or original_outlines(df, level),
    )
    sequences_df = aftershocks.find_aftershock_sequences(
        make_df(spark, RAW_DISASTERS, swarm)
    )
    assert {row.parent_id for row in sequences_df.collect()} == {None, "first", "mid"}
    assert not any(levels)


def test_parents_outside_top_n_per_cell_match_brute_force(spark, tmp_path):
    rng = random.Random(5)
    swarm = [
        quake(
            f"q{n}",
            rng.randrange(400),
            rng.randrange(50, 54) / 10,
            rng.gauss(0, stddev),
            rng.gauss(170, stddev),
        )
        for n, stddev in enumerate([0.0, 0.01, 1.5] * 300)
    ]
    write_tables(tmp_path, dict.fromkeys(INPUT_TABLES, ()) | {RAW_DISASTERS: swarm})
    sequences_df = aftershocks.find_aftershock_sequences(
        make_df(spark, RAW_DISASTERS, swarm), leaders_per_cell=2
    )
    assert_same_table(
        sequences_df.toArrow(),
        compute_expected_table(str(tmp_path), "quake_aftershock_sequences"),
    )


def test_supply_stress(spark):
    weather = [
        weather_reading(
            day(7),
            region_id="coast",
            commodities_affected=" Oil,tea",
            wind_max_kmh=90.0,
        ),
        weather_reading(day(8), region_id="plain", commodities_affected="oil"),
    ]
    stocks = [energy(str(day(3)), 200.0), *[energy(str(day(10)), 150.0)] * 2]
    # In the second week, one oil price rises 9x over two steps and the other is flat, so the geometric mean is 3x.
    price_series = {
        "LIGHT": (1.0, 2.0, 9.0),
        "HEAVY": (5.0, 5.0, 5.0),
        "FREIGHT": (1.0, 7.0, 8.0),
        "NEW": (1.0, 2.0, 3.0),
    }
    quotes = [
        price(name, day(n), value)
        for name, series in price_series.items()
        for n, value in zip((3, 6, 7), series)
    ]
    quotes += [price("GOLD", day(), 4.0), price("GOLD", day(1), 2.0)]
    commodity_by_series = {
        "LIGHT": "oil",
        "HEAVY": "oil",
        "STOCKS": "oil",
        "GOLD": "gold",
        "FREIGHT": None,
    }
    mapping_rows = [
        {"series_id": series_id, "commodity": commodity}
        for series_id, commodity in commodity_by_series.items()
    ]
    tables = {
        RAW_WEATHER: weather,
        RAW_ENERGY: stocks,
        RAW_PRICES: quotes,
        SERIES_COMMODITIES: mapping_rows,
    }
    assert_same_rows(
        values(
            supply.compute_supply_stress(
                *(make_df(spark, spec, rows) for spec, rows in tables.items())
            )
        ),
        [
            ("gold", day(-1), 0, None, 0, None, 1, -0.5),
            ("oil", day(6), 2, 0.5, 1, -0.25, 2, 2.0),
            ("tea", day(6), 1, 1.0, 0, None, 0, None),
        ],
    )
