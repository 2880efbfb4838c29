"""Tests for the models: held-out accuracy, look-ahead bias, and behaviour with insufficient training data."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, date_add, lit, when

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
    make_df_from_tuples,
    values,
)
from tests.expectations import (
    assert_same_rows,
    assert_same_table,
    compute_expected_table,
)
from tremorline.default_dates import EARLIER_MONTHS, LAST_MONTH
from tremorline.models import climate, coverage, price_response, queries
from tremorline.models.conflict_forecast import forecast_conflict_counts
from tremorline.reports import overview
from tremorline.schemas import (
    DAILY_RAW_TABLES,
    RAW_CONFLICTS,
    RAW_PRICES,
    RAW_TABLES,
    RAW_WEATHER,
    REGION_COUNTRIES,
    TRACKED_COUNTRIES,
    WORLD_EVENTS,
)
from tremorline.storage.warehouse import read_tables

MID_JUNE = date(2025, 6, 17)


def test_coverage_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored = queries.event_coverage_model(spark, data_dir).toArrow()
    assert_same_table(
        scored.drop_columns("probability"),
        compute_expected_table(data_dir, "held_out_events"),
    )
    assert scored.to_pandas().probability.between(0, 1).all()

    labelled_pdf = scored.to_pandas().dropna()
    is_positive = labelled_pdf.widely_covered.astype(bool)
    area_under_roc = (
        labelled_pdf.probability.rank()[is_positive].mean()
        - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert area_under_roc >= 0.75
    assert labelled_pdf.probability.mean() == pytest.approx(
        is_positive.mean(), abs=0.03
    )


def test_coverage_model_has_no_target_leakage(spark):
    train_events = [
        feed_event(
            n, nummentions=n, goldsteinscale=10.0 - n, dateadded=timestamp_at(-1)
        )
        for n in range(20)
    ]
    test_events = [
        feed_event(
            100 + n, nummentions=n, numsources=n, numarticles=n, eventrootcode="??"
        )
        for n in (1, 50)
    ]
    scored_df = coverage.score_coverage(
        make_df(spark, WORLD_EVENTS, train_events + test_events), timestamp_at()
    )
    first, second = values(scored_df, "probability")
    assert first == second


def test_coverage_model_runs_in_session_with_prior_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    train_events = [
        feed_event(n, nummentions=n, goldsteinscale=9.5 - n, dateadded=timestamp_at(-1))
        for n in range(20)
    ]
    test_events = [
        feed_event(100, goldsteinscale=8.0),
        feed_event(101, goldsteinscale=-8.0),
    ]
    scored_df = coverage.score_coverage(
        make_df(session, WORLD_EVENTS, train_events + test_events), timestamp_at()
    )
    probabilities = dict(values(scored_df, "globaleventid", "probability"))
    assert probabilities[100] < 0.1 and probabilities[101] == pytest.approx(
        1 - probabilities[100], abs=1e-4
    )


def test_coverage_model_falls_back_to_smoothed_base_rate_with_single_class(spark):
    events_df = make_df(
        spark,
        WORLD_EVENTS,
        [
            feed_event(1, nummentions=1, dateadded=timestamp_at(-1)),
            *[feed_event(2)] * 2,
        ],
    )
    assert values(coverage.score_coverage(events_df, timestamp_at())) == [
        (2, None, pytest.approx(1 / 3))
    ]


def test_conflict_forecast_beats_training_mean_baseline(spark, large_data_dir):
    forecast = queries.conflict_count_forecast(spark, large_data_dir).toArrow()
    held_out = compute_expected_table(large_data_dir, "held_out_conflict_counts")
    assert_same_table(forecast.drop_columns("predicted_events"), held_out)
    forecast_pdf = forecast.to_pandas()
    assert (forecast_pdf.predicted_events >= 0).all()
    mae = (
        forecast_pdf[["predicted_events", "baseline"]]
        .sub(forecast_pdf.actual_events, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_events <= 0.95 * mae.baseline


def test_conflict_forecast_has_no_look_ahead_bias(spark, data_dir):
    conflicts_df, countries_df = read_tables(
        spark, data_dir, RAW_CONFLICTS, TRACKED_COUNTRIES
    )

    def forecast_through_mid_june(input_conflicts_df):
        forecast_df = forecast_conflict_counts(
            input_conflicts_df, countries_df, EARLIER_MONTHS, LAST_MONTH
        )
        return values(
            forecast_df.where(col("forecast_date") <= MID_JUNE).drop("actual_events")
        )

    assert_same_rows(
        forecast_through_mid_june(conflicts_df.where(col("event_date") < MID_JUNE)),
        forecast_through_mid_june(conflicts_df),
    )


def test_price_forecast_beats_zero_return_baseline(spark, large_data_dir):
    forecast = queries.price_move_forecast(spark, large_data_dir).toArrow()
    assert_same_table(
        forecast.drop_columns("predicted_return"),
        compute_expected_table(large_data_dir, "held_out_returns"),
    )
    forecast_pdf = forecast.to_pandas()
    assert np.isfinite(forecast_pdf.predicted_return).all()
    assert (
        (forecast_pdf.actual_return - forecast_pdf.predicted_return) ** 2
    ).mean() < 0.9 * (forecast_pdf.actual_return**2).mean()


def test_price_forecast_has_no_look_ahead_bias_and_handles_unseen_series(
    spark, data_dir
):
    prices_df, conflicts_df = read_tables(spark, data_dir, RAW_PRICES, RAW_CONFLICTS)
    prices_df = prices_df.union(
        make_df(
            spark,
            RAW_PRICES,
            [price("NEW", date(2025, 6, n), float(n)) for n in (2, 3)],
        )
    )
    perturbed_price = when(col("price_date") >= MID_JUNE, 2).otherwise(1) * col(
        "price_value"
    )

    def forecast_through_mid_june(input_prices_df, input_conflicts_df):
        forecast_df = price_response.forecast_returns(
            input_prices_df, input_conflicts_df, LAST_MONTH.first
        )
        return values(
            forecast_df.where(col("price_date") <= MID_JUNE).drop("actual_return")
        )

    expected = forecast_through_mid_june(prices_df, conflicts_df)
    earlier_conflicts_df = conflicts_df.where(col("event_date") < MID_JUNE)
    assert_same_rows(
        forecast_through_mid_june(
            prices_df.withColumn("price_value", perturbed_price), earlier_conflicts_df
        ),
        expected,
    )
    assert [
        np.isfinite(predicted)
        for series_id, _, predicted in expected
        if series_id == "NEW"
    ] == [True]


def test_clustering_handles_fewer_regions_than_clusters_and_constant_features(spark):
    constant_features = {
        "temp_max_c": 9.0,
        "temp_min_c": 1.0,
        "precipitation_mm": 0.0,
        "wind_max_kmh": 0.1,
    }
    mean_temps = {"a": 5.0, "b": 5.0, "c": 8.0, "incomplete": None}
    readings = [
        weather_reading(day(), region_id=name, temp_mean_c=mean, **constant_features)
        for name, mean in mean_temps.items()
    ]
    weather_df = make_df(spark, RAW_WEATHER, readings)
    cluster_ids = dict(
        values(climate.cluster_regions(weather_df), "region_id", "cluster_id")
    )
    assert (
        set(cluster_ids) == {"a", "b", "c"}
        and cluster_ids["a"] == cluster_ids["b"] != cluster_ids["c"]
    )
    assert values(
        climate.cluster_regions(weather_df.where("region_id != 'c'")), "cluster_id"
    ) == [0, 0]


def test_imputation_falls_back_to_midpoint_without_training_data(spark):
    weather_df = make_df(
        spark,
        RAW_WEATHER,
        [weather_reading(day(), temp_max_c=10.0, temp_min_c=2.0, temp_mean_c=9.0)],
    )
    assert values(
        climate.impute_mean_temperature(weather_df, day()), "estimated_mean_c"
    ) == [6.0]


def test_price_shocks_are_attributed_to_injected_causes(spark):
    rng = random.Random(11)
    conflict_days = {10, 30, 50, 70}
    storm_days = {20, 40, 60}
    conflicts = [
        conflict(on=day(n))
        for n in range(80)
        for _ in range(20 if n in conflict_days else 2)
    ]
    weather = [
        weather_reading(day(n), wind_max_kmh=99.0 if n in storm_days else 5.0)
        for n in range(80)
    ]
    prices = []
    for series_id, trigger_days, shock_return in [
        ("OIL", conflict_days, 0.08),
        ("TEA", storm_days, -0.06),
        ("FLAT", (), 0),
    ]:
        price_level = 100.0
        for n in range(80):
            price_level *= 1 + shock_return * (
                (n - 1 in trigger_days) + rng.gauss(0, 0.02)
            )
            prices.append(price(series_id, day(n), price_level))
    tables = zip(DAILY_RAW_TABLES, [conflicts, prices, [disaster("1")], weather, []])
    shocks_pdf = price_response.attribute_price_shocks(
        *(make_df(spark, spec, rows) for spec, rows in tables)
    ).toPandas()

    expected = [("OIL", day(n + 1), "conflict") for n in conflict_days] + [
        ("TEA", day(n + 1), "weather") for n in storm_days
    ]
    assert_same_rows(
        shocks_pdf[["series_id", "price_date", "main_cause"]].itertuples(index=False),
        expected,
    )
    assert shocks_pdf.main_share.between(0.7, 1.1).all()
    component_columns = [
        f"{cause}_effect" for cause in price_response.SHOCK_FACTORS
    ] + ["unexplained"]
    assert shocks_pdf[component_columns].sum(axis=1).tolist() == pytest.approx(
        shocks_pdf.price_return.tolist()
    )


def test_date_shifted_prices_produce_few_false_attributions(spark, large_data_dir):
    conflicts_df, prices_df, *other_dfs = read_tables(
        spark, large_data_dir, *DAILY_RAW_TABLES
    )
    shifted_prices_df = prices_df.withColumn("price_date", date_add("price_date", 35))
    causes = values(
        price_response.attribute_price_shocks(
            conflicts_df, shifted_prices_df, *other_dfs
        ),
        "main_cause",
    )
    assert causes.count(None) >= 0.9 * len(causes) > 0


def test_large_return_and_signal_are_not_clipped_after_long_gap(spark):
    prices_df = make_df(
        spark, RAW_PRICES, [price("OIL", day(), 100.0), price("OIL", day(20), 160.0)]
    )
    # The signal has a z-score of +1 on each day of the gap and -1 on the other twenty days.
    signal_df = make_df_from_tuples(
        spark,
        "day date, level int",
        [(day(n), 3 if 0 <= n < 20 else 1) for n in range(-10, 30)],
    )
    returns_df = price_response.get_returns_with_signal_zscores(
        prices_df, {"conflict": signal_df}, lit(True)
    )
    assert_same_rows(values(returns_df, "price_return", "conflict"), [(0.6, 20.0)])


def compute_disruption_index(spark, *tables):
    region_countries = [
        {"region_id": "plain", "country_code": "HOT"},
        {"region_id": "abroad", "country_code": "XXX"},
    ]
    specs = (*RAW_TABLES, REGION_COUNTRIES)
    return overview.disruption_index(
        *(
            make_df(spark, spec, rows)
            for spec, rows in zip(specs, (*tables, region_countries))
        )
    )


def test_disruption_index_matches_manual_calculation(spark):
    countries = [
        country("HOT", country_name="Hotland", trade_pct_of_gdp=180.0),
        country("CLM", country_name="Calm Isles", imports_pct_of_gdp=10.0),
    ]
    conflicts = [conflict(1, goldstein_scale=-9.0)] * 3 + [
        conflict(2, action_country=" clm"),
        conflict(3, day(1)),
    ]
    prices = [price("OIL", day(-1), 100.0), price("OIL", day(), 90.0)]
    disasters = [
        disaster(
            "q", source="USGS", country="9 km from Port, calm isles", alert_level="Red"
        )
    ] * 2
    # On the second day, a storm hits one of the two regions outside the ranked countries.
    unranked_weather = [
        weather_reading(day(n), region_id=name, wind_max_kmh=1.0)
        for n, name in ((0, "at sea"), (1, "abroad"))
    ]
    weather = [
        weather_reading(day(), precipitation_mm=25.0),
        weather_reading(day(1), region_id="at sea", wind_max_kmh=99.0),
        *unranked_weather,
    ]
    energy_rows = [energy("2025-06-18", 10.0), energy("20250625", 12.0)]
    index_df = compute_disruption_index(
        spark, conflicts, prices, disasters, weather, energy_rows, countries
    )

    expected_components = {
        (day(), "HOT", 1): (
            40 * 9 / 14,
            0.0,
            6 / 1.5,
            0.0,
            10 * 0.5 * 0.5,
            20 * 0.75 * 0.5,
        ),
        (day(), "CLM", 2): (
            40 * 1 / 6,
            20 * 3 / 4.5,
            0.0,
            0.0,
            10 * 0.25 * 0.5,
            20 * 0.5 * 0.5,
        ),
        (day(1), "HOT", 1): (
            40 * 1 / 3.75,
            0.0,
            6 / 1.5,
            4 * 0.5 / 1.5,
            10 * 0.5 * 0.5,
            20 * 0.75 * 0.5,
        ),
        (day(1), "CLM", 2): (
            0.0,
            20 * 3 / 4.5,
            0.0,
            4 * 0.25 / 1.5,
            10 * 0.25 * 0.5,
            20 * 0.5 * 0.5,
        ),
    }
    observed_by_date = {
        day(): ",".join(overview.INDEX_WEIGHTS),
        day(1): "conflict,world_weather",
    }
    assert_same_rows(
        values(index_df),
        [
            (*key, sum(scores), *scores, observed_by_date[key[0]])
            for key, scores in expected_components.items()
        ],
    )


def test_disruption_index_is_stable_across_weekends_and_missed_runs(spark):
    run_dates = [day(n) for n in range(14) if n != 8]
    trading_days = [
        day(-1),
        *(run_date for run_date in run_dates if run_date.weekday() < 5),
    ]
    index_df = compute_disruption_index(
        spark,
        [conflict(on=run_date) for run_date in run_dates],
        [
            price("OIL", price_date, 1.01**n)
            for n, price_date in enumerate(trading_days)
        ],
        [
            disaster("flood", country="Hotland", pipeline_date=run_date)
            for run_date in run_dates
        ],
        [
            weather_reading(run_date, region_id=name, wind_max_kmh=99.0)
            for run_date in run_dates
            for name in ("plain", "abroad")
        ],
        [energy(str(day(7 * n)), 2.0**n) for n in (-1, 0, 1)],
        [country("HOT", country_name="Hotland")],
    )
    assert values(index_df, "score") == pytest.approx([41.5] * 14)
    assert values(index_df.where(col("index_date") == day(8)), "observed") == ["energy"]
