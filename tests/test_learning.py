"""Tests that models recover known synthetic effects and do not leak holdout data into training."""

import math
import random

import pytest
from pyspark.sql import functions as F

from calima.learning.clustering import cluster_profiles
from calima.learning.decomposition import fit_day_and_city_effects
from calima.learning.forecasting import (
    breach_probabilities,
    forecast_pm10,
    build_next_day_examples,
)
from calima.learning.imputation import impute_pm2_5
from calima.learning.principal_components import principal_components
from calima.learning.weather_normalization import normalize_no2
from calima.measures import AIR, WEATHER
from calima.operators.staging import stage_hourly
from calima.runtime import checkpoint, create_local_df
from calima.sources.tables import Tables
from tests.building import (
    timestamp_at,
    make_daily_series,
    day,
    make_historical_air,
    collect_sorted_rows,
    make_series,
    table,
)


@pytest.fixture(scope="module")
def hourly(spark, sample_data):
    return checkpoint(
        stage_hourly(Tables(spark, str(sample_data / "sf0.001")).raw_by_source())
    )


def stage_without_weather(spark, air_rows):
    return stage_hourly(
        {
            AIR: make_historical_air(spark, air_rows),
            WEATHER: table(spark, "raw_weather", []),
        }
    )


def perturb_columns(hourly, condition, columns):
    return hourly.withColumns(
        {
            name: F.when(condition, F.col(name) / 2).otherwise(F.col(name))
            for name in columns
        }
    )


@pytest.mark.parametrize(
    ("predict", "column"),
    [(forecast_pm10, "predicted_pm10"), (breach_probabilities, "probability")],
)
def test_prediction_ignores_target_day_and_future_data(hourly, predict, column):
    target_day = F.date_sub(F.lit(hourly.agg(F.max("day")).first()[0]), 6)
    perturbed = perturb_columns(hourly, F.col("day") >= target_day, hourly.columns[3:])
    before, after = (
        dict(
            collect_sorted_rows(
                predict(build_next_day_examples(df)).where(F.col("day") == target_day),
                "city",
                column,
            )
        )
        for df in (hourly, perturbed)
    )
    assert before
    assert after == pytest.approx(before)


@pytest.mark.parametrize("last_day", ["2024-03-09", "2024-03-16", "2024-03-24"])
def test_forecast_beats_persistence_baseline_in_stormy_and_calm_weeks(
    spark, sample_data, last_day
):
    hourly = stage_hourly(
        Tables(spark, str(sample_data / "sf0.01")).raw_by_source()
    ).where(F.col("day") <= last_day)
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col("pm10")))
        for name in ("predicted_pm10", "previous_pm10")
    ]
    forecast_mae, baseline_mae = (
        forecast_pm10(build_next_day_examples(hourly)).agg(*mae_exprs).first()
    )
    assert forecast_mae < baseline_mae


def test_imputation_ignores_held_out_values(hourly):
    perturbed = perturb_columns(hourly, F.dayofmonth("day") % 5 == 0, ["pm2_5"])
    before, after = (
        collect_sorted_rows(impute_pm2_5(df), "city", "ts", "estimate")
        for df in (hourly, perturbed)
    )
    assert after == [
        (city, ts, pytest.approx(estimate)) for city, ts, estimate in before
    ]


def test_models_return_defaults_without_training_rows(spark):
    examples = build_next_day_examples(
        stage_without_weather(spark, make_daily_series("A", "pm10", [10.0, 50.0]))
    )
    assert collect_sorted_rows(forecast_pm10(examples)) == [
        ("A", day(1), 50.0, 10.0, None)
    ]
    assert collect_sorted_rows(breach_probabilities(examples)) == [
        ("A", day(1), True, 0.5)
    ]
    holdout_hourly = stage_without_weather(
        spark, make_series("A", "pm10", [9.0, 9.0]) + make_series("A", "pm2_5", [4.0])
    )
    assert collect_sorted_rows(impute_pm2_5(holdout_hourly), "role", "estimate") == [
        ("held_out", None),
        ("missing", None),
    ]


@pytest.mark.parametrize("days", [9, 20])
def test_constant_history_produces_constant_forecast(spark, days):
    examples = build_next_day_examples(
        stage_without_weather(spark, make_daily_series("A", "pm10", [20.0] * days))
    )
    assert (
        collect_sorted_rows(forecast_pm10(examples), "predicted_pm10")
        == [(pytest.approx(20.0),)] * 7
    )
    assert breach_probabilities(examples).where("probability >= 0.5").isEmpty()


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_clustering_separates_distinct_profiles_in_imbalanced_data(spark, shapes):
    peak_hours = [0] * 200 + list(range(shapes))
    rows = [
        (str(n), 1.0, [2.0 if hour == peak else 1.0 for hour in range(24)])
        for n, peak in enumerate(peak_hours)
    ]
    clustered = cluster_profiles(
        create_local_df(
            spark, rows, "city string, no2_level double, profile array<double>"
        )
    )
    assert collect_sorted_rows(clustered.select("cluster", "distance").distinct()) == [
        (cluster, 0.0) for cluster in range(shapes)
    ]


def test_city_effects_sum_to_zero_within_each_connected_component(spark):
    rng = random.Random(9)
    day_levels = [float(rng.randrange(100)) for _ in range(30)]
    city_offsets = {(start, start + 1): start - 4.0 for start in range(9)} | {
        (20, 21): 7.0,
        (21, 22, 23): -7.0,
        (29,): 0.0,
    }
    rows = [
        (str(days), day(d), day_levels[d] + offset, day_levels[d])
        for days, offset in city_offsets.items()
        for d in days
    ]
    daily = create_local_df(
        spark, [row[:3] for row in rows], "city string, day date, pm10 double"
    )
    fitted = fit_day_and_city_effects(daily)
    assert collect_sorted_rows(fitted) == [
        (
            city,
            date,
            value,
            pytest.approx(level, abs=1e-8),
            pytest.approx(value, abs=1e-8),
        )
        for city, date, value, level in sorted(rows)
    ]


def test_pca_requires_enough_rows_and_nonzero_variance(spark):
    df = create_local_df(
        spark,
        [(float(n), -2.0 * n, 0.1) for n in range(9)],
        "a double, b double, c double",
    )
    assert principal_components(df, {"a": "a", "c": "c"}).isEmpty()
    assert principal_components(df.where("a < 2"), {"a": "a", "b": "b"}).isEmpty()
    components = principal_components(df, {"a": "a", "b": "b"}).where("variable = 'a'")
    assert collect_sorted_rows(components, "component", "explained_share") == [
        (1, pytest.approx(1)),
        (2, pytest.approx(0, abs=1e-12)),
    ]


def test_normalization_recovers_emissions_trend_despite_rising_wind(spark):
    rng, rows = random.Random(7), []
    for hour in range(24 * 90):
        wind = rng.uniform(2, 20) * (1 + hour / 1000)
        emissions = 1 + hour / 10_000
        no2 = (
            100 * emissions * (2 + math.sin(hour * math.pi / 12)) / math.sqrt(1 + wind)
        )
        rows.append(
            (
                "A",
                timestamp_at(hour),
                timestamp_at(hour).date(),
                no2,
                rng.uniform(0, 30),
                wind,
                0.0,
            )
        )
    rows.append(("A", timestamp_at(100.5), day(4), 50.0, -9e9, None, None))
    rows.append(("No weather", timestamp_at(0), day(0), 5.0, None, None, None))
    schema = "city string, ts timestamp_ntz, day date, no2 double, temp_c double, wind_kmh double, rain_mm double"
    daily = (
        normalize_no2(create_local_df(spark, rows, schema))
        .toPandas()
        .set_index(["city", "day"])
        .sort_index()
    )
    first_day = daily.loc["A"].iloc[0]
    last_day = daily.loc["A"].iloc[-1]
    assert last_day.no2 < first_day.no2
    assert last_day.no2_normalized / first_day.no2_normalized == pytest.approx(
        1.21, abs=0.02
    )
    assert last_day.trend_per_30_days > 0
    assert daily.loc[("A", day(4))][["hours", "weather_hours"]].tolist() == [25, 24]
    assert daily.loc["No weather", "no2_normalized"].tolist() == [5.0]


def test_outlier_is_reported_but_excluded_from_fit(spark):
    schema = "city string, ts timestamp_ntz, day date, no2 double, wind_kmh double, temp_c double, rain_mm double"
    rows = [
        ("A", timestamp_at(24 * n), day(n), no2, 5.0 * n, 10.0, 0.0)
        for n, no2 in enumerate([20.0, 20.0, 1500.0])
    ]
    daily = normalize_no2(create_local_df(spark, rows, schema))
    assert collect_sorted_rows(daily, "no2", "no2_normalized", "unfitted_hours") == [
        (20, 20, 0),
        (20, 20, 0),
        (1500, 1500, 1),
    ]
