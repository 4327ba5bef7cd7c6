"""Tests for rolling windows, gaps and consecutive runs in per-city time series."""

import pytest

from calima.measures import AIR, PM10, TEMPERATURE, WEATHER
from calima.operators import exposure
from calima.operators import series as analyses
from calima.operators.rollups import aggregate_daily_air
from calima.operators.staging import (
    get_historical_date_range,
    get_historical_values,
    stage_air,
    stage_measured,
)
from tests.building import (
    timestamp_at,
    make_daily_series,
    day,
    make_historical_air,
    collect_sorted_rows,
    make_series,
    table,
)


def test_rolling_means_are_correct_across_block_boundaries(spark, many_partitions):
    values_by_hour = {
        step * 2.5: float(step % 17)
        for step in range(1000)
        if step % 11 and not 300 < step < 320
    }
    raw_df = make_historical_air(
        spark,
        [
            row
            for hour, value in values_by_hour.items()
            for row in make_series("A", "pm10", [value], start=hour)
        ],
    )
    windows = {
        end: [value for hour, value in values_by_hour.items() if end - 24 < hour <= end]
        for end in values_by_hour
    }
    assert collect_sorted_rows(
        analyses.compute_rolling_means(stage_air(raw_df)),
        "ts",
        "pm10_values",
        "pm10_24h",
    ) == [
        (timestamp_at(end), len(window), pytest.approx(sum(window) / len(window)))
        for end, window in windows.items()
    ]


def test_ozone_window_requires_six_values_and_can_start_on_previous_day(spark):
    hourly = stage_air(
        make_historical_air(
            spark, make_series("A", "ozone", [60.0] * 7 + [10.0], start=19)
        )
    )
    assert collect_sorted_rows(analyses.compute_daily_max_rolling_mean(hourly)) == [
        ("A", day(1), 3, 60.0, timestamp_at(24))
    ]


def test_weather_is_forward_filled_up_to_three_hours_and_never_backward_filled(spark):
    raw_by_source = {
        AIR: make_historical_air(spark, make_series("A", "pm10", [1.0] * 6)),
        WEATHER: table(
            spark,
            "raw_weather",
            make_series("A", "temperature_2m", [7.0, None], start=1),
        ),
    }
    filled_df = analyses.forward_fill(
        stage_measured(raw_by_source, [PM10, TEMPERATURE]), {"temp_c": "temp_ts"}
    )
    filled_values = [
        row[1:] for row in collect_sorted_rows(filled_df, "ts", "temp_c", "temp_ts")
    ]
    assert filled_values == [(None, None), *[(7.0, timestamp_at(1))] * 4, (None, None)]


def test_only_gaps_up_to_three_hours_are_interpolated(spark):
    raw_df = make_historical_air(
        spark,
        make_series(
            "A",
            "pm10",
            [None, 0.0, None, None, None, 8.0, None, None, None, None, 1.0, None],
        ),
    )
    assert collect_sorted_rows(
        analyses.fill_short_gaps(get_historical_values(raw_df, [PM10])),
        "ts",
        "value",
        "filled",
    ) == [
        (timestamp_at(1), 0.0, False),
        (timestamp_at(2), 2.0, True),
        (timestamp_at(3), 4.0, True),
        (timestamp_at(4), 6.0, True),
        (timestamp_at(5), 8.0, False),
        (timestamp_at(10), 1.0, False),
    ]


def test_stuck_run_spans_midnight_but_ends_at_null(spark):
    values = [3.0] * 6 + [4.0] * 7 + [None] + [4.0] * 5 + [0.0] * 9
    stuck_runs = analyses.find_stuck_runs(
        get_historical_values(
            make_historical_air(spark, make_series("A", "pm10", values, start=21)),
            [PM10],
        )
    )
    assert collect_sorted_rows(stuck_runs, "start_ts", "end_ts", "hours", "value") == [
        (timestamp_at(21), timestamp_at(26), 6, 3.0),
        (timestamp_at(27), timestamp_at(33), 7, 4.0),
    ]


def test_missing_hour_gaps_include_leading_and_trailing_gaps(spark):
    raw_df = make_historical_air(
        spark,
        make_series("A", "pm2_5", [1.0, None, 1.0, None], 2, 2)
        + make_series("Half past", "pm2_5", [1.0], 0.5),
    )
    assert collect_sorted_rows(
        analyses.missing_hour_gaps(stage_air(raw_df), get_historical_date_range(raw_df))
    ) == [
        ("A", timestamp_at(0), timestamp_at(1), 2, 2),
        ("A", timestamp_at(3), timestamp_at(5), 3, 2),
        ("A", timestamp_at(7), timestamp_at(23), 17, 16),
        ("Half past", timestamp_at(0), timestamp_at(23), 24, 24),
    ]


def test_longest_streak_tie_is_broken_by_earliest_start(spark):
    daily = aggregate_daily_air(
        make_historical_air(
            spark,
            make_daily_series("A", "pm10", [50.0, 45.0, 60.0, 70.0, None, 90.0, 50.0]),
        )
    )
    assert collect_sorted_rows(
        analyses.find_exceedance_streaks(daily),
        "start_day",
        "days",
        "peak_pm10",
        "longest",
    ) == [
        (day(0), 1, 50.0, False),
        (day(2), 2, 70.0, True),
        (day(5), 2, 90.0, False),
    ]


def test_percentiles_interpolate_and_count_duplicate_values(spark):
    values = get_historical_values(
        make_historical_air(spark, make_series("A", "pm10", [10.0, 1.0, 1.0, 4.0])),
        [PM10],
    )
    assert collect_sorted_rows(exposure.percentiles(values)) == [
        ("A", "pm10", 4, 2.5, pytest.approx(8.2), pytest.approx(9.64))
    ]


def test_aqi_band_upper_bound_is_inclusive(spark):
    hourly = stage_air(
        make_historical_air(
            spark, make_series("A", "european_aqi", [20.0, 20.5, 100.0, 101.0, None])
        )
    )
    bands = ["extremely_poor", "fair", "good", "very_poor"]
    assert collect_sorted_rows(exposure.aqi_band_hours(hourly)) == [
        ("A", band, 1, 0.25) for band in bands
    ]
