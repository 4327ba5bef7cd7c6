"""Tests for staging, daily aggregates and per-city models, using inputs small enough to verify by hand."""

import pytest

from calima.measures import AIR, MEASURES, WEATHER, Measure
from calima.operators.rollups import aggregate_daily_air, aggregate_daily_metrics
from calima.operators.staging import deduplicate_readings, stage_air, stage_hourly
from calima.operators.summaries import city_summary, weekend_contrast
from calima.workflows.modelling import MODEL_TABLES, store_models
from tests.building import (
    timestamp_at,
    make_daily_series,
    day,
    make_cities,
    make_historical_air,
    collect_sorted_rows,
    make_series,
    table,
    timestamp_str_at,
)


def make_raw_sources(spark, air_rows, weather_rows=()):
    return {
        AIR: make_historical_air(spark, air_rows),
        WEATHER: table(spark, "raw_weather", weather_rows),
    }


def test_deduplication_keeps_max_finite_value_across_timestamp_formats(spark):
    timestamps = [
        "2026-01-05T00:00",
        "2026-01-05 00:00",
        "2026-01-05T00:00:00",
        "2026-01-05 00:00:00",
    ]
    values = [10.0, 12.0, float("nan"), None]
    rows = [
        ("A", ts, name, value)
        for name in ("pm10", "PM10")
        for ts, value in zip(timestamps, values, strict=True)
    ]
    assert collect_sorted_rows(deduplicate_readings(table(spark, "raw_air", rows))) == [
        ("A", timestamp_at(0), "PM10", 12.0, 4, day(0)),
        ("A", timestamp_at(0), "pm10", 12.0, 4, day(0)),
    ]


def test_staging_keeps_unmatched_air_and_drops_unmatched_weather(spark):
    raw = make_raw_sources(
        spark,
        make_series("A", "unknown", [1.0, 1.0]),
        make_series("A", "temperature_2m", [7.0, 8.0], start=1),
    )
    assert collect_sorted_rows(stage_hourly(raw), "ts", "o3", "temp_c") == [
        (timestamp_at(0), None, None),
        (timestamp_at(1), None, 7.0),
    ]


def test_forecast_day_is_latest_day_in_table_even_with_only_null_values(spark):
    rows = make_daily_series("Ends early", "pm10", [1.0, 2.0]) + make_daily_series(
        "B", "other", [1.0, 1.0, None]
    )
    hourly = stage_air(
        table(spark, "raw_air", [*rows, ("B", "2999-13-01T00:00", "pm10", 1.0)])
    )
    assert collect_sorted_rows(hourly, "city", "day") == [
        (city, day(offset)) for city in ("B", "Ends early") for offset in (0, 1)
    ]


def test_each_measure_uses_its_configured_daily_statistic(spark):
    air_rows, weather_rows = (
        [
            row
            for m in MEASURES
            if m.source == source
            for row in make_series("A", m.variable, [1.0, 2.0, 6.0, None])
        ]
        for source in (AIR, WEATHER)
    )
    assert aggregate_daily_metrics(
        stage_hourly(make_raw_sources(spark, air_rows, weather_rows))
    ).first().asDict() == {
        "city": "A",
        "day": day(0),
        "hours": 3,
        **dict.fromkeys(["pm2_5", "pm10", "no2", "dust", "temp_c"], 3.0),
        **dict.fromkeys(["o3_max", "wind_max_kmh"], 6.0),
        "rain_mm": 9.0,
        **dict.fromkeys(["pm2_5_over_who", "pm10_over_who", "weekend"], False),
    }


def test_exceedance_flag_uses_unrounded_mean(spark):
    daily = aggregate_daily_air(
        make_historical_air(spark, make_daily_series("A", "pm10", [45.0, 45.04, None]))
    )
    assert collect_sorted_rows(daily, "day", "pm10", "pm10_over_who") == [
        (day(0), 45.0, False),
        (day(1), 45.0, True),
        (day(2), None, None),
    ]


def test_period_means_weight_each_day_equally(spark):
    daily = aggregate_daily_air(
        make_historical_air(spark, make_series("A", "pm10", [10.0] * 24 + [20.0]))
    )
    assert collect_sorted_rows(
        city_summary(daily, make_cities(spark, "A")), "note", "days", "pm10_avg"
    ) == [("about A", 2, 15.0)]


def test_summary_counts_null_days_in_rate_and_breaks_worst_day_ties_by_earliest(spark):
    daily = aggregate_daily_air(
        make_historical_air(
            spark, make_daily_series("A", "pm10", [10.0, 60.0, None, 60.0, 10.0, None])
        )
    )
    summary = city_summary(daily, make_cities(spark, "A")).first()
    assert (summary.days_pm10_over_who, summary.pct_days_pm10_over_who) == (2, 33.3)
    assert (summary.worst_day, summary.worst_day_pm10) == (day(1), 60.0)
    assert summary.days_pm2_5_over_who is None


def test_summary_ranks_listed_cities_by_unrounded_mean(spark):
    values_by_city = {
        "A": [10.0, 10.0, 10.1],
        "B": [10.1, 10.0, 10.0],
        "C": [10.0] * 3,
        "D": [None],
        "Unlisted": [99.0],
    }
    raw = make_historical_air(
        spark,
        [
            row
            for city, values in values_by_city.items()
            for row in make_daily_series(city, "pm2_5", values)
        ],
    )
    summary = city_summary(
        aggregate_daily_air(raw),
        make_cities(spark, "A", "B", "C", "D", "Without readings"),
    )
    assert collect_sorted_rows(summary, "city", "pm2_5_avg", "pm2_5_rank") == [
        ("A", 10.0, 1),
        ("B", 10.0, 1),
        ("C", 10.0, 3),
        ("D", None, 4),
    ]


def test_weekend_ratio_is_null_when_weekend_mean_is_zero_or_missing(spark):
    values_by_city = {
        "Busy": [5.0] * 5 + [3.0] * 2,
        "Still": [5.0] * 5 + [0.0] * 2,
        "Weekdays only": [5.0] * 5,
    }
    rows = [
        row
        for city, values in values_by_city.items()
        for row in make_daily_series(city, "nitrogen_dioxide", values)
    ]
    assert collect_sorted_rows(
        weekend_contrast(aggregate_daily_air(make_historical_air(spark, rows)))
    ) == [
        ("Busy", 5.0, 3.0, 1.67),
        ("Still", 5.0, 0.0, None),
        ("Weekdays only", 5.0, None, None),
    ]


def test_rebuild_overwrites_all_tables_and_quarantines_unparseable_rows(
    spark, warehouse
):
    store_models(
        warehouse,
        make_raw_sources(spark, make_daily_series("Gone", "pm10", [1.0, 1.0])),
        make_cities(spark, "Gone"),
    )
    raw = make_raw_sources(
        spark,
        [("A", timestamp_str_at(48), "pm10", 2.0)],
        [("A", "noon", "precipitation", 3.0)],
    )
    tables = store_models(warehouse, raw, make_cities(spark, "A"))
    assert [tables[name].count() for name in MODEL_TABLES] == [1, 1, 1, 1, 0]
    assert collect_sorted_rows(warehouse.read("quarantine")) == [
        ("weather", "A", "noon", "precipitation", 3.0, "unreadable_ts")
    ]


def test_supports_custom_measures_and_models(spark, warehouse):
    so2_measure = Measure(AIR, "sulphur_dioxide", "so2", daily_limit=40.0)
    custom_models = {
        "so2_days": lambda tables: tables["daily"]
        .filter("so2_over_who")
        .select("city", "so2"),
        "so2_notes": lambda tables: tables["so2_days"]
        .join(tables["cities"], "city")
        .select("note", "so2"),
    }
    raw = make_raw_sources(
        spark, make_daily_series("A", "sulphur_dioxide", [39.0, 41.0])
    )
    store_models(
        warehouse, raw, make_cities(spark, "A"), [*MEASURES, so2_measure], custom_models
    )
    assert collect_sorted_rows(warehouse.read("so2_notes")) == [("about A", 41.0)]


def test_unknown_daily_statistic_raises_value_error(spark):
    measures = [Measure(AIR, "pm10", "pm10", daily_stat="median")]
    with pytest.raises(ValueError, match="median"):
        aggregate_daily_metrics(
            stage_air(make_historical_air(spark, []), measures), measures
        )
