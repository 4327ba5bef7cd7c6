"""Tests for data quality rule boundary conditions and the quality gate's publish decision."""

import pytest

from calima.measures import AIR, WEATHER
from calima.operators import checks, profiling
from calima.operators.gate import (
    RULES,
    Evidence,
    QualityRule,
    rule_results,
    compute_publish_decisions,
)
from calima.operators.rollups import aggregate_daily_air, aggregate_daily_metrics
from calima.operators.staging import stage_air, stage_hourly
from calima.plans.quality import quality_report
from calima.runtime import checkpoint
from tests.building import (
    timestamp_at,
    day,
    make_cities,
    make_historical_air,
    collect_sorted_rows,
    make_series,
    table,
    timestamp_str_at,
    write_tables,
)


def evidence(spark, extra_air=(), cities=("A", "B"), days=3, today=2):
    """Build rule inputs with ``days`` days of valid readings for two cities. The last day is the forecast."""
    levels = {"pm2_5": 8.0, "pm10": 20.0}
    air_rows = [
        row
        for city in "AB"
        for name, level in levels.items()
        for row in make_series(city, name, [level] * 24 * days)
    ]
    weather_rows = [
        row for city in "AB" for row in make_series(city, "precipitation", [0.0])
    ]
    raw = {
        AIR: table(spark, "raw_air", [*air_rows, *extra_air]),
        WEATHER: table(spark, "raw_weather", weather_rows),
    }
    hourly = checkpoint(stage_hourly(raw))
    return Evidence.on(
        day(today),
        make_cities(spark, *cities),
        raw,
        hourly,
        aggregate_daily_metrics(hourly),
    )


def run_quality_gate(inputs, rules=RULES):
    results = checkpoint(rule_results(inputs, rules))
    assert collect_sorted_rows(results, "position", "check_name") == list(
        enumerate((rule.name for rule in rules), start=1)
    )
    failure_counts = dict(
        collect_sorted_rows(results.filter("NOT passed"), "check_name", "failing_rows")
    )
    return (
        failure_counts,
        compute_publish_decisions(results, inputs.daily).first().may_publish,
    )


@pytest.mark.parametrize(
    ("change", "failed", "may_publish"),
    [
        ({}, {}, True),
        ({"today": 4}, {}, True),
        ({"today": 5}, {"freshness": 1}, False),
        ({"days": 1, "today": 99}, {}, False),
        (
            {"cities": ["A", "B", "C"]},
            {"air_coverage": 1, "weather_coverage": 1},
            False,
        ),
        ({"cities": ["A", "Renamed"]}, {}, True),
        (
            {"extra_air": make_series("A", "ozone", [-4.0, -1.0]), "today": 9},
            {"plausible_range": 2, "freshness": 1},
            False,
        ),
        (
            {"extra_air": make_series("C", "pm10", [1.0])},
            {"air_coverage": 1, "completeness": 1},
            False,
        ),
        (
            {"extra_air": make_series("A", "pm2_5", [22.0, 1.0], 25, 0.5)},
            {"pm2_5_within_pm10": 1, "full_days": 1},
            True,
        ),
    ],
)
def test_errors_and_empty_tables_block_publishing_but_warnings_do_not(
    spark, change, failed, may_publish
):
    assert run_quality_gate(evidence(spark, **change)) == (failed, may_publish)


def test_duplicate_hours_fail_uniqueness_check(spark):
    clean = evidence(spark)
    duplicated = Evidence(
        clean.scopes,
        clean.cities,
        clean.raw,
        clean.hourly.union(clean.hourly),
        clean.daily,
    )
    assert run_quality_gate(duplicated) == ({"unique_hour": 96}, False)


def test_supports_custom_rules_on_any_column(spark, tmp_path):
    tables = {
        "raw_air": make_series("A", "pm10", [1.0] * 25),
        "raw_weather": make_series("A", "temperature_2m", [70.0, 9.0]),
    }
    heat_rule = QualityRule(
        "plausible_heat", "warn", lambda inputs: inputs.hourly.filter("temp_c > 60")
    )
    report = quality_report(
        spark, write_tables(spark, tmp_path, tables), rules=[*RULES, heat_rule]
    )
    assert collect_sorted_rows(report)[-1] == (9, "plausible_heat", "warn", False, 1)
    with pytest.raises(ValueError, match="severity"):
        QualityRule("plausible_heat", "fatal", heat_rule.offenders)


def test_range_check_is_inclusive_and_only_particulates_have_upper_bound(spark):
    values = [
        ("pm10", 0.0),
        ("pm10", 2000.0),
        ("nitrogen_dioxide", 2500.0),
        ("dust", -1.0),
        ("pm10", 2000.1),
    ]
    hourly = stage_air(
        make_historical_air(
            spark,
            [
                ("A", timestamp_str_at(hour), *value)
                for hour, value in enumerate(values)
            ],
        )
    )
    assert collect_sorted_rows(checks.find_out_of_range_hours(hourly), "ts") == [
        (timestamp_at(4),)
    ]


def test_pm2_5_may_exceed_pm10_within_tolerance(spark):
    hourly = stage_air(
        make_historical_air(
            spark,
            make_series("A", "pm10", [10.0, 10.0])
            + make_series("A", "pm2_5", [11.0, 11.1, 99.0]),
        )
    )
    assert collect_sorted_rows(checks.find_part_exceeding_total(hourly), "ts") == [
        (timestamp_at(1),)
    ]


def test_completeness_passes_at_exactly_ninety_percent(spark):
    rows = [
        row
        for n in (89, 90)
        for row in make_series(f"has {n}", "pm2_5", [1.0] * n + [None] * (100 - n))
    ]
    assert collect_sorted_rows(
        checks.compute_completeness(stage_air(make_historical_air(spark, rows)))
    ) == [
        ("has 89", 100, 89, 0.89, False),
        ("has 90", 100, 90, 0.9, True),
    ]


def test_partial_day_check_exempts_only_earliest_day_in_table(spark):
    rows = make_series("A", "pm2_5", [None] + [1.0] * 23 + [None] * 24) + make_series(
        "Late", "pm2_5", [1.0] * 23, start=25
    )
    assert collect_sorted_rows(
        checks.find_partial_days(aggregate_daily_air(make_historical_air(spark, rows)))
    ) == [("Late", day(1), 23)]


def test_duplicate_check_counts_distinct_finite_values(spark):
    values_by_hour = [
        [1.0],
        [None, float("nan")],
        [1.0, 1.0, None],
        [1.0, 2.0],
        [1.0, 3.0, 3.0],
        [1.0, 2.0, 3.0, None],
    ]
    rows = [
        ("A", timestamp_str_at(hour), "pm10", value)
        for hour, values in enumerate(values_by_hour)
        for value in values
    ]
    duplicates = checks.find_duplicate_readings(table(spark, "raw_air", rows))
    assert collect_sorted_rows(duplicates, "ts", "copies", "distinct_values") == [
        (timestamp_at(1), 2, 0),
        (timestamp_at(2), 3, 1),
        (timestamp_at(3), 2, 2),
        (timestamp_at(4), 3, 2),
        (timestamp_at(5), 4, 3),
    ]


def test_series_differing_by_one_value_are_not_identical(spark):
    values = [float(hour) for hour in range(30)]
    values_by_city = {
        "B": values,
        "A": [-0.0, *values[1:], None],
        "Longer": [*values, 1.0],
        "Off": [*values[:-1], 29.000001],
    }
    raw = make_historical_air(
        spark,
        [
            row
            for city, levels in values_by_city.items()
            for row in make_series(city, "pm10", levels)
        ],
    )
    assert collect_sorted_rows(profiling.find_identical_series(stage_air(raw))) == [
        ("A", "A", 2, 30),
        ("B", "A", 2, 30),
    ]


def test_sketches_stay_within_error_bounds_when_cardinality_exceeds_capacity(spark):
    city_expr = "CASE WHEN id % 3 = 0 THEN 'Flood' WHEN id % 48 = 1 THEN 'Heavy' WHEN id % 102 = 2 THEN 'Light' END"
    raw = spark.range(0, 300_000, numPartitions=8).selectExpr(
        f"coalesce({city_expr}, string(id)) AS city",
        "'2026-01-05T00:00' AS ts",
        "'pm10' AS variable",
    )
    assert collect_sorted_rows(profiling.find_heavy_hitter_cities(raw)) == [
        ("Flood", pytest.approx(100_000, abs=750), 300_000),
        ("Heavy", pytest.approx(6_250, abs=750), 300_000),
    ]
    estimate = profiling.daily_coverage(raw).first().city_7d_estimate
    assert estimate == pytest.approx(raw.select("city").distinct().count(), rel=0.03)
