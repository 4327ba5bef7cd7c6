"""Tests for response validation and loading. The invalid response bodies are synthetic."""

from pathlib import Path

import pytest

from calima.sources import responses
from calima.sources.response_files import read_saved_responses, save_responses
from calima.workflows.loading import load_responses, store_city_lists
from tests.building import (
    timestamp_at,
    make_response_body,
    collect_sorted_rows,
    table,
    timestamp_str_at,
)


def make_run_cities(spark, *names, runs=(1,)):
    rows = [
        (run_id, 10 * pos, name, None, None, None)
        for run_id in runs
        for pos, name in enumerate(names)
    ]
    return table(spark, "run_cities", reversed(rows))


def test_response_items_map_to_cities_by_position(spark, warehouse):
    air_body = make_response_body(
        [{"pm10": level, "brand_new": [None, "2.5"]} for level in (10, 20, 30)], hours=2
    )
    load_result = load_responses(
        warehouse,
        table(spark, "responses", [(1, "air", air_body)]),
        make_run_cities(spark, "C", "A", "B"),
    )
    assert collect_sorted_rows(
        load_result.rows()
        .filter("variable = 'pm10'")
        .select("city", "value")
        .distinct()
    ) == [
        ("A", 20.0),
        ("B", 30.0),
        ("C", 10.0),
    ]
    new_variable_df = load_result.rows().filter("variable = 'brand_new' AND city = 'A'")
    assert collect_sorted_rows(new_variable_df, "ts", "value") == [
        (timestamp_str_at(0), None),
        (timestamp_str_at(1), 2.5),
    ]
    assert load_result.row_counts() == {"air": 12, "weather": 0, "other": 0}


def test_empty_source_is_stored_as_empty_table_with_schema(spark, warehouse):
    responses_df = table(
        spark,
        "responses",
        [(1, "weather", make_response_body([{"precipitation": []}], hours=0))],
    )
    load_responses(warehouse, responses_df, make_run_cities(spark, "A"))
    stored_df = spark.read.parquet(warehouse.location("raw_weather").path)
    assert stored_df.isEmpty()
    assert ("value", "double") in stored_df.dtypes


def test_validation_assigns_first_matching_status(spark):
    valid_body = make_response_body([{"pm10": 1}], hours=1)
    expected_statuses = {
        valid_body: "ok",
        valid_body[1:-1]: "ok",
        valid_body[:-3]: "malformed",
        valid_body + "x": "malformed",
        valid_body.replace("[1]", "[NaN]"): "malformed",
        valid_body.replace("[1]", "[1,]"): "malformed",
        valid_body + '], "closed": true} junk': "malformed",
        valid_body + '], "seal": 0} junk': "malformed",
        valid_body.replace("[1]", "5") + "x": "malformed",
        valid_body.replace('{"hourly"', '{"a": 1, "a": 2, "hourly"').replace(
            "[1]", "5"
        ): "ragged",
        valid_body.replace("[1]", '"[1]"'): "ragged",
        valid_body.replace("[1]", "[1e999]"): "ok",
        valid_body.replace("[1]", '["1e999"]'): "ok",
        valid_body.replace("[1]", '["Infinity"]'): "bad_entry",
        f"[{valid_body}]": "missing_key",
        None: "malformed",
        "[]": "wrong_count",
        "[1, 2]": "wrong_count",
        '{"error": true}': "missing_key",
        valid_body.replace("time", "Time"): "missing_key",
        make_response_body([{"pm10": ["n/a", 2]}], hours=1): "ragged",
        valid_body.replace("[1]", "1"): "ragged",
        make_response_body([{"pm10": ["n/a"]}], hours=1): "bad_entry",
        valid_body.replace("T00", "T24"): "bad_entry",
    }
    responses_df = table(
        spark,
        "responses",
        [(run_id, "air", body) for run_id, body in enumerate(expected_statuses)],
    )
    validated_df = responses.validate_parsed_responses(
        responses.parse_responses(responses_df),
        make_run_cities(spark, "A", runs=range(len(expected_statuses))),
    )
    assert collect_sorted_rows(validated_df, "run_id", "status") == list(
        enumerate(expected_statuses.values())
    )


def test_double_overflow_loads_as_infinity_whether_quoted_or_unquoted(spark, warehouse):
    responses_df = table(
        spark,
        "responses",
        [
            (
                1,
                "air",
                make_response_body([{"pm10": [77, "-1e999"]}], hours=2).replace(
                    "77", "-1e999"
                ),
            )
        ],
    )
    assert (
        collect_sorted_rows(
            load_responses(warehouse, responses_df, make_run_cities(spark, "A")).rows(),
            "value",
        )
        == [(float("-inf"),)] * 2
    )


def test_response_with_too_few_items_is_rejected_entirely(spark, warehouse):
    responses_df = table(
        spark, "responses", [(1, "air", make_response_body([{"pm10": 1}] * 2, hours=3))]
    )
    load_result = load_responses(
        warehouse, responses_df, make_run_cities(spark, "A", "B", "C")
    )
    assert load_result.rows().isEmpty()
    assert collect_sorted_rows(
        warehouse.read("response_log"), "expected", "got", "reason"
    ) == [(3, 2, "wrong_count")]


def test_all_ragged_arrays_are_reported(spark):
    air_body = make_response_body(
        [{"pm10": 1}, {"pm10": [1, 2], "dust": [1, 2, 3, 4], "ozone": 5}], hours=3
    )
    errors = responses.find_ragged_arrays(
        table(spark, "responses", [(1, "air", air_body)]),
        make_run_cities(spark, "A", "B"),
    )
    assert collect_sorted_rows(errors) == [
        (1, "air", 10, "dust", "B", 4, 3),
        (1, "air", 10, "pm10", "B", 2, 3),
    ]


@pytest.mark.parametrize(
    ("names", "stored"),
    [(["a", "A", "a "], 3), (["a", "b", "a"], 0), (["a", None], 0), ([], 0)],
)
def test_city_list_requires_unique_non_null_names(spark, warehouse, names, stored):
    runs = table(spark, "fetch_runs", [(1, 1, timestamp_at(0))])
    validation_results, cities = store_city_lists(
        warehouse, runs, make_run_cities(spark, *names)
    )
    assert collect_sorted_rows(validation_results, "listed", "accepted") == [
        (len(names), stored > 0)
    ]
    assert cities.count() == stored


def test_saved_response_bodies_round_trip_unchanged(spark, warehouse):
    rows = [
        (-1, "air", '{\r\n  "µ": 1\n}\n'),
        (-1, "weather", ""),
        (2, "air", "[cut off"),
    ]
    output_dir = save_responses(
        warehouse, "files", table(spark, "responses", [*rows, (2, "weather", None)])
    )
    assert collect_sorted_rows(read_saved_responses(spark, output_dir)) == rows
    assert len(list(Path(output_dir).glob("*/*/part-*"))) == len(rows)
