"""Tests for CSV import and export. Malformed names and lines are synthetic."""

import csv
import gzip
import random
from pathlib import Path

from calima.sources.long_csv import read_long_csv, write_long_csv
from calima.workflows.loading import load_csv_lines
from tests.building import collect_sorted_rows, make_series, table


def random_special_text(rng: random.Random) -> str:
    return "".join(rng.choices("aéΩ,\" \t\\#'\n\r", k=rng.randint(1, 6)))


def test_csv_round_trip_is_lossless(spark, warehouse):
    rng = random.Random(2)
    values = [
        None,
        0.1 + 0.2,
        -1e-300,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        float("nan"),
        -0.0,
    ]
    rows = [
        (
            random_special_text(rng),
            rng.choice([None, " t"]),
            random_special_text(rng),
            v,
        )
        for v in values * 400
    ]
    write_long_csv(
        warehouse,
        "air",
        table(spark, "raw_air", [("from an earlier export", None, "v", 1.0)]),
    )
    path = write_long_csv(warehouse, "air", table(spark, "raw_air", rows))
    assert sorted(map(repr, collect_sorted_rows(read_long_csv(spark, path)))) == sorted(
        map(repr, rows)
    )


def test_gzip_export_is_smaller_and_decompresses_to_plain_export(spark, warehouse):
    raw = table(
        spark,
        "raw_air",
        make_series("Northport", "pm10", [hour % 70 / 2 for hour in range(2000)]),
    ).coalesce(1)
    (gzip_file,) = Path(write_long_csv(warehouse, "packed", raw)).glob("part-*")
    (plain_file,) = Path(
        write_long_csv(warehouse, "plain", raw, compression="none")
    ).glob("part-*")
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 5
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()


def test_bulk_load_parses_quoted_fields_like_stdlib_csv(spark, warehouse):
    rng = random.Random(4)

    def make_random_field() -> str:
        text = random_special_text(rng)
        needs_quotes = text[0] == '"' or set(text) & set(",\r\n") or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        f"{make_random_field()},{make_random_field()},{make_random_field()},{number}"
        for number in range(3000)
    ]
    loaded = load_csv_lines(
        warehouse,
        table(spark, "csv_lines", [(1, n, line) for n, line in enumerate(lines)]),
    )
    assert collect_sorted_rows(loaded) == sorted(
        (1, *fields[:3], float(fields[3])) for fields in csv.reader(lines)
    )


def test_rejected_lines_are_stored_with_source_file_and_reason(spark, warehouse):
    reason_by_line = {
        '"",,v,""': None,
        "a,t,v,-1.5E2": None,
        "city,ts,variable,value": "bad_value",
        "a,t,v,1e999": "bad_value",
        "a,t,v,12,5": "not_four_fields",
        '"a,t,v,1': "not_four_fields",
        "": "not_four_fields",
        None: "not_four_fields",
    }
    loaded = load_csv_lines(
        warehouse,
        table(
            spark, "csv_lines", [(7, n, line) for n, line in enumerate(reason_by_line)]
        ),
    )
    assert collect_sorted_rows(loaded) == [
        (7, None, None, "v", None),
        (7, "a", "t", "v", -150.0),
    ]
    expected_rejected = [
        (7, n, line, reason)
        for n, (line, reason) in enumerate(reason_by_line.items())
        if reason
    ]
    assert collect_sorted_rows(warehouse.read("rejected_lines")) == expected_rejected
