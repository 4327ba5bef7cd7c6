"""Small adversarial input tables that cover edge cases while respecting their key constraints.

All data, including the malformed JSON and CSV, is synthetic. Values are drawn from a few discrete levels
so that ties are common, and the date range spans a daylight saving transition and a month boundary.
"""

import json
import random
from datetime import datetime, timedelta

from calima.measures import AIR_MEASURES, WEATHER_MEASURES

START = datetime(2024, 2, 28)
NUM_DAYS = 13

AIR_VARIABLES = [measure.variable for measure in AIR_MEASURES]
WEATHER_VARIABLES = [measure.variable for measure in WEATHER_MEASURES]

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-03-01",
    "2024-3-1T10:00:00",
    "2024-03-01T24:00",
    "2024-02-30T10:00",
    "2099-01-01T10:60",
    " 2099-01-01T1:00",
    "2099-01-01T1:00Z",
    "2099-01-01t10:00",
    "2099-01-01T10:00\n",
    "2099-01-01T10:00:00Z",
    "2099-01-01T10:00+01",
    "2099-01-01T10:0:0.5",
    "2099-01-01  1:00",
    "+2099-01-01T1:00",
    "2099-01-01T10:00:60",
]
EDGE_CASE_VALUES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -0.0,
    -3.25,
    2000.0,
    2000.1,
    0.05,
    45.000001,
    987654.3,
]
DUSTY_LEVELS = {"pm10": [45.0, 60.0, 130.5], "dust": [18.0, 50.0]}
CLEAR_LEVELS = {"pm10": [20.0, 20.1, 45.0], "dust": [0.0, 1.5]}

CITIES = [
    ("Velthamora", 24.6, -35.0, "focus", 1),
    ("Twin A", 24.7, -35.1, None, 1),
    ("Twin B", 24.7, -35.1, "", 1),
    ('Quay, "Old"', 24.7, -35.1, "two\nlines", 1),
    ("Ζώνη", 24.9, -35.2, "é", 1),
    ("ｚ wide", 24.5, -34.8, None, 1),
    ("𝔞 beyond the basic plane", 24.5, -34.8, None, 1),
    ("East", -16.8, 179.95, None, 2),
    ("West", -16.8, -179.9, None, 2),
    (" padded ", -16.9, 180.0, None, 2),
    ("line\r\nbreak\\", -16.7, -180.0, None, 2),
    ("Pole", 90.0, 0.0, None, 3),
    ("Near pole", 89.8, 120.0, None, 3),
    ("#hash", 89.85, -60.0, None, 3),
    ("Nowhere", None, 3.0, None, 3),
    ("", 91.0, float("nan"), None, 3),
    ("Silent", 0.0, -0.0, None, -4),
]

CATALOG = [
    ("pm2_5", "air", None, "mean", 15.0, 0.0, 2000.0),
    ("pm10", "air", None, "max", 45.0, None, 60.0),
    ("dust", "air", None, "sum", 100.0, 0.0, None),
    ("ozone", "weather", None, "mean", None, None, None),
    ("european_aqi", "air", None, "median", 1.0, None, None),
    ("precipitation", "weather", "mm", "sum", None, None, None),
    ("temperature_2m", "weather", None, None, 1.0, None, None),
    ("ammonia", "air", None, "mean", None, None, None),
]

CSV_LINES = [
    None,
    "",
    " ",
    ",,,",
    '"","","",""',
    "city,ts,variable,value",
    "a,b,c",
    "a,b,c,1,",
    "a,b,c,1",
    "a,b,c,1",
    '"a,""b""",t,v,"-1.5e+2"',
    'a"b,t"",v,+.5',
    ' "a", t ,v,5.',
    '"a"b,t,v,1',
    '"a" ,t,v,1',
    '"open,t,v,1',
    'a,t,v,"1',
    "a,t,v, 1",
    "a,t,v,NaN",
    "a,t,v,Inf",
    "a,t,v,1e999",
    "a,t,v,1d",
    "a,t,v,0x10",
    "a,t,v,1_0",
    "#a,t\\,v,-0",
    '"""",t,v,1',
    '"a\\",t,v,2',
    '"a\nb",t,v,3',
    "null,NULL,\\N,4",
    '"""""",t,v,5',
    '",",",",",",6',
    "a,t,v,.",
    "a,t,v,1e",
    'a,t,"""v",7',
]

_TIME_FIELD_JSON = '"time": ["2024-03-01T00:00"]'
EDGE_CASE_BODIES = [
    None,
    "",
    "  ",
    "null",
    "7",
    '"[{}]"',
    "[",
    "[]",
    "{}",
    "[{}] and more",
    "[{}]]",
    "{}, {}",
    "[{}], [{}]",
    "[1]",
    "[null]",
    "[[]]",
    "[{'hourly': {'time': []}}]",
    '{"error": true, "reason": "made up"}',
    '[{"hourly": null}]',
    '[{"hourly": []}]',
    '[{"Hourly": {"time": []}}]',
    '[{"hourly": {"Time": []}}]',
    '[{"hourly": {"time": "[]"}}]',
    '[{"hourly": "{}"}]',
    '[{"hourly": {"time": []}}]',
    '[{"hourly": {"time": [], "pm10": []}}]',
    '[{"hourly": {"time": [null]}}]',
    '[{"hourly": {"time": [20240301]}}]',
    '[{"hourly": {"time": ["2024-02-30T00:00"], "pm10": [1]}}]',
    f'\n {{"hourly": {{{_TIME_FIELD_JSON}, "pm10": [1]}}, "other": [1, {{"hourly": 2}}]}} \n',
    *[
        f'[{{"hourly": {{{_TIME_FIELD_JSON}, "pm10": {entries}, "a.b c": [2]}}}}]'
        for entries in [
            "null",
            "3",
            '"[3]"',
            '""',
            "{}",
            "[]",
            "[1, 2]",
            "[null]",
            '["4.5"]',
            '["-1E2"]',
            "[1e2]",
            "[-0.0]",
            "[12345678901234567890]",
            "[0.1234567890123456789]",
            '[""]',
            '["NaN"]',
            '["n/a"]',
            "[true]",
            "[[1]]",
            "[{}]",
        ]
    ],
]


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    cities = [city[0] for city in CITIES if city[0] != "Silent"] + [
        "Unlisted",
        "VELTHAMORA",
    ]
    air = _generate_readings(
        rng, cities, [*AIR_VARIABLES, "PM10", "precipitation"], START, NUM_DAYS
    )
    air = [row for row in air if row[0] != "Twin B"] + [
        ("Twin B", *row[1:]) for row in air if row[0] == "Twin A"
    ]
    air += [
        ("Off the hour", "2024-03-02T02:30", "pm2_5", 3.0),
        ("Never readable", "?", "pm10", 1.0),
    ]
    return {
        "cities": CITIES,
        "raw_air": air,
        "raw_weather": _generate_readings(
            rng, cities[2:], [*WEATHER_VARIABLES, "pm10"], START, NUM_DAYS + 1
        ),
        "air_updates": _generate_updates(rng, cities),
        "csv_lines": [
            (line_number % 3, line_number, line)
            for line_number, line in enumerate(CSV_LINES, start=1)
        ],
        "variable_catalog": CATALOG,
        **_generate_downloads(rng),
    }


def _random_level(rng: random.Random, variable: str, ts: datetime) -> float:
    levels = DUSTY_LEVELS if ts.toordinal() % 7 in (0, 1, 3) else CLEAR_LEVELS
    return rng.choice(levels.get(variable, [0.0, 10.0, 15.0, 15.1, 20.0]))


def _generate_readings(
    rng: random.Random,
    cities: list[str],
    variables: list[str],
    start: datetime,
    days: int,
) -> list[tuple]:
    rows = []
    for city in cities:
        day_offsets = [
            offset for offset in range(days) if offset != 5 and rng.random() < 0.9
        ]
        hours = [
            start + timedelta(offset, hours=hour)
            for offset in day_offsets
            for hour in range(24)
        ]
        timestamps = [ts for ts in hours if rng.random() < 0.95]
        for variable in variables:
            value = 1.0
            for ts in timestamps:
                value = (
                    _random_level(rng, variable, ts) if rng.random() < 0.4 else value
                )
                rows += _generate_reading_copies(rng, city, ts, variable, value)
    rng.shuffle(rows)
    return rows


def _generate_reading_copies(
    rng: random.Random, city: str, ts: datetime, variable: str, value: float
) -> list[tuple]:
    canonical_ts = f"{ts:%Y-%m-%dT%H:%M}"
    if rng.random() < 0.95:
        return [(city, canonical_ts, variable, value)]
    ts_variants = [
        canonical_ts,
        str(ts),
        ts.isoformat(),
        canonical_ts[:-2] + "30",
        canonical_ts + ":01",
    ]
    ts_variants.append(rng.choice(INVALID_TIMESTAMPS))
    values = [value, None, rng.choice(EDGE_CASE_VALUES)]
    return [
        (city, rng.choice(ts_variants), variable, rng.choice(values))
        for _ in range(rng.randrange(4))
    ]


def _generate_updates(rng: random.Random, cities: list[str]) -> list[tuple]:
    rows = []
    for first_day, fetch_day, hour in [
        (12, 13, 6),
        (13, 14, 6),
        (13, 14, 18),
        (2, 14, 23),
        (95, 96, 0),
    ]:
        fetched_at = START + timedelta(fetch_day, hours=hour)
        readings = _generate_readings(
            rng, rng.sample(cities, 14), AIR_VARIABLES, START + timedelta(first_day), 2
        )
        rows += [(*row, fetched_at) for row in readings]
    null_updates = [
        (*row[:3], None, START + timedelta(20)) for row in rows if row[0] == "East"
    ]
    return null_updates + rows


def _generate_downloads(rng: random.Random) -> dict[str, list[tuple]]:
    runs, run_cities, responses = [], [], []

    def add_run(
        network: int,
        started_at: datetime,
        cities: list[str | None],
        bodies: dict[str, str | None],
    ) -> None:
        run_id = len(runs) - 3
        runs.append((run_id, network, started_at))
        for pos, city in enumerate(cities):
            run_cities.append(
                (run_id, 3 * pos - 2, city, rng.choice([None, 24.7]), -35.1, None)
            )
        responses.extend((run_id, source, body) for source, body in bodies.items())

    for run_index in range(24):
        cities = rng.sample([city[0] for city in CITIES], rng.choice([3, 3, 5]))
        start = START + timedelta(rng.randrange(9))
        days = rng.choice([1, 3, 5, 5])
        bodies = {
            "air": _generate_response_body(
                rng,
                len(cities),
                AIR_VARIABLES,
                start,
                days,
                rng.choice([0, 0, 0.03, 0.3]),
            ),
            "weather": _generate_response_body(
                rng,
                len(cities),
                WEATHER_VARIABLES,
                start,
                rng.choice([0, 2, 6, 6, 6]),
                0.1,
            ),
        }
        add_run(
            run_index % 6,
            start + timedelta(days + rng.choice([-1, 0, 1, 2])),
            cities,
            bodies,
        )
    valid_bodies = {
        "air": _generate_response_body(rng, 2, AIR_VARIABLES, START, 2, 0),
        "weather": _generate_response_body(rng, 2, ["dew"], START, 2, 0),
    }
    for network, cities in enumerate(
        [["a", "A"], ["a", "a"], ["a", None], [None, None], ["a"], []], start=10
    ):
        add_run(network, START, cities, valid_bodies)
    add_run(
        10, START, ["b", "c"], valid_bodies | {"AIR": valid_bodies["air"], "": "[]"}
    )
    add_run(20, START, ["a", "b"], {"air": valid_bodies["air"]})
    add_run(21, START, [], {"air": "[]", "weather": "[]"})
    for network, body in enumerate(EDGE_CASE_BODIES, start=30):
        add_run(
            network,
            START,
            ["Solo"],
            {
                "air": body,
                "weather": _generate_response_body(rng, 1, ["dew"], START, 1, 0),
            },
        )
    run_cities.append((999, 0, "Of an unknown run", None, None, None))
    responses.append(
        (999, "air", _generate_response_body(rng, 1, ["pm10"], START, 1, 0))
    )
    return {"fetch_runs": runs, "run_cities": run_cities, "responses": responses}


def _generate_response_body(
    rng: random.Random,
    num_cities: int,
    variables: list[str],
    start: datetime,
    days: int,
    null_rate: float,
) -> str:
    timestamps = [start + timedelta(hours=hour) for hour in range(24 * days)]

    def generate_hourly_data() -> dict[str, list]:
        arrays = {
            v: [
                None if rng.random() < null_rate else _random_level(rng, v, ts)
                for ts in timestamps
            ]
            for v in variables
        }
        return {**arrays, "time": [f"{ts:%Y-%m-%dT%H:%M}" for ts in timestamps]}

    return json.dumps(
        [{"latitude": 1.5, "hourly": generate_hourly_data()} for _ in range(num_cities)]
    )
