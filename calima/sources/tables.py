"""Input tables, read with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from calima.measures import AIR, WEATHER

LONG_SCHEMA = "city string, ts string, variable string, value double"

SCHEMAS = {
    "cities": "city string, lat double, lon double, note string, network_id bigint",
    "raw_air": LONG_SCHEMA,
    "raw_weather": LONG_SCHEMA,
    "air_updates": f"{LONG_SCHEMA}, fetched_at timestamp_ntz",
    "fetch_runs": "run_id bigint, network_id bigint, started_at timestamp_ntz",
    "run_cities": "run_id bigint, pos int, city string, lat double, lon double, note string",
    "responses": "run_id bigint, source string, body string",
    "csv_lines": "file_id bigint, line_no int, line_text string",
    "variable_catalog": (
        "variable string, source string, unit string, daily_stat string, "
        "daily_limit double, min_valid double, max_valid double"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory with one ``<name>.parquet`` file or subdirectory per input table."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def raw_by_source(self) -> dict[str, DataFrame]:
        return {AIR: self["raw_air"], WEATHER: self["raw_weather"]}
