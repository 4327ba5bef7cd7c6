"""History tables updated incrementally from new downloads. Only affected partitions are rewritten."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from calima.functions.times import day_literal
from calima.operators import revisions
from calima.operators.city_lists import upsert_cities, validate_city_key
from calima.operators.frames import union_by_name
from calima.operators.gathering import DaySizes, repartition_by_day
from calima.operators.rollups import aggregate_daily_metrics
from calima.operators.staging import get_reported_days, stage_air, parse_raw_rows
from calima.operators.touched import TouchedGroups
from calima.runtime import checkpoint, checkpoint_to_parquet
from calima.sources.partitioned import PartitionedTable
from calima.sources.warehouse import Warehouse

# Days of history in each download, excluding the forecast day.
PAST_DAYS = 92

# Number of city buckets per day partition. On a cluster, aim for about one bucket per 256 MB of daily data.
NUM_BUCKETS = 4

_READINGS_SCHEMA = "city string, ts timestamp_ntz, variable string, value double, fetched_at timestamp_ntz, origin string, day date"
_DAILY_SCHEMA = (
    "city string, day date, hours bigint, pm2_5 double, pm10 double, no2 double, dust double, "
    "pm2_5_over_who boolean, pm10_over_who boolean, touched boolean"
)


class ReadingHistory:
    """The ``readings`` table: the current value of each reading, partitioned by day and bucketed by city."""

    def __init__(self, warehouse: Warehouse, buckets: int = NUM_BUCKETS):
        self._table = PartitionedTable(
            warehouse, "readings", StructType.fromDDL(_READINGS_SCHEMA), buckets=buckets
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def start_from(self, raw: DataFrame) -> None:
        self._table.replace(revisions.build_initial_readings(raw), gathered=True)

    def merge(self, updates: DataFrame, keep_past_days: int | None = None) -> None:
        """Upsert raw updates, keeping the most recently fetched version of each reading.

        ``keep_past_days`` sets a retention period relative to the latest day. Older partitions are
        dropped, and updates for them are ignored.
        """
        latest_updates = checkpoint_to_parquet(
            revisions.newest(parse_raw_rows(updates))
        )
        retention_cutoff = None
        if keep_past_days is not None and (
            days := [
                *self._table.partitions_of(latest_updates),
                *self._table.partitions(),
            ]
        ):
            retention_cutoff = max(days) - timedelta(days=keep_past_days)
            latest_updates = latest_updates.filter(
                F.col("day") >= day_literal(retention_cutoff)
            )
        if affected_parts := self._table.parts_of(latest_updates):
            # Skip new days: they match nothing, and their keys could exceed the broadcast limit and force a join on all rows.
            existing_day_updates = latest_updates.filter(
                F.col("day").isin(
                    [day_literal(day) for day in self._table.partitions()]
                )
            )
            affected = _get_affected_city_days(existing_day_updates)
            existing = self._table.read(affected_parts)
            merged = revisions.merge_readings(
                affected.inside(existing), latest_updates
            ).unionByName(affected.outside(existing))
            repartitioned = repartition_by_day(
                merged,
                DaySizes.of(existing, latest_updates),
                shared=["variable", "fetched_at", "origin"],
            )
            self._table.rewrite(affected_parts, repartitioned, gathered=True)
        if retention_cutoff:
            self._table.expire(retention_cutoff)


class DailyHistory:
    """The ``daily`` table, maintained incrementally to match a full rebuild from raw history and updates."""

    def __init__(self, warehouse: Warehouse):
        self._table = PartitionedTable(
            warehouse, "daily", StructType.fromDDL(_DAILY_SCHEMA)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def start_from(self, raw_air: DataFrame) -> None:
        measures = revisions.REFRESHED_MEASURES
        self._table.replace(
            aggregate_daily_metrics(stage_air(raw_air, measures), measures).withColumn(
                "touched", F.lit(False)
            )
        )

    def refresh(
        self, raw_air: DataFrame, updates: DataFrame, arrived: DataFrame | None = None
    ) -> None:
        """Recompute the city-days that have new rows, and the days that are no longer the forecast day.

        ``updates`` contains all downloads since ``raw_air``. ``arrived`` is the subset received since
        the last refresh and defaults to all of ``updates``.
        """
        last_stored_day = max(self._table.partitions(), default=date.min)
        new_days = self._table.partitions_of(
            get_reported_days(
                union_by_name([raw_air, updates]).filter(_is_after(last_stored_day))
            )
        )
        affected = _get_affected_city_days(
            parse_raw_rows(updates if arrived is None else arrived), new_days
        )
        past_days = affected.days[:-1]
        if not past_days:
            return

        def filter_affected(raw: DataFrame) -> DataFrame:
            historical = raw.filter(~_is_after(past_days[-1]))
            return affected.inside(
                historical.withColumn("day", F.substring("ts", 1, 10).try_cast("date"))
            )

        latest_updates = revisions.newest(parse_raw_rows(filter_affected(updates)))
        daily_metrics = revisions.aggregate_revised_days(
            revisions.merge_readings(
                revisions.build_initial_readings(filter_affected(raw_air)),
                latest_updates,
            )
        )
        self._table.rewrite(
            past_days,
            affected.outside(self._table.read(past_days)).unionByName(daily_metrics),
        )


def merge_city_dimension(warehouse: Warehouse, city_updates: DataFrame) -> DataFrame:
    """Upsert one record per city into ``cities`` and return the cities with the ``action`` taken on each.

    The full result is written to ``city_merge_log`` and its key is validated before ``cities`` is overwritten.
    """
    merged = warehouse.replace(
        "city_merge_log", upsert_cities(warehouse.read("cities"), city_updates)
    )
    validate_city_key(merged)
    return warehouse.replace("cities", merged.drop("action")).join(
        merged.select("city", "action"), "city"
    )


def _get_affected_city_days(
    readings: DataFrame, full_refresh_days: Collection[date] = ()
) -> TouchedGroups:
    return TouchedGroups(
        checkpoint(readings.select("city", "day").distinct()), full_refresh_days
    )


def _is_after(day: date) -> Column:
    """Match raw rows after ``day``. Valid timestamps sort lexicographically, which allows predicate pushdown."""
    return F.col("ts") >= (day + timedelta(days=1)).isoformat()
