"""Dust episodes: days on which wind-blown dust pushed several cities over the PM10 limit at once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calima.functions.aggregates import arg_max
from calima.functions.columns import row_count
from calima.functions.decimals import MILLION, exact, to_millionths
from calima.functions.times import day_session_key
from calima.measures import PM10
from calima.operators.frames import Keys, join_days

# Round a mean of ratios to this many decimals before comparing or rounding it further, so that an exact
# tie such as 0.3 doesn't depend on floating-point summation order.
_SHARE_DECIMALS = 12


@dataclass(frozen=True)
class EpisodeRule:
    """Thresholds that define an episode day, and the maximum interval between days of the same episode."""

    min_cities: int = 3
    min_dust_share: float = 0.3
    max_step_days: int = 2

    def holds(self) -> Column:
        """Return the episode day predicate for rows of :func:`regional_days`."""
        exceeds_dust_share = (
            F.round("dust_share", _SHARE_DECIMALS) > self.min_dust_share
        )
        return (F.col("cities_over_who") >= self.min_cities) & exceeds_dust_share


DEFAULT_RULE = EpisodeRule()


def regional_days(daily: DataFrame, by: Keys = ()) -> DataFrame:
    """Aggregate per day: the count of cities over the limit, the mean dust share of PM10, and the worst city."""
    return daily.groupBy(*by, "day").agg(
        F.count_if("pm10_over_who").alias("cities_over_who"),
        F.avg(F.try_divide("dust", "pm10")).alias("dust_share"),
        F.max("pm10").alias("max_pm10"),
        arg_max("city", "pm10").alias("worst_city"),
    )


def episode_days(
    daily: DataFrame, by: Keys = (), rule: EpisodeRule = DEFAULT_RULE
) -> DataFrame:
    """Return the days that satisfy ``rule``, with the dust share rounded to a whole percentage."""
    percentage = F.round(F.round(F.col("dust_share") * 100, _SHARE_DECIMALS - 2))
    return (
        regional_days(daily, by)
        .filter(rule.holds())
        .withColumn("dust_share_pct", percentage)
        .drop("dust_share")
    )


def merge_episode_days(
    episodes: DataFrame,
    by: Keys = (),
    rule: EpisodeRule = DEFAULT_RULE,
    figures: Sequence[Column] = (),
) -> DataFrame:
    """Merge episode days into date ranges; ``figures`` are additional aggregates over each range's days.

    Each scope has at most one input row per calendar day, regardless of its number of cities.
    """
    range_aggs = [
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        row_count().alias("episode_days"),
    ]
    return (
        episodes.groupBy(*by, day_session_key("day", rule.max_step_days))
        .agg(*range_aggs, *figures)
        .drop("chain")
    )


def with_episode_range(daily: DataFrame, ranges: DataFrame, by: Keys = ()) -> DataFrame:
    """Add the ``start_day`` and ``end_day`` of the range that covers each row's day, or nulls if there is none."""
    days = ranges.select(
        *by,
        "start_day",
        "end_day",
        F.explode(F.sequence("start_day", "end_day")).alias("day")
    )
    return join_days(daily, days, "left", by)


def city_impact(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute PM10 statistics per city and episode, with the city's mean outside all episodes as a baseline."""
    periods = (
        with_episode_range(daily.dropna(subset="pm10"), ranges)
        .groupBy("start_day", "city", "end_day")
        .agg(
            row_count().alias("days"),
            F.count_if("pm10_over_who").alias("days_over"),
            exact("mean", "pm10").alias("mean_pm10"),
            F.max("pm10").alias("peak_pm10"),
            arg_max("day", "pm10").alias("peak_day"),
        )
    )
    outside_episode = F.col("start_day").isNull()
    baseline = F.max(F.when(outside_episode, F.col("mean_pm10"))).over(
        Window.partitionBy("city")
    )
    return periods.withColumn("baseline_pm10", baseline).filter(~outside_episode)


def dust_attribution(daily: DataFrame, limit: float = PM10.daily_limit) -> DataFrame:
    """Count each city's exceedance days, split by whether PM10 still exceeds the limit after subtracting dust."""
    over_limit = F.col("pm10_over_who")
    remainder = F.col("remainder")
    without_dust = (to_millionths("pm10") - to_millionths("dust")) / MILLION
    return (
        daily.dropna(subset="pm10")
        .withColumn("remainder", F.when(without_dust < 0, 0.0).otherwise(without_dust))
        .groupBy("city")
        .agg(
            F.count_if(over_limit).alias("days_over"),
            F.count_if(over_limit & (remainder <= limit)).alias("dust_days"),
            F.count_if(over_limit & (remainder > limit)).alias("local_days"),
            F.count_if(over_limit & remainder.isNull()).alias("unknown_days"),
            exact("mean", remainder).alias("remainder_mean"),
        )
    )
