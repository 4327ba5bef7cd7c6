"""Data quality gate: rule definitions, rule evaluation and the publish decision."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.measures import AIR, POLLUTANTS, WEATHER, Measure
from calima.operators import checks
from calima.operators.frames import (
    Keys,
    merge_by_scope,
    union_by_name,
    join_scope_values,
)
from calima.runtime import create_local_df

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Evidence:
    """Input tables for the quality rules. All of them include the ``by`` columns.

    ``scopes`` has one row per scope to validate, with ``today`` as the reference date for the freshness check.
    ``measures`` lists the hourly table's measures and provides the bounds for the range check.
    """

    scopes: DataFrame
    cities: DataFrame
    raw: Mapping[str, DataFrame]
    hourly: DataFrame
    daily: DataFrame
    by: Keys = ()
    measures: Sequence[Measure] = POLLUTANTS

    @classmethod
    def on(
        cls,
        today: date | None,
        cities: DataFrame,
        raw: Mapping[str, DataFrame],
        hourly: DataFrame,
        daily: DataFrame,
        measures: Sequence[Measure] = POLLUTANTS,
    ) -> "Evidence":
        """Build single-scope inputs as of ``today``, which defaults to the current date."""
        scope = create_local_df(
            cities.sparkSession, [(today or date.today(),)], "today date"
        )
        return cls(scope, cities, raw, hourly, daily, measures=measures)

    def per_network(self) -> "Evidence":
        """Split a single scope into one scope per network, excluding cities without a network.

        The raw tables are reduced to distinct city names first to avoid shuffling raw rows.
        """
        city_networks = self.cities.select("city", "network_id")
        return Evidence(
            scopes=join_scope_values(
                city_networks.select("network_id").distinct(), self.scopes
            ),
            cities=self.cities,
            raw={
                source: df.select("city").distinct().join(city_networks, "city")
                for source, df in self.raw.items()
            },
            hourly=self.hourly.join(city_networks, "city"),
            daily=self.daily.join(city_networks, "city"),
            by=("network_id",),
            measures=self.measures,
        )


@dataclass(frozen=True)
class QualityRule:
    """A named data quality check. ``offenders`` returns the violating rows, including the ``by`` columns.

    A failed ``error`` rule blocks publishing; a failed ``warn`` rule is only reported.
    """

    name: str
    severity: str
    offenders: Callable[[Evidence], DataFrame]

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"severity must be {ERROR!r} or {WARN!r}, not {self.severity!r}"
            )


def _make_coverage_check(source: str) -> Callable[[Evidence], DataFrame]:
    return lambda e: checks.city_coverage(e.raw[source], e.cities, e.by).filter(
        ~F.col("passed")
    )


def _check_freshness(evidence: Evidence) -> DataFrame:
    latest_days = join_scope_values(
        evidence.scopes,
        checks.get_latest_days(evidence.daily, evidence.by),
        evidence.by,
    )
    return checks.with_staleness(latest_days, F.col("today")).filter("stale")


RULES = (
    QualityRule("air_coverage", ERROR, _make_coverage_check(AIR)),
    QualityRule("weather_coverage", ERROR, _make_coverage_check(WEATHER)),
    QualityRule(
        "unique_hour",
        ERROR,
        lambda e: checks.find_duplicate_keys(e.hourly, [*e.by, "city", "ts"]),
    ),
    QualityRule(
        "plausible_range",
        ERROR,
        lambda e: checks.find_out_of_range_hours(e.hourly, e.measures),
    ),
    QualityRule(
        "pm2_5_within_pm10", WARN, lambda e: checks.find_part_exceeding_total(e.hourly)
    ),
    QualityRule(
        "completeness",
        ERROR,
        lambda e: checks.compute_completeness(e.hourly, e.by).filter(~F.col("passed")),
    ),
    QualityRule("freshness", ERROR, _check_freshness),
    QualityRule("full_days", WARN, lambda e: checks.find_partial_days(e.daily, e.by)),
)


def rule_results(evidence: Evidence, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return one result row per scope and rule. All rules run in one plan, and violations are counted map-side."""
    by = evidence.by
    indexed_rules = list(enumerate(rules, start=1))
    violations = [
        rule.offenders(evidence).select(*by, F.lit(index).alias("rule"))
        for index, rule in indexed_rules
    ]
    results = [
        F.struct(
            F.lit(index).alias("position"),
            F.lit(rule.name).alias("check_name"),
            F.lit(rule.severity).alias("severity"),
            (F.count_if(F.col("rule") == index) == 0).alias("passed"),
            F.count_if(F.col("rule") == index).alias("failing_rows"),
        )
        for index, rule in indexed_rules
    ]
    per_scope = (
        union_by_name([evidence.scopes, *violations])
        .groupBy(*by)
        .agg(F.array(*results).alias("results"))
    )
    return per_scope.select(*by, F.inline("results"))


def compute_publish_decisions(
    results: DataFrame, daily: DataFrame, by: Keys = ()
) -> DataFrame:
    """Count failed rules per scope, and set ``may_publish`` if no error rule failed and the scope has daily rows."""
    failed = ~F.col("passed")
    failure_counts = results.groupBy(*by).agg(
        F.count_if(failed & (F.col("severity") == ERROR)).alias("failed_errors"),
        F.count_if(failed & (F.col("severity") == WARN)).alias("failed_warnings"),
    )
    row_counts = daily.groupBy(*by).agg(row_count().alias("daily_rows"))
    summary = merge_by_scope([failure_counts, row_counts], by).fillna(0, "daily_rows")
    return summary.withColumn(
        "may_publish", (F.col("failed_errors") == 0) & (F.col("daily_rows") > 0)
    )
