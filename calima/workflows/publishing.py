"""Write reports and publish those that pass the quality gate."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from calima.operators import reports
from calima.operators.episodes import merge_episode_days
from calima.operators.frames import Keys, choose_layout, union_by_name
from calima.operators.gate import compute_publish_decisions
from calima.runtime import concurrently
from calima.sources.releases import ReleaseStore
from calima.sources.warehouse import Warehouse
from calima.workflows.outcomes import PUBLISHED

REPORT_INPUTS = (
    "daily",
    "city_summary",
    "no2_weekday_weekend",
    "dust_episodes",
    "cities",
    "rule_results",
)


class NotPublishedError(RuntimeError):
    """Raised when a report is rejected or blocked. Reports that passed the quality gate are still published."""


def write_report(
    release: Warehouse,
    tables: Mapping[str, DataFrame],
    focus_city: str | None,
    by: Keys = (),
) -> None:
    """Write the five datasets in chart order, the city ranking, the rule results and the JSON summary."""
    daily, summary, contrast, episodes, cities, rule_results = (
        tables[name] for name in REPORT_INPUTS
    )

    def sort_rows(df: DataFrame, *sort_keys: str) -> DataFrame:
        """Sort within each ``by`` group. A group is one download and fits in a task, avoiding range-sort sampling."""
        return (
            df.repartition(*by).sortWithinPartitions(*by, *sort_keys)
            if by
            else df.orderBy(*sort_keys)
        )

    datasets = {
        "pm10_timeline": lambda: sort_rows(
            reports.timeline(daily, merge_episode_days(episodes, by), by), "city", "day"
        ),
        "city_day_grid": lambda: sort_rows(
            reports.city_day_grid(daily, summary, by), "city_position", "day"
        ),
        "exceedance_league": lambda: reports.exceedance_league(summary, by),
        "no2_contrast_table": lambda: reports.weekday_weekend_table(contrast, by),
        "map_points": lambda: reports.map_points(summary, cities, by),
        "city_summary": summary,
        "rule_results": rule_results,
    }

    def write_summary() -> None:
        release.replace_json(
            "summary",
            reports.headline(
                daily, summary, contrast, episodes, cities, focus_city, by
            ),
        )

    concurrently(release.spark, [partial(release.replace_all, datasets), write_summary])


def publish_if_gate_passes(
    releases: ReleaseStore, tables: Mapping[str, DataFrame], focus_city: str | None
) -> Row:
    """Replace the whole report if the quality gate passes, otherwise write nothing. Return the publish decision."""
    decision = compute_publish_decisions(
        tables["rule_results"], tables["daily"]
    ).first()
    if decision.may_publish:
        release_name = releases.new_name()
        write_report(releases.tables(release_name), tables, focus_city)
        releases.commit(release_name)
    return decision


class NetworkReports:
    """The published report for each network, from its latest successful run.

    A release contains the reports for a set of runs and a ``networks`` index table that maps every network
    to its current run and the release containing it. A network without a newer successful run keeps its entry,
    so its files are neither rewritten nor copied.
    """

    def __init__(self, warehouse: Warehouse):
        self.releases = ReleaseStore(warehouse)

    def prepare(
        self, release_name: str, models: Warehouse, focus_city: str | None
    ) -> None:
        """Stage a release with reports for the runs that passed the quality gate. It is not visible until committed."""
        release = self.releases.tables(release_name)
        apply_layout = choose_layout(models.size("run_outcomes", *REPORT_INPUTS))
        passed_runs = models.read("run_outcomes").filter(F.col("status") == PUBLISHED)
        inputs = {
            table: apply_layout(
                models.read(table).join(passed_runs, "run_id", "left_semi")
            )
            for table in REPORT_INPUTS
        }
        write_index = partial(
            release.replace,
            "networks",
            self._next_index(release_name, apply_layout(passed_runs)),
        )
        concurrently(
            release.spark,
            [
                partial(write_report, release, inputs, focus_city, ["run_id"]),
                write_index,
            ],
        )

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset or the ``summary`` from every network's current report, with ``network_id``, ``run_id``
        and ``started_at`` (the time of the report's source download)."""
        return self.releases.read_indexed("networks", dataset)

    def _next_index(self, release_name: str, passed_runs: DataFrame) -> DataFrame:
        candidates = [
            passed_runs.select(
                "network_id",
                "started_at",
                "run_id",
                F.lit(release_name).alias("release"),
            )
        ]
        if current := self.releases.current():
            candidates.append(current.read("networks"))
        latest_run = F.max(
            F.struct(
                "started_at",
                "run_id",
                (F.col("release") == release_name).alias("is_new"),
                "release",
            )
        )
        networks = (
            union_by_name(candidates).groupBy("network_id").agg(latest_run.alias("run"))
        )
        return networks.select(
            "network_id", "run.started_at", "run.run_id", "run.release"
        )
