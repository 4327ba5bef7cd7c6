"""Derive the status and failure reasons of each run from the tables written by a refresh."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import row_count
from calima.measures import SOURCES
from calima.operators.frames import choose_layout, merge_by_scope, union_by_name
from calima.operators.gate import ERROR, compute_publish_decisions
from calima.operators.reports import episode_totals
from calima.operators.summaries import rank_worst_cities
from calima.sources.responses import RESPONSE_KEY
from calima.sources.warehouse import Warehouse

PUBLISHED = "published"
BLOCKED = "blocked"
REJECTED = "rejected"

BY_RUN = ("run_id",)

_COUNT_COLUMNS = [
    "raw_rows",
    "hourly_rows",
    "daily_rows",
    "episode_days",
    "all_over_days",
    "failed_errors",
    "failed_warnings",
]


def run_outcomes(runs: DataFrame, models: Warehouse) -> DataFrame:
    """Classify each run as ``rejected`` (failed to load), ``blocked`` (failed the quality gate) or ``published``."""
    table_names = (
        "admitted_runs",
        "cities",
        "daily",
        "city_summary",
        "dust_episodes",
        "rule_results",
    )
    apply_layout = choose_layout(models.size(*table_names))
    admitted_runs, cities, daily, summary, episodes, rule_results = (
        apply_layout(models.read(name)) for name in table_names
    )
    run_metrics = [
        admitted_runs.select("run_id", "raw_rows"),
        apply_layout(
            models.read("stg_hourly")
            .groupBy("run_id")
            .agg(row_count().alias("hourly_rows"))
        ),
        episode_totals(episodes, cities, BY_RUN).toDF(
            "run_id", "episode_days", "all_over_days"
        ),
        compute_publish_decisions(rule_results, daily, BY_RUN),
        rank_worst_cities(summary, 1, BY_RUN).select("run_id", "city"),
    ]
    may_publish = F.col("may_publish")
    return runs.join(
        merge_by_scope(run_metrics, BY_RUN).fillna(0, _COUNT_COLUMNS), "run_id", "left"
    ).select(
        "run_id",
        "network_id",
        "started_at",
        F.when(may_publish, PUBLISHED)
        .when(~may_publish, BLOCKED)
        .otherwise(REJECTED)
        .alias("status"),
        *_COUNT_COLUMNS,
        F.when(may_publish, F.col("city")).alias("worst_city"),
    )


def failure_reasons(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each invalid or missing ``source`` of rejected runs, and the quality gate failures of blocked runs."""
    outcomes = read_table("run_outcomes")
    expected_responses = outcomes.select(
        "run_id", F.explode(F.lit(list(SOURCES))).alias("source")
    )
    rejection_reason = (
        F.when(F.col("status").isNull(), "absent")
        .when(F.col("expected") == 0, "no_city_list")
        .otherwise(F.col("reason"))
    )
    responses = expected_responses.join(
        read_table("response_log"), RESPONSE_KEY, "left"
    )
    failed_rules = read_table("rule_results").filter(
        ~F.col("passed") & (F.col("severity") == ERROR)
    )
    reasons = [
        responses.select(*RESPONSE_KEY, rejection_reason.alias("reason")).dropna(),
        failed_rules.select(
            "run_id", F.col("check_name").alias("reason"), "failing_rows"
        ),
        outcomes.filter(F.col("daily_rows") == 0).select(
            "run_id", F.lit("no_past_days").alias("reason")
        ),
    ]
    return outcomes.select("run_id", "network_id", "status").join(
        union_by_name(reasons), "run_id"
    )
