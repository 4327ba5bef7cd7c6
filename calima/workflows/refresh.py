"""End-to-end refresh: load archived responses, build models, apply the quality gate and publish reports.

All new runs are processed in one batch, with ``run_id`` as part of every key, so the number of Spark jobs
doesn't grow with the number of runs and runs are isolated from each other.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.measures import MEASURES, SOURCES, Measure
from calima.operators.city_lists import with_item_index
from calima.operators.frames import broadcast_if_small, choose_layout, union_by_name
from calima.operators.gate import RULES, Evidence, QualityRule, rule_results
from calima.operators.staging import stage_hourly
from calima.runtime import checkpoint, concurrently
from calima.sources import responses
from calima.sources.releases import ReleaseStore
from calima.sources.warehouse import Warehouse
from calima.workflows.journal import Journal
from calima.workflows.loading import store_raw_tables
from calima.workflows.modelling import Model, store_daily_models
from calima.workflows.outcomes import BY_RUN, PUBLISHED, failure_reasons, run_outcomes
from calima.workflows.publishing import NetworkReports, NotPublishedError

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archive:
    """Archived downloads: the runs, their ordered city lists and their response bodies."""

    runs: DataFrame
    run_cities: DataFrame
    responses: DataFrame

    def digests(self, settings: str = "") -> DataFrame:
        """Compute a ``digest`` of each run's rows and the settings. Hashing a body is much cheaper than parsing it."""

        def hash_rows(df: DataFrame) -> DataFrame:
            digest = F.xxhash64(
                F.lit(settings), *df.columns, *map(F.isnull, df.columns)
            ).cast("decimal(38)")
            return df.select("run_id", digest.alias("digest"))

        return (
            union_by_name(map(hash_rows, vars(self).values()))
            .groupBy("run_id")
            .agg(F.sum("digest").alias("digest"))
        )

    def only(self, runs: DataFrame) -> "Archive":
        """Filter the archive to ``runs``, which should already be materialized."""
        run_ids = broadcast_if_small(runs.select("run_id"))
        return Archive(
            *(df.join(run_ids, "run_id", "left_semi") for df in vars(self).values())
        )


def compute_fingerprint(digests: DataFrame) -> str:
    """Combine all run digests into a single order-independent fingerprint."""
    return str(digests.agg(F.sum("digest")).first()[0])


class RunModels:
    """The model tables for all runs processed so far.

    Each refresh writes its runs as a release, with a ``runs`` index table that maps every run to its release.
    """

    def __init__(self, warehouse: Warehouse):
        self.releases = ReleaseStore(warehouse)

    def read(self, name: str) -> DataFrame:
        return self.releases.read_indexed("runs", name).drop("digest")

    def changed(self, digests: DataFrame) -> DataFrame | None:
        """Return the runs with a new or changed digest, or ``None`` if there is no release yet."""
        current = self.releases.current()
        return current and checkpoint(
            digests.join(current.read("runs"), ["run_id", "digest"], "left_anti")
        )

    def store_index(self, release_name: str, digests: DataFrame) -> None:
        """Upsert index entries that point the runs in ``digests`` to ``release_name``, preserving all others."""
        entries = [digests.withColumn("release", F.lit(release_name))]
        if current := self.releases.current():
            entries.append(current.read("runs").join(digests, "run_id", "left_anti"))
        self.releases.tables(release_name).replace("runs", union_by_name(entries))


class Refresh:
    """Maintains the model tables under ``models`` and the reports under ``published``.

    Only runs that are new, or whose input or settings have changed, are processed. Every step reads stored tables
    and overwrites its outputs, so it is idempotent, and a journal records completed steps. When restarted with the
    same input and settings, a refresh resumes where it stopped.
    """

    def __init__(
        self,
        archive: Archive,
        warehouse: Warehouse,
        focus_city: str | None = None,
        rules: Sequence[QualityRule] = RULES,
        measures: Sequence[Measure] = MEASURES,
        further_models: Mapping[str, Model] | None = None,
    ):
        self.archive = archive
        self.focus_city = focus_city
        self.rules = rules
        self.measures = measures
        self.further_models = further_models or {}
        self.models = RunModels(warehouse.folder("models"))
        self.reports = NetworkReports(warehouse.folder("published"))
        self._journal_folder = warehouse.location("journal")

    def run(self, stop_after: str | None = None, resume: bool = True) -> Warehouse:
        """Run the pending steps, up to and including ``stop_after`` if given. Return the processed runs' tables.

        Pass ``resume=False`` to reprocess every run, which is required after changing the code of a rule or a model.
        """
        rules = [(rule.name, rule.severity) for rule in self.rules]
        settings = [
            self.focus_city,
            rules,
            list(self.measures),
            list(self.further_models),
        ]
        archive, digests = self.archive, checkpoint(self.archive.digests(str(settings)))
        journal = Journal(self._journal_folder, compute_fingerprint(digests), resume)
        if journal.note("scope", "changed" if resume else "all") == "changed":
            if (changed_runs := self.models.changed(digests)) is not None:
                archive, digests = archive.only(changed_runs), changed_runs

        release_name = f"release_{journal.attempt_id}"
        tables = self.models.releases.tables(release_name)
        load_tasks = [
            partial(self._load, archive, tables),
            partial(self.models.store_index, release_name, digests),
        ]
        steps = {
            "load": partial(concurrently, tables.spark, load_tasks),
            "model": partial(self._model, tables),
            "judge": lambda: tables.replace(
                "run_outcomes", run_outcomes(archive.runs, tables)
            ),
            "write_reports": partial(
                self.reports.prepare, release_name, tables, self.focus_city
            ),
            "commit": partial(self._commit, release_name),
        }
        if stop_after is not None and stop_after not in steps:
            raise ValueError(
                f"unknown step {stop_after!r}; the steps are {', '.join(steps)}"
            )
        for name, step in steps.items():
            journal.once(name, step)
            if name == stop_after:
                break
        return tables

    def outcomes(self) -> DataFrame:
        """Return one row per archived run with its status, row counts and failed rule counts."""
        return self.read("run_outcomes").drop("started_at")

    def failure_reasons(self) -> DataFrame:
        """Return one row for each failure that prevented an archived run from being published."""
        return failure_reasons(self.read)

    def read(self, name: str) -> DataFrame:
        """Read a model table, filtered to the archive's runs. Call this after the refresh has finished."""
        return self.models.read(name).join(self.archive.runs, "run_id", "left_semi")

    def signal_failures(self, strict: bool = False) -> None:
        """Log a warning if any run wasn't published, or raise if ``strict``."""
        failure_counts = (
            self.outcomes()
            .filter(F.col("status") != PUBLISHED)
            .groupBy("status")
            .count()
            .collect()
        )
        if failure_counts:
            summary = ", ".join(
                f"{count} {status}" for status, count in sorted(failure_counts)
            )
            message = f"runs not published: {summary}; see the model table run_outcomes"
            if strict:
                raise NotPublishedError(message)
            logger.warning(message)

    def _load(self, archive: Archive, tables: Warehouse) -> None:
        """Load the runs whose city list has a valid key and whose two responses both pass validation."""
        raw_responses = archive.responses.filter(F.col("source").isin(*SOURCES))
        parsed = tables.replace(
            "parsed_responses", responses.parse_responses(raw_responses)
        )
        log = tables.replace(
            "response_log",
            responses.validate_parsed_responses(
                parsed.drop("items"), archive.run_cities
            ),
        )
        admitted_runs = tables.replace(
            "admitted_runs",
            archive.runs.join(responses.get_complete_runs(log), "run_id"),
        )
        cities = tables.replace(
            "numbered_cities", with_item_index(archive.run_cities, admitted_runs)
        )
        flattened = responses.flatten_items(
            parsed, cities.select("run_id", "item", "city")
        )
        store_cities = partial(tables.replace, "cities", cities.drop("item"))
        concurrently(
            tables.spark, [partial(store_raw_tables, tables, flattened), store_cities]
        )

    def _model(self, tables: Warehouse) -> None:
        """Build the models, evaluating quality rules concurrently with the models derived from ``daily``.

        Timestamps were validated on load, so there is nothing to quarantine.
        """
        inputs = {
            name: tables.read(name) for name in ("cities", "raw_air", "raw_weather")
        }
        raw = {source: inputs[f"raw_{source}"].drop("source") for source in SOURCES}
        inputs["stg_hourly"] = hourly = tables.replace(
            "stg_hourly", stage_hourly(raw, self.measures, BY_RUN)
        )
        apply_layout = choose_layout(tables.size("cities", "admitted_runs"))
        inputs["cities"] = apply_layout(inputs["cities"])
        scopes = apply_layout(tables.read("admitted_runs")).select(
            "run_id", F.col("started_at").cast("date").alias("today")
        )

        def build_rule_results(upstream: Mapping[str, DataFrame]) -> DataFrame:
            rule_inputs = Evidence(
                scopes,
                upstream["cities"],
                raw,
                hourly,
                upstream["daily"],
                BY_RUN,
                self.measures,
            )
            return rule_results(rule_inputs, self.rules)

        store_daily_models(
            tables,
            inputs,
            self.measures,
            self.further_models,
            BY_RUN,
            {"rule_results": build_rule_results},
        )

    def _commit(self, release_name: str) -> None:
        """Commit reports before models, because committing its models is what marks a run as processed."""
        self.reports.releases.commit(release_name)
        self.models.releases.commit(release_name)
