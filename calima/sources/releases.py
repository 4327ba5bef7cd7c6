"""Atomic publishing of a set of tables."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calima.operators.frames import choose_layout
from calima.sources.warehouse import Warehouse


class ReleaseStore:
    """A directory of published releases.

    Each release is written to its own directory and becomes visible when a commit file containing its name
    is added under ``commits``. Committed data is never modified or deleted.
    """

    def __init__(self, warehouse: Warehouse):
        self._releases = warehouse.folder("releases")
        self._commits = warehouse.location("commits")
        self._opened: dict[str, Warehouse] = {}
        self._named: dict[tuple[str, str], set[str]] = {}

    @staticmethod
    def new_name() -> str:
        return f"release_{uuid.uuid4().hex}"

    def tables(self, name: str) -> Warehouse:
        if name not in self._opened:
            self._opened[name] = self._releases.folder(name)
        return self._opened[name]

    def current_name(self) -> str | None:
        commit_numbers = self._commit_numbers()
        return (
            (self._commits / commit_numbers[-1]).read_text() if commit_numbers else None
        )

    def current(self) -> Warehouse | None:
        """Return the current release's tables, or ``None`` before the first commit."""
        name = self.current_name()
        return self.tables(name) if name else None

    def read_indexed(self, index: str, table: str) -> DataFrame:
        """Read each run's rows of ``table`` from the ``release`` that the current ``index`` table maps the run to.

        The result includes the index's other columns. All releases are read in a single scan.
        """
        name = self.current_name()
        if name is None:
            raise FileNotFoundError("nothing has been committed yet")
        index_df = self.tables(name).read(index)
        if (name, index) not in self._named:
            referenced = (
                index_df.transform(choose_layout(self.tables(name).size(index)))
                .select("release")
                .distinct()
            )
            self._named[name, index] = {
                name,
                *(release_name for (release_name,) in referenced.collect()),
            }
        other_releases = [
            self._releases.location(release_name)
            for release_name in sorted(self._named[name, index] - {name})
        ]
        other_releases = [
            folder for folder in other_releases if (folder / table).exists()
        ]
        release = F.regexp_extract(
            "_metadata.file_path", rf"/([^/]+)/{table}/[^/]+\z", 1
        )
        table_df = (
            self.tables(name)
            .read(table, also_in=other_releases)
            .withColumn("release", release)
        )
        return index_df.join(table_df, ["release", "run_id"]).drop("release")

    def commit(self, name: str) -> None:
        """Mark a fully written release as current. This operation is idempotent."""
        if self.current_name() != name:
            last_commit = max(map(int, self._commit_numbers()), default=0)
            self._commits.add_file(f"{last_commit + 1:010}", name)

    def _commit_numbers(self) -> list[str]:
        return [name for name in self._commits.names() if name.isdigit()]
