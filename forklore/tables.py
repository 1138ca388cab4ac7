"""Access to the input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "assignment_specs", "team_members", "nickname_lines", "exclusions",
    "repo_pages", "commits", "tree_entries", "collected_files",
    "survey_exports", "enrollment_pages", "rosters", "site_sheets", "blobs", "notebook_copies",
)


class Tables:
    """Lazily reads `<root>/<name>.parquet`; each read is an ordinary scan, so
    column pruning and filter pushdown reach the Parquet reader."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._derived: dict[str, DataFrame] = {}

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table derived from these inputs, built once per `Tables` object,
        so a job whose branches share it builds it once."""
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        # One DataFrame per table, so branches of a job that read the same
        # table share identical plans (and Spark can reuse their exchanges).
        return self.derived(f"table:{name}", lambda: self.spark.read.parquet(self.path(name)))
