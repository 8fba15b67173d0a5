"""A table stored as whole versions: each load writes a new folder, then commits it.

Readers always see the last committed version, so a load that fails midway
leaves the table as it was, and a rerun from the same input gives the same
table.  A commit is one small partition appended to ``<root>/_commits``; it is
written only after the version's data is complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.session import path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def current_folder(self) -> str | None:
        if not path_exists(self.spark, self._commits):
            return None
        try:
            last = (
                self.spark.read.parquet(self._commits)
                .orderBy(F.col("version").desc())
                .select("folder")
                .first()
            )
        except AnalysisException:
            return None
        return last["folder"] if last else None

    def read(self, empty: DataFrame | None = None) -> DataFrame:
        folder = self.current_folder()
        if folder is None:
            if empty is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return empty
        return self.spark.read.parquet(folder)

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as the table's next version and commit it; returns its folder.

        The previous contents stay readable until the commit, and the new
        version replaces them whole: a table is never appended to.
        """
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/v-{version}"
        df.write.parquet(folder)
        self.spark.createDataFrame([(version, folder)], "version string, folder string").coalesce(
            1
        ).write.mode("append").parquet(self._commits)
        return folder


class VersionedTables:
    """Several tables published together as one version (a warehouse stage).

    A version is written into a fresh folder, one sub-folder per table, and is
    committed with a single row naming the folder and what it was built from.
    Readers see only committed versions, so a stage stopped halfway leaves the
    previous tables in place and never exposes part of a stage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def last_commit(self):
        """The last committed (version, folder, source) row, or None."""
        if not path_exists(self.spark, self._commits):
            return None
        try:
            return (
                self.spark.read.parquet(self._commits)
                .orderBy(F.col("version").desc())
                .first()
            )
        except AnalysisException:
            return None

    def folders(self) -> list[str]:
        """The folders of all committed versions, for tables whose versions add up."""
        if self.last_commit() is None:
            return []
        return [row["folder"] for row in self.spark.read.parquet(self._commits).select("folder").collect()]

    def new_folder(self) -> tuple[str, str]:
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
        return version, f"{self.root}/v-{version}"

    def commit(self, version: str, folder: str, source: str) -> None:
        self.spark.createDataFrame(
            [(version, folder, source)], "version string, folder string, source string"
        ).coalesce(1).write.mode("append").parquet(self._commits)

    def read(self, names: list[str]) -> dict[str, DataFrame]:
        last = self.last_commit()
        if last is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return {n: self.spark.read.parquet(f"{last['folder']}/{n}") for n in names}
