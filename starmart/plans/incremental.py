"""Merging new batches of sale records into a stored star without touching existing rows.

The star is kept append-only: every table is a list of part folders named in a
small manifest.  Merging a batch writes only the batch's new dimension members
and its facts into fresh folders, then appends one manifest entry per table
together with the batch's identity.  Existing parts are never rewritten, so
existing keys and rows cannot change, the work grows with the batch rather
than with the star, and a merge stopped before its manifest entry leaves the
star as it was.  The manifest also holds each part's highest id, from which
the next batch goes on.  A batch already named in the manifest is skipped, so applying
the same batch again is a no-op.  A star may also start empty and grow from
its first batch.

New dimension members are the batch's natural keys absent from the dimension
(emails compared NULL-safe, so a NULL email adds a row only when none exists;
products by their six attributes, NULL equal to NULL).  Their ids continue
from the current maximum in the dimension's key order; batch facts are
numbered after the current maximum fact id, keys looked up in the merged
dimensions.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import number_rows
from starmart.plans.star import (
    DIMENSIONS,
    FACT_ORDER,
    conform_star_table,
    dimension_members,
    dimension_order,
    fact_rows,
)
from starmart.functions.expressions import nulls_last
from starmart.schemas import STAR_DDL, STAR_KEYS, STAR_TABLES, schema_of
from starmart.session import path_exists

BASE = "base"


def batch_identity(batch: DataFrame) -> str:
    """A content fingerprint of a batch: row count and an order-free sum of row hashes."""
    row = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"rows={row['n']};hash={row['h']}"


def _natural_pairs(name: str) -> list[str]:
    dim = DIMENSIONS[name]
    return [dim.natural] if dim.by_email else dim.attrs


class AppendOnlyStar:
    """A star stored as appended parts, tracked by a manifest under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _manifest(self) -> str:
        return f"{self.root}/_manifest"

    def _entries(self) -> DataFrame | None:
        if not path_exists(self.spark, self._manifest):
            return None
        return self.spark.read.parquet(self._manifest)

    def _append_manifest(self, rows: list[tuple[str, str, str, int]]) -> None:
        # One small write per merge; it is the merge's commit.
        self.spark.createDataFrame(rows, "table_name string, folder string, batch string, top_id long").coalesce(
            1
        ).write.mode("append").parquet(self._manifest)

    def seed(self, folders: dict[str, str]) -> None:
        """Start from an existing star: ``folders`` maps each star table to its stored folder."""
        if self._entries() is None:
            tops = {t: self.spark.read.parquet(folders[t]).agg(F.max(STAR_KEYS[t])).first()[0] or 0 for t in STAR_TABLES}
            self._append_manifest([(t, folders[t], BASE, tops[t]) for t in STAR_TABLES])

    def parts(self) -> dict[str, list[tuple[str, str]]]:
        """Per table, its (folder, batch) parts; the manifest holds one row per part."""
        entries = self._entries()
        out: dict[str, list[tuple[str, str]]] = {t: [] for t in STAR_TABLES}
        if entries is not None:
            for r in entries.collect():
                out[r["table_name"]].append((r["folder"], r["batch"]))
        return out

    def _highest_ids(self) -> dict[str, int]:
        entries = self._entries()
        found = {} if entries is None else dict(entries.groupBy("table_name").agg(F.max("top_id")).collect())
        return {t: found.get(t, 0) for t in STAR_TABLES}

    def applied(self, batch_id: str) -> bool:
        entries = self._entries()
        return entries is not None and entries.where(F.col("batch") == batch_id).limit(1).count() > 0

    def table(
        self,
        name: str,
        flag_added: bool = False,
        parts: dict[str, list[tuple[str, str]]] | None = None,
    ) -> DataFrame:
        """A star table over all its parts; with ``flag_added``, ``added`` marks rows merged after the base.

        ``parts`` may pass the manifest already read by ``parts()``.
        """
        parts = (parts or self.parts())[name]
        base = [f for f, b in parts if b == BASE]
        later = [f for f, b in parts if b != BASE]
        frames = []
        if base:
            frames.append(self.spark.read.parquet(*base).withColumn("added", F.lit(False)))
        if later:
            frames.append(self.spark.read.parquet(*later).withColumn("added", F.lit(True)))
        if not frames:
            empty = self.spark.createDataFrame([], schema_of(STAR_DDL[name]))
            return empty.withColumn("added", F.lit(False)) if flag_added else empty
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        return df if flag_added else df.drop("added")

    def star(self) -> dict[str, DataFrame]:
        parts = self.parts()
        return {t: self.table(t, parts=parts) for t in STAR_TABLES}

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> bool:
        """Merge one batch; returns False when the batch was already applied."""
        batch_id = batch_id or batch_identity(batch)
        if self.applied(batch_id):
            return False
        current, tops = self.star(), self._highest_ids()
        folder = f"{self.root}/batch-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"

        def add_members(name: str) -> str:
            dim = DIMENSIONS[name]
            existing = current[name]
            natural = _natural_pairs(name)
            members = dimension_members(batch, dim)
            fresh = members.join(
                existing.select(*natural),
                [members[c].eqNullSafe(existing[c]) for c in natural],
                "left_anti",
            )
            numbered = number_rows(fresh, dimension_order(dim), dim.key, distinct=True).withColumn(
                dim.key, F.col(dim.key) + F.lit(tops[name])
            )
            target = f"{folder}/{name}"
            conform_star_table(numbered, name).write.parquet(target)
            return target

        # The five dimensions are independent: their jobs run together.
        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            targets = {name: pool.submit(add_members, name) for name in DIMENSIONS}
            targets = {name: f.result() for name, f in targets.items()}
        merged = {
            name: current[name].unionByName(self.spark.read.parquet(targets[name]))
            for name in DIMENSIONS
        }
        facts = number_rows(fact_rows(batch, merged), nulls_last(*FACT_ORDER), "fact_id").withColumn(
            "fact_id", F.col("fact_id") + F.lit(tops["fact_sales"])
        )
        targets["fact_sales"] = f"{folder}/fact_sales"
        conform_star_table(facts, "fact_sales").write.parquet(targets["fact_sales"])
        added = {name: self.spark.read.parquet(target).count() for name, target in targets.items()}
        self._append_manifest([(name, targets[name], batch_id, tops[name] + added[name]) for name in STAR_TABLES])
        return True
