"""Growing the star continuously from a stream of sale records.

Each micro-batch of landed sale records is merged into an append-only star
(see ``starmart.plans.incremental``): natural keys not yet in a dimension get
new rows with ids after the current maximum, existing rows keep their ids and
attributes, and the batch's records are appended as facts with keys looked up
in the updated dimensions.  The merge is recorded under the stream's batch
number, so a batch replayed after a failure is recognised and skipped: no fact
is lost or repeated.  A star root is fed by a single stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.incremental import AppendOnlyStar
from starmart.schemas import RAW_SCHEMA, STAR_TABLES
from starmart.sources.tables import conform_raw
from starmart.streaming.runner import landing_stream, run_available


def table_counts(star: dict[str, DataFrame]) -> DataFrame:
    """One row per star table: ``table_name`` and ``row_count``, computed in one job."""
    parts = [
        star[t].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


class StarRefreshStream:
    """Sale records landing in ``landing`` merged into the star stored under ``root``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, max_files_per_batch: int | None = None):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")
        self.max_files = max_files_per_batch
        self.star = AppendOnlyStar(spark, f"{self.root}/star")

    def _merge_batch(self, records: DataFrame, batch_id: int) -> None:
        # Every table of the star reads its own few columns from the landed files.
        self.star.merge(conform_raw(records), batch_id=f"stream-batch-{batch_id}")

    def run(self, timeout_sec: float | None = None) -> None:
        """Merge every landed file into the star, one micro-batch at a time."""
        records = landing_stream(self.spark, self.landing, RAW_SCHEMA, self.max_files)
        run_available(records, f"{self.root}/checkpoint", self._merge_batch, timeout_sec=timeout_sec)

    def tables(self) -> dict[str, DataFrame]:
        return self.star.star()

    def counts(self) -> DataFrame:
        return table_counts(self.tables())
