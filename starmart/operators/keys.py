"""Dense, repeatable surrogate keys (1 to N in a declared order) without a global window.

A global ``row_number()`` moves every row to one task.  Instead the rows are
range-partitioned and sorted on the order columns, each row records its range
partition and its position inside it, and the result is written once to the
shared work folder.  The row count of every range partition (one small row per
partition) then gives each partition's starting offset.  Writing the tagged rows
before the offsets are taken fixes the positions, so a retried task or a lost
executor cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_work_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits
#: Identical rows that stay together in one task. Ranges are cut by the number of pieces, so small pieces keep them even.
PIECE_ROWS = 100


def number_rows(
    df: DataFrame, order: list[Column], id_col: str, distinct: bool = False, folder: str | None = None
) -> DataFrame:
    """Prepend ``id_col`` numbering the rows 1..N by ``order`` (ties: identical rows).

    ``order`` holds sort orders such as ``F.col("email").asc_nulls_last()``; with
    ``distinct`` no two rows tie.  The tagged rows are written to ``folder``, by default a
    new one; whoever names it may delete it once the numbered rows are stored.
    """
    spark = df.sparkSession
    path = folder or new_work_dir(spark, f"numbered-{id_col}")
    if distinct:
        sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    else:
        # Identical rows are counted, and a large group is cut into pieces that several
        # tasks can share.  Nothing depends on the order in which rows arrive.
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        pieces = F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / PIECE_ROWS))
        cut = counted.withColumn("_piece", F.explode(pieces))
        size = F.least(F.lit(PIECE_ROWS), F.col("_copies") - F.col("_piece") * PIECE_ROWS).cast("int")
        in_order = cut.repartitionByRange(*order, "_piece").sortWithinPartitions(*order, "_piece")
        sorted_rows = in_order.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).select(*df.columns)
    tagged = sorted_rows.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos",
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS),
    )
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    # One row per range partition: the number of partitions bounds this table.
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return stored.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(id_col),
        *[F.col(c) for c in df.columns],
    )
