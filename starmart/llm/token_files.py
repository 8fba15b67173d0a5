"""Token counts of the documents in flat token files without an index.

A flat file holds token ids one after the other; an identifier ends each
document.  Files are read in blocks, each by its own task, which finds all
separators at once.  A document may begin in one block and end in a later one:
a running maximum over the blocks' last separators stitches them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored

BLOCK_TOKENS = 4 << 20


def token_counts(spark: SparkSession, folder: str, separator: int, dtype: str = "uint16", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Count the tokens of every document in the flat files below ``folder``.

    Returns file, document (from 0 in its file), first_token (its place in the
    file) and n_tokens, the separator not counted.  Tokens after the last
    separator are a document too; two separators in a row enclose an empty one.
    ``folder`` is a path or URI of any file system that Arrow reads.
    """
    system, root = fs.FileSystem.from_uri(folder)
    width = np.dtype(dtype).itemsize
    files = [(x.path, x.size // width) for x in system.get_file_info(fs.FileSelector(root, recursive=True)) if x.is_file]
    listed = spark.createDataFrame(files, "file string, tokens long")
    starts = F.expr(f"explode(sequence(0L, greatest(tokens - 1, 0L), {block_tokens}L))")
    blocks = listed.select("file", starts.alias("start"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with reader.open_input_file(file) as source:
                    ids = np.frombuffer(source.read_at(block_tokens * width, start * width), dtype)
                ends = start + np.flatnonzero(ids == separator)
                yield pa.record_batch({"file": [file], "start": [start], "ends": pa.array([ends], pa.list_(pa.int64()))})

    tasks = max(1, sum(-(-tokens // block_tokens) for _, tokens in files))
    found = stored(blocks.repartition(tasks, "file", "start").mapInArrow(scanned, "file string, start long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "start", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    carried = carried.select(
        "file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("open")
    )
    ended = found.join(carried, ["file", "start"]).select("file", "earlier", "open", "ends", F.posexplode("ends").alias("i", "end"))
    ended = ended.withColumn("previous", F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1)))
    documents = ended.select("file", (F.col("earlier") + F.col("i")).alias("document"), (F.col("previous") + 1).alias("first_token"), (F.col("end") - F.col("previous") - 1).alias("n_tokens"))
    totals = found.groupBy("file").agg(F.sum(F.size("ends")).alias("document"), F.coalesce(F.max(F.array_max("ends")), F.lit(-1)).alias("last"))
    rest = totals.join(listed, "file").filter(F.col("last") + 1 < F.col("tokens"))
    return documents.union(rest.select("file", "document", F.col("last") + 1, F.col("tokens") - F.col("last") - 1))
