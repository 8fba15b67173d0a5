"""Reading stored tables by name from a folder of Parquet files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import RAW_COLUMNS, RAW_NAMES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (or a folder-style table ``<folder>/<name>``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identifies what the files and folders hold now: path, length and change time of every file.

    The files are listed by the file system that Spark reads them from.
    """
    conf, parts = spark.sparkContext._jsc.hadoopConfiguration(), []
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = place.getFileSystem(conf).listFiles(place, True)
        while files.hasNext():
            file = files.next()
            parts.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha256("|".join(sorted(parts)).encode()).hexdigest()[:20]


def conform_raw(df: DataFrame) -> DataFrame:
    """Check a sale-record table against the 47 declared staging columns and cast to them.

    Columns are matched by name; a missing column is an error.  Casting is a
    no-op for tables already stored with the declared types.
    """
    missing = [c for c in RAW_NAMES if c not in df.columns]
    if missing:
        raise ValueError(f"sale records lack declared columns: {missing}")
    have = dict(df.dtypes)
    return df.select(
        [
            F.col(c) if have[c] == t else F.col(c).cast(t).alias(c)
            for c, t, _ in RAW_COLUMNS
        ]
    )


def read_raw(spark: SparkSession, folder: str, name: str = "raw_data") -> DataFrame:
    """The staging table (or a later batch) in its declared 47 columns."""
    return conform_raw(read_table(spark, folder, name))
