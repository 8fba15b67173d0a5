"""Staging tables in a relational database, read in parallel and appended to over JDBC.

Reading splits the table among parallel readers by value ranges of a numeric
column the caller names (``id`` by default).  The column's bounds come from
one small aggregate query run by the database; Spark then gives every reader
a range, the first reader also taking values below the lower bound and NULLs,
the last everything from its start upward, so every row is read exactly once,
repeats kept.  The schema the database reports is checked against the 47
declared staging columns before any rows move.

Appending never truncates or deduplicates.  Plain appends insert from every
task, so a task retried after an executor loss could insert its rows twice;
``exactly_once`` instead writes the batch into a fresh load table and moves it
into the target with one ``INSERT ... SELECT`` in a single transaction.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schemas import RAW_NAMES, RAW_SCHEMA
from starmart.sources.tables import conform_raw

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000


def partition_options(
    column: str, low: int | None, high: int | None, readers: int
) -> dict[str, str]:
    """JDBC reader options splitting ``[low, high]`` of ``column`` among ``readers`` readers.

    With no bounds (an empty table or only NULLs) a single reader reads all.
    """
    if low is None or high is None:
        return {}
    span = int(high) - int(low) + 1
    n = max(1, min(int(readers), span))
    if n == 1:
        return {}
    return {
        "partitionColumn": column,
        "lowerBound": str(int(low)),
        "upperBound": str(int(high) + 1),
        "numPartitions": str(n),
    }


def schema_mismatches(actual: T.StructType, declared: T.StructType = RAW_SCHEMA) -> list[str]:
    """Why ``actual`` cannot be read as ``declared``: missing columns and differing types.

    Column names are compared case-insensitively (databases fold identifiers);
    text columns of any declared length read as strings.
    """
    have = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        t = have.get(f.name.lower())
        if t is None:
            problems.append(f"{f.name}: missing")
        elif t != f.dataType and not (
            isinstance(f.dataType, T.StringType) and isinstance(t, (T.StringType, T.VarcharType, T.CharType))
        ):
            problems.append(f"{f.name}: {t.simpleString()} where {f.dataType.simpleString()} is declared")
    return problems


def _named(df: DataFrame, names: list[str]) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[by_lower[n.lower()]].alias(n) for n in names])


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def read_staging_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str = "id",
    readers: int | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """The staging table ``table`` at ``url`` in its 47 declared columns, read by parallel readers."""
    bounds = (
        _reader(spark, url, properties)
        .option(
            "query",
            f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}",
        )
        .load()
        .first()
    )
    readers = readers or spark.sparkContext.defaultParallelism
    reader = _reader(spark, url, properties).option("dbtable", table).option("fetchsize", str(fetch_size))
    for k, v in partition_options(split_column, bounds[0], bounds[1], readers).items():
        reader = reader.option(k, v)
    df = reader.load()
    problems = schema_mismatches(df.schema)
    if problems:
        raise ValueError(f"{table} does not match the staging columns: {problems}")
    return conform_raw(_named(df, RAW_NAMES))


def _execute(spark: SparkSession, url: str, properties: dict[str, str] | None, statements: list[str]) -> None:
    """Run ``statements`` in one database transaction from the Spark driver's JVM."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.executeUpdate(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def append_staging_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    writers: int | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    exactly_once: bool = False,
) -> None:
    """Append ``batch`` (sale records) to ``table`` at ``url``; existing rows are left alone."""
    rows = conform_raw(batch)
    if writers:
        rows = rows.repartition(writers)
    target = table
    if exactly_once:
        target = f"{table}_load_{uuid.uuid4().hex[:12]}"
    w = rows.write.format("jdbc").option("url", url).option("dbtable", target).option(
        "batchsize", str(batch_size)
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    if not exactly_once:
        w.mode("append").save()
        return
    w.mode("overwrite").save()
    cols = ", ".join(RAW_NAMES)
    _execute(
        batch.sparkSession,
        url,
        properties,
        [f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {target}", f"DROP TABLE {target}"],
    )
