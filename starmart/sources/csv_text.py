"""Delivered CSV files, stored one row per physical line, turned back into records.

A file arrives as rows ``(file_name, line_no, line, received_at)``.  A record
starts on a line where the quotes seen so far in the file are balanced; a quoted
field that holds a line break continues on the following lines.  The running
quote parity is a window sum over chunks of the file's lines with a carry
between chunks, so even one very large file is rebuilt by many tasks and no
line ever travels to the driver.

Field splitting follows RFC 4180: fields are separated by commas; a field that
starts and ends with a double quote is quoted, and inside it a doubled quote is
one quote.  An unquoted empty field is NULL; a quoted empty field is the empty
string; all other text is kept exactly, untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One field, preceded by its separating comma: a quoted field (possessive
# quantifiers keep the regex engine from recursing over long text) that ends at
# a comma or the end of the record, or else the raw text up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'
QUOTED_FIELD = r'^"(?:[^"]++|"")*+"$'
QUOTED_BODY = r'(?s)^"(.*)"$'

LINE_COLUMNS = ["file_name", "line_no", "line", "received_at"]


def _quote_parity(line: Column) -> Column:
    return (F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2


CHUNK_LINES = 1 << 16
#: Lines that a record can have.  A stray quote joins all lines up to the next one, or to the file's end.
RECORD_LINES = 10_000


def files_fit_one_chunk(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> bool:
    """Whether every delivered file has fewer than ``chunk_lines`` lines (one small aggregate)."""
    top = lines.agg(F.max("line_no")).first()[0]
    return top is None or int(top) < chunk_lines


def _chunked_lines(lines: DataFrame, columns: list[str], chunk_lines: int) -> DataFrame:
    """Lines clustered by (file, chunk), sorted by line, copies dropped, with ``_before``.

    ``_before`` is the parity of quotes on the chunk's earlier lines.  Copies of
    a line are identical rows, so keeping the first of each line number is
    exact; it reuses the window's sort instead of a separate aggregation.
    """
    by_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    return (
        lines.select(*columns)
        .withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long"))
        .repartition("file_name", "_chunk")
        .withColumn("_prev", F.lag("line_no").over(by_chunk))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no")))
        .withColumn("_parity", _quote_parity(F.col("line")))
        .withColumn("_before", F.coalesce(F.sum("_parity").over(before), F.lit(0)) % 2)
    )


def _chunk_carries(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Per (file, chunk): quote parity carried in and the last record start before it.

    Each chunk is summarised once for both possible incoming parities; the
    small table of summaries (one row per chunk) then resolves the carries in
    chunk order.
    """
    summary = (
        _chunked_lines(lines, ["file_name", "line_no", "line"], chunk_lines)
        .groupBy("file_name", "_chunk")
        .agg(
            (F.sum("_parity") % 2).alias("_cp"),
            F.max(F.when(F.col("_before") == 0, F.col("line_no"))).alias("_start_if_closed"),
            F.max(F.when(F.col("_before") == 1, F.col("line_no"))).alias("_start_if_open"),
        )
    )
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    with_open = summary.withColumn(
        "_carry_open", F.coalesce(F.sum("_cp").over(earlier), F.lit(0)) % 2
    ).withColumn(
        "_last_start",
        F.when(F.col("_carry_open") == 0, F.col("_start_if_closed")).otherwise(F.col("_start_if_open")),
    )
    return with_open.select(
        "file_name",
        "_chunk",
        "_carry_open",
        F.max("_last_start").over(earlier).alias("_carry_start"),
    )


def csv_records(
    lines: DataFrame, chunk_lines: int = CHUNK_LINES, single_chunk: bool | None = None, record_lines: int = RECORD_LINES
) -> DataFrame:
    """One row per CSV record: ``file_name, received_at, line_no, last_line, text, is_header``.

    ``line_no`` and ``last_line`` are the record's first and last line; ``text``
    joins its lines with a line break.  A record of more than ``record_lines``
    lines is known by its range only: its text is NULL, and no task gathers it.

    A file's lines are cut into chunks of ``chunk_lines`` consecutive lines;
    running quantities are computed inside a chunk plus a carry from the
    chunks before it, taken from a small per-chunk table.  So a file of any
    size spreads over many tasks; no task ever holds a whole file.
    ``single_chunk`` passes ``files_fit_one_chunk(lines, chunk_lines)`` when
    it is already known.
    """
    upto = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chunked = _chunked_lines(lines, LINE_COLUMNS, chunk_lines)
    if single_chunk is None:
        single_chunk = files_fit_one_chunk(lines, chunk_lines)
    if single_chunk:
        # Every file is a single chunk: nothing to carry between chunks.
        with_carries = chunked.withColumn("_carry_open", F.lit(0)).withColumn(
            "_carry_start", F.lit(None).cast("int")
        )
    else:
        with_carries = chunked.join(_chunk_carries(lines, chunk_lines), ["file_name", "_chunk"])
    marked = (
        with_carries.withColumn("_open", (F.col("_carry_open") + F.col("_before")) % 2)
        .withColumn(
            "_start",
            F.coalesce(
                F.max(F.when(F.col("_open") == 0, F.col("line_no"))).over(upto),
                F.col("_carry_start"),
            ),
        )
    )
    # collect_list skips NULLs, so what is beyond the limit is dropped before the shuffle.
    within = F.when(F.col("line_no") - F.col("_start") < record_lines, F.struct("line_no", "line"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(within)), lambda s: s["line"]), "\n")
    return marked.groupBy("file_name", F.col("_start").alias("line_no")).agg(
        F.min("received_at").alias("received_at"),
        F.max("line_no").alias("last_line"),
        joined.alias("text"),
    ).select(
        "file_name",
        "received_at",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("last_line").cast("int").alias("last_line"),
        F.when(F.col("last_line") - F.col("line_no") < record_lines, F.col("text")).alias("text"),
        (F.col("line_no") == 1).alias("is_header"),
    )


def file_list(lines: DataFrame) -> DataFrame:
    """One row per delivered file with its arrival time."""
    return lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))


def split_fields(text: Column) -> Column:
    """The record's raw field tokens, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def field_value(token: Column) -> Column:
    """A raw token's value: NULL when unquoted empty, unquoted text as is, quoted text unescaped."""
    return (
        F.when(token == "", F.lit(None).cast("string"))
        .when(
            token.rlike(QUOTED_FIELD),
            F.regexp_replace(F.regexp_extract(token, QUOTED_BODY, 1), '""', '"'),
        )
        .otherwise(token)
    )
