"""Parallel JDBC reads split every value exactly once; read schemas are checked."""

from __future__ import annotations

from pyspark.sql import types as T

from starmart.schemas import RAW_SCHEMA
from starmart.sources.jdbc import partition_options, schema_mismatches


def test_partition_options_cover_the_range():
    opts = partition_options("id", 1, 1000, 8)
    assert opts == {"partitionColumn": "id", "lowerBound": "1", "upperBound": "1001", "numPartitions": "8"}


def test_partition_options_fall_back_to_one_reader():
    assert partition_options("id", None, None, 8) == {}
    assert partition_options("id", 5, 5, 8) == {}
    assert partition_options("id", 1, 3, 8)["numPartitions"] == "3"


def test_declared_schema_passes_and_database_spellings_are_accepted():
    assert schema_mismatches(RAW_SCHEMA) == []
    upper = T.StructType(
        [
            T.StructField(f.name.upper(), T.VarcharType(50) if isinstance(f.dataType, T.StringType) else f.dataType)
            for f in RAW_SCHEMA.fields
        ]
    )
    assert schema_mismatches(upper) == []


def test_schema_mismatches_name_missing_and_retyped_columns():
    fields = [f for f in RAW_SCHEMA.fields if f.name != "store_email"]
    fields = [T.StructField(f.name, T.StringType()) if f.name == "sale_date" else f for f in fields]
    problems = schema_mismatches(T.StructType(fields))
    assert "store_email: missing" in problems
    assert any(p.startswith("sale_date: string") for p in problems)
    assert len(problems) == 2
