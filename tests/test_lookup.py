"""Key lookups: the broadcast and the shuffled way give the same rows."""

from collections import Counter

from pyspark.sql import functions as F

from starmart.operators.lookup import lookup_key
from starmart.plans.star import DIMENSIONS, dimension_members, fact_rows
from starmart.sources.tables import read_raw

SHUFFLED = {"max_broadcast_rows": 0, "hot_fraction": 0.05, "salt_buckets": 4}


def test_hot_missing_and_null_keys(spark):
    rows = [("hot", n) for n in range(50)] + [(None, n) for n in range(40)] + [("rare", 1), ("absent", 2), ("rare", 1)]
    big = spark.createDataFrame(rows, "email string, n int")
    dim = spark.createDataFrame([(1, "hot"), (2, "rare"), (3, None), (4, "unused")], "id int, email string")
    keys = {"hot": 1, "rare": 2}
    expected = Counter((email, n, keys.get(email)) for email, n in rows)
    for options in ({}, SHUFFLED):
        found = lookup_key(big, dim, [("email", "email")], "id", **options)
        assert Counter(map(tuple, found.collect())) == expected


def test_facts_by_shuffled_lookups(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_data")
    dims = {
        name: dimension_members(raw, dim).select(F.xxhash64(*dim.attrs).alias(dim.key), "*").cache()
        for name, dim in DIMENSIONS.items()
    }
    shuffled = fact_rows(raw, dims, **SHUFFLED)
    assert Counter(map(tuple, shuffled.collect())) == Counter(map(tuple, fact_rows(raw, dims).collect()))
    # The plan reads the staging table and every dimension once, however many lookups follow each other.
    assert shuffled._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1 + len(dims)


def test_a_dimension_over_the_limits_is_not_broadcast(spark, scratch):
    spark.range(100).selectExpr("id", "concat('m', id) as email").write.parquet(f"{scratch}/dim")
    dim = spark.read.parquet(f"{scratch}/dim")
    big = spark.range(100).selectExpr("concat('m', id) as email")
    found = lookup_key(big, dim, [("email", "email")], "id", **SHUFFLED)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("email = concat('m', id)").count() == 100
