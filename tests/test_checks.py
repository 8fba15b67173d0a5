"""The integrity checks report planted violations, not only clean builds."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import checks
from starmart.plans.star import star_for
from starmart.sources.tables import read_raw


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_planted_key_violations(spark, small_dir):
    star = dict(star_for(spark, small_dir))
    cust = star["dim_customer"]
    # Repeat one key and add a row without a key.
    first = cust.orderBy("customer_id").limit(1)
    star["dim_customer"] = cust.unionByName(first).unionByName(first.withColumn("customer_id", F.lit(None).cast("long")))
    out = _rows(checks.primary_key_check(star), "table_name")
    assert out["dim_customer"]["duplicate_keys"] == 1
    assert out["dim_customer"]["null_keys"] == 1
    assert out["dim_seller"]["duplicate_keys"] == 0 and out["dim_seller"]["null_keys"] == 0


def test_planted_orphans(spark, small_dir):
    star = dict(star_for(spark, small_dir))
    fact = star["fact_sales"]
    # Point two facts at a store that does not exist.
    star["fact_sales"] = fact.withColumn(
        "store_id", F.when(F.col("fact_id") <= 2, F.lit(10**12)).otherwise(F.col("store_id"))
    )
    out = _rows(checks.foreign_key_check(star), "key_column")
    assert out["store_id"]["orphan_keys"] == 2
    assert out["customer_id"]["orphan_keys"] == 0


def test_reconciliation_sees_a_lost_row(spark, small_dir):
    star = dict(star_for(spark, small_dir))
    star["fact_sales"] = star["fact_sales"].where(F.col("fact_id") != 1)
    row = checks.reconciliation(read_raw(spark, small_dir), star).first()
    assert row["raw_rows"] == row["fact_rows"] + 1


def test_numbering_splits_a_large_group_of_copies(spark, scratch):
    from pyspark.sql import functions as F

    from starmart.operators.keys import number_rows

    # Made-up rows: one record repeated 4,000 times next to 100 distinct ones.
    copies = spark.range(4000).select(F.lit("same").alias("v"))
    others = spark.range(100).select(F.concat(F.lit("v"), F.col("id").cast("string")).alias("v"))
    df = copies.unionByName(others)
    # Keep the shuffle's partitions apart: merging small partitions would hide the split.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        numbered = number_rows(df, [F.col("v").asc_nulls_last()], "n").cache()
        numbered.count()
    finally:
        spark.conf.set(key, before)
    assert numbered.count() == 4100
    assert numbered.select("n").distinct().count() == 4100
    assert numbered.agg(F.min("n"), F.max("n")).first() == (1, 4100)
    same = numbered.where(F.col("v") == "same").agg(F.min("n"), F.max("n")).first()
    assert same[1] - same[0] == 3999  # the copies hold one contiguous run of ids
    # The copies were spread over several range partitions, not one.
    tagged = spark.read.parquet(*[p for p in _numbered_folders(spark)])
    assert tagged.where(F.col("v") == "same").select("_part").distinct().count() > 1


def _numbered_folders(spark):
    import glob

    from starmart.session import work_root

    folders = glob.glob(f"{work_root(spark)}/starmart/numbered-n-*")
    return sorted(folders, key=lambda f: __import__("os").path.getmtime(f))[-1:]


def test_scale_settings_keep_values_set_on_the_session(spark):
    from starmart.session import apply_scale_settings

    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "7m")
    try:
        apply_scale_settings(spark, overrides={"spark.sql.shuffle.partitions": "8"})
        assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold") == "7m"
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_scale_settings_keep_explicit_cluster_values(spark):
    from starmart.session import SCALE_SETTINGS, apply_scale_settings

    key = "spark.sql.files.maxPartitionBytes"
    before = {k: spark.conf.get(k, None) for k in SCALE_SETTINGS}
    try:
        apply_scale_settings(spark, overrides={"spark.sql.shuffle.partitions": "8"})
        assert spark.conf.get(key) == SCALE_SETTINGS[key]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is not None:
                spark.conf.set(k, v)
