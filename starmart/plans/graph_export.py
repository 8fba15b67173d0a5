"""The warehouse as a graph: who bought, which store sold and which supplier supplied each product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.versioned import VersionedTables

#: Relationships to products: type, the table of the nodes they start from, and its key.
RELATIONSHIPS = [
    ("BOUGHT", "dim_customer", "customer_id"),
    ("SOLD", "dim_store", "store_id"),
    ("SUPPLIED", "dim_supplier", "supplier_id"),
]


def product_nodes(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One node per (product_name, category), known by its smallest product_id, and each product's node."""
    nodes = products.groupBy("product_name", "category").agg(F.min("product_id").alias("node_id"))
    same = [products[c].eqNullSafe(nodes[c]) for c in ("product_name", "category")]
    return nodes.select("node_id", "product_name", "category"), products.join(nodes, same).select("product_id", "node_id")


def relationships(star: dict[str, DataFrame]) -> DataFrame:
    """One row per two nodes that share sales: relationship, from_id, to_id, sales, units, revenue.

    Sales without either key have no relationship.  Sales are summed per pair of
    keys before they meet the products, so a frequent product brings few rows.
    """
    _, node_of = product_nodes(star["dim_product"])
    kinds = []
    for name, _, key in RELATIONSHIPS:
        sold = star["fact_sales"].filter(F.col(key).isNotNull() & F.col("product_id").isNotNull())
        sums = sold.groupBy(F.col(key).alias("from_id"), "product_id").agg(
            F.count("*").alias("sales"), F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")
        )
        kinds.append(sums.select(F.lit(name).alias("relationship"), "*"))
    joined = reduce(DataFrame.union, kinds).join(node_of, "product_id")
    return joined.groupBy("relationship", "from_id", F.col("node_id").alias("to_id")).agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("revenue").cast("double").alias("revenue")
    )


def export_graph(star: dict[str, DataFrame], root: str) -> DataFrame:
    """Write four sets of nodes and the relationships under ``root``; returns the relationships.

    They replace an earlier export together.  Raises ValueError, and keeps the
    earlier export, if a relationship ends at no node.
    """
    spark = star["fact_sales"].sparkSession
    store = VersionedTables(spark, root)
    version, folder = store.new_folder()
    for _, table, _ in RELATIONSHIPS:
        star[table].write.parquet(f"{folder}/{table}")
    product_nodes(star["dim_product"])[0].write.parquet(f"{folder}/products")
    relationships(star).write.partitionBy("relationship").parquet(f"{folder}/relationships")
    written = spark.read.parquet(f"{folder}/relationships")
    products = spark.read.parquet(f"{folder}/products")
    loose = [written.join(products, F.col("to_id") == F.col("node_id"), "left_anti")]
    for name, table, key in RELATIONSHIPS:
        nodes = spark.read.parquet(f"{folder}/{table}")
        loose.append(written.filter(F.col("relationship") == name).join(nodes, F.col("from_id") == F.col(key), "left_anti"))
    if not reduce(DataFrame.union, loose).isEmpty():
        raise ValueError(f"relationships in {folder} end at nodes that do not exist")
    store.commit(version, folder, "star")
    return store.read(["relationships"])["relationships"].select("relationship", "from_id", "to_id", "sales", "units", "revenue")
