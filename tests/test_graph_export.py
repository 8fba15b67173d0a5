"""Relationships of a small made-up star, written out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart.plans.graph_export import export_graph


def star(spark, customers):
    products = [(1, "a", "x"), (2, "a", "x"), (3, "a", None), (4, "a", None), (5, None, None)]
    sales = [(1, 1, 7, 9, 2, "1.10"), (1, 2, 7, None, None, "2.20"), (1, 2, 7, None, None, "2.20"), (2, 4, None, 9, None, None), (None, 5, None, None, 1, "1"), (1, None, 7, 9, 1, "1")]
    facts = [(*s[:5], s[5] and Decimal(s[5])) for s in sales]
    return {
        "dim_customer": spark.createDataFrame([(c,) for c in customers], "customer_id long"),
        "dim_store": spark.createDataFrame([(7,)], "store_id long"),
        "dim_supplier": spark.createDataFrame([(9,)], "supplier_id long"),
        "dim_product": spark.createDataFrame(products, "product_id long, product_name string, category string"),
        "fact_sales": spark.createDataFrame(
            facts, "customer_id long, product_id long, store_id long, supplier_id long, quantity int, total_price decimal(10,2)"
        ),
    }


def test_relationships_join_nodes_that_share_sales(spark, scratch):
    for _ in range(2):
        found = sorted(map(tuple, export_graph(star(spark, [1, 2]), scratch).collect()))
    assert found == [
        ("BOUGHT", 1, 1, 3, 2, 5.5),
        ("BOUGHT", 2, 3, 1, None, None),
        ("SOLD", 7, 1, 3, 2, 5.5),
        ("SUPPLIED", 9, 1, 1, 2, 1.1),
        ("SUPPLIED", 9, 3, 1, None, None),
    ]


def test_a_relationship_without_its_node_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="nodes that do not exist"):
        export_graph(star(spark, [1]), scratch)
