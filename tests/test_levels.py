"""Distinct counts along a roll-up equal Spark's own, also where levels are NULL and products unknown."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import normalized
from shoplens.operators.products import category_drill_down


def test_counts_with_null_levels_and_unknown_products(spark):
    catalog = spark.createDataFrame(
        [(1, "a", "p1", "s1", "c1", "m1", "Current"), (2, "b", "p2", "s1", "c1", "m1", None), (3, "c", "p3", None, "c2", "m2", None),
         (4, "d", "p4", "s1", "c2", "m1", "Current")],
        "product_key long, item_code string, product_name string, sub_category string, category string, model_name string, status string")
    rows = [(product, f"SO{i % 7}" if i % 11 else None, i % 5 or None) for i, product in enumerate([1, 2, 3, 4, 9, None, 2, 1, 4, 3] * 4)]
    lines = spark.createDataFrame(rows, "product_key long, order_number string, customer_key long").withColumns({
        "sales_amount": F.lit(2).cast("decimal(19,4)"), "order_date": F.lit("2022-01-01").cast("date")})
    levels = ["status", "category"]
    expected = lines.join(catalog, "product_key", "left").rollup(*levels).agg(
        F.grouping_id().cast("bigint").alias("grouping_id"), F.sum("sales_amount").cast("decimal(29,4)").alias("revenue"),
        F.countDistinct("order_number").alias("orders"), F.countDistinct("customer_key").alias("customers"))
    assert normalized(category_drill_down(lines, catalog, levels=levels).collect()) == normalized(expected.collect())
