"""Plan checks: no cross products or Python in the plans, pruned and filtered scans."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from shoplens.functions import partitions
from shoplens.operators.quality import flag_lines, inconsistent_orders, unknown_customers
from shoplens.plans import queries as q
from shoplens.sources.star import load_star


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(q.total_revenue(spark, os.path.join(data_root, "sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "sales_amount" in read and "customer_key" not in read and "order_number" not in read


def test_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(q.non_positive_amount_lines(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(sales_amount), LessThanOrEqual(sales_amount" in plan


def test_product_attributes_join_after_aggregation(spark, data_root):
    # The catalog is joined onto one row per product, not onto every line.
    plan = q.revenue_by_category(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [product_key" in plan[join_at:]


def test_lines_meet_customers_before_products(spark, data_root):
    # Product texts join last, so they are not shuffled with the lines.
    plan = q.build_sales_lines(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Join LeftOuter, \((\w+)_key#", plan) == ["product", "customer"]


def test_drill_down_repeats_no_orders_per_level(spark, data_root):
    plan = plan_of(q.category_drill_down(spark, os.path.join(data_root, "sf0.001")))
    repeated = [line for line in plan.splitlines() if "Expand" in line]
    assert repeated and not any("order_number" in line or "customer_key" in line for line in repeated)


def test_lines_of_a_hot_customer_are_split(spark, data_root, scratch):
    star = load_star(spark, os.path.join(data_root, "sf0.01"))
    hot = F.when(F.pmod(F.xxhash64("order_number", "product_key"), F.lit(5)) < 2, F.lit(1)).otherwise(F.col("customer_key"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        lines = star.order_lines.withColumn("customer_key", hot).repartition(8)
        flagged = flag_lines(lines, star.shoppers, star.catalog)
        assert len(flagged.collect()) == star.order_lines.count()
        assert "skew=true" in plan_of(flagged)
    finally:
        for key in small:
            spark.conf.unset(key)


@pytest.mark.parametrize("name", ["duplicate_row_counts", "product_band_revenue", "next_purchase_paths", "sales_slicer"])
def test_more_lines_mean_more_tasks(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 5_000)
    base = os.path.join(data_root, "sf0.01")
    tasks = 1 + q.build_sales_lines(spark, base).count() // 5_000
    plan = plan_of(getattr(q, name)(spark, base))
    assert re.search(rf"hashpartitioning\(.*, {tasks}\), REPARTITION_BY_NUM", plan)


def test_lines_are_not_shuffled_to_find_unknown_customers(spark, data_root):
    star = load_star(spark, os.path.join(data_root, "sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        flagged = flag_lines(star.order_lines, star.shoppers, star.catalog)
        assert flagged.where("orphan_customer").count() == q.orphan_customer_lines(spark, os.path.join(data_root, "sf0.01")).count() > 0
        flagged.collect()
        assert not [line for line in plan_of(flagged).splitlines() if "Exchange hashpartitioning(customer_key" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_more_lines_mean_more_tasks_to_compare_orders(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 3)
    lines = spark.createDataFrame(
        [("A", 1, "2022-01-01"), ("A", 2, "2022-01-01"), ("B", 1, "2022-01-01"), ("B", 1, "2022-01-02"), ("C", 1, "2022-01-01"),
         ("C", None, "2022-01-01"), ("D", None, None)], "order_number string, customer_key long, order_date string")
    orders = inconsistent_orders(lines)
    assert sorted(tuple(row) for row in orders.collect()) == [("A", True, False), ("B", False, True)]
    assert re.search(r"hashpartitioning\(order_number.*, 3\), REPARTITION_BY_NUM", plan_of(orders))


def test_shoppers_are_not_sent_to_every_task_to_find_unknown_customers(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 3)
    lines = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "customer_key long")
    shoppers = spark.createDataFrame([(1,), (1,), (4,), (None,)], "customer_key long")
    unknown = unknown_customers(lines, shoppers)
    assert sorted(row["customer_key"] for row in unknown.collect()) == [2, 3]
    plan = plan_of(unknown)
    assert "Broadcast" not in plan and re.search(r"hashpartitioning\(customer_key.*, 3\), REPARTITION_BY_NUM", plan)
