"""Approximate aggregates for dashboard tiles over very large data.

Each has a stated error bound and runs in bounded memory per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.rfm import cut_points

# Relative standard deviation of the distinct-count sketch; with about 16k
# registers the estimate stays well inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Estimates below this are recounted exactly, so small counts are exact.
EXACT_BELOW = 1000


def approx_rfm_cut_points(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """The six cut points from quantile sketches, one pass per column.

    Spark's sketch has a rank error of about n / accuracy; the default
    accuracy keeps it near 0.01% of the values.
    """
    return cut_points(lines, as_of, exact=False)


def approx_customers_by_month(lines: DataFrame) -> DataFrame:
    """Distinct customers per order month, estimated with HyperLogLog++.

    Months whose estimate is small are recounted exactly: their lines hold few
    customers, and the recount joins only those months, whose list is bounded
    by the number of months.
    """
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    estimate = lines.groupBy(*month).agg(F.approx_count_distinct("customer_key", DISTINCT_RSD).alias("estimate"))
    small = estimate.where(F.col("estimate") < EXACT_BELOW).select("year", "month")
    exact = (lines.select(*month, "customer_key")
             .join(F.broadcast(small), on=["year", "month"], how="left_semi")
             .groupBy("year", "month").agg(F.countDistinct("customer_key").alias("exact")))
    return (estimate.join(exact, on=["year", "month"], how="left")
            .select("year", "month", F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("customers")))


def approx_heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products that hold at least ``share`` of all lines, with their line counts.

    Counting per product key runs as partial aggregation (one counter per key
    and task) and a shuffle of those counters, so a product holding a third of
    all lines costs nothing extra; the counts are exact, which meets any
    tolerance. The line total is a scalar subquery.
    """
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("order_lines"))
    return counts.where(F.col("order_lines") > total * F.lit(share))
