"""Order volume, seasonality and shipping performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import day_diff, int_div, month_name
from shoplens.operators.base import AMOUNT, line_count


def monthly_seasonality(lines: DataFrame) -> DataFrame:
    """Lines and revenue per calendar month, all years pooled."""
    per = lines.groupBy(F.month("order_date").alias("month_no")).agg(
        line_count(), F.sum(AMOUNT).cast("decimal(29,4)").alias("revenue"))
    return per.select("month_no", month_name(F.col("month_no")).alias("month_name"), "order_lines", "revenue")


def customer_line_volume(lines: DataFrame) -> DataFrame:
    """Lines with an order number per customer key, the NULL key included."""
    return lines.groupBy("customer_key").agg(line_count())


def fulfilment_by_month(lines: DataFrame) -> DataFrame:
    """Per order month: lines, whole on-time percentage, mean ship days, unshipped."""
    ship = day_diff("ship_date", "order_date")
    on_time = F.count_if(F.coalesce(F.col("ship_date") <= F.col("due_date"), F.lit(False)))
    rows = F.count(F.lit(1))
    return lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        rows.alias("order_lines"),
        int_div(on_time * 100, rows).alias("on_time_pct"),
        int_div(F.sum(ship), F.count(ship)).alias("avg_ship_days"),
        F.count_if(F.col("ship_date").isNull()).alias("unshipped_lines"))


MONTHLY_SEASONALITY_SQL = ("SELECT CAST(month(order_date) AS INTEGER) AS month_no, monthname(order_date) AS month_name, "
                           "CAST(count(order_number) AS BIGINT) AS order_lines, "
                           "CAST(sum(sales_amount) AS DECIMAL(29,4)) AS revenue FROM order_lines "
                           "GROUP BY month(order_date), monthname(order_date)")
CUSTOMER_LINE_VOLUME_SQL = ("SELECT customer_key, CAST(count(order_number) AS BIGINT) AS order_lines "
                            "FROM order_lines GROUP BY customer_key")
FULFILMENT_BY_MONTH_SQL = (
    "SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, "
    "CAST(count(*) AS BIGINT) AS order_lines, "
    "CAST(count(CASE WHEN ship_date <= due_date THEN 1 END) * 100 // count(*) AS BIGINT) AS on_time_pct, "
    "CAST(sum(date_diff('day', order_date, ship_date)) // NULLIF(count(date_diff('day', order_date, ship_date)), 0) "
    "AS BIGINT) AS avg_ship_days, CAST(count(*) - count(ship_date) AS BIGINT) AS unshipped_lines "
    "FROM order_lines GROUP BY year(order_date), month(order_date)")
