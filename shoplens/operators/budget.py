"""Actual sales against the monthly budget.

Both sides are aggregated to the period first; only then are they matched.
Budgets may carry revision rows, so they are always summed per period.
After aggregation each side has one row per period, so the joins and the
running totals below work on a few hundred rows whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import mean_of, pct_of
from shoplens.operators.base import AMOUNT

_PERIODS = {
    "month": lambda c: F.month(c),
    "quarter": lambda c: F.quarter(c),
}


def actual_by(lines: DataFrame, grain: str = "month") -> DataFrame:
    """Sales per (year, month) or (year, quarter) of the order date."""
    return lines.groupBy(F.year("order_date").alias("year"), _PERIODS[grain]("order_date").alias(grain)).agg(
        F.sum(AMOUNT).alias("actual"))


def budget_by(budget: DataFrame, grain: str = "month") -> DataFrame:
    """Budget per (year, month) or (year, quarter), revision rows included."""
    return budget.groupBy(F.year("budget_date").alias("year"), _PERIODS[grain]("budget_date").alias(grain)).agg(
        F.sum("budget").alias("budget"))


def actual_vs_budget(lines: DataFrame, budget: DataFrame, grain: str = "month") -> DataFrame:
    """Periods present on both sides, with their actual and budget totals."""
    return actual_by(lines, grain).join(budget_by(budget, grain), on=["year", grain], how="inner")


def flag(actual, budget):
    """Above or Below Budget; On Target otherwise, including a NULL total."""
    return (F.when(actual > budget, F.lit("Above Budget")).when(actual < budget, F.lit("Below Budget"))
            .otherwise(F.lit("On Target")))


def total_budget_variance(lines: DataFrame, budget: DataFrame) -> DataFrame:
    """Sum over matched months of actual minus budget; NULL months add nothing."""
    return actual_vs_budget(lines, budget).agg(
        F.sum(F.col("actual") - F.col("budget")).cast("decimal(31,4)").alias("variance"))


def budget_totals(lines: DataFrame, budget: DataFrame) -> DataFrame:
    """Total actual and total budget over the matched months."""
    return actual_vs_budget(lines, budget).agg(F.sum("actual").cast("decimal(29,4)").alias("actual"),
                                              F.sum("budget").cast("decimal(29,4)").alias("budget"))


def monthly_budget_flags(lines: DataFrame, budget: DataFrame) -> DataFrame:
    matched = actual_vs_budget(lines, budget)
    return matched.select("year", "month", F.col("actual").cast("decimal(29,4)").alias("actual"),
                          F.col("budget").cast("decimal(29,4)").alias("budget"),
                          flag(F.col("actual"), F.col("budget")).alias("performance_flag"))


def budget_variance(lines: DataFrame, budget: DataFrame, grain: str = "month") -> DataFrame:
    """Actual minus budget per matched period (a quarter is compared whole)."""
    matched = actual_vs_budget(lines, budget, grain)
    return matched.select("year", grain, (F.col("actual") - F.col("budget")).cast("decimal(30,4)").alias("variance"))


def monthly_budget_variance(lines: DataFrame, budget: DataFrame) -> DataFrame:
    return budget_variance(lines, budget, "month")


def quarterly_budget_variance(lines: DataFrame, budget: DataFrame) -> DataFrame:
    return budget_variance(lines, budget, "quarter")


def budget_attainment_by_quarter(lines: DataFrame, budget: DataFrame) -> DataFrame:
    """Quarterly actual as a percentage of budget, on quarters present on both sides.

    A ratio, unlike the variance, compares quarters of different size; it is
    NULL where the budget is zero or NULL.
    """
    matched = actual_vs_budget(lines, budget, "quarter")
    return matched.select("year", "quarter", F.col("actual").cast("decimal(29,4)").alias("actual"),
                          F.col("budget").cast("decimal(29,4)").alias("budget"),
                          pct_of(F.col("actual"), F.col("budget")).alias("attainment_pct"))


def budget_report(lines: DataFrame, budget: DataFrame) -> DataFrame:
    """Every month present on either side, with variance and, where both exist, a flag."""
    actual = actual_by(lines).withColumn("_has_lines", F.lit(True))
    planned = budget_by(budget).withColumn("_has_budget", F.lit(True))
    months = actual.join(planned, on=["year", "month"], how="full_outer")
    both = F.col("_has_lines").isNotNull() & F.col("_has_budget").isNotNull()
    return months.select(
        "year", "month", F.col("actual").cast("decimal(29,4)").alias("actual"),
        F.col("budget").cast("decimal(29,4)").alias("budget"),
        (F.col("actual") - F.col("budget")).cast("decimal(30,4)").alias("variance"),
        F.when(both, flag(F.col("actual"), F.col("budget"))).alias("performance_flag"))


def cumulative_budget(lines: DataFrame, budget: DataFrame) -> DataFrame:
    """Running actual, budget and variance over the budget months in order.

    A budget month without sales adds 0; sales outside budget months are not
    counted. The window runs over one row per budget month.
    """
    planned = budget.groupBy(F.year("budget_date").alias("year"), F.month("budget_date").alias("month")).agg(
        F.coalesce(F.sum("budget"), F.lit(0)).alias("month_budget"))
    months = planned.join(actual_by(lines), on=["year", "month"], how="left").withColumn(
        "month_actual", F.coalesce(F.col("actual"), F.lit(0)))
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum_actual = F.sum("month_actual").over(running)
    cum_budget = F.sum("month_budget").over(running)
    return months.select(
        "year", "month", cum_actual.cast("decimal(38,4)").alias("cumulative_actual"),
        cum_budget.cast("decimal(38,4)").alias("cumulative_budget"),
        (cum_actual - cum_budget).cast("decimal(38,4)").alias("cumulative_variance"))


def monthly_kpi_trend(lines: DataFrame, budget: DataFrame) -> DataFrame:
    """Per order month: revenue, orders, customers, average order value, budget.

    Orders and revenue come from one aggregation per (month, order); distinct
    customers from one per (month, customer). Both are small per month and
    are matched on the month.
    """
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    per_order = lines.groupBy(*month, "order_number").agg(F.sum(AMOUNT).alias("total"))
    by_order = per_order.groupBy("year", "month").agg(
        F.sum("total").alias("revenue"), F.count("order_number").alias("orders"),
        mean_of(F.sum("total"), F.count("total")).alias("avg_order_value"))
    by_customer = lines.groupBy(*month).agg(F.countDistinct("customer_key").alias("customers"))
    planned = budget_by(budget)
    joined = (by_order.join(by_customer, on=["year", "month"], how="inner")
              .join(planned, on=["year", "month"], how="left"))
    return joined.select("year", "month", F.col("revenue").cast("decimal(29,4)").alias("revenue"), "orders",
                         "customers", "avg_order_value", F.col("budget").cast("decimal(29,4)").alias("budget"))


# DuckDB statements of the same results.

_ACTUAL_M = ("sm AS (SELECT year(order_date) AS y, month(order_date) AS m, sum(sales_amount) AS actual "
             "FROM order_lines GROUP BY 1, 2)")
_BUDGET_M = ("bm AS (SELECT year(budget_date) AS y, month(budget_date) AS m, sum(budget) AS budget "
             "FROM monthly_budget GROUP BY 1, 2)")
_ACTUAL_Q = ("sq AS (SELECT year(order_date) AS y, quarter(order_date) AS q, sum(sales_amount) AS actual "
             "FROM order_lines GROUP BY 1, 2)")
_BUDGET_Q = ("bq AS (SELECT year(budget_date) AS y, quarter(budget_date) AS q, sum(budget) AS budget "
             "FROM monthly_budget GROUP BY 1, 2)")
_FLAG = ("CASE WHEN s.actual > b.budget THEN 'Above Budget' WHEN s.actual < b.budget THEN 'Below Budget' "
         "ELSE 'On Target' END")

TOTAL_BUDGET_VARIANCE_SQL = (f"WITH {_ACTUAL_M}, {_BUDGET_M} SELECT CAST(sum(s.actual - b.budget) AS DECIMAL(31,4)) "
                             "AS variance FROM sm s JOIN bm b ON s.y = b.y AND s.m = b.m")
BUDGET_TOTALS_SQL = (f"WITH {_ACTUAL_M}, {_BUDGET_M} SELECT CAST(sum(s.actual) AS DECIMAL(29,4)) AS actual, "
                     "CAST(sum(b.budget) AS DECIMAL(29,4)) AS budget FROM sm s JOIN bm b ON s.y = b.y AND s.m = b.m")
MONTHLY_BUDGET_FLAGS_SQL = (f"WITH {_ACTUAL_M}, {_BUDGET_M} SELECT CAST(s.y AS INTEGER) AS year, "
                            "CAST(s.m AS INTEGER) AS month, CAST(s.actual AS DECIMAL(29,4)) AS actual, "
                            f"CAST(b.budget AS DECIMAL(29,4)) AS budget, {_FLAG} AS performance_flag "
                            "FROM sm s JOIN bm b ON s.y = b.y AND s.m = b.m")
MONTHLY_BUDGET_VARIANCE_SQL = (f"WITH {_ACTUAL_M}, {_BUDGET_M} SELECT CAST(s.y AS INTEGER) AS year, "
                               "CAST(s.m AS INTEGER) AS month, CAST(s.actual - b.budget AS DECIMAL(30,4)) AS variance "
                               "FROM sm s JOIN bm b ON s.y = b.y AND s.m = b.m")
QUARTERLY_BUDGET_VARIANCE_SQL = (f"WITH {_ACTUAL_Q}, {_BUDGET_Q} SELECT CAST(s.y AS INTEGER) AS year, "
                                 "CAST(s.q AS INTEGER) AS quarter, CAST(s.actual - b.budget AS DECIMAL(30,4)) "
                                 "AS variance FROM sq s JOIN bq b ON s.y = b.y AND s.q = b.q")
BUDGET_REPORT_SQL = (
    f"WITH {_ACTUAL_M}, {_BUDGET_M} SELECT CAST(coalesce(s.y, b.y) AS INTEGER) AS year, "
    "CAST(coalesce(s.m, b.m) AS INTEGER) AS month, CAST(s.actual AS DECIMAL(29,4)) AS actual, "
    "CAST(b.budget AS DECIMAL(29,4)) AS budget, CAST(s.actual - b.budget AS DECIMAL(30,4)) AS variance, "
    f"CASE WHEN s.y IS NOT NULL AND b.y IS NOT NULL THEN {_FLAG} END AS performance_flag "
    "FROM sm s FULL OUTER JOIN bm b ON s.y = b.y AND s.m = b.m")
CUMULATIVE_BUDGET_SQL = (
    f"WITH {_ACTUAL_M}, pb AS (SELECT year(budget_date) AS y, month(budget_date) AS m, "
    "coalesce(sum(budget), 0) AS mb FROM monthly_budget GROUP BY 1, 2), "
    "j AS (SELECT pb.y, pb.m, pb.mb, coalesce(sm.actual, 0) AS ma FROM pb LEFT JOIN sm ON pb.y = sm.y AND pb.m = sm.m) "
    "SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, "
    "CAST(sum(ma) OVER w AS DECIMAL(38,4)) AS cumulative_actual, CAST(sum(mb) OVER w AS DECIMAL(38,4)) "
    "AS cumulative_budget, CAST(sum(ma) OVER w - sum(mb) OVER w AS DECIMAL(38,4)) AS cumulative_variance FROM j "
    "WINDOW w AS (ORDER BY y, m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
MONTHLY_KPI_TREND_SQL = (
    f"WITH {_BUDGET_M}, po AS (SELECT year(order_date) AS y, month(order_date) AS m, order_number, "
    "sum(sales_amount) AS total FROM order_lines GROUP BY 1, 2, 3), "
    "o AS (SELECT y, m, sum(total) AS revenue, count(order_number) AS orders, "
    "CAST(sum(total) AS DOUBLE) / CAST(NULLIF(count(total), 0) AS DOUBLE) AS aov FROM po GROUP BY y, m), "
    "c AS (SELECT year(order_date) AS y, month(order_date) AS m, count(DISTINCT customer_key) AS customers "
    "FROM order_lines GROUP BY 1, 2) "
    "SELECT CAST(o.y AS INTEGER) AS year, CAST(o.m AS INTEGER) AS month, CAST(o.revenue AS DECIMAL(29,4)) AS revenue, "
    "CAST(o.orders AS BIGINT) AS orders, CAST(c.customers AS BIGINT) AS customers, o.aov AS avg_order_value, "
    "CAST(b.budget AS DECIMAL(29,4)) AS budget FROM o JOIN c ON o.y = c.y AND o.m = c.m "
    "LEFT JOIN bm b ON o.y = b.y AND o.m = b.m")
BUDGET_ATTAINMENT_BY_QUARTER_SQL = (
    f"WITH {_ACTUAL_Q}, {_BUDGET_Q} SELECT CAST(s.y AS INTEGER) AS year, CAST(s.q AS INTEGER) AS quarter, "
    "CAST(s.actual AS DECIMAL(29,4)) AS actual, CAST(b.budget AS DECIMAL(29,4)) AS budget, "
    "round(CAST(s.actual AS DOUBLE) * 100.0 / NULLIF(CAST(b.budget AS DOUBLE), 0), 2) AS attainment_pct "
    "FROM sq s JOIN bq b ON s.y = b.y AND s.q = b.q")
