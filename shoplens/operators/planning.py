"""Planning against the budget: revenue forecasts and the budget's split over categories.

Order lines are reduced to one row per month (and category) first; everything
after that is as small as the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio
from shoplens.operators.base import AMOUNT, per_product, with_products

MONEY_SUM = "decimal(29,4)"


def month_no(day: str | Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def of_month_no(number: str = "month_no") -> list[Column]:
    return [F.floor(F.col(number) / 12).cast("int").alias("year"), (F.col(number) % 12 + 1).cast("int").alias("month")]


def monthly_budgets(budget: DataFrame) -> DataFrame:
    """``month_no`` and the sum of the month's ``budget`` rows, revisions included."""
    return budget.groupBy(month_no("budget_date").alias("month_no")).agg(F.sum("budget").cast(MONEY_SUM).alias("budget"))


def category_budget_allocation(lines: DataFrame, catalog: DataFrame, budget: DataFrame, months: int = 12) -> DataFrame:
    """Each budget month split over the categories by their revenue in the ``months`` before it.

    Every category found on any line has a row in every budget month; lines of
    unknown products form the category NULL. Without revenue in those months
    there is nothing to split by, and shares and allocations are NULL.
    """
    sold = (with_products(per_product(lines, month_no("order_date").alias("month_no")).select("product_key", "month_no", "revenue"),
                          catalog, ["category"])
            .groupBy("category", "month_no").agg(F.sum("revenue").alias("revenue")))
    planned = monthly_budgets(budget)
    # One row holds all budget months, so each category unfolds its own grid.
    calendar = planned.agg(F.collect_list("month_no")).scalar()
    grid = sold.select("category").distinct().withColumn("month_no", F.explode(calendar)).withColumn("planned", F.lit(True))
    by_month = Window.orderBy("month_no").rangeBetween(-months, -1)
    rows = (sold.withColumn("planned", F.lit(False)).unionByName(grid.withColumn("revenue", F.lit(None).cast(MONEY_SUM)))
            .withColumn("recent", F.sum("revenue").over(by_month.partitionBy("category")))
            .withColumn("recent_total", F.sum("revenue").over(by_month))
            .withColumn("actual", F.sum("revenue").over(Window.partitionBy("category", "month_no"))))
    share = F.when(F.col("recent_total") != 0, F.coalesce(ratio(F.col("recent"), F.col("recent_total")), F.lit(0.0)))
    return rows.where("planned").join(planned, "month_no").select(
        *of_month_no(), "category", share.alias("share"), (share * F.col("budget").cast("double")).alias("allocated_budget"),
        F.col("actual").cast(MONEY_SUM).alias("actual"))


def seasonal_forecast(history: dict[int, float], month: int) -> float:
    """Revenue of a later ``month`` from past monthly revenue, both keyed by month number.

    The last twelve months are carried forward at the growth they had over the
    twelve before, and each year's total is dealt to its months by their average
    share in past years. With less than a year of history the forecast is the
    average month, without any it is 0.
    """
    if not history:
        return 0.0
    last, first = max(history), min(history)
    series = [history.get(last - back, 0.0) for back in range(last - first + 1)]
    years = [series[start:start + 12] for start in range(0, len(series) - 11, 12)]
    years = [year for year in years if sum(year) > 0]
    if not years or len(series) < 12:
        return max(sum(series) / len(series), 0.0)
    growth = sum(years[0]) / sum(years[1]) if len(years) > 1 else 1.0
    ahead = month - last - 1
    # Months count backwards within a year: the last known month comes first.
    share = sum(year[11 - ahead % 12] / sum(year) for year in years) / len(years)
    return max(sum(years[0]) * growth ** (ahead // 12 + 1) * share, 0.0)


def revenue_forecast(lines: DataFrame, budget: DataFrame, test_start: dt.date) -> DataFrame:
    """Actual, planned and forecast revenue of every month from ``test_start`` to the last one known or planned.

    Months that already have lines are forecast from what was ordered before
    ``test_start``, which tests the model; the months after them are forecast
    from all lines. The budget is no input of the forecast.
    """
    spark = lines.sparkSession
    actual = lines.groupBy(month_no("order_date").alias("month_no")).agg(
        F.sum(AMOUNT).cast(MONEY_SUM).alias("actual"),
        F.sum(F.when(F.col("order_date") < F.lit(test_start), F.col(AMOUNT))).alias("before"))
    # One row per month of the shop's history, however many lines there are.
    known = {row["month_no"]: row for row in actual.collect() if row["month_no"] is not None}
    planned = {row["month_no"]: row["budget"] for row in monthly_budgets(budget).collect() if row["month_no"] is not None}
    start = test_start.year * 12 + test_start.month - 1
    everything = {month: float(row["actual"] or 0) for month, row in known.items()}
    before = {month: float(row["before"]) for month, row in known.items() if row["before"] is not None}
    last_sold = max(known, default=start - 1)
    rows = [(month // 12, month % 12 + 1, known[month]["actual"] if month in known else None, planned.get(month),
             seasonal_forecast(before if month <= last_sold else everything, month))
            for month in range(start, max([last_sold, *planned]) + 1)]
    return spark.createDataFrame(rows, f"year int, month int, actual {MONEY_SUM}, budget {MONEY_SUM}, forecast double")


# DuckDB statement of the budget's split over categories.
CATEGORY_BUDGET_ALLOCATION_SQL = (
    "WITH s AS (SELECT CASE WHEN c.product_key IS NULL THEN NULL WHEN c.category IS NULL OR lower(rtrim(c.category, ' ')) = 'null' "
    "THEN 'Others' ELSE c.category END AS category, year(order_date) * 12 + month(order_date) - 1 AS m, sales_amount "
    "FROM order_lines l LEFT JOIN catalog c ON l.product_key = c.product_key), "
    "b AS (SELECT year(budget_date) * 12 + month(budget_date) - 1 AS m, sum(budget) AS budget FROM monthly_budget GROUP BY 1), "
    "g AS (SELECT b.m, b.budget, k.category, "
    "(SELECT sum(sales_amount) FROM s WHERE s.m BETWEEN b.m - 12 AND b.m - 1 AND s.category IS NOT DISTINCT FROM k.category) AS part, "
    "(SELECT sum(sales_amount) FROM s WHERE s.m BETWEEN b.m - 12 AND b.m - 1) AS total, "
    "(SELECT sum(sales_amount) FROM s WHERE s.m = b.m AND s.category IS NOT DISTINCT FROM k.category) AS actual "
    "FROM b, (SELECT DISTINCT category FROM s) k), "
    "h AS (SELECT *, CASE WHEN total <> 0 THEN coalesce(CAST(part AS DOUBLE), 0) / CAST(total AS DOUBLE) END AS share FROM g) "
    "SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, category, share, "
    "share * CAST(budget AS DOUBLE) AS allocated_budget, CAST(actual AS DECIMAL(29,4)) AS actual FROM h")
