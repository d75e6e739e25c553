"""Loyalty: first purchases, customers won back, and who is likely to order again.

Lines are first reduced to one row per customer and month, product or order, so
a customer with very many lines costs no more than any other after that.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.base import AMOUNT
from shoplens.operators.planning import month_no, of_month_no
from shoplens.operators.rfm import history_at, reusable


def customer_first_product(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product, its customers and those whose first order day included it.

    Lines without a product still set a customer's first day. Several orders on
    that day count together.
    """
    bought = (lines.where(F.col("customer_key").isNotNull()).groupBy("customer_key", "product_key")
              .agg(F.min("order_date").alias("first_bought")))
    first_day = F.min("first_bought").over(Window.partitionBy("customer_key"))
    counts = (bought.withColumn("first_day", first_day).where(F.col("product_key").isNotNull()).groupBy("product_key")
              .agg(F.count_if(F.col("first_bought") == F.col("first_day")).alias("first_customers"), F.count("*").alias("customers")))
    return counts.join(catalog.select("product_key", "product_name"), "product_key", "left").select(
        "product_key", "product_name", "first_customers", "customers")


def customer_reactivation(lines: DataFrame, gap_months: int = 6) -> DataFrame:
    """Per month with orders: customers who had lapsed, those of them who ordered again, and what they spent.

    A customer has lapsed in a month if the ``gap_months`` months before it are
    without orders but an earlier one is not. Each gap is written as two
    events, its first and its last month, and a running sum over the months
    counts the open gaps, so no customer is spread over the calendar.
    """
    active = (lines.where(F.col("customer_key").isNotNull()).groupBy("customer_key", month_no("order_date").alias("month_no"))
              .agg(F.sum(AMOUNT).alias("revenue")))
    history = Window.partitionBy("customer_key").orderBy("month_no")
    active = active.withColumn("previous", F.lag("month_no").over(history)).withColumn("following", F.lead("month_no").over(history))
    lapses_in = F.col("month_no") + gap_months + 1
    returns = F.col("month_no") - F.col("previous") > gap_months
    none, one = F.lit(0), F.lit(1)
    here = F.struct("month_no", none.alias("change"), one.alias("lines"), F.when(returns, one).otherwise(none).alias("back"),
                    F.when(returns, F.col("revenue")).alias("revenue"))

    def event(month: Column, change: int) -> Column:
        return F.struct(month.alias("month_no"), F.lit(change).alias("change"), none.alias("lines"), none.alias("back"),
                        F.lit(None).cast("decimal(29,4)").alias("revenue"))

    # The month of the return still counts as lapsed: the gap closes after it.
    opened = F.when(F.col("following").isNull() | (F.col("following") >= lapses_in), event(lapses_in, 1))
    closed = F.when(F.col("following") >= lapses_in, event(F.col("following") + 1, -1))
    months = (active.select(F.explode(F.array_compact(F.array(here, opened, closed))).alias("e")).select("e.*").groupBy("month_no")
              .agg(F.sum("change").alias("change"), F.sum("lines").alias("lines"), F.sum("back").alias("reactivated_customers"),
                   F.sum("revenue").cast("decimal(29,4)").alias("revenue")))
    lapsed = F.sum("change").over(Window.orderBy("month_no"))
    return months.withColumn("lapsed_customers", lapsed).where("lines > 0").select(
        *of_month_no(), "lapsed_customers", "reactivated_customers", "revenue")


# Steps per doubling in which the model sees counts and days.
STEPS = 4


def purchase_habits(as_of: dt.date) -> dict[str, Column]:
    """What the model knows of a customer at a date: order count, days since the last and since the first order.

    All three are counted in quarter doublings, so that customers fall into a
    number of cells that grows only with the logarithm of their history.
    """
    def steps(value: Column) -> Column:
        return STEPS * F.log2(value + 1)
    day = F.lit(as_of)
    return {"orders": steps(F.col("frequency")), "idle": steps(F.datediff(day, "last_order")), "known": steps(F.datediff(day, "first_order"))}


def design(orders, idle, known) -> list:
    """The model's terms, from arrays or columns: habits, their squares and how they work together."""
    orders, idle, known = (value / (4.0 * STEPS) for value in (orders, idle, known))
    return [orders * 0 + 1.0, orders, idle, known, orders * orders, idle * idle, known * known, orders * idle, orders * known, idle * known]


def fit_cells(cells: np.ndarray, strength: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression from cells (orders, idle, known, customers, customers who ordered again)."""
    terms = np.stack(design(*cells[:, :3].T.astype(float)), axis=1)
    size, again = cells[:, 3].astype(float), cells[:, 4].astype(float)
    weights = np.zeros(terms.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        slope = terms.T @ (again - size * chance) - strength * weights
        bend = (terms * (size * chance * (1 - chance))[:, None]).T @ terms + strength * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def repeat_purchase_scores(lines: DataFrame, cutoff: dt.date, months: int = 3) -> DataFrame:
    """How likely each customer is to order again within ``months`` of ``cutoff``, learned from the period before it.

    The model compares what was known ``months`` before the cutoff with who
    ordered until the cutoff. It learns from exact customer counts per cell of
    equal habits, so its scores depend on nothing but the lines before the
    cutoff, not even on how they are spread over files.
    """
    def shifted(by: int) -> dt.date:
        year, month = divmod(cutoff.year * 12 + cutoff.month - 1 + by, 12)
        return dt.date(year, month + 1, cutoff.day)

    learnt_at, end = shifted(-months), shifted(months)
    history = reusable(history_at(lines.where(F.col("customer_key").isNotNull()), {"old": learnt_at, "new": cutoff, "next": end}))
    old = history.where("old.lines > 0").select("old.*", (F.col("new.lines") > F.col("old.lines")).alias("again"))
    habits = [F.round(column).cast("int").alias(name) for name, column in purchase_habits(learnt_at).items()]
    cells = (old.select(*habits, "again").groupBy("orders", "idle", "known")
             .agg(F.count("*").alias("n"), F.count_if("again").alias("n_again")).orderBy("orders", "idle", "known").toPandas())
    weights = fit_cells(cells.to_numpy()) if len(cells) else np.zeros(10)

    new = history.where("new.lines > 0").select("customer_key", "new.*", (F.col("next.lines") > F.col("new.lines")).alias("ordered_again"))
    logit = sum((float(weight) * term for weight, term in zip(weights, design(**purchase_habits(cutoff)))), F.lit(0.0))
    return new.select("customer_key", F.round(1 / (1 + F.exp(-logit)), 9).alias("score"), "ordered_again")


# DuckDB statements of the same results.

CUSTOMER_FIRST_PRODUCT_SQL = (
    "WITH l AS (SELECT *, min(order_date) OVER (PARTITION BY customer_key) AS first_day FROM order_lines WHERE customer_key IS NOT NULL) "
    "SELECT l.product_key, any_value(product_name) AS product_name, count(DISTINCT CASE WHEN order_date = first_day THEN customer_key END) "
    "AS first_customers, count(DISTINCT customer_key) AS customers FROM l LEFT JOIN catalog c ON l.product_key = c.product_key "
    "WHERE l.product_key IS NOT NULL GROUP BY 1")
CUSTOMER_REACTIVATION_SQL = (
    "WITH l AS (SELECT customer_key, year(order_date) * 12 + month(order_date) - 1 AS m, sum(sales_amount) AS amount "
    "FROM order_lines WHERE customer_key IS NOT NULL GROUP BY 1, 2), "
    "lapsed AS (SELECT k.m, c.customer_key FROM (SELECT DISTINCT m FROM l) k, (SELECT DISTINCT customer_key FROM l) c "
    "WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.customer_key = c.customer_key AND l.m BETWEEN k.m - 6 AND k.m - 1) "
    "AND EXISTS (SELECT 1 FROM l WHERE l.customer_key = c.customer_key AND l.m < k.m - 6)) "
    "SELECT CAST(k.m // 12 AS INTEGER) AS year, CAST(k.m % 12 + 1 AS INTEGER) AS month, count(p.customer_key) AS lapsed_customers, "
    "count(l.customer_key) AS reactivated_customers, CAST(sum(l.amount) AS DECIMAL(29,4)) AS revenue "
    "FROM (SELECT DISTINCT m FROM l) k LEFT JOIN lapsed p ON k.m = p.m LEFT JOIN l ON l.customer_key = p.customer_key AND l.m = p.m "
    "GROUP BY k.m")
