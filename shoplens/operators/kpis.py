"""Headline KPIs of the sales dashboard; each result is a single row.

Counts of distinct keys and means of per-group totals are computed with
grouped aggregations, which Spark runs as partial aggregation, a shuffle of
one row per key and task, and a final merge; there is no step that gathers
lines of one key in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import day_diff, int_div, mean_of
from shoplens.operators.base import AMOUNT, per_product, with_products
from shoplens.operators.prepare import REPAIRED_CATALOG_CTE, shopper_attributes


def total_customers(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL customer keys on the lines, known to shoppers or not."""
    return lines.agg(F.countDistinct("customer_key").alias("customers"))


def total_cities(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct non-NULL cities (exact text) of shoppers who ordered."""
    buyers = lines.select("customer_key").distinct()
    return (shopper_attributes(shoppers).join(buyers, on="customer_key", how="left_semi")
            .agg(F.countDistinct("city").alias("cities")))


def total_products_sold(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL product keys on the lines, unknown keys included."""
    return lines.agg(F.countDistinct("product_key").alias("products"))


def _distinct_sold_attribute(lines: DataFrame, catalog: DataFrame, column: str, alias: str) -> DataFrame:
    sold = lines.select("product_key").distinct()
    return (with_products(sold, catalog, [column]).agg(F.countDistinct(column).alias(alias)))


def total_categories_sold(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct repaired categories of the products sold."""
    return _distinct_sold_attribute(lines, catalog, "category", "categories")


def total_subcategories_sold(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct repaired sub-categories of the products sold."""
    return _distinct_sold_attribute(lines, catalog, "sub_category", "subcategories")


def total_orders(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL order numbers, compared as exact text."""
    return lines.agg(F.countDistinct("order_number").alias("orders"))


def total_revenue(lines: DataFrame) -> DataFrame:
    """Exact total of line amounts, rounded to cents half away from zero."""
    return lines.agg(F.round(F.sum(AMOUNT), 2).cast("decimal(28,2)").alias("revenue"))


def _mean_of_totals(lines: DataFrame, key: str, alias: str) -> DataFrame:
    totals = lines.groupBy(key).agg(F.sum(AMOUNT).alias("total"))
    return totals.agg(mean_of(F.sum("total"), F.count("total")).alias(alias))


def avg_order_value(lines: DataFrame) -> DataFrame:
    """Mean of per-order totals (NULL totals skipped)."""
    return _mean_of_totals(lines, "order_number", "avg_order_value")


def avg_customer_revenue(lines: DataFrame) -> DataFrame:
    """Mean of per-customer totals; lines with a NULL key form one customer group."""
    return _mean_of_totals(lines, "customer_key", "avg_revenue")


def avg_order_frequency(lines: DataFrame) -> DataFrame:
    """Mean number of distinct orders per customer group, as a fraction."""
    per = lines.groupBy("customer_key").agg(F.countDistinct("order_number").alias("orders"))
    return per.agg(mean_of(F.sum("orders"), F.count("orders")).alias("avg_orders"))


def category_revenue(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per repaired category; NULL for lines with NULL or unknown product."""
    return (with_products(per_product(lines), catalog, ["category"])
            .groupBy("category").agg(F.sum("revenue").cast("decimal(29,4)").alias("revenue")))


def top_category(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The category with the most revenue; ties to the smallest text, NULL lowest."""
    return (category_revenue(lines, catalog)
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first()).limit(1))


def repeat_customers_by_lines(lines: DataFrame) -> DataFrame:
    """Customer keys with more than one line carrying an order number."""
    per = (lines.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
           .agg(F.count("order_number").alias("n")))
    return per.where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("customers"))


def _truncated_day_mean(lines: DataFrame, end: str, alias: str) -> DataFrame:
    d = day_diff(end, "order_date")
    return lines.agg(int_div(F.sum(d), F.count(d)).alias(alias))


def avg_shipping_days(lines: DataFrame) -> DataFrame:
    """Mean days from order to shipment per line, truncated toward zero."""
    return _truncated_day_mean(lines, "ship_date", "avg_days")


def avg_due_days(lines: DataFrame) -> DataFrame:
    """Mean days from order to due date per line, truncated toward zero."""
    return _truncated_day_mean(lines, "due_date", "avg_days")


def on_time_percentage(lines: DataFrame) -> DataFrame:
    """Whole percentage of lines shipped on or before the due date; NULL dates are late."""
    on_time = F.count_if(F.coalesce(F.col("ship_date") <= F.col("due_date"), F.lit(False)))
    return lines.agg(int_div(on_time * 100, F.count(F.lit(1))).alias("on_time_pct"))


KPI_SNAPSHOT_COLUMNS = [
    ("customers", "bigint"), ("cities", "bigint"), ("products", "bigint"), ("categories", "bigint"),
    ("subcategories", "bigint"), ("orders", "bigint"), ("revenue", "decimal(28,2)"),
    ("avg_order_value", "double"), ("avg_customer_revenue", "double"), ("avg_order_frequency", "double"),
    ("repeat_customers", "bigint"), ("avg_shipping_days", "bigint"), ("avg_due_days", "bigint"),
    ("on_time_pct", "bigint"),
]


def kpi_snapshot(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """All headline KPIs in one row.

    The line-level KPIs come from one global aggregation; the per-customer,
    per-order and per-product ones from one grouped pass each. The one-row
    results are stacked and folded with ``max`` (each column is set in exactly
    one of them), which needs no join.
    """
    ship = day_diff("ship_date", "order_date")
    due = day_diff("due_date", "order_date")
    on_time = F.count_if(F.coalesce(F.col("ship_date") <= F.col("due_date"), F.lit(False)))
    line_level = lines.agg(
        F.round(F.sum(AMOUNT), 2).cast("decimal(28,2)").alias("revenue"),
        int_div(F.sum(ship), F.count(ship)).alias("avg_shipping_days"),
        int_div(F.sum(due), F.count(due)).alias("avg_due_days"),
        int_div(on_time * 100, F.count(F.lit(1))).alias("on_time_pct"))

    customers = lines.groupBy("customer_key").agg(
        F.sum(AMOUNT).alias("total"), F.countDistinct("order_number").alias("orders"),
        F.count("order_number").alias("n"))
    customer_level = customers.agg(
        F.count("customer_key").alias("customers"),
        mean_of(F.sum("total"), F.count("total")).alias("avg_customer_revenue"),
        mean_of(F.sum("orders"), F.count("orders")).alias("avg_order_frequency"),
        F.count_if(F.col("customer_key").isNotNull() & (F.col("n") > 1)).alias("repeat_customers"))

    orders = lines.groupBy("order_number").agg(F.sum(AMOUNT).alias("total"))
    order_level = orders.agg(F.count("order_number").alias("orders"),
                             mean_of(F.sum("total"), F.count("total")).alias("avg_order_value"))

    sold = with_products(lines.select("product_key").distinct(), catalog, ["category", "sub_category"])
    product_level = sold.agg(F.count("product_key").alias("products"),
                             F.countDistinct("category").alias("categories"),
                             F.countDistinct("sub_category").alias("subcategories"))

    city_level = total_cities(lines, shoppers)

    parts = [line_level, customer_level, order_level, product_level, city_level]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(n).cast(t).alias(n) for n, t in KPI_SNAPSHOT_COLUMNS])


# DuckDB statements of the same KPIs.

TOTAL_CUSTOMERS_SQL = "SELECT CAST(count(DISTINCT customer_key) AS BIGINT) AS customers FROM order_lines"
TOTAL_CITIES_SQL = ("SELECT CAST(count(DISTINCT city) AS BIGINT) AS cities FROM shoppers "
                    "WHERE customer_key IN (SELECT customer_key FROM order_lines)")
TOTAL_PRODUCTS_SOLD_SQL = "SELECT CAST(count(DISTINCT product_key) AS BIGINT) AS products FROM order_lines"
TOTAL_CATEGORIES_SOLD_SQL = (f"WITH {REPAIRED_CATALOG_CTE} SELECT CAST(count(DISTINCT category) AS BIGINT) "
                             "AS categories FROM repaired_catalog "
                             "WHERE product_key IN (SELECT product_key FROM order_lines)")
TOTAL_SUBCATEGORIES_SOLD_SQL = (f"WITH {REPAIRED_CATALOG_CTE} SELECT CAST(count(DISTINCT sub_category) AS BIGINT) "
                                "AS subcategories FROM repaired_catalog "
                                "WHERE product_key IN (SELECT product_key FROM order_lines)")
TOTAL_ORDERS_SQL = "SELECT CAST(count(DISTINCT order_number) AS BIGINT) AS orders FROM order_lines"
TOTAL_REVENUE_SQL = "SELECT CAST(round(sum(sales_amount), 2) AS DECIMAL(28,2)) AS revenue FROM order_lines"
AVG_ORDER_VALUE_SQL = ("SELECT CAST(sum(t) AS DOUBLE) / CAST(NULLIF(count(t), 0) AS DOUBLE) AS avg_order_value "
                       "FROM (SELECT order_number, sum(sales_amount) AS t FROM order_lines GROUP BY order_number)")
AVG_CUSTOMER_REVENUE_SQL = ("SELECT CAST(sum(t) AS DOUBLE) / CAST(NULLIF(count(t), 0) AS DOUBLE) AS avg_revenue "
                            "FROM (SELECT customer_key, sum(sales_amount) AS t FROM order_lines "
                            "GROUP BY customer_key)")
AVG_ORDER_FREQUENCY_SQL = ("SELECT CAST(sum(f) AS DOUBLE) / CAST(NULLIF(count(f), 0) AS DOUBLE) AS avg_orders "
                           "FROM (SELECT customer_key, count(DISTINCT order_number) AS f FROM order_lines "
                           "GROUP BY customer_key)")
TOP_CATEGORY_SQL = (f"WITH {REPAIRED_CATALOG_CTE} SELECT c.category, "
                    "CAST(sum(l.sales_amount) AS DECIMAL(29,4)) AS revenue FROM order_lines l "
                    "LEFT JOIN repaired_catalog c ON l.product_key = c.product_key GROUP BY c.category "
                    "ORDER BY revenue DESC NULLS LAST, c.category ASC NULLS FIRST LIMIT 1")
REPEAT_CUSTOMERS_BY_LINES_SQL = ("SELECT CAST(count(*) AS BIGINT) AS customers FROM (SELECT customer_key "
                                 "FROM order_lines WHERE customer_key IS NOT NULL GROUP BY customer_key "
                                 "HAVING count(order_number) > 1)")
AVG_SHIPPING_DAYS_SQL = ("SELECT CAST(sum(d) // NULLIF(count(d), 0) AS BIGINT) AS avg_days FROM "
                         "(SELECT date_diff('day', order_date, ship_date) AS d FROM order_lines)")
AVG_DUE_DAYS_SQL = ("SELECT CAST(sum(d) // NULLIF(count(d), 0) AS BIGINT) AS avg_days FROM "
                    "(SELECT date_diff('day', order_date, due_date) AS d FROM order_lines)")
ON_TIME_PERCENTAGE_SQL = ("SELECT CAST(count(CASE WHEN ship_date <= due_date THEN 1 END) * 100 "
                          "// NULLIF(count(*), 0) AS BIGINT) AS on_time_pct FROM order_lines")


def _scalar(sql: str) -> str:
    return f"({sql})"


KPI_SNAPSHOT_SQL = (
    "SELECT "
    f"(SELECT customers FROM {_scalar(TOTAL_CUSTOMERS_SQL)}) AS customers, "
    f"(SELECT cities FROM {_scalar(TOTAL_CITIES_SQL)}) AS cities, "
    f"(SELECT products FROM {_scalar(TOTAL_PRODUCTS_SOLD_SQL)}) AS products, "
    f"(SELECT categories FROM ({TOTAL_CATEGORIES_SOLD_SQL})) AS categories, "
    f"(SELECT subcategories FROM ({TOTAL_SUBCATEGORIES_SOLD_SQL})) AS subcategories, "
    f"(SELECT orders FROM {_scalar(TOTAL_ORDERS_SQL)}) AS orders, "
    f"(SELECT revenue FROM {_scalar(TOTAL_REVENUE_SQL)}) AS revenue, "
    f"(SELECT avg_order_value FROM {_scalar(AVG_ORDER_VALUE_SQL)}) AS avg_order_value, "
    f"(SELECT avg_revenue FROM {_scalar(AVG_CUSTOMER_REVENUE_SQL)}) AS avg_customer_revenue, "
    f"(SELECT avg_orders FROM {_scalar(AVG_ORDER_FREQUENCY_SQL)}) AS avg_order_frequency, "
    f"(SELECT customers FROM {_scalar(REPEAT_CUSTOMERS_BY_LINES_SQL)}) AS repeat_customers, "
    f"(SELECT avg_days FROM {_scalar(AVG_SHIPPING_DAYS_SQL)}) AS avg_shipping_days, "
    f"(SELECT avg_days FROM {_scalar(AVG_DUE_DAYS_SQL)}) AS avg_due_days, "
    f"(SELECT on_time_pct FROM {_scalar(ON_TIME_PERCENTAGE_SQL)}) AS on_time_pct")
