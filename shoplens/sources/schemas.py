"""Declared schemas of the five input tables and of the derived sales table.

Every field is nullable so that the audits can see bad rows. Money is
DECIMAL(19,4) so that sums are exact and do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)

ORDER_LINES = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("order_number", T.StringType()),
    T.StructField("sales_amount", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

SHOPPERS = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("first_purchase_date", T.DateType()),
    T.StructField("city", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("status", T.StringType()),
])

DAY_CALENDAR = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("calendar_date", T.DateType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("month_short", T.StringType()),
    T.StructField("month_no", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

MONTHLY_BUDGET = T.StructType([
    T.StructField("budget_date", T.DateType()),
    T.StructField("budget", MONEY),
])

TABLES: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "shoppers": SHOPPERS,
    "catalog": CATALOG,
    "day_calendar": DAY_CALENDAR,
    "monthly_budget": MONTHLY_BUDGET,
}

# The seven business columns of an order line (all but the arrival time).
LINE_COLUMNS = [f.name for f in ORDER_LINES.fields if f.name != "loaded_at"]
ALL_LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]

# Shopper and product attributes carried onto every sales line.
SHOPPER_ATTRIBUTES = ["full_name", "gender", "city", "first_purchase_date"]
PRODUCT_ATTRIBUTES = ["item_code", "product_name", "category", "sub_category", "model_name", "status"]

SALES_COLUMNS = LINE_COLUMNS + SHOPPER_ATTRIBUTES + PRODUCT_ATTRIBUTES

# Product columns whose missing values are replaced during repair.
REPAIRED_PRODUCT_COLUMNS = ["sub_category", "category", "model_name"]
