"""A version of the sales table without names, real keys or rare customer attributes."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.prepare import BUILD_SALES_LINES_SQL, build_sales
from shoplens.sources.schemas import PRODUCT_ATTRIBUTES

# SHA-256 works on blocks of this many bytes.
HASH_BLOCK = 64
PUBLISHED_COLUMNS = ["product_key", "order_date", "due_date", "ship_date", "customer_code", "order_code", "sales_amount",
                     "gender", "city", *PRODUCT_ATTRIBUTES]


def secret_code(secret: str, lines: DataFrame):
    """A function from a kind and a column to the column's codes: HMAC-SHA256 of ``<kind>:<value>`` under ``secret``.

    The key comes from a one-row table, not from literals, so that neither
    plans nor event logs show it.
    """
    key = hashlib.sha256(secret.encode("utf-8", "surrogatepass")).digest().ljust(HASH_BLOCK, b"\0")
    pads = lines.sparkSession.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))],
                                              "inner binary, outer binary")
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()

    def code(kind: str, column: str) -> Column:
        message = F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return code


def hide_rare_shoppers(lines: DataFrame, shoppers: DataFrame, min_customers: int) -> DataFrame:
    """Shoppers whose gender and city are NULL unless ``min_customers`` customers with orders share both."""
    people = shoppers.select("customer_key", "gender", "city").distinct()
    buyers = people.join(lines.select("customer_key").distinct(), "customer_key", "left_semi")
    common = (buyers.groupBy("gender", "city").agg(F.count("*").alias("customers")).where(F.col("customers") >= min_customers)
              .select(F.col("gender").alias("common_gender"), F.col("city").alias("common_city"), F.lit(True).alias("common")))
    same = F.col("gender").eqNullSafe(F.col("common_gender")) & F.col("city").eqNullSafe(F.col("common_city"))
    return people.join(common, same, "left").select(
        "customer_key", *(F.when(F.col("common"), F.col(name)).alias(name) for name in ("gender", "city")))


def published_sales(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame, secret: str, min_customers: int = 10) -> DataFrame:
    """Every row of the sales table with codes for customers and orders, and no attribute that few customers share.

    Equal keys get equal codes under one ``secret``; NULL stays NULL. Rows,
    revenue and the numbers of orders and customers are those of the sales table.
    """
    hidden = hide_rare_shoppers(lines, shoppers, min_customers).select(
        "*", F.lit(None).cast("string").alias("full_name"), F.lit(None).cast("date").alias("first_purchase_date"))
    code = secret_code(secret, lines)
    return build_sales(lines, hidden, catalog).select(
        "*", code("customer", "customer_key").alias("customer_code"), code("order", "order_number").alias("order_code")).select(*PUBLISHED_COLUMNS)


# DuckDB statement of all columns but the codes.

UNCODED_SALES_SQL = (
    f"WITH s AS ({BUILD_SALES_LINES_SQL}), common AS (SELECT gender, city, count(DISTINCT customer_key) >= 10 AS common FROM s GROUP BY 1, 2) "
    "SELECT product_key, order_date, due_date, ship_date, sales_amount, CASE WHEN common THEN s.gender END AS gender, "
    "CASE WHEN common THEN s.city END AS city, item_code, product_name, category, sub_category, model_name, status "
    "FROM s JOIN common g ON s.gender IS NOT DISTINCT FROM g.gender AND s.city IS NOT DISTINCT FROM g.city")
