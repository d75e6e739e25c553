"""Repairing the catalog and building the denormalized sales table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import OTHERS, is_missing, repaired
from shoplens.operators.quality import flag_lines
from shoplens.sources.schemas import (
    ALL_LINE_COLUMNS,
    LINE_COLUMNS,
    REPAIRED_PRODUCT_COLUMNS,
    SALES_COLUMNS,
    SHOPPER_ATTRIBUTES,
)


def repair_catalog(catalog: DataFrame, value: str = OTHERS) -> DataFrame:
    """Replace missing sub-category, category and model name with ``value``.

    Each column is repaired on its own; a value is missing when it is NULL or
    its text is ``null`` in any case with trailing blanks. All other values,
    and status with its NULLs, are kept exactly. Repairing twice is a no-op.
    """
    return catalog.select(*[repaired(c, value) if c in REPAIRED_PRODUCT_COLUMNS else F.col(c)
                            for c in catalog.columns])


def repair_shoppers(shoppers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per customer with one spelling per city and gender and the true first purchase date.

    Trailing blanks go, missing values become ``Others``, and every spelling of
    a city that differs only in case becomes the one that most customers have
    (ties: the first by code point). The first purchase is the earlier of the
    recorded date and the first order line. Repairing twice is a no-op.
    """
    gender, city = (F.when(is_missing(c), F.lit(OTHERS)).otherwise(F.rtrim(c)) for c in ("gender", "city"))
    code = F.lower(gender)
    gender = F.when(code.isin("f", "female"), F.lit("Female")).when(code.isin("m", "male"), F.lit("Male")).otherwise(gender)
    people = shoppers.select("customer_key", "first_name", "last_name", "full_name", gender.alias("gender"), city.alias("written"),
                             F.lower(city).alias("lower_city"), "first_purchase_date").distinct()
    spellings = people.groupBy("lower_city", "written").agg(F.count("*").alias("n")).groupBy("lower_city").agg(
        F.min(F.struct(-F.col("n"), "written"))["written"].alias("city"))
    ordered = lines.groupBy("customer_key").agg(F.min("order_date").alias("first_ordered"))
    return people.join(spellings, "lower_city").join(ordered, "customer_key", "left").select(
        "customer_key", "first_name", "last_name", "full_name", "gender", "city",
        F.least("first_purchase_date", "first_ordered").alias("first_purchase_date"))


def shopper_attributes(shoppers: DataFrame, *more: str) -> DataFrame:
    """One row per customer key with the attributes carried onto sales lines.

    Rows repeating a key are identical copies, so the distinct rows are one
    per customer. Distinct runs as a hash aggregation with map-side
    combining, and leaves the result partitioned by its columns.
    """
    return shoppers.select("customer_key", *SHOPPER_ATTRIBUTES, *more).distinct()


def product_attributes(catalog: DataFrame) -> DataFrame:
    """The repaired catalog, one row per product key."""
    return repair_catalog(catalog)


def build_sales(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame, *more: str, keep: Iterable[str] = ()) -> DataFrame:
    """Every order line with its shopper and repaired product attributes.

    Left joins keep lines whose key is NULL or unknown, with NULL attributes.
    The row count equals the order lines'. The catalog is a small dimension;
    shoppers grow with the business, so the join strategy is left to adaptive
    execution, which broadcasts while the side is small and splits hot
    customer keys when it is not. Lines meet their customers first, while they
    are narrow, so product texts are never shuffled. ``more`` names further
    columns of ``shoppers`` to carry onto the lines, ``keep`` further columns
    that the lines have.
    """
    products = product_attributes(catalog)
    customers = shopper_attributes(shoppers, *more)
    return (lines.select(*LINE_COLUMNS, *keep)
            .join(customers, on="customer_key", how="left")
            .join(products, on="product_key", how="left")
            .select(*SALES_COLUMNS, *more, *keep))


def collapse_resent_lines(lines: DataFrame) -> DataFrame:
    """One row per set of copies (equal in the seven business columns).

    NULL equals NULL and text compares exactly; the kept arrival time is the
    earliest among the copies.
    """
    return lines.groupBy(*LINE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at")).select(*ALL_LINE_COLUMNS)


# Rules in the order they are tested; the first that holds names the reason.
REJECT_RULES = ["null_field", "sentinel_order_number", "orphan_customer", "orphan_product",
                "non_positive_amount", "date_order"]


def label_order_lines(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every order line with ``reject_reason``: its first broken rule, or NULL."""
    flags = flag_lines(lines, shoppers, catalog)
    reason = F.lit(None).cast("string")
    for rule in reversed(REJECT_RULES):
        reason = F.when(F.col(rule), F.lit(rule)).otherwise(reason)
    return flags.select(*ALL_LINE_COLUMNS, reason.alias("reject_reason"))


# DuckDB statements of the same results.

REPAIRED_CATALOG_CTE = (
    "repaired_catalog AS (SELECT product_key, item_code, product_name, "
    + ", ".join(f"CASE WHEN {c} IS NULL OR lower(rtrim({c})) = 'null' THEN 'Others' ELSE {c} END AS {c}"
                for c in ["sub_category", "category", "model_name"])
    + ", status FROM catalog)")

SHOPPER_ATTRIBUTES_CTE = ("shopper_attrs AS (SELECT DISTINCT customer_key, full_name, gender, city, "
                          "first_purchase_date FROM shoppers)")

REPAIR_CATALOG_SQL = (f"WITH {REPAIRED_CATALOG_CTE} SELECT product_key, item_code, product_name, sub_category, "
                      "category, model_name, status FROM repaired_catalog")

REPAIR_SHOPPERS_SQL = (
    "WITH p AS (SELECT DISTINCT customer_key, first_name, last_name, full_name, CASE WHEN gender IS NULL OR lower(rtrim(gender)) = 'null' "
    "THEN 'Others' WHEN lower(rtrim(gender)) IN ('f', 'female') THEN 'Female' WHEN lower(rtrim(gender)) IN ('m', 'male') THEN 'Male' "
    "ELSE rtrim(gender) END AS gender, CASE WHEN city IS NULL OR lower(rtrim(city)) = 'null' THEN 'Others' ELSE rtrim(city) END AS written, "
    "first_purchase_date FROM shoppers), n AS (SELECT written, count(*) AS n FROM p GROUP BY 1), "
    "s AS (SELECT lower(written) AS low, first(written ORDER BY n DESC, written) AS city FROM n GROUP BY 1), "
    "o AS (SELECT customer_key, min(order_date) AS first_ordered FROM order_lines GROUP BY 1) "
    "SELECT p.customer_key, first_name, last_name, full_name, gender, city, least(first_purchase_date, first_ordered) AS first_purchase_date "
    "FROM p JOIN s ON lower(written) = low LEFT JOIN o ON p.customer_key = o.customer_key")

BUILD_SALES_LINES_SQL = (
    f"WITH {REPAIRED_CATALOG_CTE}, {SHOPPER_ATTRIBUTES_CTE} "
    "SELECT l.product_key, l.order_date, l.due_date, l.ship_date, l.customer_key, l.order_number, "
    "l.sales_amount, s.full_name, s.gender, s.city, s.first_purchase_date, c.item_code, c.product_name, "
    "c.category, c.sub_category, c.model_name, c.status FROM order_lines l "
    "LEFT JOIN shopper_attrs s ON l.customer_key = s.customer_key "
    "LEFT JOIN repaired_catalog c ON l.product_key = c.product_key")

COLLAPSE_RESENT_LINES_SQL = (
    "SELECT product_key, order_date, due_date, ship_date, customer_key, order_number, sales_amount, "
    "min(loaded_at) AS loaded_at FROM order_lines "
    "GROUP BY product_key, order_date, due_date, ship_date, customer_key, order_number, sales_amount")

QUARANTINE_ORDER_LINES_SQL = (
    "SELECT product_key, order_date, due_date, ship_date, customer_key, order_number, sales_amount, loaded_at, "
    "CASE WHEN product_key IS NULL OR order_date IS NULL OR due_date IS NULL OR ship_date IS NULL "
    "OR customer_key IS NULL OR order_number IS NULL OR sales_amount IS NULL THEN 'null_field' "
    "WHEN lower(rtrim(order_number)) = 'null' THEN 'sentinel_order_number' "
    "WHEN NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_key = l.customer_key) THEN 'orphan_customer' "
    "WHEN NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_key = l.product_key) THEN 'orphan_product' "
    "WHEN sales_amount <= 0 THEN 'non_positive_amount' "
    "WHEN ship_date < order_date OR due_date < order_date OR due_date < ship_date THEN 'date_order' "
    "END AS reject_reason FROM order_lines l")

