"""Customer analyses: rankings, revenue bands, buyer types and lifetime value.

Lines are first aggregated per customer key (partial aggregation keeps a
customer holding a third of all lines at one row per task); shopper attributes
are joined onto those per-customer rows, never onto the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import day_diff, pct_of
from shoplens.functions.partitions import partitions_for
from shoplens.functions.percentiles import exact_percentiles
from shoplens.operators.base import AMOUNT, numbered_levels, top_n, with_shoppers
from shoplens.operators.prepare import REPAIRED_CATALOG_CTE, SHOPPER_ATTRIBUTES_CTE, product_attributes, shopper_attributes

# Fractions of single line amounts that separate the revenue bands.
BAND_FRACTIONS = (0.25, 0.75)


def customer_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per customer key; the NULL key is one group."""
    return lines.groupBy("customer_key").agg(F.sum(AMOUNT).alias("revenue"))


def _ranked_customers(lines: DataFrame, shoppers: DataFrame, n: int, descending: bool) -> DataFrame:
    ranked = top_n(customer_revenue(lines), n, "revenue", "customer_key", descending=descending)
    # Names are looked up for the n ranked keys only: the broadcast side is
    # bounded by n, whatever the number of shoppers.
    names = (shopper_attributes(shoppers).select("customer_key", "full_name")
             .join(F.broadcast(ranked.select("customer_key")), on="customer_key", how="left_semi"))
    return (ranked.join(names, on="customer_key", how="left")
            .select("customer_key", "full_name", F.col("revenue").cast("decimal(29,4)").alias("revenue")))


def top_customers(lines: DataFrame, shoppers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer groups with the highest revenue, with their names."""
    return _ranked_customers(lines, shoppers, n, descending=True)


def bottom_customers(lines: DataFrame, shoppers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer groups with the lowest revenue (NULL lowest) that ordered."""
    return _ranked_customers(lines, shoppers, n, descending=False)


def revenue_by_gender(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue per gender text, rounded to cents; NULL for unknown shoppers."""
    return (with_shoppers(customer_revenue(lines), shoppers, ["gender"])
            .groupBy("gender").agg(F.round(F.sum("revenue"), 2).cast("decimal(28,2)").alias("revenue")))


def revenue_by_city(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue per city text; NULL for unknown shoppers or a NULL city."""
    return (with_shoppers(customer_revenue(lines), shoppers, ["city"])
            .groupBy("city").agg(F.sum("revenue").cast("decimal(29,4)").alias("revenue")))


def band_cut_points(lines: DataFrame) -> tuple[float | None, float | None]:
    """p25 and p75 of single line amounts, exact, rounded to 6 places."""
    p25, p75 = exact_percentiles(lines, AMOUNT, list(BAND_FRACTIONS))
    return p25, p75


def revenue_band(total: Column, p25: float | None, p75: float | None, otherwise: str | None = None) -> Column:
    """High above p75, Medium from p25 to p75 inclusive, Low below p25."""
    lo, hi = F.lit(p25).cast("double"), F.lit(p75).cast("double")
    band = (F.when(total > hi, F.lit("High Revenue"))
            .when((total >= lo) & (total <= hi), F.lit("Medium Revenue"))
            .when(total < lo, F.lit("Low Revenue")))
    return band.otherwise(F.lit(otherwise)) if otherwise is not None else band


def customer_revenue_bands(lines: DataFrame, cuts: tuple | None = None) -> DataFrame:
    """Each customer group's revenue banded by quartiles of line amounts.

    Cuts are of lines, totals of customers; a NULL total gets a NULL band.
    """
    p25, p75 = cuts or band_cut_points(lines)
    totals = customer_revenue(lines)
    return totals.select("customer_key", F.col("revenue").cast("decimal(29,4)").alias("revenue"),
                         revenue_band(F.col("revenue"), p25, p75).alias("revenue_segment"))


def buyer_type_pairs(lines: DataFrame) -> DataFrame:
    """(customer, amount) pairs split into repeat and one-time buyers.

    A pair repeats when it has more than one line with an order number. buyers
    counts pairs with a customer key; revenue adds each pair's amount once.
    """
    pairs = lines.groupBy("customer_key", AMOUNT).agg(F.count("order_number").alias("n"))
    typed = pairs.withColumn("buyer_type", F.when(F.col("n") > 1, F.lit("Repeat Buyer"))
                             .otherwise(F.lit("One-Time Buyer")))
    return typed.groupBy("buyer_type").agg(F.count("customer_key").alias("buyers"),
                                           F.sum(AMOUNT).cast("decimal(29,4)").alias("revenue"))


def customer_lifetime_value(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue to date and days from recorded first purchase to the last order."""
    per = lines.groupBy("customer_key").agg(F.sum(AMOUNT).alias("clv"), F.max("order_date").alias("last"))
    return (with_shoppers(per, shoppers, ["first_purchase_date"])
            .select("customer_key", F.col("clv").cast("decimal(29,4)").alias("clv"),
                    day_diff("last", "first_purchase_date").alias("tenure_days")))


def product_band_revenue(lines: DataFrame, catalog: DataFrame, cuts: tuple | None = None) -> DataFrame:
    """Revenue per (product name, band), banding each customer's spend per name.

    Keys sharing a name merge. A number stands for each name, so lines can be
    summed per (customer, name) in one narrow shuffle. Few lines repeat such a
    pair, so they are dealt out before they are summed. A NULL pair total falls
    in the Low band.
    """
    p25, p75 = cuts or band_cut_points(lines)
    names = numbered_levels(product_attributes(catalog).select("product_key", "product_name"), "product_key", ["product_name"])
    named = lines.select("customer_key", "product_key", AMOUNT).join(names.select("product_key", "_level1"), "product_key", "left")
    pairs = (named.select("customer_key", "_level1", AMOUNT).repartition(partitions_for(lines), "customer_key", "_level1")
             .groupBy("customer_key", "_level1").agg(F.sum(AMOUNT).alias("total")))
    banded = pairs.withColumn("revenue_segment", revenue_band(F.col("total"), p25, p75, otherwise="Low Revenue"))
    bands = banded.groupBy("_level1", "revenue_segment").agg(F.sum("total").cast("decimal(29,4)").alias("revenue"))
    return (bands.join(names.where(F.col("_level1").isNotNull()).select("_level1", "product_name").distinct(), "_level1", "left")
            .select("product_name", "revenue_segment", "revenue"))


def repeat_buyer_summary(lines: DataFrame, basis: str = "orders") -> DataFrame:
    """Customers who bought more than once against those who bought once.

    ``basis='orders'`` counts distinct orders per customer; ``basis='lines'``
    counts lines with an order number, the stricter reading under which one
    two-line order already makes a repeat buyer. The share is taken over the
    at most two result rows.
    """
    measure = F.countDistinct("order_number") if basis == "orders" else F.count("order_number")
    per = (lines.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
           .agg(measure.alias("orders"), F.sum(AMOUNT).alias("revenue")))
    typed = per.withColumn("buyer_type", F.when(F.col("orders") > 1, F.lit("Repeat Buyer"))
                           .otherwise(F.lit("One-Time Buyer")))
    groups = typed.groupBy("buyer_type").agg(F.count(F.lit(1)).alias("customers"),
                                             F.sum("revenue").cast("decimal(29,4)").alias("revenue"))
    everyone = F.sum("customers").over(Window.partitionBy())
    return groups.select("buyer_type", "customers", pct_of(F.col("customers"), everyone).alias("pct_of_customers"),
                         "revenue")


def customer_distribution(lines: DataFrame, shoppers: DataFrame, by: str = "gender") -> DataFrame:
    """Ordering customers per value of a shopper attribute, with their share.

    Unknown customers and NULL values form one NULL group.
    """
    buyers = lines.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    groups = with_shoppers(buyers, shoppers, [by]).groupBy(by).agg(F.count(F.lit(1)).alias("customers"))
    everyone = F.sum("customers").over(Window.partitionBy())
    return groups.select(by, "customers", pct_of(F.col("customers"), everyone).alias("pct_of_customers"))


def customer_gender_distribution(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Ordering customers per gender text, with their share of all of them."""
    return customer_distribution(lines, shoppers, "gender")


# DuckDB statements of the same results.

_CUSTOMER_REVENUE = "SELECT customer_key, sum(sales_amount) AS revenue FROM order_lines GROUP BY customer_key"

TOP_CUSTOMERS_SQL = (f"WITH {SHOPPER_ATTRIBUTES_CTE}, t AS ({_CUSTOMER_REVENUE}) SELECT t.customer_key, s.full_name, "
                     "CAST(t.revenue AS DECIMAL(29,4)) AS revenue FROM t LEFT JOIN shopper_attrs s "
                     "ON t.customer_key = s.customer_key "
                     "ORDER BY t.revenue DESC NULLS LAST, t.customer_key ASC NULLS FIRST LIMIT 10")
BOTTOM_CUSTOMERS_SQL = (f"WITH {SHOPPER_ATTRIBUTES_CTE}, t AS ({_CUSTOMER_REVENUE}) SELECT t.customer_key, "
                        "s.full_name, CAST(t.revenue AS DECIMAL(29,4)) AS revenue FROM t LEFT JOIN shopper_attrs s "
                        "ON t.customer_key = s.customer_key "
                        "ORDER BY t.revenue ASC NULLS FIRST, t.customer_key ASC NULLS FIRST LIMIT 10")
REVENUE_BY_GENDER_SQL = (f"WITH {SHOPPER_ATTRIBUTES_CTE} SELECT s.gender, "
                         "CAST(round(sum(l.sales_amount), 2) AS DECIMAL(28,2)) AS revenue FROM order_lines l "
                         "LEFT JOIN shopper_attrs s ON l.customer_key = s.customer_key GROUP BY s.gender")
REVENUE_BY_CITY_SQL = (f"WITH {SHOPPER_ATTRIBUTES_CTE} SELECT s.city, "
                       "CAST(sum(l.sales_amount) AS DECIMAL(29,4)) AS revenue FROM order_lines l "
                       "LEFT JOIN shopper_attrs s ON l.customer_key = s.customer_key GROUP BY s.city")

BAND_CUTS_CTE = ("band_cuts AS (SELECT round(quantile_cont(CAST(sales_amount AS DOUBLE), 0.25), 6) AS p25, "
                 "round(quantile_cont(CAST(sales_amount AS DOUBLE), 0.75), 6) AS p75 FROM order_lines)")

CUSTOMER_REVENUE_BANDS_SQL = (
    f"WITH {BAND_CUTS_CTE}, t AS ({_CUSTOMER_REVENUE}) SELECT t.customer_key, "
    "CAST(t.revenue AS DECIMAL(29,4)) AS revenue, CASE WHEN t.revenue > c.p75 THEN 'High Revenue' "
    "WHEN t.revenue BETWEEN c.p25 AND c.p75 THEN 'Medium Revenue' WHEN t.revenue < c.p25 THEN 'Low Revenue' "
    "END AS revenue_segment FROM t, band_cuts c")

BUYER_TYPE_PAIRS_SQL = (
    "SELECT buyer_type, CAST(count(customer_key) AS BIGINT) AS buyers, "
    "CAST(sum(sales_amount) AS DECIMAL(29,4)) AS revenue FROM (SELECT customer_key, sales_amount, "
    "CASE WHEN count(order_number) > 1 THEN 'Repeat Buyer' ELSE 'One-Time Buyer' END AS buyer_type "
    "FROM order_lines GROUP BY customer_key, sales_amount) GROUP BY buyer_type")

CUSTOMER_LIFETIME_VALUE_SQL = (
    f"WITH {SHOPPER_ATTRIBUTES_CTE}, t AS (SELECT customer_key, sum(sales_amount) AS clv, max(order_date) AS last "
    "FROM order_lines GROUP BY customer_key) SELECT t.customer_key, CAST(t.clv AS DECIMAL(29,4)) AS clv, "
    "CAST(date_diff('day', s.first_purchase_date, t.last) AS INTEGER) AS tenure_days FROM t "
    "LEFT JOIN shopper_attrs s ON t.customer_key = s.customer_key")

PRODUCT_BAND_REVENUE_SQL = (
    f"WITH {REPAIRED_CATALOG_CTE}, {BAND_CUTS_CTE}, pairs AS (SELECT l.customer_key, c.product_name, "
    "sum(l.sales_amount) AS total FROM order_lines l LEFT JOIN repaired_catalog c ON l.product_key = c.product_key "
    "GROUP BY l.customer_key, c.product_name), banded AS (SELECT product_name, total, "
    "CASE WHEN total > b.p75 THEN 'High Revenue' WHEN total BETWEEN b.p25 AND b.p75 THEN 'Medium Revenue' "
    "ELSE 'Low Revenue' END AS revenue_segment FROM pairs, band_cuts b) "
    "SELECT product_name, revenue_segment, CAST(sum(total) AS DECIMAL(29,4)) AS revenue FROM banded "
    "GROUP BY product_name, revenue_segment")

REPEAT_BUYER_SUMMARY_SQL = (
    "WITH per AS (SELECT customer_key, count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue "
    "FROM order_lines WHERE customer_key IS NOT NULL GROUP BY customer_key), g AS (SELECT "
    "CASE WHEN orders > 1 THEN 'Repeat Buyer' ELSE 'One-Time Buyer' END AS buyer_type, count(*) AS customers, "
    "sum(revenue) AS revenue FROM per GROUP BY 1) SELECT buyer_type, CAST(customers AS BIGINT) AS customers, "
    "round(CAST(customers AS DOUBLE) * 100.0 / NULLIF(CAST(sum(customers) OVER () AS DOUBLE), 0), 2) "
    "AS pct_of_customers, CAST(revenue AS DECIMAL(29,4)) AS revenue FROM g")

CUSTOMER_GENDER_DISTRIBUTION_SQL = (
    f"WITH {SHOPPER_ATTRIBUTES_CTE}, b AS (SELECT DISTINCT customer_key FROM order_lines "
    "WHERE customer_key IS NOT NULL), g AS (SELECT s.gender, count(*) AS customers FROM b "
    "LEFT JOIN shopper_attrs s ON b.customer_key = s.customer_key GROUP BY s.gender) "
    "SELECT gender, CAST(customers AS BIGINT) AS customers, round(CAST(customers AS DOUBLE) * 100.0 / "
    "NULLIF(CAST(sum(customers) OVER () AS DOUBLE), 0), 2) AS pct_of_customers FROM g")
