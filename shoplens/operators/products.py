"""Product analyses: rankings, shares, category and model breakdowns, lifecycle.

Lines are aggregated per product key (and month where needed) before the
repaired catalog is joined; the catalog is a bounded dimension and the join
input is one row per key, so every breakdown after it works on small data.
Shares of all revenue use the total as a scalar subquery, computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import day_diff, pct_of, year_month
from shoplens.operators.base import AMOUNT, distinct_by_level, per_product, top_n, total_revenue_scalar, with_products
from shoplens.operators.prepare import REPAIRED_CATALOG_CTE, product_attributes

REV = "decimal(29,4)"


def _ranked_products(lines: DataFrame, catalog: DataFrame, n: int, descending: bool) -> DataFrame:
    totals = per_product(lines).select("product_key", "revenue")
    ranked = top_n(totals, n, "revenue", "product_key", descending=descending)
    named = with_products(ranked, catalog, ["product_name"])
    return named.select("product_key", "product_name", F.col("revenue").cast(REV).alias("revenue"),
                        pct_of(F.col("revenue"), total_revenue_scalar(lines)).alias("pct_of_total"))


def top_products_share(lines: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product groups with their share of all revenue."""
    return _ranked_products(lines, catalog, n, descending=True)


def bottom_products_share(lines: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` worst-selling product groups that sold, with their share."""
    return _ranked_products(lines, catalog, n, descending=False)


def revenue_by(lines: DataFrame, catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Revenue per repaired catalog attribute(s); NULL for unknown products."""
    per_key = per_product(lines).select("product_key", "revenue")
    return (with_products(per_key, catalog, columns).groupBy(*columns)
            .agg(F.sum("revenue").cast(REV).alias("revenue")))


def revenue_by_category(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return revenue_by(lines, catalog, ["category"])


def model_revenue_by_category(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return revenue_by(lines, catalog, ["category", "model_name"])


def revenue_by_status(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Status is not repaired: NULL status and unknown products share a group."""
    return revenue_by(lines, catalog, ["status"])


def revenue_share(lines: DataFrame, catalog: DataFrame, column: str) -> DataFrame:
    """Revenue per attribute with its share of all revenue.

    The groups cover every line, so the total is summed over the few result
    rows instead of scanning the lines again.
    """
    groups = revenue_by(lines, catalog, [column])
    total = F.sum("revenue").over(Window.partitionBy())
    return groups.select(column, "revenue", pct_of(F.col("revenue"), total).alias("pct_of_total"))


def category_revenue_share(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return revenue_share(lines, catalog, "category")


def status_revenue_share(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return revenue_share(lines, catalog, "status")


def top_models(lines: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` models with the highest revenue, ranked after rounding to cents."""
    rounded = (revenue_by(lines, catalog, ["model_name"])
               .select("model_name", F.round("revenue", 2).cast("decimal(28,2)").alias("revenue")))
    return top_n(rounded, n, "revenue", "model_name")


def product_lifecycle(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """First and last sale per product name (keys sharing a name merge)."""
    per_key = per_product(lines).select("product_key", "first_sold", "last_sold")
    per_name = (with_products(per_key, catalog, ["product_name"]).groupBy("product_name")
                .agg(F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold")))
    return per_name.withColumn("lifecycle_days", day_diff("last_sold", "first_sold"))


def product_monthly_revenue(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per product key and 'yyyy-MM' order month, with the product name."""
    per_key = per_product(lines, year_month("order_date").alias("year_month")).select(
        "product_key", "year_month", "revenue")
    return with_products(per_key, catalog, ["product_name"]).select(
        "product_name", "product_key", "year_month", F.col("revenue").cast(REV).alias("revenue"))


def category_monthly_revenue(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per repaired category and 'yyyy-MM' order month."""
    per_key = per_product(lines, year_month("order_date").alias("year_month")).select(
        "product_key", "year_month", "revenue")
    return (with_products(per_key, catalog, ["category"]).groupBy("category", "year_month")
            .agg(F.sum("revenue").cast(REV).alias("revenue")))


def product_line_volume(lines: DataFrame) -> DataFrame:
    """Lines with an order number per product key, NULL and unknown keys included."""
    return lines.groupBy("product_key").agg(F.count("order_number").alias("order_lines"))


def category_coverage(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products and sold products per repaired catalog category."""
    sold = lines.select("product_key").distinct().withColumn("sold_key", F.col("product_key"))
    products = product_attributes(catalog).select("product_key", "category")
    joined = products.join(sold, on="product_key", how="left")
    groups = joined.groupBy("category").agg(F.countDistinct("product_key").alias("products"),
                                           F.countDistinct("sold_key").alias("products_sold"))
    return groups.withColumn("has_sales", F.col("products_sold") > 0)


def product_scorecard(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per catalog product, sold or not, with sales, share and dates."""
    per_key = per_product(lines).select("product_key", F.col("rows").alias("order_lines"), "revenue",
                                        "first_sold", "last_sold")
    products = product_attributes(catalog).select("product_key", "product_name", "category", "status")
    joined = products.join(per_key, on="product_key", how="left")
    return joined.select(
        "product_key", "product_name", "category", "status",
        F.coalesce(F.col("order_lines"), F.lit(0)).cast("bigint").alias("order_lines"),
        F.col("revenue").cast(REV).alias("revenue"),
        pct_of(F.col("revenue"), total_revenue_scalar(lines)).alias("pct_of_total"),
        "first_sold", "last_sold")


DRILL_LEVELS = ["category", "sub_category", "model_name"]


def category_drill_down(lines: DataFrame, catalog: DataFrame, where=None,
                        levels: list[str] | None = None) -> DataFrame:
    """Subtotals along category > sub-category > model, with a grouping id.

    grouping_id 0 is per model, 1 per sub-category, 3 per category and 7 the
    grand total. Revenue rolls up from one row per product. Distinct orders
    and customers are counted from the distinct (product, order) and
    (product, customer) pairs, each pair once for all levels. The three small
    results are matched on the level and its (possibly NULL) keys.

    ``where`` (a Column over order-line columns) slices the lines first, as a
    dashboard slicer does; ``levels`` replaces the catalog hierarchy.
    """
    levels = levels or DRILL_LEVELS
    if where is not None:
        lines = lines.where(where)

    def counted(column: str, name: str) -> DataFrame:
        pairs = lines.select("product_key", column).distinct()
        return distinct_by_level(pairs, column, product_attributes(catalog), "product_key", levels, name)

    revenue = (with_products(per_product(lines).select("product_key", "revenue"), catalog, levels).rollup(*levels)
               .agg(F.grouping_id().cast("bigint").alias("grouping_id"), F.sum("revenue").cast(REV).alias("revenue")))
    orders = counted("order_number", "orders")
    buyers = counted("customer_key", "customers")

    def same_level(left: DataFrame, right: DataFrame) -> list:
        return [left["grouping_id"] == right["grouping_id"]] + [left[c].eqNullSafe(right[c]) for c in levels]

    joined = revenue.join(orders, on=same_level(revenue, orders), how="left")
    joined = joined.select(*[revenue[c] for c in levels], revenue["grouping_id"], "revenue", "orders")
    result = joined.join(buyers, on=same_level(joined, buyers), how="left")
    return result.select(*[joined[c] for c in levels], joined["grouping_id"], "revenue",
                         F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
                         F.coalesce(F.col("customers"), F.lit(0)).alias("customers"))


def product_repeat_rate(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product, its buyers and the buyers who bought it in more than one order.

    Tells lines that customers come back for from one-off buys. Orders are
    distinct order numbers; lines without a customer are left out. Distinct
    (product, customer, order) triples are formed first (map-side), then
    counted per (product, customer) and per product, so a product or customer
    holding a third of all lines is spread over tasks by the other keys.
    """
    bought = (lines.where(F.col("customer_key").isNotNull())
              .groupBy("product_key", "customer_key").agg(F.countDistinct("order_number").alias("orders")))
    per = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("buyers"),
                                            F.count_if(F.col("orders") > 1).alias("repeat_buyers"))
    named = with_products(per, catalog, ["product_name"])
    return named.select("product_key", "product_name", "buyers", "repeat_buyers",
                        pct_of(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_pct"))


# DuckDB statements of the same results.

_JOINED = "order_lines l LEFT JOIN repaired_catalog c ON l.product_key = c.product_key"


def _rank_sql(direction: str) -> str:
    order = "DESC NULLS LAST" if direction == "desc" else "ASC NULLS FIRST"
    return (f"WITH {REPAIRED_CATALOG_CTE}, t AS (SELECT product_key, sum(sales_amount) AS revenue FROM order_lines "
            "GROUP BY product_key) SELECT t.product_key, c.product_name, CAST(t.revenue AS DECIMAL(29,4)) AS revenue, "
            "round(CAST(t.revenue AS DOUBLE) * 100.0 / NULLIF(CAST((SELECT sum(sales_amount) FROM order_lines) "
            "AS DOUBLE), 0), 2) AS pct_of_total FROM t LEFT JOIN repaired_catalog c ON t.product_key = c.product_key "
            f"ORDER BY t.revenue {order}, t.product_key ASC NULLS FIRST LIMIT 10")


TOP_PRODUCTS_SHARE_SQL = _rank_sql("desc")
BOTTOM_PRODUCTS_SHARE_SQL = _rank_sql("asc")


def _by_sql(columns: list[str]) -> str:
    cols = ", ".join(f"c.{x}" for x in columns)
    return (f"WITH {REPAIRED_CATALOG_CTE} SELECT {cols}, CAST(sum(l.sales_amount) AS DECIMAL(29,4)) AS revenue "
            f"FROM {_JOINED} GROUP BY {cols}")


def _share_sql(column: str) -> str:
    return (f"WITH {REPAIRED_CATALOG_CTE}, g AS (SELECT c.{column} AS {column}, sum(l.sales_amount) AS revenue "
            f"FROM {_JOINED} GROUP BY c.{column}) SELECT {column}, CAST(revenue AS DECIMAL(29,4)) AS revenue, "
            "round(CAST(revenue AS DOUBLE) * 100.0 / NULLIF(CAST((SELECT sum(sales_amount) FROM order_lines) "
            "AS DOUBLE), 0), 2) AS pct_of_total FROM g")


REVENUE_BY_CATEGORY_SQL = _by_sql(["category"])
MODEL_REVENUE_BY_CATEGORY_SQL = _by_sql(["category", "model_name"])
REVENUE_BY_STATUS_SQL = _by_sql(["status"])
CATEGORY_REVENUE_SHARE_SQL = _share_sql("category")
STATUS_REVENUE_SHARE_SQL = _share_sql("status")
TOP_MODELS_SQL = (f"WITH {REPAIRED_CATALOG_CTE} SELECT c.model_name, "
                  "CAST(round(sum(l.sales_amount), 2) AS DECIMAL(28,2)) AS revenue "
                  f"FROM {_JOINED} GROUP BY c.model_name ORDER BY revenue DESC NULLS LAST, "
                  "c.model_name ASC NULLS FIRST LIMIT 10")
PRODUCT_LIFECYCLE_SQL = (f"WITH {REPAIRED_CATALOG_CTE} SELECT c.product_name, min(l.order_date) AS first_sold, "
                         "max(l.order_date) AS last_sold, CAST(date_diff('day', min(l.order_date), "
                         f"max(l.order_date)) AS INTEGER) AS lifecycle_days FROM {_JOINED} GROUP BY c.product_name")
PRODUCT_MONTHLY_REVENUE_SQL = (f"WITH {REPAIRED_CATALOG_CTE} SELECT c.product_name, l.product_key, "
                               "strftime(l.order_date, '%Y-%m') AS year_month, "
                               f"CAST(sum(l.sales_amount) AS DECIMAL(29,4)) AS revenue FROM {_JOINED} "
                               "GROUP BY c.product_name, l.product_key, strftime(l.order_date, '%Y-%m')")
CATEGORY_MONTHLY_REVENUE_SQL = (f"WITH {REPAIRED_CATALOG_CTE} SELECT c.category, "
                                "strftime(l.order_date, '%Y-%m') AS year_month, "
                                f"CAST(sum(l.sales_amount) AS DECIMAL(29,4)) AS revenue FROM {_JOINED} "
                                "GROUP BY c.category, strftime(l.order_date, '%Y-%m')")
PRODUCT_LINE_VOLUME_SQL = ("SELECT product_key, CAST(count(order_number) AS BIGINT) AS order_lines FROM order_lines "
                           "GROUP BY product_key")
CATEGORY_COVERAGE_SQL = (f"WITH {REPAIRED_CATALOG_CTE}, sold AS (SELECT DISTINCT product_key FROM order_lines) "
                         "SELECT c.category, CAST(count(DISTINCT c.product_key) AS BIGINT) AS products, "
                         "CAST(count(DISTINCT s.product_key) AS BIGINT) AS products_sold, "
                         "count(DISTINCT s.product_key) > 0 AS has_sales FROM repaired_catalog c "
                         "LEFT JOIN sold s ON c.product_key = s.product_key GROUP BY c.category")
PRODUCT_SCORECARD_SQL = (
    f"WITH {REPAIRED_CATALOG_CTE}, p AS (SELECT product_key, count(*) AS order_lines, sum(sales_amount) AS revenue, "
    "min(order_date) AS first_sold, max(order_date) AS last_sold FROM order_lines GROUP BY product_key) "
    "SELECT c.product_key, c.product_name, c.category, c.status, CAST(coalesce(p.order_lines, 0) AS BIGINT) "
    "AS order_lines, CAST(p.revenue AS DECIMAL(29,4)) AS revenue, round(CAST(p.revenue AS DOUBLE) * 100.0 / "
    "NULLIF(CAST((SELECT sum(sales_amount) FROM order_lines) AS DOUBLE), 0), 2) AS pct_of_total, "
    "p.first_sold, p.last_sold FROM repaired_catalog c LEFT JOIN p ON c.product_key = p.product_key")
CATEGORY_DRILL_DOWN_SQL = (
    f"WITH {REPAIRED_CATALOG_CTE} SELECT c.category, c.sub_category, c.model_name, "
    "CAST(grouping(c.category, c.sub_category, c.model_name) AS BIGINT) AS grouping_id, "
    "CAST(sum(l.sales_amount) AS DECIMAL(29,4)) AS revenue, CAST(count(DISTINCT l.order_number) AS BIGINT) AS orders, "
    f"CAST(count(DISTINCT l.customer_key) AS BIGINT) AS customers FROM {_JOINED} "
    "GROUP BY ROLLUP (c.category, c.sub_category, c.model_name)")
PRODUCT_REPEAT_RATE_SQL = (
    f"WITH {REPAIRED_CATALOG_CTE}, b AS (SELECT product_key, customer_key, count(DISTINCT order_number) AS o "
    "FROM order_lines WHERE customer_key IS NOT NULL GROUP BY 1, 2), p AS (SELECT product_key, count(*) AS buyers, "
    "count(CASE WHEN o > 1 THEN 1 END) AS repeat_buyers FROM b GROUP BY 1) "
    "SELECT p.product_key, c.product_name, CAST(p.buyers AS BIGINT) AS buyers, "
    "CAST(p.repeat_buyers AS BIGINT) AS repeat_buyers, "
    "round(CAST(p.repeat_buyers AS DOUBLE) * 100.0 / CAST(p.buyers AS DOUBLE), 2) AS repeat_pct "
    "FROM p LEFT JOIN repaired_catalog c ON p.product_key = c.product_key")
