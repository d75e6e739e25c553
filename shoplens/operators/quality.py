"""Data-quality checks on the raw star schema.

Row-level checks return the offending rows unchanged, so an empty result is a
pass. None of them removes or changes an input row. The SQL constants state
each check's result in DuckDB over tables registered under their own names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import any_true, is_sentinel, string_columns
from shoplens.functions.partitions import partitions_for
from shoplens.session import run_folder
from shoplens.sources.schemas import LINE_COLUMNS, TABLES
from shoplens.sources.star import Star, write_table


def row_counts(star: Star) -> DataFrame:
    """One row per input table with its number of rows; 0 for an empty table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in star.items()]
    return reduce(DataFrame.unionByName, parts)


def distinct_row_count(df: DataFrame) -> DataFrame:
    """Rows and distinct whole rows of ``df``; NULL equals NULL, text exact.

    Few rows have copies, so they are dealt out before any are grouped:
    grouping them first would hold a whole file part in memory for nothing.
    """
    groups = df.repartition(partitions_for(df), *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count(F.lit(1)).alias("distinct_rows"))


def duplicate_counts(star: Star) -> DataFrame:
    """Whole-row duplicates per input table (loaded_at is compared too)."""
    parts = []
    for name, df in star.items():
        counts = distinct_row_count(df)
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_count", "distinct_rows",
                                   (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows")))
    return reduce(DataFrame.unionByName, parts)


def checked_columns(name: str) -> list[str]:
    """Columns a NULL check looks at: all, but the arrival time of order lines."""
    cols = [f.name for f in TABLES[name].fields]
    return LINE_COLUMNS if name == "order_lines" else cols


def null_condition(df: DataFrame, columns: list[str]):
    return any_true([F.col(c).isNull() for c in columns])


def null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with SQL NULL in any of ``columns`` (all columns by default)."""
    return df.where(null_condition(df, columns or df.columns))


def sentinel_condition(df: DataFrame, columns: list[str] | None = None):
    cols = [c for c in (columns or df.columns) if c in string_columns(df)]
    return any_true([is_sentinel(c) for c in cols])


def sentinel_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows where a text column holds ``null`` in some spelling.

    Numbers and dates can never read as the text, so only string columns are
    tested.
    """
    return df.where(sentinel_condition(df, columns))


def orphan_lines(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Lines whose ``key`` is NULL or absent from ``dimension``.

    An anti join: repeated dimension rows change nothing and the lines come
    back unchanged, as often as they occur.
    """
    return lines.join(dimension.select(key), on=key, how="left_anti")


def dependency_violations(lines: DataFrame, key: str, column: str) -> DataFrame:
    """Groups of ``key`` (exact text) holding more than one non-NULL ``column`` value."""
    return (lines.groupBy(key).agg(F.countDistinct(column).alias("distinct_values"))
            .where(F.col("distinct_values") > 1))


# What all lines of an order should agree on, by the name of the check.
ORDER_CHECKS = {"order_many_customers": "customer_key", "order_many_dates": "order_date"}


def inconsistent_orders(lines: DataFrame) -> DataFrame:
    """Order numbers whose lines name several customers or dates, with one flag per check, from one pass.

    An order has few lines, so they are dealt out before any are grouped:
    a task then holds a bounded number of orders, not those of a whole file part.
    """
    several = [F.coalesce(F.min(c) < F.max(c), F.lit(False)).alias(check) for check, c in ORDER_CHECKS.items()]
    dealt = lines.repartition(partitions_for(lines), "order_number")
    return dealt.groupBy("order_number").agg(*several).where(" OR ".join(ORDER_CHECKS))


def date_order_condition():
    ship, due, order = F.col("ship_date"), F.col("due_date"), F.col("order_date")
    return F.coalesce((ship < order) | (due < order) | (due < ship), F.lit(False))


def date_order_violations(lines: DataFrame) -> DataFrame:
    """Lines shipped before ordering, due before ordering or due before shipping.

    A comparison with a NULL date is false; the other tests still apply.
    """
    return lines.where(date_order_condition()).select("order_number", "order_date", "ship_date", "due_date")


def non_positive_rows(lines: DataFrame, column: str = "sales_amount") -> DataFrame:
    """Lines with a zero or negative amount; NULL amounts are not returned."""
    return lines.where(F.col(column) <= 0)


def unknown_customers(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct non-NULL customer keys of the lines that are absent from the shoppers.

    The keys of both tables are dealt out and grouped together. In a join,
    Spark may take millions of shoppers for a small table, as stored keys are
    compact, and send them all to every task.
    """
    keys = (lines.select("customer_key", F.lit(False).alias("known"))
            .unionByName(shoppers.select("customer_key", F.lit(True).alias("known"))).where(F.col("customer_key").isNotNull()))
    dealt = keys.repartition(partitions_for(keys), "customer_key")
    return dealt.groupBy("customer_key").agg(F.bool_or("known").alias("known")).where(~F.col("known")).select("customer_key")


def flag_lines(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order lines with one boolean column per row-level rule, in one pass.

    Key existence is tested with left joins to distinct keys, so each line
    keeps exactly one row. Shoppers are many, but few of the lines' customers
    are missing from them. Those are found from the keys alone and stored, so
    that whole lines need no shuffle unless very many customers are unknown.
    """
    unknown = write_table(unknown_customers(lines, shoppers).select("customer_key", F.lit(True).alias("_unknown_customer")),
                          run_folder(lines.sparkSession, "unknown-customers"))
    product_keys = catalog.select("product_key", F.xxhash64("product_key").alias("_product_found")).distinct()
    joined = (lines.join(unknown, on="customer_key", how="left")
              .join(product_keys, on="product_key", how="left"))
    return joined.select(
        *lines.columns,
        null_condition(lines, LINE_COLUMNS).alias("null_field"),
        is_sentinel("order_number").alias("sentinel_order_number"),
        (F.col("customer_key").isNull() | F.col("_unknown_customer").isNotNull()).alias("orphan_customer"),
        F.col("_product_found").isNull().alias("orphan_product"),
        F.coalesce(F.col("sales_amount") <= 0, F.lit(False)).alias("non_positive_amount"),
        date_order_condition().alias("date_order"),
    )


# DuckDB statements of the same checks, over tables registered by name.

_FIVE = ["order_lines", "shoppers", "catalog", "day_calendar", "monthly_budget"]

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _FIVE)

DUPLICATE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows FROM {t}"
    for t in _FIVE)


def _sql_null_any(columns: list[str]) -> str:
    return " OR ".join(f"{c} IS NULL" for c in columns)


def _sql_sentinel_any(columns: list[str]) -> str:
    return " OR ".join(f"coalesce(lower(rtrim({c})) = 'null', false)" for c in columns)


_LINE_COLS = ", ".join(LINE_COLUMNS + ["loaded_at"])
_SHOPPER_TEXT = ["first_name", "last_name", "full_name", "gender", "city"]
_CATALOG_TEXT = ["item_code", "product_name", "sub_category", "category", "model_name", "status"]

ORDER_LINE_NULL_ROWS_SQL = f"SELECT {_LINE_COLS} FROM order_lines WHERE {_sql_null_any(LINE_COLUMNS)}"
ORDER_LINE_SENTINEL_ROWS_SQL = (f"SELECT {_LINE_COLS} FROM order_lines WHERE "
                                f"{_sql_sentinel_any(['order_number'])}")
SHOPPER_NULL_ROWS_SQL = ("SELECT * FROM shoppers WHERE "
                         + _sql_null_any([f.name for f in TABLES["shoppers"].fields]))
SHOPPER_SENTINEL_ROWS_SQL = f"SELECT * FROM shoppers WHERE {_sql_sentinel_any(_SHOPPER_TEXT)}"
CATALOG_NULL_ROWS_SQL = "SELECT * FROM catalog WHERE " + _sql_null_any([f.name for f in TABLES["catalog"].fields])
CATALOG_SENTINEL_ROWS_SQL = f"SELECT * FROM catalog WHERE {_sql_sentinel_any(_CATALOG_TEXT)}"
CALENDAR_NULL_ROWS_SQL = ("SELECT * FROM day_calendar WHERE "
                          + _sql_null_any([f.name for f in TABLES["day_calendar"].fields]))
BUDGET_NULL_ROWS_SQL = "SELECT * FROM monthly_budget WHERE budget_date IS NULL OR budget IS NULL"

ORPHAN_CUSTOMER_LINES_SQL = (f"SELECT {_LINE_COLS} FROM order_lines l WHERE NOT EXISTS "
                             "(SELECT 1 FROM shoppers s WHERE s.customer_key = l.customer_key)")
ORPHAN_PRODUCT_LINES_SQL = (f"SELECT {_LINE_COLS} FROM order_lines l WHERE NOT EXISTS "
                            "(SELECT 1 FROM catalog c WHERE c.product_key = l.product_key)")
ORDERS_WITH_MANY_CUSTOMERS_SQL = ("SELECT order_number, CAST(count(DISTINCT customer_key) AS BIGINT) AS distinct_values "
                                  "FROM order_lines GROUP BY order_number HAVING count(DISTINCT customer_key) > 1")
ORDERS_WITH_MANY_DATES_SQL = ("SELECT order_number, CAST(count(DISTINCT order_date) AS BIGINT) AS distinct_values "
                              "FROM order_lines GROUP BY order_number HAVING count(DISTINCT order_date) > 1")
DATE_ORDER_VIOLATIONS_SQL = ("SELECT order_number, order_date, ship_date, due_date FROM order_lines "
                             "WHERE ship_date < order_date OR due_date < order_date OR due_date < ship_date")
NON_POSITIVE_AMOUNT_LINES_SQL = f"SELECT {_LINE_COLS} FROM order_lines WHERE sales_amount <= 0"


def _audit_sql() -> str:
    parts = []
    for t in _FIVE:
        cols = [f.name for f in TABLES[t].fields]
        checked = LINE_COLUMNS if t == "order_lines" else cols
        parts.append(f"SELECT 'rows' AS \"check\", '{t}' AS table_name, count(*) AS violations FROM {t}")
        parts.append(f"SELECT 'duplicate_rows', '{t}', (SELECT count(*) FROM {t}) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")
        parts.append(f"SELECT 'null_rows', '{t}', count(*) FROM {t} WHERE {_sql_null_any(checked)}")
    parts.append(f"SELECT 'sentinel_rows', 'order_lines', count(*) FROM order_lines "
                 f"WHERE {_sql_sentinel_any(['order_number'])}")
    parts.append(f"SELECT 'sentinel_rows', 'shoppers', count(*) FROM shoppers WHERE {_sql_sentinel_any(_SHOPPER_TEXT)}")
    parts.append(f"SELECT 'sentinel_rows', 'catalog', count(*) FROM catalog WHERE {_sql_sentinel_any(_CATALOG_TEXT)}")
    parts.append(f"SELECT 'orphan_customer', 'order_lines', count(*) FROM ({ORPHAN_CUSTOMER_LINES_SQL})")
    parts.append(f"SELECT 'orphan_product', 'order_lines', count(*) FROM ({ORPHAN_PRODUCT_LINES_SQL})")
    parts.append("SELECT 'non_positive_amount', 'order_lines', count(*) FROM order_lines WHERE sales_amount <= 0")
    parts.append(f"SELECT 'date_order', 'order_lines', count(*) FROM ({DATE_ORDER_VIOLATIONS_SQL})")
    parts.append(f"SELECT 'order_many_customers', 'order_lines', count(*) FROM ({ORDERS_WITH_MANY_CUSTOMERS_SQL})")
    parts.append(f"SELECT 'order_many_dates', 'order_lines', count(*) FROM ({ORDERS_WITH_MANY_DATES_SQL})")
    body = " UNION ALL ".join(parts)
    return f"SELECT \"check\", table_name, CAST(violations AS BIGINT) AS violations FROM ({body})"


AUDIT_STAR_SQL = _audit_sql()
