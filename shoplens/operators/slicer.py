"""Slices of the sales table: any filters, any levels, with subtotals.

The denormalized sales table is never built for a slice. Each filter goes to the
table that owns its column, before any join, and a dimension that neither a
filter nor a level needs is not read at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import any_true
from shoplens.functions.partitions import partitions_for
from shoplens.operators.base import revenue
from shoplens.operators.prepare import product_attributes, shopper_attributes
from shoplens.sources.schemas import LINE_COLUMNS, PRODUCT_ATTRIBUTES, SALES_COLUMNS, SHOPPER_ATTRIBUTES


@dataclass(frozen=True)
class Days:
    """All days from ``first`` to ``last``, both included."""

    first: dt.date
    last: dt.date


def meets(column: str, accepted: Days | Iterable) -> Column:
    """Whether a column has an accepted value; NULL never does, and text compares exactly."""
    if isinstance(accepted, Days):
        return F.col(column).between(F.lit(accepted.first), F.lit(accepted.last))
    return any_true([F.col(column) == F.lit(value) for value in accepted if value is not None])


def sales_slice(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame, filters: Mapping[str, Days | Iterable],
                columns: Iterable[str] = ()) -> DataFrame:
    """The sales lines that meet every filter, with their line columns and the named attributes."""
    unknown = sorted({*filters, *columns} - set(SALES_COLUMNS))
    if unknown:
        raise ValueError(f"not columns of the sales table: {', '.join(unknown)}")

    def sliced(table: DataFrame, owned: list[str]) -> DataFrame:
        for name in owned:
            if name in filters:
                table = table.where(meets(name, filters[name]))
        return table

    found = sliced(lines.select(*LINE_COLUMNS), LINE_COLUMNS)
    partitions = partitions_for(lines)
    for key, attributes, owned in (("product_key", product_attributes(catalog), PRODUCT_ATTRIBUTES),
                                   ("customer_key", shopper_attributes(shoppers), SHOPPER_ATTRIBUTES)):
        wanted = [name for name in owned if name in columns]
        filtered = any(name in filters for name in owned)
        if wanted or filtered:
            attributes = sliced(attributes, owned).select(key, *wanted)
            if key == "customer_key":
                found, attributes = (side.repartition(partitions, key) for side in (found, attributes))
            found = found.join(attributes, key, "inner" if filtered else "left")
    return found


def sales_slicer(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame, filters: Mapping[str, Days | Iterable],
                 levels: list[str]) -> DataFrame:
    """Revenue, distinct orders and distinct customers of a slice, with subtotals along ``levels``.

    ``filters`` maps columns of the sales table to accepted values or ``Days``;
    ``levels`` are such columns from the coarsest to the finest. ``grouping_id``
    is 0 for the finest groups and has one more bit set per level summed up. A
    slice without lines has no rows.
    """
    found = sales_slice(lines, shoppers, catalog, filters, levels)
    # Lines that agree in all that is counted become one row before the subtotals multiply them.
    merged = found.groupBy(*dict.fromkeys([*levels, "order_number", "customer_key"])).agg(revenue())
    measures = [F.sum("revenue").cast("decimal(29,4)").alias("revenue"), F.countDistinct("order_number").alias("orders"),
                F.countDistinct("customer_key").alias("customers")]
    if not levels:
        return merged.agg(F.lit(0).cast("bigint").alias("grouping_id"), *measures)
    return merged.rollup(*levels).agg(F.grouping_id().cast("bigint").alias("grouping_id"), *measures)


# DuckDB statement of the slice of current products bought by women in 2022, by city and category.
SALES_SLICER_SQL = (
    "WITH s AS (SELECT l.*, p.city, CASE WHEN c.category IS NULL OR lower(rtrim(c.category, ' ')) = 'null' THEN 'Others' "
    "ELSE c.category END AS category FROM order_lines l JOIN catalog c ON l.product_key = c.product_key "
    "JOIN (SELECT DISTINCT * FROM shoppers) p ON l.customer_key = p.customer_key WHERE p.gender = 'Female' "
    "AND c.status = 'Current' AND order_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31') "
    "SELECT city, category, CAST(grouping(city, category) AS BIGINT) AS grouping_id, "
    "CAST(sum(sales_amount) AS DECIMAL(29,4)) AS revenue, count(DISTINCT order_number) AS orders, "
    "count(DISTINCT customer_key) AS customers FROM s GROUP BY ROLLUP (city, category)")
