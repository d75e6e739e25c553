"""Building blocks shared by the analyses.

Order lines are the one table that grows without bound. Analyses that need
a dimension attribute therefore aggregate the lines by the dimension key
first (partial aggregation runs map-side, so a key holding a third of all
lines still costs one row per task) and join the attribute onto the much
smaller per-key result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import any_true
from shoplens.operators.prepare import product_attributes

AMOUNT = "sales_amount"


def revenue() -> Column:
    """Exact sum of line amounts; NULL amounts are skipped, NULL if none."""
    return F.sum(AMOUNT).alias("revenue")


def line_count() -> Column:
    """Lines that carry an order number (the order measures count these lines)."""
    return F.count("order_number").alias("order_lines")


def per_product(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Per product key (and any extra keys): revenue, lines, first and last order."""
    return lines.groupBy("product_key", *keys).agg(
        revenue(), line_count(), F.count(F.lit(1)).alias("rows"),
        F.min("order_date").alias("first_sold"), F.max("order_date").alias("last_sold"))


def with_products(per_key: DataFrame, catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Attach repaired catalog attributes; unknown or NULL keys get NULLs."""
    attrs = product_attributes(catalog).select("product_key", *columns)
    return per_key.join(attrs, on="product_key", how="left")


def with_shoppers(per_key: DataFrame, shoppers: DataFrame, columns: list[str]) -> DataFrame:
    """Attach shopper attributes (copies count once); unknown keys get NULLs."""
    attrs = shoppers.select("customer_key", *columns).distinct()
    return per_key.join(attrs, on="customer_key", how="left")


def total_revenue_scalar(lines: DataFrame) -> Column:
    """Total revenue of all lines as a scalar subquery, run once and broadcast."""
    return lines.agg(F.sum(AMOUNT)).scalar()


def numbered_levels(attributes: DataFrame, key: str, levels: list[str]) -> DataFrame:
    """A small dimension with one number per row and level, ``_level1`` and so on: equal if all levels down to it are equal.

    Numbers stand in for long texts where many rows are shuffled. Rows without
    any value down to a level have NULL there, as keys missing from the dimension do.
    """
    def number(depth: int) -> Column:
        down_to = levels[:depth]
        return F.when(any_true([F.col(c).isNotNull() for c in down_to]), F.dense_rank().over(Window.orderBy(*down_to)))
    return attributes.select(key, *levels, *(number(depth).alias(f"_level{depth}") for depth in range(1, len(levels) + 1)))


def distinct_by_level(pairs: DataFrame, value: str, dimension: DataFrame, key: str, levels: list[str], name: str) -> DataFrame:
    """Distinct non-NULL ``value`` at every level of a roll-up, as column ``name`` with ``grouping_id``.

    ``pairs`` has ``value`` and ``key`` of ``dimension``. The rows of one value
    are put in the order of the levels. Each marks the levels at which it is the
    value's first, and these marks add up: first per finest group, next over the
    few groups. So no row is repeated per level.
    """
    numbered = numbered_levels(dimension, key, levels)
    numbers = [f"_level{depth}" for depth in range(1, len(levels) + 1)]
    rows = (pairs.where(F.col(value).isNotNull()).join(numbered.select(key, *numbers), key, "left").select(value, *numbers))
    own = Window.partitionBy(value).orderBy(*numbers)
    firsts = [F.lag(F.lit(1)).over(own).isNull()]
    for number in numbers:
        firsts.append(firsts[0] | ~F.lag(number).over(own).eqNullSafe(F.col(number)))
    marks = [f"_first{depth}" for depth in range(len(firsts))]
    finest = (rows.select(numbers[-1], *(first.cast("int").alias(mark) for first, mark in zip(firsts, marks)))
              .groupBy(numbers[-1]).agg(*(F.sum(mark).alias(mark) for mark in marks)))
    named = finest.join(numbered.select(numbers[-1], *levels).distinct(), numbers[-1], "left")
    level = F.grouping_id()
    counts = [F.when(level == 2 ** (len(levels) - depth) - 1, F.sum(mark)) for depth, mark in enumerate(marks)]
    return named.rollup(*levels).agg(level.cast("bigint").alias("grouping_id"), F.coalesce(*counts).alias(name))


def top_n(df: DataFrame, n: int, measure: str, key: str, descending: bool = True) -> DataFrame:
    """The ``n`` rows ranked on ``measure``; ties by ``key`` ascending, NULL first.

    Descending puts a NULL measure last; ascending puts it first (lowest).
    Planned as a per-partition top-n merged in one step.
    """
    order = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_first()
    return df.orderBy(order, F.col(key).asc_nulls_first()).limit(n)
