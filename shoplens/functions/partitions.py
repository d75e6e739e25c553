"""Dealing rows out so that a task's memory does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a task that keeps most of its rows in memory, to group or sort them.
ROWS_PER_TASK = 500_000


def partitions_for(table: DataFrame) -> int:
    """So many partitions that each gets about ``ROWS_PER_TASK`` rows of a stored table.

    Spark sizes partitions by their compressed bytes. Narrow rows compress so
    well that millions of them, many times larger in memory, would share a task.
    """
    return 1 + table.count() // ROWS_PER_TASK
