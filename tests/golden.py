"""A hand-checked star: twelve order lines built to expose each rule.

All rows are invented for the tests. Product 30 carries missing attributes
in both forms (SQL NULL and the text 'NULL'/'null '); customer 9 and product
99 are unknown; SO8 ships after its due date; customer 1 pays 50 three times.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.sources.schemas import CATALOG, MONTHLY_BUDGET, ORDER_LINES, SHOPPERS
from shoplens.sources.star import Star

D = dt.date


def _ts(day: dt.date, n: int) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 12, 0, n, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)


LINES = [
    (10, D(2020, 1, 5), D(2020, 1, 17), D(2020, 1, 12), 1, "SO1", "1000"),
    (20, D(2020, 1, 5), D(2020, 1, 17), D(2020, 1, 12), 1, "SO1", "50"),
    (20, D(2020, 2, 10), D(2020, 2, 22), D(2020, 2, 17), 1, "SO2", "50"),
    (11, D(2020, 4, 1), D(2020, 4, 13), D(2020, 4, 8), 1, "SO3", "1200"),
    (30, D(2020, 12, 15), D(2020, 12, 27), D(2020, 12, 22), 1, "SO4", "5"),
    (20, D(2021, 1, 20), D(2021, 2, 1), D(2021, 1, 27), 1, "SO5", "50"),
    (10, D(2020, 1, 10), D(2020, 1, 22), D(2020, 1, 17), 2, "SO6", "1000"),
    (20, D(2020, 1, 10), D(2020, 1, 22), D(2020, 1, 17), 2, "SO6", "50"),
    (20, D(2020, 2, 5), D(2020, 2, 17), D(2020, 2, 12), 3, "SO7", "50"),
    (11, D(2020, 12, 1), D(2020, 12, 13), D(2020, 12, 16), 3, "SO8", "1200"),
    (30, D(2020, 2, 29), D(2020, 3, 7), D(2020, 3, 7), 4, "SO9", "5"),
    (99, D(2020, 4, 20), D(2020, 5, 2), D(2020, 4, 27), 9, "SO10", "100"),
]

SHOPPER_ROWS = [
    (1, "Ana", "Reyes", "Ana Reyes", "Female", D(2019, 12, 1), "Lyon"),
    (2, "Bo", "Chen", "Bo Chen", "Male", D(2020, 1, 10), "Lyon"),
    (3, "Cy", "Okoro", "Cy Okoro", "Male", D(2020, 2, 5), "Perth"),
    (4, "Di", "Novak", "Di Novak", "Female", D(2020, 2, 29), "Quito"),
    (5, "Ed", "Haas", "Ed Haas", "Male", D(2020, 6, 1), "Oslo"),
]

CATALOG_ROWS = [
    (10, "BK-1", "Trail Bike", "Mountain", "Bikes", "Trail", "Outdated"),
    (11, "BK-1", "Trail Bike", "Mountain", "Bikes", "Trail", "Current"),
    (20, "AC-1", "Helmet", "Helmets", "Accessories", "Sport", "Current"),
    (30, "XX-1", "Bolt", None, "NULL", "null ", None),
    (40, "CP-1", "Fork", "Forks", "Components", "Rigid", "Current"),
]

BUDGET_ROWS = [
    (D(2020, 1, 1), "2000"),
    (D(2020, 2, 1), "105"),
    (D(2020, 4, 1), "1500"),
    (D(2021, 1, 1), "100"),
    (D(2021, 2, 1), "100"),
]


def golden_star(spark) -> Star:
    lines = [(*row[:6], Decimal(row[6]), _ts(row[1], i)) for i, row in enumerate(LINES)]
    calendar_schema = "date_key int, calendar_date date, day_name string, month_name string, " \
                      "month_short string, month_no int, quarter int, year int"
    days = [D(2019, 1, 1) + dt.timedelta(days=i) for i in range(3 * 365 + 1)]
    calendar = [(int(d.strftime("%Y%m%d")), d, d.strftime("%A"), d.strftime("%B"), d.strftime("%b"),
                 d.month, (d.month - 1) // 3 + 1, d.year) for d in days]
    return Star(
        order_lines=spark.createDataFrame(lines, ORDER_LINES),
        shoppers=spark.createDataFrame(SHOPPER_ROWS, SHOPPERS),
        catalog=spark.createDataFrame(CATALOG_ROWS, CATALOG),
        day_calendar=spark.createDataFrame(calendar, calendar_schema),
        monthly_budget=spark.createDataFrame([(d, Decimal(b)) for d, b in BUDGET_ROWS], MONTHLY_BUDGET),
    )
