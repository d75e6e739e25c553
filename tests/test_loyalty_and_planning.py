"""First purchases, lapsed customers, scores, budgets and forecasts by hand, and what they must not depend on."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from golden import golden_star
from shoplens.operators import loyalty, planning, slicer, trends
from shoplens.plans import queries

D = dt.date
LINE = "customer_key bigint, product_key bigint, order_date date, order_number string, sales_amount decimal(19,4)"


@pytest.fixture(scope="module")
def star(spark):
    return golden_star(spark)


def order_lines(spark, rows):
    return spark.createDataFrame([(*row[:4], None if row[4] is None else Decimal(row[4])) for row in rows], LINE)


def test_lapses_of_exactly_six_and_seven_months(spark):
    lines = order_lines(spark, [
        (1, 1, D(2020, 1, 31), "a", "10"), (1, 1, D(2020, 8, 1), "b", "20"),     # six months without orders: won back
        (1, 1, D(2020, 8, 2), "c", "5"), (1, 1, D(2021, 3, 1), "d", "7"),        # and once more
        (2, 1, D(2020, 1, 1), "e", "10"), (2, 1, D(2020, 7, 31), "f", "99"),     # five months: never lapsed until 2021-02
        (3, 1, D(2020, 8, 9), "g", "50"), (None, 1, D(2020, 2, 1), "h", "1")])
    found = {(r.year, r.month): (r.lapsed_customers, r.reactivated_customers, r.revenue) for r in loyalty.customer_reactivation(lines).collect()}
    assert found == {(2020, 1): (0, 0, None), (2020, 7): (0, 0, None), (2020, 8): (1, 1, Decimal(25)), (2021, 3): (3, 1, Decimal(7))}


def test_each_driver_of_a_change_between_years(spark):
    day = lambda year: D(year, 5, 5)
    # No lines in 2021, so 2022 is compared with 2020 and 2020 with 2019.
    lines = order_lines(spark, [
        (1, 1, day(2019), "a", "10"), (1, 1, day(2022), "b", "4"), (2, 1, day(2020), "c", "5"), (2, 1, day(2022), "d", "8"), (3, 1, day(2020), "e", "9"),
        (4, 1, day(2022), "f", None), (5, 1, day(2020), "g", "3"), (5, 1, day(2022), "h", "3"), (None, 1, day(2022), "i", "7")])
    found = {(r.year, r.driver): (r.customers, int(r.revenue_before), int(r.revenue), int(r.change)) for r in trends.revenue_bridge(lines).collect()}
    assert found == {(2020, "lost"): (1, 10, 0, -10), (2020, "new"): (3, 0, 17, 17), (2022, "returned"): (1, 0, 4, 4), (2022, "grown"): (1, 5, 8, 3),
                     (2022, "lost"): (1, 9, 0, -9), (2022, "new"): (1, 0, 0, 0), (2022, "unchanged"): (1, 3, 3, 0), (2022, "unknown"): (0, 0, 7, 7)}


def test_first_day_counts_all_its_orders_and_lines_without_product(spark):
    lines = order_lines(spark, [
        (1, 10, D(2020, 1, 1), "a", "1"), (1, 20, D(2020, 1, 1), "b", "1"), (1, 30, D(2020, 1, 2), "c", "1"),
        (2, None, D(2020, 1, 1), "d", "1"), (2, 10, D(2020, 1, 3), "e", "1"), (2, 10, D(2020, 1, 3), "e", "1"), (None, 40, D(2020, 1, 1), "f", "1")])
    catalog = spark.createDataFrame([(10, "ten ")], "product_key bigint, product_name string")
    found = loyalty.customer_first_product(lines, catalog).orderBy("product_key").collect()
    assert [tuple(row) for row in found] == [(10, "ten ", 1, 2), (20, None, 1, 1), (30, None, 0, 1)]


def test_days_without_sales_leap_day_and_calendar_from_mid_year(spark):
    lines = order_lines(spark, [(1, 1, D(2020, 1, 5), "a", "1"), (1, 1, D(2020, 2, 28), "b", "10"), (1, 1, D(2020, 2, 29), "c", "100"),
                                (1, 1, D(2020, 2, 29), "c", "100"), (1, 1, D(2021, 2, 1), "d", None)])
    days = [D(2020, 2, 28), D(2020, 2, 29), D(2020, 3, 1), D(2021, 2, 28), D(2021, 3, 1), D(2021, 3, 2)]
    calendar = spark.createDataFrame([(day,) for day in days + days[:1]], "calendar_date date")
    found = trends.sales_to_date(lines, calendar).orderBy("calendar_date").collect()
    assert [tuple(None if value is None else int(value) for value in row[1:]) for row in found] == [
        (10, 10, 11, 11, None), (200, 210, 211, 211, None), (0, 0, 211, 211, None), (0, 0, 0, 0, 11), (0, 0, 0, 0, 211), (0, 0, 0, 0, None)]
    assert [row.calendar_date for row in found] == days


def chance_to_rank_right(rows, score) -> float:
    again, others = ([score(r) for r in rows if r.ordered_again == wanted] for wanted in (True, False))
    return sum((a > b) + (a == b) / 2 for a in again for b in others) / (len(again) * len(others))


def test_scores_rank_well_and_ignore_later_lines(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/order_lines.parquet")
    cutoff = D(2022, 10, 1)
    early = lines.where(F.col("order_date") < cutoff)
    found = loyalty.repeat_purchase_scores(lines, cutoff)
    counts = early.groupBy("customer_key").agg(F.countDistinct("order_number").alias("n"))
    rows = found.join(counts, "customer_key").collect()
    assert len(rows) > 5000 and all(0 <= r.score <= 1 for r in rows)
    assert chance_to_rank_right(rows, lambda r: r.score) > chance_to_rank_right(rows, lambda r: r.n) - 0.02
    alone = {r.customer_key: r.score for r in loyalty.repeat_purchase_scores(early.repartition(7), cutoff).collect()}
    assert alone == {r.customer_key: r.score for r in rows}


def test_scores_without_history(spark):
    lines = order_lines(spark, [(1, 1, D(2022, 9, 30), "a", "1"), (1, 1, D(2022, 10, 1), "b", "1"), (2, 1, D(2022, 9, 1), None, None),
                                (3, 1, D(2022, 11, 1), "c", "1")])
    found = {r.customer_key: (r.ordered_again, r.score) for r in loyalty.repeat_purchase_scores(lines, D(2022, 10, 1)).collect()}
    assert {key: again for key, (again, _) in found.items()} == {1: True, 2: False} and all(0 <= score <= 1 for _, score in found.values())


def test_seasonal_forecast():
    year = [10, 10, 10, 10, 10, 10, 10, 10, 10, 10, 10, 130]
    history = {month: value * (1 + month // 12) for month, value in enumerate(year * 2)}
    # Revenue doubled from the first year to the second, so it doubles again, and again after that.
    assert planning.seasonal_forecast(history, 24) == pytest.approx(40) and planning.seasonal_forecast(history, 35) == pytest.approx(520)
    assert planning.seasonal_forecast(history, 47) == pytest.approx(1040)
    assert planning.seasonal_forecast({}, 5) == 0 and planning.seasonal_forecast({1: 4.0, 3: 2.0}, 9) == pytest.approx(2)


def test_forecast_covers_all_months_and_ignores_later_lines(spark, data_root):
    base = f"{data_root}/sf0.01"
    found = queries.revenue_forecast(spark, base).collect()
    assert [(r.year, r.month) for r in found] == [(2022 + (6 + i) // 12, (6 + i) % 12 + 1) for i in range(12)]
    known = [r for r in found if r.actual is not None]
    assert len(known) == 6 and sum(abs(float(r.actual) - r.forecast) for r in known) < 0.2 * sum(float(r.actual) for r in known)
    lines = spark.read.parquet(f"{base}/order_lines.parquet")
    doubled = lines.unionByName(lines.where("order_date >= '2022-07-01'"))
    again = planning.revenue_forecast(doubled, spark.read.parquet(f"{base}/monthly_budget.parquet"), D(2022, 7, 1)).collect()
    assert [r.forecast for r in again][:6] == [r.forecast for r in found][:6]
    assert [r.forecast for r in again][6:] != [r.forecast for r in found][6:]


def test_budget_is_split_by_recent_revenue(star):
    found = planning.category_budget_allocation(star.order_lines, star.catalog, star.monthly_budget).collect()
    split = {(r.year, r.month, r.category): (r.share, r.allocated_budget, r.actual) for r in found}
    assert len(split) == 5 * 4
    # No month lies before January 2020. In January, 2,100 were sold: two bikes and two helmets.
    assert split[2020, 1, "Bikes"] == (None, None, Decimal(2000))
    assert split[2020, 2, "Bikes"] == pytest.approx((2000 / 2100, 105 * 2000 / 2100, None))
    assert split[2020, 2, None] == (0.0, 0.0, None) and split[2020, 2, "Others"] == (0.0, 0.0, Decimal(5))
    for month, budget in (((2020, 2), 105), ((2020, 4), 1500), ((2021, 1), 100), ((2021, 2), 100)):
        assert sum(value[1] for key, value in split.items() if key[:2] == month) == pytest.approx(budget)


def test_slices(star):
    def rows(filters, levels):
        found = slicer.sales_slicer(star.order_lines, star.shoppers, star.catalog, filters, levels).collect()
        return {tuple(r)[:-3]: (int(r.revenue), r.orders, r.customers) for r in found}

    women = {"gender": ["Female"], "order_date": slicer.Days(D(2020, 1, 1), D(2020, 12, 31)), "category": ["Bikes", "Accessories"]}
    expected = {("Lyon", "Bikes", 0): (2200, 2, 1), ("Lyon", "Accessories", 0): (100, 2, 1), ("Lyon", None, 1): (2300, 3, 1),
                (None, None, 3): (2300, 3, 1)}
    assert rows(women, ["city", "category"]) == expected
    assert rows(dict(reversed(women.items())), ["city", "category"]) == expected
    assert rows({}, []) == {(0,): (4760, 10, 5)}
    # Lines of an unknown customer have no city; they count in a group of their own and in the total.
    assert rows({}, ["city"])[None, 0] == (100, 1, 1) and rows({}, ["city"])[None, 1] == (4760, 10, 5)
    assert rows({"status": [None], "gender": []}, ["city"]) == {}
    with pytest.raises(ValueError, match="colour"):
        rows({"colour": ["red"]}, [])
