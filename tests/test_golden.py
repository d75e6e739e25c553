"""Hand-checked results on the twelve-line golden star (see golden.py)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from golden import golden_star
from shoplens.operators import budget, customers, kpis, prepare, products, quality, trends

D = dt.date
RFM_AS_OF = D(2021, 1, 31)


@pytest.fixture(scope="module")
def star(spark):
    return golden_star(spark)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_catalog_checks_find_product_30(star):
    assert [r.product_key for r in quality.null_rows(star.catalog).collect()] == [30]
    assert [r.product_key for r in quality.sentinel_rows(star.catalog).collect()] == [30]


def test_line_checks(star):
    assert [r.order_number for r in quality.orphan_lines(star.order_lines, star.shoppers, "customer_key").collect()] \
        == ["SO10"]
    assert [r.order_number for r in quality.orphan_lines(star.order_lines, star.catalog, "product_key").collect()] \
        == ["SO10"]
    # Shipping on the due date (SO9) is valid; SO8 ships after it.
    assert [r.order_number for r in quality.date_order_violations(star.order_lines).collect()] == ["SO8"]


def test_repair_and_build(star):
    repaired = {r.product_key: r for r in prepare.repair_catalog(star.catalog).collect()}
    bolt = repaired[30]
    assert (bolt.sub_category, bolt.category, bolt.model_name, bolt.status) == ("Others", "Others", "Others", None)
    again = prepare.repair_catalog(prepare.repair_catalog(star.catalog))
    assert sorted(again.collect()) == sorted(repaired.values())
    sales = prepare.build_sales(star.order_lines, star.shoppers, star.catalog).collect()
    assert len(sales) == 12
    so10 = [r for r in sales if r.order_number == "SO10"][0]
    assert so10.category is None and so10.full_name is None


def test_headline_kpis(star):
    lines = star.order_lines
    assert one(kpis.total_customers(lines)).customers == 5
    assert one(kpis.total_cities(lines, star.shoppers)).cities == 3
    assert one(kpis.total_products_sold(lines)).products == 5
    assert one(kpis.total_categories_sold(lines, star.catalog)).categories == 3
    assert one(kpis.total_orders(lines)).orders == 10
    assert one(kpis.total_revenue(lines)).revenue == Decimal("4760.00")
    assert one(kpis.total_subcategories_sold(lines, star.catalog)).subcategories == 3
    assert one(kpis.avg_order_value(lines)).avg_order_value == pytest.approx(476.0)
    assert one(kpis.avg_customer_revenue(lines)).avg_revenue == pytest.approx(952.0)
    assert one(kpis.avg_order_frequency(lines)).avg_orders == pytest.approx(2.0)
    # Counted by lines, not distinct orders (by orders it would be 2).
    assert one(kpis.repeat_customers_by_lines(lines)).customers == 3
    # Truncated: 7.67, 11.58 and 91.67.
    assert one(kpis.avg_shipping_days(lines)).avg_days == 7
    assert one(kpis.avg_due_days(lines)).avg_days == 11
    assert one(kpis.on_time_percentage(lines)).on_time_pct == 91


def test_kpi_snapshot_equals_single_kpis(star):
    row = one(kpis.kpi_snapshot(star.order_lines, star.shoppers, star.catalog))
    assert (row.customers, row.cities, row.products, row.categories, row.subcategories, row.orders) == \
        (5, 3, 5, 3, 3, 10)
    assert row.revenue == Decimal("4760.00")
    assert (row.repeat_customers, row.avg_shipping_days, row.avg_due_days, row.on_time_pct) == (3, 7, 11, 91)


def test_revenue_bands(star):
    bands = {r.customer_key: r.revenue_segment for r in customers.customer_revenue_bands(star.order_lines).collect()}
    assert bands == {1: "High Revenue", 2: "High Revenue", 3: "High Revenue", 9: "Medium Revenue",
                     4: "Low Revenue"}


def test_buyer_type_pairs(star):
    got = {r.buyer_type: (r.buyers, r.revenue) for r in customers.buyer_type_pairs(star.order_lines).collect()}
    assert got == {"Repeat Buyer": (1, Decimal("50")), "One-Time Buyer": (9, Decimal("4610"))}


def test_lifetime_value(star):
    got = {r.customer_key: (r.clv, r.tenure_days)
           for r in customers.customer_lifetime_value(star.order_lines, star.shoppers).collect()}
    assert got[1] == (Decimal("2355"), 416)
    assert got[9] == (Decimal("100"), None)


def test_product_band_revenue(star):
    got = {(r.product_name, r.revenue_segment): r.revenue
           for r in customers.product_band_revenue(star.order_lines, star.catalog).collect()}
    assert got == {(None, "Medium Revenue"): Decimal("100"), ("Bolt", "Low Revenue"): Decimal("10"),
                   ("Helmet", "Medium Revenue"): Decimal("250"), ("Trail Bike", "High Revenue"): Decimal("3400"),
                   ("Trail Bike", "Medium Revenue"): Decimal("1000")}


def test_top_products_share(star):
    first = products.top_products_share(star.order_lines, star.catalog).collect()[0]
    assert (first.product_key, first.revenue, first.pct_of_total) == (11, Decimal("2400"), 50.42)


def test_product_lifecycle_merges_names(star):
    got = {r.product_name: r for r in products.product_lifecycle(star.order_lines, star.catalog).collect()}
    trail = got["Trail Bike"]
    assert (trail.first_sold, trail.last_sold, trail.lifecycle_days) == (D(2020, 1, 5), D(2020, 12, 1), 331)


def test_budget(star):
    lines, plan = star.order_lines, star.monthly_budget
    assert one(budget.total_budget_variance(lines, plan)).variance == Decimal("-150")
    totals = one(budget.budget_totals(lines, plan))
    assert (totals.actual, totals.budget) == (Decimal("3555"), Decimal("3705"))
    flags = {(r.year, r.month): (r.performance_flag, r.actual - r.budget)
             for r in budget.monthly_budget_flags(lines, plan).collect()}
    assert flags == {(2020, 1): ("Above Budget", 100), (2020, 2): ("On Target", 0),
                     (2020, 4): ("Below Budget", -200), (2021, 1): ("Below Budget", -50)}
    quarters = {(r.year, r.quarter): r.variance for r in budget.quarterly_budget_variance(lines, plan).collect()}
    assert quarters == {(2020, 1): 100, (2020, 2): -200, (2021, 1): -150}


def test_budget_report_covers_both_sides(star):
    rows = {(r.year, r.month): r for r in budget.budget_report(star.order_lines, star.monthly_budget).collect()}
    assert rows[(2020, 12)].budget is None and rows[(2020, 12)].performance_flag is None
    assert rows[(2021, 2)].actual is None and rows[(2021, 2)].performance_flag is None
    assert rows[(2020, 2)].performance_flag == "On Target"


def test_period_changes_skip_missing_months(star):
    mom = [r.difference for r in trends.month_over_month(star.order_lines).orderBy("year", "month").collect()]
    assert mom == [None, -1995, 1195, -95, -1155]
    yoy = [r.difference for r in trends.year_over_year(star.order_lines).orderBy("year").collect()]
    assert yoy == [None, -4660]


def test_cumulative_budget(star):
    rows = budget.cumulative_budget(star.order_lines, star.monthly_budget).orderBy("year", "month").collect()
    assert [r.cumulative_actual for r in rows] == [2100, 2205, 3505, 3555, 3555]
    assert [r.cumulative_budget for r in rows] == [2000, 2105, 3605, 3705, 3805]


def test_empty_input_gives_null_kpis(star):
    empty = star.order_lines.limit(0)
    assert one(kpis.avg_shipping_days(empty)).avg_days is None
    assert one(kpis.on_time_percentage(empty)).on_time_pct is None
    assert one(kpis.total_revenue(empty)).revenue is None


def test_negative_mean_truncates_toward_zero(spark, star):
    from pyspark.sql import functions as F
    # Ship dates 2 and 3 days before ordering: the mean -2.5 truncates to -2, where flooring would give -3.
    line = star.order_lines.where("order_date is not null").limit(1)
    early = line.withColumn("ship_date", F.date_sub("order_date", 2)).union(line.withColumn("ship_date", F.date_sub("order_date", 3)))
    assert one(kpis.avg_shipping_days(early)).avg_days == -2


def test_tie_at_top_k_boundary_breaks_by_key(spark):
    from shoplens.sources.schemas import ORDER_LINES
    base = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(k, D(2021, 1, 1), D(2021, 1, 13), D(2021, 1, 8), k, f"SO{k}", Decimal("10"), base) for k in range(12)]
    lines = spark.createDataFrame(rows, ORDER_LINES)
    catalog = spark.createDataFrame([], "product_key bigint, item_code string, product_name string, "
                                        "sub_category string, category string, model_name string, status string")
    top = [r.product_key for r in products.top_products_share(lines, catalog).collect()]
    assert sorted(top) == list(range(10))


def test_cohort_retention(star):
    rows = {(r.cohort_year, r.cohort_month, r.months_since_first): (r.customers, r.cohort_size, r.retention_pct)
            for r in trends.customer_cohort_retention(star.order_lines).collect()}
    # Customers 1 and 2 start in January 2020; only customer 1 comes back.
    assert rows == {
        (2020, 1, 0): (2, 2, 100.0), (2020, 1, 1): (1, 2, 50.0), (2020, 1, 3): (1, 2, 50.0),
        (2020, 1, 11): (1, 2, 50.0), (2020, 1, 12): (1, 2, 50.0),
        (2020, 2, 0): (2, 2, 100.0), (2020, 2, 10): (1, 2, 50.0),
        (2020, 4, 0): (1, 1, 100.0),
    }


def test_product_repeat_rate(star):
    rows = {r.product_key: (r.product_name, r.buyers, r.repeat_buyers, r.repeat_pct)
            for r in products.product_repeat_rate(star.order_lines, star.catalog).collect()}
    # Customer 1 buys the helmet in three orders; everyone else buys a product once.
    assert rows == {10: ("Trail Bike", 2, 0, 0.0), 11: ("Trail Bike", 2, 0, 0.0), 20: ("Helmet", 3, 1, 33.33),
                    30: ("Bolt", 2, 0, 0.0), 99: (None, 1, 0, 0.0)}


def test_budget_attainment_by_quarter(star):
    rows = {(r.year, r.quarter): (r.actual, r.budget, r.attainment_pct)
            for r in budget.budget_attainment_by_quarter(star.order_lines, star.monthly_budget).collect()}
    # 2020 Q4 has sales but no budget, so it is left out.
    assert rows == {(2020, 1): (Decimal("2205"), Decimal("2105"), 104.75),
                    (2020, 2): (Decimal("1300"), Decimal("1500"), 86.67),
                    (2021, 1): (Decimal("50"), Decimal("200"), 25.0)}
