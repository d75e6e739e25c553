"""Runnable queries: each reads the star from ``base_dir`` and returns a DataFrame.

These are the library's entry points for scheduled runs and for the command
line. Jobs that store results write into a new folder under the session's
shared folder (``spark.checkpoint.dir``). RFM queries score as of
``AS_OF``, the first day after the tables' last order year.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import approx, campaigns, customers, fulfilment, kpis, loyalty, planning, prepare, products, quality, trends
from shoplens.operators import budget as budget_ops
from shoplens.operators import slicer
from shoplens.plans import jobs
from shoplens.session import run_folder
from shoplens.sources.schemas import ALL_LINE_COLUMNS
from shoplens.sources.star import load_star as read_star
from shoplens.streaming import incremental, streams

AS_OF = dt.date(2023, 1, 1)


def _star(spark: SparkSession, base_dir: str):
    return read_star(spark, base_dir)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _star(spark, base_dir).order_lines


# Loading, audit and preparation ---------------------------------------------------

def load_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the five tables typed and validated; one row count per table.

    A column with more values than the table has rows would hold back the
    count. None has, but Spark has to read every value, and cast it where the
    stored type differs, to know.
    """
    star = _star(spark, base_dir)
    parts = None
    for name, df in star.items():
        counted = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(f"_{c}") for c in df.columns])
        part = counted.where(F.greatest(*(F.col(f"_{c}") for c in df.columns), F.lit(0)) <= F.col("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        parts = part if parts is None else parts.unionByName(part)
    return parts


def audit_star(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.audit_star(_star(spark, base_dir), run_folder(spark, "audit_star"))


def prepare_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.prepare_sales_table(_star(spark, base_dir), run_folder(spark, "prepare_sales_table"))


def repair_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.repair_shopper_table(_star(spark, base_dir), run_folder(spark, "repair_shoppers"))


def publish_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The public sales table, coded with the secret in ``PUBLISH_SECRET``; without one, codes are new in every run."""
    secret = os.environ.get("PUBLISH_SECRET") or secrets.token_hex(32)
    return jobs.publish_sales_table(_star(spark, base_dir), run_folder(spark, "publish_sales_table"), secret)


def rfm_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.rfm_segmentation(_star(spark, base_dir), run_folder(spark, "rfm_segmentation"), AS_OF)


def budget_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.budget_report(_star(spark, base_dir), run_folder(spark, "budget_report"))


def kpi_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return kpis.kpi_snapshot(star.order_lines, star.shoppers, star.catalog)


def incremental_sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the sales table batch by batch of arrival time until caught up."""
    star = _star(spark, base_dir)
    target = run_folder(spark, "incremental_sales_load")
    incremental.load_increment(star.order_lines, star.shoppers, star.catalog, target)
    return incremental.read_loaded_sales(spark, target)


def quarantine_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.quarantine_order_lines(_star(spark, base_dir), run_folder(spark, "quarantine_order_lines"))


def refresh_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.refresh_dashboard(_star(spark, base_dir), run_folder(spark, "refresh_dashboard"), AS_OF)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.row_counts(_star(spark, base_dir))


def duplicate_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_counts(_star(spark, base_dir))


def order_line_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_rows(_lines(spark, base_dir), quality.checked_columns("order_lines"))


def order_line_sentinel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sentinel_rows(_lines(spark, base_dir), quality.checked_columns("order_lines"))


def shopper_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_rows(_star(spark, base_dir).shoppers)


def shopper_sentinel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sentinel_rows(_star(spark, base_dir).shoppers)


def catalog_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_rows(_star(spark, base_dir).catalog)


def catalog_sentinel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sentinel_rows(_star(spark, base_dir).catalog)


def calendar_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_rows(_star(spark, base_dir).day_calendar)


def budget_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_rows(_star(spark, base_dir).monthly_budget)


def orphan_customer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return quality.orphan_lines(star.order_lines, star.shoppers, "customer_key").select(*ALL_LINE_COLUMNS)


def orphan_product_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return quality.orphan_lines(star.order_lines, star.catalog, "product_key").select(*ALL_LINE_COLUMNS)


def orders_with_many_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dependency_violations(_lines(spark, base_dir), "order_number", "customer_key")


def orders_with_many_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dependency_violations(_lines(spark, base_dir), "order_number", "order_date")


def date_order_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_order_violations(_lines(spark, base_dir))


def non_positive_amount_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.non_positive_rows(_lines(spark, base_dir))


def repair_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.repaired_catalog_table(_star(spark, base_dir), run_folder(spark, "repair_catalog"))


def collapse_resent_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.collapsed_lines_table(_star(spark, base_dir), run_folder(spark, "collapse_resent_lines"))


def build_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return prepare.build_sales(star.order_lines, star.shoppers, star.catalog)


# Headline KPIs --------------------------------------------------------------------

def total_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.total_customers(_lines(spark, base_dir))


def total_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return kpis.total_cities(star.order_lines, star.shoppers)


def total_products_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.total_products_sold(_lines(spark, base_dir))


def total_categories_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return kpis.total_categories_sold(star.order_lines, star.catalog)


def total_subcategories_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return kpis.total_subcategories_sold(star.order_lines, star.catalog)


def total_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.total_orders(_lines(spark, base_dir))


def total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.total_revenue(_lines(spark, base_dir))


def avg_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.avg_order_value(_lines(spark, base_dir))


def avg_customer_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.avg_customer_revenue(_lines(spark, base_dir))


def avg_order_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.avg_order_frequency(_lines(spark, base_dir))


def top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return kpis.top_category(star.order_lines, star.catalog)


def repeat_customers_by_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.repeat_customers_by_lines(_lines(spark, base_dir))


def avg_shipping_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.avg_shipping_days(_lines(spark, base_dir))


def avg_due_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.avg_due_days(_lines(spark, base_dir))


def total_budget_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return budget_ops.total_budget_variance(star.order_lines, star.monthly_budget)


def on_time_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.on_time_percentage(_lines(spark, base_dir))


# Customers --------------------------------------------------------------------------

def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return customers.top_customers(star.order_lines, star.shoppers)


def bottom_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return customers.bottom_customers(star.order_lines, star.shoppers)


def revenue_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return customers.revenue_by_gender(star.order_lines, star.shoppers)


def customer_revenue_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_revenue_bands(_lines(spark, base_dir))


def buyer_type_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.buyer_type_pairs(_lines(spark, base_dir))


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return customers.customer_lifetime_value(star.order_lines, star.shoppers)


def product_band_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return customers.product_band_revenue(star.order_lines, star.catalog)


def revenue_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return customers.revenue_by_city(star.order_lines, star.shoppers)


def repeat_buyer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.repeat_buyer_summary(_lines(spark, base_dir))


def customer_gender_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return customers.customer_gender_distribution(star.order_lines, star.shoppers)


def new_and_returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.new_and_returning_customers(_lines(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.customer_cohort_retention(_lines(spark, base_dir))


def customer_line_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return fulfilment.customer_line_volume(_lines(spark, base_dir))


# Products ---------------------------------------------------------------------------

def top_products_share(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.top_products_share(star.order_lines, star.catalog)


def bottom_products_share(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.bottom_products_share(star.order_lines, star.catalog)


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.revenue_by_category(star.order_lines, star.catalog)


def product_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.product_lifecycle(star.order_lines, star.catalog)


def product_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.product_monthly_revenue(star.order_lines, star.catalog)


def category_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.category_monthly_revenue(star.order_lines, star.catalog)


def top_models(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.top_models(star.order_lines, star.catalog)


def model_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.model_revenue_by_category(star.order_lines, star.catalog)


def revenue_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.revenue_by_status(star.order_lines, star.catalog)


def category_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.category_revenue_share(star.order_lines, star.catalog)


def status_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.status_revenue_share(star.order_lines, star.catalog)


def category_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.category_coverage(star.order_lines, star.catalog)


def category_drill_down(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.category_drill_down(star.order_lines, star.catalog)


def product_repeat_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.product_repeat_rate(star.order_lines, star.catalog)


def product_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return products.product_scorecard(star.order_lines, star.catalog)


def product_line_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_line_volume(_lines(spark, base_dir))


# Fulfilment, budget and trends ------------------------------------------------------

def monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return fulfilment.monthly_seasonality(_lines(spark, base_dir))


def fulfilment_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return fulfilment.fulfilment_by_month(_lines(spark, base_dir))


def budget_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return budget_ops.budget_totals(star.order_lines, star.monthly_budget)


def monthly_budget_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return budget_ops.monthly_budget_flags(star.order_lines, star.monthly_budget)


def budget_attainment_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return budget_ops.budget_attainment_by_quarter(star.order_lines, star.monthly_budget)


def quarterly_budget_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return budget_ops.quarterly_budget_variance(star.order_lines, star.monthly_budget)


def monthly_budget_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return budget_ops.monthly_budget_variance(star.order_lines, star.monthly_budget)


def cumulative_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return budget_ops.cumulative_budget(star.order_lines, star.monthly_budget)


def monthly_kpi_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return budget_ops.monthly_kpi_trend(star.order_lines, star.monthly_budget)


def month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.month_over_month(_lines(spark, base_dir))


def revenue_as_reported(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.revenue_as_reported(_lines(spark, base_dir))


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.year_over_year(_lines(spark, base_dir))


def revenue_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.revenue_by_quarter(_lines(spark, base_dir))


def quarter_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.quarter_revenue_share(_lines(spark, base_dir))


# Baskets, loyalty and planning --------------------------------------------------------


def sales_slicer(spark: SparkSession, base_dir: str) -> DataFrame:
    """What women bought of the current products in the last order year, by city and category."""
    star = _star(spark, base_dir)
    year = slicer.Days(AS_OF.replace(year=AS_OF.year - 1), AS_OF - dt.timedelta(days=1))
    return slicer.sales_slicer(star.order_lines, star.shoppers, star.catalog,
                               {"gender": ["Female"], "status": ["Current"], "order_date": year}, ["city", "category"])


def sales_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return trends.sales_to_date(star.order_lines, star.day_calendar)


def revenue_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.revenue_bridge(_lines(spark, base_dir))


def customer_reactivation(spark: SparkSession, base_dir: str) -> DataFrame:
    return loyalty.customer_reactivation(_lines(spark, base_dir), gap_months=6)


def customer_first_product(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return loyalty.customer_first_product(star.order_lines, star.catalog)


def repeat_purchase_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores as of the last quarter, so that its orders show how good they are."""
    return loyalty.repeat_purchase_scores(_lines(spark, base_dir), dt.date(2022, 10, 1))


def category_budget_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return planning.category_budget_allocation(star.order_lines, star.catalog, star.monthly_budget)


def revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of the last known half year, as a test, and of the budget months after it."""
    star = _star(spark, base_dir)
    return planning.revenue_forecast(star.order_lines, star.monthly_budget, dt.date(2022, 7, 1))


# Campaigns ------------------------------------------------------------------------------

def premium_upgrade_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaigns.premium_upgrade_targets(_lines(spark, base_dir), AS_OF)


def phase_out_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return campaigns.phase_out_impact(star.order_lines, star.catalog)


def next_purchase_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    star = _star(spark, base_dir)
    return campaigns.next_purchase_paths(star.order_lines, star.catalog)


# Streams ----------------------------------------------------------------------------

def _order_line_files(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/order_lines*.parquet"


def stream_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_daily_revenue")
    query = streams.start_daily_revenue(spark, _order_line_files(base_dir), f"{folder}/out", f"{folder}/checkpoint")
    streams.run_until_caught_up(query)
    return streams.read_daily_revenue(spark, f"{folder}/out")


def stream_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_late_arrivals")
    query = streams.start_late_arrivals(spark, _order_line_files(base_dir), f"{folder}/out", f"{folder}/checkpoint")
    streams.run_until_caught_up(query)
    return spark.read.parquet(f"{folder}/out").select("order_number", "product_key", "customer_key", "order_date",
                                                       "loaded_at", "days_late")


def stream_dedup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_dedup_lines")
    query = streams.start_dedup_lines(spark, _order_line_files(base_dir), f"{folder}/out", f"{folder}/checkpoint")
    streams.run_until_caught_up(query)
    return streams.read_dedup_lines(spark, f"{folder}/out")


# Cut points and approximate tiles ---------------------------------------------------


def approx_rfm_cut_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_rfm_cut_points(_lines(spark, base_dir), AS_OF)


def approx_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_customers_by_month(_lines(spark, base_dir))


def approx_heavy_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heavy_products(_lines(spark, base_dir))
