"""Jobs that read the star, run operators and store their results.

Every job writes into an output folder of its own and refuses to overwrite an
existing table. Results are returned by reading the stored tables back, which
also cuts the lineage of what was computed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import any_true
from shoplens.operators import budget as budget_ops
from shoplens.operators import customers, fulfilment, kpis, products, rfm, trends
from shoplens.operators.prepare import build_sales, collapse_resent_lines, label_order_lines, repair_catalog, repair_shoppers
from shoplens.operators.publish import published_sales
from shoplens.operators.quality import (
    ORDER_CHECKS,
    checked_columns,
    distinct_row_count,
    flag_lines,
    inconsistent_orders,
    null_condition,
    sentinel_condition,
)
from shoplens.sources.schemas import ALL_LINE_COLUMNS, LINE_COLUMNS
from shoplens.sources.star import Star, write_table

# Row-level rules on order lines, named as the audit report names them.
LINE_CHECKS = {
    "null_rows": "null_field",
    "sentinel_rows": "sentinel_order_number",
    "orphan_customer": "orphan_customer",
    "orphan_product": "orphan_product",
    "non_positive_amount": "non_positive_amount",
    "date_order": "date_order",
}

# Analyses of the dashboard that run at the same time.
AT_ONCE = 4


def audit_star(star: Star, output: str) -> DataFrame:
    """Audit all five tables; write offending rows and the report.

    Offending order lines are found in one pass that evaluates every row rule
    and written once, with one flag column per rule, to
    ``quarantine/order_lines``; offending rows of the other tables go to
    ``quarantine/<table>``, offending orders to ``quarantine/orders``. Rule
    counts are then read from the (small) quarantine, not from the lines.
    """
    quarantine = f"{output}/quarantine"
    flags = flag_lines(star.order_lines, star.shoppers, star.catalog).select(
        *ALL_LINE_COLUMNS, *[F.col(rule).alias(check) for check, rule in LINE_CHECKS.items()])
    stored_lines = write_table(flags.where(any_true([F.col(c) for c in LINE_CHECKS])), f"{quarantine}/order_lines")
    counts = {("order_lines", check): n for check, n in
              stored_lines.agg(*[F.count_if(F.col(c)).alias(c) for c in LINE_CHECKS]).first().asDict().items()}

    # Small tables: write their offending rows, then count everything in one job.
    small_counts = []
    for name, df in star.items():
        if name == "order_lines":
            continue
        cols = checked_columns(name)
        marked = df.select("*", null_condition(df, cols).alias("null_rows"),
                           sentinel_condition(df, cols).alias("sentinel_rows"))
        stored = write_table(marked.where(F.col("null_rows") | F.col("sentinel_rows")), f"{quarantine}/{name}")
        small_counts.append(stored.agg(F.count_if("null_rows").alias("null_rows"),
                                       F.count_if("sentinel_rows").alias("sentinel_rows"))
                            .select(F.lit(name).alias("table_name"), "null_rows", "sentinel_rows"))
    for row in reduce(DataFrame.unionByName, small_counts).collect():
        counts[(row["table_name"], "null_rows")] = row["null_rows"]
        if row["table_name"] in ("shoppers", "catalog"):
            counts[(row["table_name"], "sentinel_rows")] = row["sentinel_rows"]

    orders = write_table(inconsistent_orders(star.order_lines), f"{quarantine}/orders")
    for check, n in orders.agg(*(F.count_if(F.col(c)).alias(c) for c in ORDER_CHECKS)).first().asDict().items():
        counts[("order_lines", check)] = n

    sizes = reduce(DataFrame.unionByName, [distinct_row_count(df).select(F.lit(name).alias("table_name"), "*")
                                           for name, df in star.items()])
    for size in sizes.collect():
        counts[(size["table_name"], "rows")] = size["row_count"]
        counts[(size["table_name"], "duplicate_rows")] = size["row_count"] - size["distinct_rows"]
    parts = [(check, name, int(n)) for (name, check), n in counts.items()]
    report = star.order_lines.sparkSession.createDataFrame(parts, "check string, table_name string, violations bigint")
    return write_table(report.coalesce(1), f"{output}/audit_report")


def prepare_sales_table(star: Star, output: str) -> DataFrame:
    """Audit, repair the catalog, build and store the sales table.

    Writes ``audit`` (report and quarantine), ``catalog_repaired`` and
    ``sales`` under ``output``, and checks that the sales table has exactly
    one row per order line.
    """
    report = audit_star(star, f"{output}/audit")
    repaired = write_table(repair_catalog(star.catalog), f"{output}/catalog_repaired")
    sales = write_table(build_sales(star.order_lines, star.shoppers, repaired), f"{output}/sales")
    expected = report.where((F.col("check") == "rows") & (F.col("table_name") == "order_lines")).first()["violations"]
    stored = sales.count()
    if stored != expected:
        raise RuntimeError(f"sales table has {stored} rows for {expected} order lines")
    return sales


def repair_shopper_table(star: Star, output: str) -> DataFrame:
    """Store the repaired shoppers as a new table, ``shoppers_repaired``."""
    return write_table(repair_shoppers(star.shoppers, star.order_lines), f"{output}/shoppers_repaired")


def publish_sales_table(star: Star, output: str, secret: str, min_customers: int = 10) -> DataFrame:
    """Store the sales table for the public, ``published_sales``; ``output`` should not be where the sales table lies."""
    return write_table(published_sales(star.order_lines, star.shoppers, star.catalog, secret, min_customers), f"{output}/published_sales")


def rfm_segmentation(star: Star, output: str, as_of: dt.date) -> DataFrame:
    """Store the sales table with each line's RFM segment, ``segmented_sales``.

    The segment joins the shoppers' attributes first, so the lines meet their
    customers once. Customers missing from the shoppers have a segment too.
    """
    segments = rfm.rfm_scores(star.order_lines, as_of).where(F.col("customer_key").isNotNull()).select("customer_key", "segment")
    shoppers = star.shoppers.join(segments, "customer_key", "full")
    segmented = write_table(build_sales(star.order_lines, shoppers, star.catalog, "segment"), f"{output}/segmented_sales")
    if segmented.count() != star.order_lines.count():
        raise RuntimeError("segmenting changed the number of sales lines")
    return segmented


def budget_report(star: Star, output: str) -> DataFrame:
    """Store the monthly actual-against-budget report for the dashboard."""
    report = budget_ops.budget_report(star.order_lines, star.monthly_budget).orderBy("year", "month")
    return write_table(report, f"{output}/budget_report")


def quarantine_order_lines(star: Star, output: str) -> DataFrame:
    """Split order lines into accepted and quarantined rows, stored apart.

    One pass labels each line with its first broken rule; the write
    partitions by disposition, so ``order_lines/disposition=accepted`` and
    ``order_lines/disposition=quarantined`` hold the two sets.
    """
    labelled = label_order_lines(star.order_lines, star.shoppers, star.catalog)
    disposition = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    stored = write_table(labelled.withColumn("disposition", disposition), f"{output}/order_lines",
                         partition_by=["disposition"])
    total = stored.count()
    if total != star.order_lines.count():
        raise RuntimeError("accepted and quarantined lines do not add up to the input")
    return stored.select(*ALL_LINE_COLUMNS, "reject_reason")


def repaired_catalog_table(star: Star, output: str) -> DataFrame:
    """Store the repaired catalog as a new table."""
    return write_table(repair_catalog(star.catalog), f"{output}/catalog_repaired")


def collapsed_lines_table(star: Star, output: str) -> DataFrame:
    """Store the order lines with re-sent copies collapsed to their first arrival."""
    return write_table(collapse_resent_lines(star.order_lines), f"{output}/order_lines_collapsed")


def dashboard_analyses(as_of: dt.date, metrics: DataFrame, bands: tuple) -> dict:
    """Every analysis of the dashboard as (lines, shoppers, catalog, budget) -> DataFrame.

    ``metrics`` are the customers' stored RFM metrics and ``bands`` the cut
    points of line amounts, which several analyses share.
    """
    return {
        "kpi_snapshot": lambda l, s, c, b: kpis.kpi_snapshot(l, s, c),
        "top_category": lambda l, s, c, b: kpis.top_category(l, c),
        "top_customers": lambda l, s, c, b: customers.top_customers(l, s),
        "bottom_customers": lambda l, s, c, b: customers.bottom_customers(l, s),
        "revenue_by_gender": lambda l, s, c, b: customers.revenue_by_gender(l, s),
        "customer_revenue_bands": lambda l, s, c, b: customers.customer_revenue_bands(l, bands),
        "buyer_type_pairs": lambda l, s, c, b: customers.buyer_type_pairs(l),
        "customer_lifetime_value": lambda l, s, c, b: customers.customer_lifetime_value(l, s),
        "product_band_revenue": lambda l, s, c, b: customers.product_band_revenue(l, c, bands),
        "rfm_scores": lambda l, s, c, b: rfm.rfm_scores(l, as_of, metrics),
        "segment_summary": lambda l, s, c, b: rfm.segment_summary(l, as_of, metrics),
        "top_products_share": lambda l, s, c, b: products.top_products_share(l, c),
        "bottom_products_share": lambda l, s, c, b: products.bottom_products_share(l, c),
        "revenue_by_category": lambda l, s, c, b: products.revenue_by_category(l, c),
        "product_lifecycle": lambda l, s, c, b: products.product_lifecycle(l, c),
        "product_monthly_revenue": lambda l, s, c, b: products.product_monthly_revenue(l, c),
        "category_monthly_revenue": lambda l, s, c, b: products.category_monthly_revenue(l, c),
        "top_models": lambda l, s, c, b: products.top_models(l, c),
        "model_revenue_by_category": lambda l, s, c, b: products.model_revenue_by_category(l, c),
        "revenue_by_status": lambda l, s, c, b: products.revenue_by_status(l, c),
        "category_revenue_share": lambda l, s, c, b: products.category_revenue_share(l, c),
        "status_revenue_share": lambda l, s, c, b: products.status_revenue_share(l, c),
        "category_coverage": lambda l, s, c, b: products.category_coverage(l, c),
        "category_drill_down": lambda l, s, c, b: products.category_drill_down(l, c),
        "product_scorecard": lambda l, s, c, b: products.product_scorecard(l, c),
        "monthly_seasonality": lambda l, s, c, b: fulfilment.monthly_seasonality(l),
        "fulfilment_by_month": lambda l, s, c, b: fulfilment.fulfilment_by_month(l),
        "customer_line_volume": lambda l, s, c, b: fulfilment.customer_line_volume(l),
        "product_line_volume": lambda l, s, c, b: products.product_line_volume(l),
        "budget_report": lambda l, s, c, b: budget_ops.budget_report(l, b),
        "monthly_budget_flags": lambda l, s, c, b: budget_ops.monthly_budget_flags(l, b),
        "quarterly_budget_variance": lambda l, s, c, b: budget_ops.quarterly_budget_variance(l, b),
        "cumulative_budget": lambda l, s, c, b: budget_ops.cumulative_budget(l, b),
        "monthly_kpi_trend": lambda l, s, c, b: budget_ops.monthly_kpi_trend(l, b),
        "month_over_month": lambda l, s, c, b: trends.month_over_month(l),
        "year_over_year": lambda l, s, c, b: trends.year_over_year(l),
        "quarter_revenue_share": lambda l, s, c, b: trends.quarter_revenue_share(l),
        "revenue_by_city": lambda l, s, c, b: customers.revenue_by_city(l, s),
        "repeat_buyer_summary": lambda l, s, c, b: customers.repeat_buyer_summary(l),
        "customer_gender_distribution": lambda l, s, c, b: customers.customer_gender_distribution(l, s),
        "new_and_returning_customers": lambda l, s, c, b: trends.new_and_returning_customers(l),
        "customer_360": lambda l, s, c, b: rfm.customer_profiles(l, s, as_of, bands),
        "budget_totals": lambda l, s, c, b: budget_ops.budget_totals(l, b),
        "total_budget_variance": lambda l, s, c, b: budget_ops.total_budget_variance(l, b),
        "monthly_budget_variance": lambda l, s, c, b: budget_ops.monthly_budget_variance(l, b),
        "budget_attainment_by_quarter": lambda l, s, c, b: budget_ops.budget_attainment_by_quarter(l, b),
        "revenue_by_quarter": lambda l, s, c, b: trends.revenue_by_quarter(l),
        "customer_cohort_retention": lambda l, s, c, b: trends.customer_cohort_retention(l),
        "product_repeat_rate": lambda l, s, c, b: products.product_repeat_rate(l, c),
        "rfm_metrics": lambda l, s, c, b: metrics,
        "rfm_cut_points": lambda l, s, c, b: rfm.cut_points(l, as_of, True, metrics, bands),
    }


def refresh_dashboard(star: Star, output: str, as_of: dt.date) -> DataFrame:
    """Build the sales table, run every analysis over it and store each result.

    The analyses read the stored sales table (which carries every order-line
    column they use) and the stored repaired catalog, so the expensive build
    happens once. So do the customers' RFM metrics and the cut points of line
    amounts. A few analyses run at a time, as many end in small steps that would
    leave most of a cluster idle. Returns one row per dashboard table: its name,
    path and row count.
    """
    sales = prepare_sales_table(star, f"{output}/prepared")
    spark = sales.sparkSession
    catalog = spark.read.parquet(f"{output}/prepared/catalog_repaired")
    lines = sales.select(*LINE_COLUMNS)
    metrics = rfm.reusable(rfm.rfm_metrics(lines, as_of))
    analyses = dashboard_analyses(as_of, metrics, customers.band_cut_points(lines))

    def refresh(name: str) -> tuple[str, str, int]:
        path = f"{output}/dashboard/{name}"
        return name, path, write_table(analyses[name](lines, star.shoppers, catalog, star.monthly_budget), path).count()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        written = list(pool.map(refresh, analyses))
    return spark.createDataFrame(written, "table_name string, path string, row_count bigint")



# DuckDB statement of the segmented sales lines, as of 2023-01-01.

def _segmentation_sql() -> str:
    from shoplens.operators.prepare import BUILD_SALES_LINES_SQL
    from shoplens.operators.rfm import RFM_CUTS_CTE, RFM_METRICS_CTE, RFM_SCORES_CTE
    return (f"WITH {RFM_METRICS_CTE}, {RFM_CUTS_CTE}, {RFM_SCORES_CTE}, sales AS ({BUILD_SALES_LINES_SQL}) "
            "SELECT sales.*, seg.segment FROM sales LEFT JOIN seg ON sales.customer_key = seg.customer_key")


RFM_SEGMENTATION_SQL = _segmentation_sql()
