"""Revenue trends: period-over-period change, quarters and customer cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import pct_of, ratio, utc_date
from shoplens.operators.base import AMOUNT
from shoplens.operators.planning import month_no, of_month_no


def month_over_month(lines: DataFrame) -> DataFrame:
    """Monthly revenue and its change from the previous month that had sales."""
    per = lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum(AMOUNT).alias("revenue"))
    previous = F.lag("revenue").over(Window.orderBy("year", "month"))
    return per.select("year", "month", F.col("revenue").cast("decimal(29,4)").alias("revenue"),
                      (F.col("revenue") - previous).cast("decimal(30,4)").alias("difference"))


def revenue_as_reported(lines: DataFrame) -> DataFrame:
    """Each month's revenue as known at the end of that month and of every month after it, by arrival time in UTC.

    ``completeness`` is the share of the revenue known by the latest arrival in
    the table. Lines that arrived before their month count from its end on.
    """
    per = (lines.groupBy(month_no("order_date").alias("month_no"), month_no(utc_date("loaded_at")).alias("arrived"))
           .agg(F.sum(AMOUNT).alias("revenue")))
    # From here on there is at most one row per pair of months.
    latest = F.max("arrived").over(Window.partitionBy())
    grid = F.sequence(F.lit(0), F.greatest(F.col("latest") - F.col("month_no"), F.lit(0)))
    known = F.when(F.col("arrived") <= F.col("month_no") + F.col("months_after"), F.col("revenue"))
    months = (per.withColumn("latest", latest).withColumn("months_after", F.explode(grid)).groupBy("month_no", "months_after")
              .agg(F.coalesce(F.sum(known), F.lit(0)).cast("decimal(29,4)").alias("revenue")))
    final = F.max_by("revenue", "months_after").over(Window.partitionBy("month_no"))
    return months.select(*of_month_no(), F.col("months_after"), "revenue", ratio(F.col("revenue"), final).alias("completeness"))


def year_over_year(lines: DataFrame) -> DataFrame:
    """Yearly revenue and its change from the previous year that had sales."""
    per = lines.groupBy(F.year("order_date").alias("year")).agg(F.sum(AMOUNT).alias("revenue"))
    previous = F.lag("revenue").over(Window.orderBy("year"))
    return per.select("year", F.col("revenue").cast("decimal(29,4)").alias("revenue"),
                      (F.col("revenue") - previous).cast("decimal(30,4)").alias("difference"))


def revenue_by_quarter(lines: DataFrame) -> DataFrame:
    """Revenue per quarter of the year, all years pooled."""
    return lines.groupBy(F.quarter("order_date").alias("quarter")).agg(
        F.sum(AMOUNT).cast("decimal(29,4)").alias("revenue"))


def quarter_revenue_share(lines: DataFrame) -> DataFrame:
    """Revenue per pooled quarter with its share of all revenue."""
    total = F.sum("revenue").over(Window.partitionBy())
    return revenue_by_quarter(lines).select("quarter", "revenue",
                                            pct_of(F.col("revenue"), total).alias("pct_of_total"))


def new_and_returning_customers(lines: DataFrame) -> DataFrame:
    """Per order month, first-time customers and customers who bought before.

    A customer's first month is the month of its earliest order over all
    lines. The lines are reduced to distinct (customer, month) pairs first, so
    the window partitioned by customer sees at most one row per month.
    """
    months = (lines.where(F.col("customer_key").isNotNull())
              .select("customer_key", (F.year("order_date") * 100 + F.month("order_date")).alias("period"))
              .distinct())
    first = F.min("period").over(Window.partitionBy("customer_key"))
    tagged = months.withColumn("first_period", first)
    return (tagged.groupBy((F.col("period") / 100).cast("int").alias("year"),
                           (F.col("period") % 100).cast("int").alias("month"))
            .agg(F.count_if(F.col("period") == F.col("first_period")).alias("new_customers"),
                 F.count_if(F.col("period") > F.col("first_period")).alias("returning_customers")))


def sales_to_date(lines: DataFrame, day_calendar: DataFrame) -> DataFrame:
    """Revenue of every calendar day, with month, quarter and year to date and last year's year to date.

    Lines are summed per day first. The running sums cover every day that has
    lines, also days that the calendar lacks, so a calendar that starts
    mid-year still shows the whole year to date. 29 February compares with
    28 February.
    """
    days = (lines.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("calendar_date"))
            .agg(F.coalesce(F.sum(AMOUNT), F.lit(0)).alias("revenue"))
            .join(day_calendar.select("calendar_date", F.lit(True).alias("listed")).distinct(), "calendar_date", "full")
            .withColumn("revenue", F.coalesce("revenue", F.lit(0))))

    def to_date(unit: str) -> Column:
        period = Window.partitionBy(F.trunc("calendar_date", unit)).orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
        return F.sum("revenue").over(period).cast("decimal(38,4)").alias(f"{unit}_to_date")

    running = days.select("calendar_date", "listed", F.col("revenue").cast("decimal(29,4)").alias("revenue"),
                          *(to_date(unit) for unit in ("month", "quarter", "year"))).where("listed").drop("listed")
    last_year = running.select(F.col("calendar_date").alias("day_before"), F.col("year_to_date").alias("last_year_to_date"))
    return running.join(last_year, F.add_months("calendar_date", -12) == F.col("day_before"), "left").drop("day_before")


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """What made revenue change from one year to the next: new, returned, lost, growing and shrinking customers.

    A year is compared with the closest earlier year that has lines. Lines are
    summed per customer and year first; each sum then counts once as this
    year's revenue and once as the next year's starting point. Lines without a
    customer form the driver ``unknown``.
    """
    yearly = (lines.groupBy("customer_key", F.year("order_date").alias("year")).agg(F.coalesce(F.sum(AMOUNT), F.lit(0)).alias("revenue"))
              .withColumn("first_year", F.min("year").over(Window.partitionBy("customer_key"))))
    in_order = Window.orderBy("year")
    years = lines.select(F.year("order_date").alias("year")).distinct().select(
        "year", F.lag("year").over(in_order).alias("previous"), F.lead("year").over(in_order).alias("following"))
    none = F.lit(None).cast("decimal(29,4)")
    amount = F.col("revenue").cast("decimal(29,4)")
    this_year = F.when(F.col("previous").isNotNull(), F.struct("year", none.alias("before"), amount.alias("now")))
    next_year = F.when(F.col("following").isNotNull(), F.struct(F.col("following").alias("year"), amount.alias("before"), none.alias("now")))
    compared = (yearly.join(years, "year").select("customer_key", "first_year", F.explode(F.array_compact(F.array(this_year, next_year))).alias("e"))
                .groupBy("customer_key", "first_year", "e.year").agg(F.max("e.before").alias("before"), F.max("e.now").alias("now")))
    before, now = F.col("before"), F.col("now")
    driver = (F.when(F.col("customer_key").isNull(), "unknown").when(now.isNull(), "lost")
              .when(before.isNull(), F.when(F.col("first_year") == F.col("year"), "new").otherwise("returned"))
              .when(now > before, "grown").when(now < before, "shrunk").otherwise("unchanged"))
    sums = compared.groupBy("year", driver.alias("driver")).agg(
        F.count("customer_key").alias("customers"), F.coalesce(F.sum("before"), F.lit(0)).cast("decimal(29,4)").alias("revenue_before"),
        F.coalesce(F.sum("now"), F.lit(0)).cast("decimal(29,4)").alias("revenue"))
    return sums.withColumn("change", (F.col("revenue") - F.col("revenue_before")).cast("decimal(30,4)"))


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders in each later month.

    A customer's cohort is the month of its earliest dated line. For every
    cohort and every month in which some of its customers ordered, returns
    the months since the cohort month, the cohort's active customers that
    month, the cohort size and the active share. Lines are reduced to
    distinct (customer, month) pairs before the per-customer window, so one
    customer with a third of all lines is still one row per month; the
    cohort totals come from a window over the few result rows per cohort.
    """
    months = (lines.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("period"))
              .distinct())
    tagged = months.withColumn("cohort", F.min("period").over(Window.partitionBy("customer_key")))
    active = tagged.groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("period") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return active.select((F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
                         (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
                         (F.col("period") - F.col("cohort")).cast("int").alias("months_since_first"),
                         "customers", size.alias("cohort_size"),
                         pct_of(F.col("customers"), size).alias("retention_pct"))


MONTH_OVER_MONTH_SQL = (
    "SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(r AS DECIMAL(29,4)) AS revenue, "
    "CAST(r - lag(r) OVER (ORDER BY y, m) AS DECIMAL(30,4)) AS difference FROM (SELECT year(order_date) AS y, "
    "month(order_date) AS m, sum(sales_amount) AS r FROM order_lines GROUP BY 1, 2)")
REVENUE_AS_REPORTED_SQL = (
    "WITH l AS (SELECT year(order_date) * 12 + month(order_date) - 1 AS m, year(loaded_at) * 12 + month(loaded_at) - 1 AS a, sales_amount "
    "FROM order_lines), g AS (SELECT m, unnest(range(greatest((SELECT max(a) FROM l) - m, 0) + 1)) AS k FROM (SELECT DISTINCT m FROM l)), "
    "r AS (SELECT g.m, k, CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(29,4)) AS revenue FROM g LEFT JOIN l ON l.m = g.m AND a <= g.m + k "
    "GROUP BY 1, 2) SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, CAST(k AS INTEGER) AS months_after, revenue, "
    "CAST(revenue AS DOUBLE) / nullif(CAST(arg_max(revenue, k) OVER (PARTITION BY m) AS DOUBLE), 0) AS completeness FROM r")
YEAR_OVER_YEAR_SQL = (
    "SELECT CAST(y AS INTEGER) AS year, CAST(r AS DECIMAL(29,4)) AS revenue, "
    "CAST(r - lag(r) OVER (ORDER BY y) AS DECIMAL(30,4)) AS difference FROM (SELECT year(order_date) AS y, "
    "sum(sales_amount) AS r FROM order_lines GROUP BY 1)")
REVENUE_BY_QUARTER_SQL = ("SELECT CAST(quarter(order_date) AS INTEGER) AS quarter, "
                          "CAST(sum(sales_amount) AS DECIMAL(29,4)) AS revenue FROM order_lines GROUP BY 1")
QUARTER_REVENUE_SHARE_SQL = (
    "SELECT quarter, CAST(revenue AS DECIMAL(29,4)) AS revenue, round(CAST(revenue AS DOUBLE) * 100.0 / "
    "NULLIF(CAST((SELECT sum(sales_amount) FROM order_lines) AS DOUBLE), 0), 2) AS pct_of_total FROM "
    "(SELECT CAST(quarter(order_date) AS INTEGER) AS quarter, sum(sales_amount) AS revenue FROM order_lines "
    "GROUP BY 1)")
NEW_AND_RETURNING_CUSTOMERS_SQL = (
    "WITH cm AS (SELECT DISTINCT customer_key, year(order_date) * 100 + month(order_date) AS p FROM order_lines "
    "WHERE customer_key IS NOT NULL), f AS (SELECT customer_key, min(p) AS fp FROM cm GROUP BY customer_key) "
    "SELECT CAST(cm.p // 100 AS INTEGER) AS year, CAST(cm.p % 100 AS INTEGER) AS month, "
    "CAST(count(CASE WHEN cm.p = f.fp THEN 1 END) AS BIGINT) AS new_customers, "
    "CAST(count(CASE WHEN cm.p > f.fp THEN 1 END) AS BIGINT) AS returning_customers "
    "FROM cm JOIN f ON cm.customer_key = f.customer_key GROUP BY 1, 2")
CUSTOMER_COHORT_RETENTION_SQL = (
    "WITH cm AS (SELECT DISTINCT customer_key, year(order_date) * 12 + month(order_date) - 1 AS p "
    "FROM order_lines WHERE customer_key IS NOT NULL AND order_date IS NOT NULL), "
    "f AS (SELECT customer_key, min(p) AS c FROM cm GROUP BY customer_key), "
    "a AS (SELECT f.c, cm.p, count(*) AS n FROM cm JOIN f ON cm.customer_key = f.customer_key GROUP BY 1, 2), "
    "s AS (SELECT c, n AS size FROM a WHERE p = c) "
    "SELECT CAST(a.c // 12 AS INTEGER) AS cohort_year, CAST(a.c % 12 + 1 AS INTEGER) AS cohort_month, "
    "CAST(a.p - a.c AS INTEGER) AS months_since_first, CAST(a.n AS BIGINT) AS customers, "
    "CAST(s.size AS BIGINT) AS cohort_size, round(CAST(a.n AS DOUBLE) * 100.0 / CAST(s.size AS DOUBLE), 2) AS retention_pct "
    "FROM a JOIN s ON a.c = s.c")
SALES_TO_DATE_SQL = (
    "WITH d AS (SELECT DISTINCT calendar_date AS day FROM day_calendar), "
    "t AS (SELECT day, (SELECT sum(sales_amount) FROM order_lines WHERE order_date = day) AS revenue, "
    "(SELECT sum(sales_amount) FROM order_lines WHERE order_date BETWEEN date_trunc('month', day) AND day) AS m, "
    "(SELECT sum(sales_amount) FROM order_lines WHERE order_date BETWEEN date_trunc('quarter', day) AND day) AS q, "
    "(SELECT sum(sales_amount) FROM order_lines WHERE order_date BETWEEN date_trunc('year', day) AND day) AS y FROM d) "
    "SELECT t.day AS calendar_date, CAST(coalesce(t.revenue, 0) AS DECIMAL(29,4)) AS revenue, "
    "CAST(coalesce(t.m, 0) AS DECIMAL(38,4)) AS month_to_date, CAST(coalesce(t.q, 0) AS DECIMAL(38,4)) AS quarter_to_date, "
    "CAST(coalesce(t.y, 0) AS DECIMAL(38,4)) AS year_to_date, "
    "CASE WHEN p.day IS NOT NULL THEN CAST(coalesce(p.y, 0) AS DECIMAL(38,4)) END AS last_year_to_date "
    "FROM t LEFT JOIN t p ON p.day = CAST(t.day - INTERVAL 1 YEAR AS DATE)")
REVENUE_BRIDGE_SQL = (
    "WITH l AS (SELECT customer_key AS c, year(order_date) AS y, coalesce(sales_amount, 0) AS a FROM order_lines), "
    "s AS (SELECT y, (SELECT max(y) FROM l WHERE l.y < k.y) AS p FROM (SELECT DISTINCT y FROM l) k), "
    "t AS (SELECT s.y, s.p, l.c, sum(CASE WHEN l.y = s.p THEN a ELSE 0 END) AS b, sum(CASE WHEN l.y = s.y THEN a ELSE 0 END) AS n, "
    "bool_or(l.y = s.p) AS had, bool_or(l.y = s.y) AS has, bool_or(l.y < s.p) AS older FROM s JOIN l ON l.y <= s.y WHERE s.p IS NOT NULL GROUP BY 1, 2, 3), "
    "d AS (SELECT *, CASE WHEN c IS NULL THEN 'unknown' WHEN had AND NOT has THEN 'lost' WHEN has AND NOT had AND older THEN 'returned' "
    "WHEN has AND NOT had THEN 'new' WHEN n > b THEN 'grown' WHEN n < b THEN 'shrunk' ELSE 'unchanged' END AS driver FROM t WHERE had OR has) "
    "SELECT CAST(y AS INTEGER) AS year, driver, count(c) AS customers, CAST(sum(b) AS DECIMAL(29,4)) AS revenue_before, "
    "CAST(sum(n) AS DECIMAL(29,4)) AS revenue, CAST(sum(n) - sum(b) AS DECIMAL(30,4)) AS change FROM d GROUP BY 1, 2")
