"""Whom to address with what: upgrade offers, products to phase out, and what customers buy next.

Lines are first reduced to one row per customer and product or day, so a
customer with a third of all lines costs no more than the catalog or the
calendar allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio
from shoplens.functions.partitions import partitions_for
from shoplens.operators.base import AMOUNT, with_products
from shoplens.operators.rfm import (RFM_CUTS_CTE, RFM_METRICS_CTE, RFM_SCORES_CTE, SEGMENTS, reusable, rfm_cuts, rfm_metrics,
                                    score_customers)

MONEY_SUM = "decimal(29,4)"


def premium_upgrade_targets(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """The smallest order on ``as_of`` that would lift each Gold or Silver customer to Premium.

    The order resets the inactive days, adds one to the order count and its
    amount to the spend, while all cut points stay. ``needed_amount`` is in
    whole cents, at least one, and NULL where no amount is enough.
    """
    metrics = reusable(rfm_metrics(lines, as_of))
    cuts = rfm_cuts(metrics)
    now = score_customers(metrics, cuts).where(F.col("customer_key").isNotNull() & F.col("segment").isin("Gold", "Silver"))
    after = score_customers(now.select(
        "customer_key", F.least("inactive_days", F.lit(0)).alias("inactive_days"), (F.col("frequency") + 1).alias("frequency"),
        F.coalesce("monetary", F.lit(0)).cast(MONEY_SUM).alias("monetary"),
        F.struct("segment", "rfm_score", "monetary", "frequency").alias("now")), cuts)

    def above(cut: str):
        """The fewest cents that lift the spend above a cut point."""
        gap = F.lit(cuts[cut]).cast("decimal(29,6)") - F.col("monetary")
        cent = F.lit(1).cast("decimal(3,2)") / 100
        needed = ((F.floor(gap * 100) + 1) * cent).cast("decimal(29,2)")
        return F.when(gap.isNotNull(), F.greatest(needed, cent.cast("decimal(29,2)")))

    missing = dict(SEGMENTS)["Premium"] - F.col("recency_score") - F.col("frequency_score")
    amount = (F.when(missing <= 1, F.lit("0.01").cast("decimal(29,2)")).when(missing == 2, above("p45_monetary"))
              .when(missing == 3, above("p95_monetary")))
    return after.select("customer_key", "now.segment", "now.rfm_score", amount.alias("needed_amount"),
                        ratio(F.col("now.monetary"), F.col("now.frequency")).alias("average_order"))


def phase_out_impact(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per outdated product: its customers, the loyal ones, what they spend, and who of them has its successor.

    Loyal customers have more than one order number. The successor is the
    current product with the same item code. Revenue at stake is everything
    that the product's loyal customers spent, on whatever product.
    """
    current = (catalog.where("status = 'Current'").groupBy("item_code").agg(F.max("product_key").alias("successor_key")))
    products = catalog.select("product_key", "product_name", "item_code", "status").join(current, "item_code", "left")
    bought = lines.where(F.col("customer_key").isNotNull()).groupBy("customer_key", "product_key").agg(
        F.sum(AMOUNT).alias("revenue"), F.min("order_number").alias("first_number"), F.max("order_number").alias("last_number"))
    # Both windows use one shuffle by customer; a customer has at most one row per product.
    customer, item = Window.partitionBy("customer_key"), Window.partitionBy("customer_key", "successor_key")
    bought = (bought.join(products.select("product_key", "successor_key", "status"), "product_key", "left")
              .withColumn("has_successor", F.max(F.col("product_key") == F.col("successor_key")).over(item))
              .withColumn("loyal", F.min("first_number").over(customer) < F.max("last_number").over(customer))
              .withColumn("spent", F.sum("revenue").over(customer)))
    loyal = F.coalesce("loyal", F.lit(False))
    counts = bought.where("status = 'Outdated'").groupBy("product_key").agg(
        F.count("*").alias("customers"), F.count_if(loyal).alias("loyal_customers"),
        F.count_if(loyal & F.col("has_successor")).alias("successor_buyers"),
        F.sum(F.when(loyal, F.col("revenue"))).cast(MONEY_SUM).alias("loyal_revenue"),
        F.sum(F.when(loyal, F.col("spent"))).cast(MONEY_SUM).alias("revenue_at_stake"))
    return products.where("status = 'Outdated'").join(counts, "product_key", "left").select(
        "product_key", "product_name", "successor_key",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("customers", "loyal_customers", "successor_buyers")),
        "loyal_revenue", "revenue_at_stake")


def next_purchase_paths(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """What customers buy on their next order day after each sub-category, how often and how many days later.

    A purchase is everything that a customer ordered on one day. Purchases
    whose lines have no known product still count as the next purchase.
    """
    days = (with_products(lines.where(F.col("customer_key").isNotNull()).select("customer_key", "order_date", "product_key"),
                          catalog, ["sub_category"])
            .groupBy("customer_key", "order_date").agg(F.collect_set("sub_category").alias("held")))
    days = days.repartition(partitions_for(lines), "customer_key")
    history = Window.partitionBy("customer_key").orderBy("order_date")
    steps = (days.select("customer_key", "order_date", "held", F.lead("order_date").over(history).alias("next_date"),
                         F.lead("held").over(history).alias("next_held"))
             .where(F.col("next_date").isNotNull())
             .select("customer_key", "order_date", F.datediff("next_date", "order_date").alias("days"),
                     F.explode("held").alias("from_sub_category"), "next_held"))
    # Next to its pairs, every purchase has one row without a target, which counts towards the share's total.
    pairs = steps.select("customer_key", "order_date", "days", "from_sub_category", F.explode(
        F.concat("next_held", F.array(F.lit(None).cast("string")))).alias("to_sub_category"))
    # The lines are already partitioned by customer, so telling a customer's first such pair needs no shuffle.
    pair = ("from_sub_category", "to_sub_category")
    nth = F.row_number().over(Window.partitionBy("customer_key", *pair).orderBy("order_date"))
    by_days = (pairs.withColumn("nth", nth).groupBy(*pair, "days")
               .agg(F.count("*").alias("n"), F.count_if(F.col("nth") == 1).alias("new_customers")))
    reached = F.sum("n").over(Window.partitionBy(*pair).orderBy("days"))
    all_of_pair = F.sum("n").over(Window.partitionBy(*pair))
    ranked = by_days.withColumn("reached", reached).withColumn("all", all_of_pair)

    def day_at(rank):
        return F.min(F.when(F.col("reached") >= rank, F.col("days")))

    found = ranked.groupBy(*pair).agg(
        F.sum("n").alias("purchases"), F.sum("new_customers").alias("customers"),
        ((day_at(F.floor((F.col("all") + 1) / 2)) + day_at(F.floor(F.col("all") / 2) + 1)) / 2).alias("median_days"))
    total = F.max(F.when(F.col("to_sub_category").isNull(), F.col("purchases"))).over(Window.partitionBy("from_sub_category"))
    return (found.withColumn("share", ratio(F.col("purchases"), total)).where(F.col("to_sub_category").isNotNull())
            .select(*pair, "purchases", "customers", "share", "median_days"))


# DuckDB statements of the same results, upgrade targets as of 2023-01-01.

PREMIUM_UPGRADE_TARGETS_SQL = (
    f"WITH {RFM_METRICS_CTE}, {RFM_CUTS_CTE}, {RFM_SCORES_CTE}, a AS (SELECT m.*, segment, total, "
    "7 - CASE WHEN least(inactive_days, 0) >= p66 THEN 1 WHEN least(inactive_days, 0) > p33 THEN 2 ELSE 3 END "
    "- CASE WHEN frequency >= 4 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END AS need, "
    "CAST(CASE WHEN need = 2 THEN p45 WHEN need = 3 THEN p95 END AS DECIMAL(24,6)) "
    "- CAST(coalesce(m.monetary, 0) AS DECIMAL(24,4)) AS gap FROM seg JOIN m USING (customer_key), rc "
    "WHERE segment IN ('Gold', 'Silver')) SELECT customer_key, segment, CAST(total AS INTEGER) AS rfm_score, "
    "CAST(CASE WHEN need <= 1 OR gap < 0 THEN 0.01 ELSE (floor(gap * 100) + 1) / 100 END AS DECIMAL(29,2)) AS needed_amount, "
    "CAST(monetary AS DOUBLE) / nullif(frequency, 0) AS average_order FROM a")
PHASE_OUT_IMPACT_SQL = (
    "WITH l AS (SELECT * FROM order_lines WHERE customer_key IS NOT NULL), "
    "loyal AS (SELECT customer_key, sum(sales_amount) AS spent FROM l GROUP BY 1 HAVING count(DISTINCT order_number) > 1), "
    "p AS (SELECT product_key, product_name, (SELECT max(n.product_key) FROM catalog n WHERE n.item_code = c.item_code "
    "AND n.status = 'Current') AS successor_key FROM catalog c WHERE status = 'Outdated'), "
    "b AS (SELECT product_key, customer_key, sum(sales_amount) AS revenue FROM l GROUP BY 1, 2) "
    "SELECT p.product_key, any_value(product_name) AS product_name, any_value(successor_key) AS successor_key, "
    "count(b.customer_key) AS customers, count(loyal.customer_key) AS loyal_customers, "
    "count(CASE WHEN loyal.customer_key IS NOT NULL THEN s.customer_key END) AS successor_buyers, "
    "CAST(sum(CASE WHEN loyal.customer_key IS NOT NULL THEN b.revenue END) AS DECIMAL(29,4)) AS loyal_revenue, "
    "CAST(sum(spent) AS DECIMAL(29,4)) AS revenue_at_stake FROM p LEFT JOIN b ON b.product_key = p.product_key "
    "LEFT JOIN loyal ON loyal.customer_key = b.customer_key "
    "LEFT JOIN b s ON s.product_key = p.successor_key AND s.customer_key = b.customer_key GROUP BY 1")
NEXT_PURCHASE_PATHS_SQL = (
    "WITH l AS (SELECT DISTINCT customer_key, order_date, CASE WHEN c.product_key IS NULL THEN NULL "
    "WHEN sub_category IS NULL OR lower(rtrim(sub_category)) = 'null' THEN 'Others' ELSE sub_category END AS sub "
    "FROM order_lines o LEFT JOIN catalog c ON o.product_key = c.product_key WHERE customer_key IS NOT NULL), "
    "d AS (SELECT customer_key, order_date, lead(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS next_date "
    "FROM (SELECT DISTINCT customer_key, order_date FROM l)), "
    "f AS (SELECT l.*, next_date FROM l JOIN d USING (customer_key, order_date) WHERE next_date IS NOT NULL AND sub IS NOT NULL), "
    "t AS (SELECT sub, count(*) AS total FROM f GROUP BY 1) "
    "SELECT f.sub AS from_sub_category, l.sub AS to_sub_category, count(*) AS purchases, "
    "count(DISTINCT f.customer_key) AS customers, count(*) / any_value(total) AS share, "
    "median(f.next_date - f.order_date) AS median_days FROM f JOIN l ON l.customer_key = f.customer_key "
    "AND l.order_date = f.next_date AND l.sub IS NOT NULL JOIN t ON t.sub = f.sub GROUP BY 1, 2")
