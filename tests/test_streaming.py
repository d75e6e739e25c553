"""Streams and the incremental load survive restarts without losing or doubling lines.

Order lines are split by arrival time into files that land in a folder one
after another; each run processes what has landed, as a restarted job would.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import normalized
from golden import golden_star
from shoplens.operators.prepare import build_sales, collapse_resent_lines
from shoplens.sources.schemas import ALL_LINE_COLUMNS
from shoplens.sources.star import SchemaMismatch, load_star
from shoplens.streaming import incremental, streams


@pytest.fixture(scope="module")
def star(spark, data_root):
    return load_star(spark, os.path.join(data_root, "odd"))


def land_in_parts(star, folder, parts=3):
    """Write the order lines as ``parts`` files in arrival order; returns their paths."""
    ranked = star.order_lines.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("loaded_at")))
    paths = []
    for i in range(1, parts + 1):
        staged = os.path.join(folder, f"staged-{i}")
        ranked.where(F.col("_part") == i).select(*ALL_LINE_COLUMNS).coalesce(1).write.parquet(staged)
        paths.append(staged)
    return paths


def move_into(landing, staged, i):
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.replace(os.path.join(staged, name), os.path.join(landing, f"order_lines-{i}.parquet"))


def run_in_three_arrivals(spark, star, scratch, start):
    landing = os.path.join(scratch, "landing")
    staged = land_in_parts(star, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(staged):
        move_into(landing, part, i)
        streams.run_until_caught_up(start(spark, landing, out, ckpt))
    # A restart with nothing new changes nothing.
    streams.run_until_caught_up(start(spark, landing, out, ckpt))
    return out


def test_daily_revenue_equals_batch(spark, star, scratch):
    out = run_in_three_arrivals(spark, star, scratch, streams.start_daily_revenue)
    got = streams.read_daily_revenue(spark, out)
    expected = star.order_lines.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("sales_amount").cast("decimal(29,4)").alias("revenue"))
    assert normalized(got.collect()) == normalized(expected.collect())


def test_late_arrivals_once_each(spark, star, scratch):
    out = run_in_three_arrivals(spark, star, scratch, streams.start_late_arrivals)
    got = spark.read.parquet(out).select("order_number", "product_key", "customer_key", "order_date",
                                         "loaded_at", "days_late")
    expected = streams.late_lines(star.order_lines)
    assert normalized(got.collect()) == normalized(expected.collect())


def test_dedup_equals_collapse(spark, star, scratch):
    out = run_in_three_arrivals(spark, star, scratch, streams.start_dedup_lines)
    got = streams.read_dedup_lines(spark, out)
    assert normalized(got.collect()) == normalized(collapse_resent_lines(star.order_lines).collect())


def test_a_stream_may_start_before_the_first_file(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    streams.run_until_caught_up(streams.start_daily_revenue(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"))


def test_files_without_a_column_fail(spark, star, scratch):
    star.order_lines.drop("sales_amount").coalesce(1).write.parquet(f"{scratch}/landing")
    with pytest.raises(SchemaMismatch, match="sales_amount"):
        streams.start_daily_revenue(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt")


def test_incremental_load_stops_and_resumes(spark, star, scratch):
    target = os.path.join(scratch, "sales")
    lines, shoppers, catalog = star.order_lines, star.shoppers, star.catalog
    assert incremental.load_increment(lines, shoppers, catalog, target, batch_days=120, max_batches=2) == 2
    partial = incremental.read_loaded_sales(spark, target).count()
    # Data written but cut off before its progress marker does not count.
    build_sales(lines.limit(5), shoppers, catalog).write.parquet(f"{target}/data/window-0-cut-off")
    assert incremental.load_increment(lines, shoppers, catalog, target, batch_days=120) > 0
    assert incremental.load_increment(lines, shoppers, catalog, target, batch_days=120) == 0
    final = incremental.read_loaded_sales(spark, target)
    assert 0 < partial < final.count()
    assert normalized(final.collect()) == normalized(build_sales(lines, shoppers, catalog).collect())


def test_incremental_load_takes_lines_that_arrive_in_a_loaded_window(spark, star, scratch):
    """Half of the arrivals, then all but a backfilled tenth, then all."""
    lines = star.order_lines.withColumn("_draw", F.pmod(F.xxhash64("order_number", "loaded_at"), F.lit(10)))
    middle = lines.agg(F.expr("percentile_approx(loaded_at, 0.5)")).first()[0]
    for part in (lines.where((F.col("loaded_at") <= F.lit(middle)) & (F.col("_draw") > 0)), lines.where("_draw > 0"), lines):
        incremental.load_increment(part, star.shoppers, star.catalog, f"{scratch}/sales")
    expected = build_sales(star.order_lines, star.shoppers, star.catalog)
    assert normalized(incremental.read_loaded_sales(spark, f"{scratch}/sales").collect()) == normalized(expected.collect())


def test_incremental_load_follows_changed_attributes(spark, scratch):
    """Only windows with lines of a changed shopper or product are built again, also after a run that stopped early."""
    star = golden_star(spark)
    target = f"{scratch}/sales"

    def load(shoppers, catalog, **options):
        return incremental.load_increment(star.order_lines, shoppers, catalog, target, batch_days=30, **options)

    def check(shoppers, catalog):
        expected = build_sales(star.order_lines, shoppers, catalog)
        assert normalized(incremental.read_loaded_sales(spark, target).collect()) == normalized(expected.collect())

    assert load(star.shoppers, star.catalog) > 3
    moved = star.shoppers.withColumn("city", F.when(F.col("customer_key") == 4, F.lit(None)).otherwise(F.col("city")))
    assert load(moved, star.catalog) == 1
    check(moved, star.catalog)
    # Shopper 5 has no lines; copies of a row change nothing.
    assert load(moved.where("customer_key <> 5").union(moved.where("customer_key = 1")), star.catalog) == 0
    renamed = star.catalog.withColumn("category", F.when(F.col("product_key") == 20, F.lit("Safety")).otherwise(F.col("category")))
    assert load(moved, renamed, max_batches=1) == 1
    assert load(moved, renamed) > 0 and load(moved, renamed) == 0
    check(moved, renamed)


def test_small_windows_are_built_together(spark, scratch, monkeypatch):
    """Each build reads all shoppers, so there are fewer builds than windows; each window is still committed on its own."""
    star = golden_star(spark)
    builds = []
    monkeypatch.setattr(incremental, "build_sales", lambda *tables, **options: builds.append(1) or build_sales(*tables, **options))
    windows = incremental.load_increment(star.order_lines, star.shoppers, star.catalog, f"{scratch}/sales", batch_days=30)
    assert len(incremental.committed_batches(spark, f"{scratch}/sales")) == windows > len(builds) > 0
    expected = build_sales(star.order_lines, star.shoppers, star.catalog)
    assert normalized(incremental.read_loaded_sales(spark, f"{scratch}/sales").collect()) == normalized(expected.collect())
