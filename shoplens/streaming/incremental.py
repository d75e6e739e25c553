"""Incremental load of the sales table, in batches of arrival time.

Arrival times (``loaded_at``) fall into windows of ``batch_days`` UTC days on a
fixed grid. A run counts the lines of every window and builds the windows whose
count differs from what was last committed: new windows, the latest one while
lines still arrive in it, and older ones that a backfilled file has reached.
Windows with lines of a shopper or product whose attributes have changed since
are built again too. For that, digests of all attributes are kept by key.
Lines are repaired and joined exactly as the full build does. Every join reads
all shoppers, so small windows are built together until they have lines enough
to be worth it; a load of few new lines still is one small build.

Every build of a window goes to a folder of its own. A progress marker that
names the folder is written after the data, and the latest marker of a window
counts. So a run that is cut off leaves the last good state in place, and
nothing is lost or doubled. Folders that no marker names any more may be
removed while nobody reads the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import MICROS_PER_DAY, any_true
from shoplens.operators.prepare import build_sales, product_attributes, shopper_attributes
from shoplens.session import list_children, read_text, write_text
from shoplens.sources.schemas import CATALOG, ORDER_LINES, SALES_COLUMNS, SHOPPERS


def committed_batches(spark, target: str) -> dict[int | None, dict]:
    """The latest progress marker of each window; lines without an arrival time have the window None."""
    folder = f"{target}/_progress"
    markers = [json.loads(read_text(spark, f"{folder}/{name}")) for name in list_children(spark, folder)
               if name.startswith("batch-")]
    return {marker["window"]: marker for marker in sorted(markers, key=lambda marker: marker["version"])}


def attribute_digests(shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """A digest of what the sales table shows of each shopper and product: ``kind``, ``key``, ``digest``."""
    parts = []
    for key, table in (("customer_key", shopper_attributes(shoppers)), ("product_key", product_attributes(catalog))):
        others = [F.col(c) for c in sorted(table.columns) if c != key]
        # A hash passes over NULLs, so where they are counts as well.
        parts.append(table.select(F.lit(key).alias("kind"), F.col(key).alias("key"),
                                  F.xxhash64(*others, *(c.isNull() for c in others)).alias("digest")))
    return parts[0].unionByName(parts[1])


def windows_of_changed(lines: DataFrame, window: Column, before: DataFrame, now: DataFrame) -> set[int | None] | None:
    """Windows with lines of keys whose attributes differ between two sets of digests; None if no key differs."""
    old = before.select("kind", "key", F.col("digest").alias("old_digest"))
    changed = now.join(old, ["kind", "key"], "full").where(~F.col("digest").eqNullSafe(F.col("old_digest"))).select("kind", "key")
    if changed.isEmpty():
        return None
    hit = [lines.select(window.alias("window"), F.col(kind).alias("key")).join(changed.where(F.col("kind") == kind), "key", "left_semi")
           .select("window").distinct() for kind in ("customer_key", "product_key")]
    return {row["window"] for row in hit[0].union(hit[1]).distinct().collect()}


def built_together(windows: list[int | None], lines: dict[int | None, int], least: int) -> Iterator[list[int | None]]:
    """The windows in their order, in runs that stop as soon as they have ``least`` lines."""
    run: list[int | None] = []
    for window in windows:
        run.append(window)
        if sum(lines[w] for w in run) >= least:
            yield run
            run = []
    if run:
        yield run


def load_increment(lines: DataFrame, shoppers: DataFrame, catalog: DataFrame, target: str,
                   batch_days: int = 91, max_batches: int | None = None) -> int:
    """Build the windows whose lines or attributes changed since the last run, oldest first; returns how many.

    ``max_batches`` stops the run early, as a scheduler's time limit would.
    """
    spark = lines.sparkSession
    done = committed_batches(spark, target)
    if any(marker["batch_days"] != batch_days for marker in done.values()):
        raise ValueError(f"{target} was loaded with another batch_days")
    length = batch_days * MICROS_PER_DAY
    window = F.floor(F.unix_micros("loaded_at") / F.lit(length)).cast("bigint")
    arrived = {row["window"]: row["count"] for row in lines.groupBy(window.alias("window")).count().collect()}
    digests = attribute_digests(shoppers, catalog)
    used = {marker["attributes"] for marker in done.values()}
    outdated = {name: windows_of_changed(lines, window, spark.read.parquet(f"{target}/{name}"), digests) for name in sorted(used)}
    current = next((name for name, windows in outdated.items() if windows is None), None)
    if current is None:
        current = f"attributes/{uuid.uuid4().hex[:12]}"
        digests.write.parquet(f"{target}/{current}")

    def commit(w: int | None, folder: str) -> None:
        version = done[w]["version"] + 1 if w in done else 0
        write_text(spark, f"{target}/_progress/batch-{w}-{version:06d}.json", json.dumps(
            {"window": w, "version": version, "batch_days": batch_days, "lines": arrived[w], "folder": folder, "attributes": current}))

    changed = []
    for w in sorted(arrived, key=lambda w: (w is not None, w or 0)):
        if w not in done or done[w]["lines"] != arrived[w] or w in (outdated[done[w]["attributes"]] or ()):
            changed.append(w)
        elif done[w]["attributes"] != current:
            commit(w, done[w]["folder"])  # the changes touch none of its lines

    def own(w: int | None) -> Column:
        # A range of arrival times lets the scan skip row groups by their statistics.
        return F.col("loaded_at").isNull() if w is None else (
            (F.col("loaded_at") >= F.timestamp_micros(F.lit(w * length)))
            & (F.col("loaded_at") < F.timestamp_micros(F.lit((w + 1) * length))))

    # With twice as many lines as shoppers per build, the lines are most of what is shuffled.
    for run in built_together(changed[:max_batches], arrived, 2 * shoppers.count()):
        folder = f"data/{uuid.uuid4().hex[:12]}"
        arriving = lines.where(any_true([own(w) for w in run])).withColumn("arrived", F.coalesce(window.cast("string"), F.lit("None")))
        build_sales(arriving, shoppers, catalog, keep=["arrived"]).write.partitionBy("arrived").parquet(f"{target}/{folder}")
        for w in run:
            commit(w, f"{folder}/arrived={w}")
    return len(changed[:max_batches])


def read_loaded_sales(spark, target: str) -> DataFrame:
    """The sales table as loaded so far (committed batches only)."""
    fields = {f.name: f for table in (ORDER_LINES, SHOPPERS, CATALOG) for f in table.fields}
    schema = T.StructType([fields[c] for c in SALES_COLUMNS])
    folders = [f"{target}/{marker['folder']}" for marker in committed_batches(spark, target).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
