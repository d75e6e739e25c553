"""Structured Streaming jobs over arriving order-line files.

Order lines land as Parquet files; every file matching the source pattern is
one arrival. Each job keeps its progress in a checkpoint folder, so a restart
resumes after the last committed micro-batch, and writes its output so that
re-running a micro-batch replaces, never repeats, what that batch wrote.
``run_until_caught_up`` processes everything available and stops, which is
how a scheduled job or a test drives the stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.columns import utc_date
from shoplens.sources.schemas import ALL_LINE_COLUMNS, LINE_COLUMNS, ORDER_LINES
from shoplens.sources.star import SchemaMismatch, conform


def check_landed_files(spark: SparkSession, source: str) -> None:
    try:
        landed = spark.read.parquet(source)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # no file has landed yet
            return
        raise
    conform(landed, ORDER_LINES, "order_lines")
    if other := [f.name for f in landed.schema if f.name in ORDER_LINES.names and f.dataType != ORDER_LINES[f.name].dataType]:
        raise SchemaMismatch(f"order_lines: other types in column(s) {', '.join(other)}")


def order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving order lines from Parquet files matching ``source`` (a folder or glob).

    Fails if the files that lie there at the start lack a declared column or
    hold it as another type.
    """
    check_landed_files(spark, source)
    reader = spark.readStream.schema(ORDER_LINES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).select(*ALL_LINE_COLUMNS)


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


# Live revenue per order day ----------------------------------------------------

def daily_revenue_updates(lines: DataFrame) -> DataFrame:
    """Running line count and revenue per order day.

    No watermark: a line arriving months late still updates its day. The state
    holds one row per order day, which grows with the calendar, not the data.
    """
    return lines.groupBy("order_date").agg(F.count(F.lit(1)).alias("order_lines"),
                                           F.sum("sales_amount").alias("revenue"))


def start_daily_revenue(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream daily totals; each micro-batch writes the days it changed."""
    updates = daily_revenue_updates(order_line_stream(spark, source, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (updates.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Current totals: for each day, the row of the latest batch that changed it."""
    updates = spark.read.parquet(output)
    latest = F.max_by(F.struct("order_lines", "revenue"), "batch_id")
    return (updates.groupBy("order_date").agg(latest.alias("t"))
            .select("order_date", F.col("t.order_lines").cast("bigint").alias("order_lines"),
                    F.col("t.revenue").cast("decimal(29,4)").alias("revenue")))


# Late arrivals ------------------------------------------------------------------

def late_lines(lines: DataFrame, max_days: int = 7) -> DataFrame:
    """Lines whose UTC arrival date is more than ``max_days`` after the order date."""
    days_late = F.datediff(utc_date("loaded_at"), F.col("order_date"))
    return (lines.select("order_number", "product_key", "customer_key", "order_date", "loaded_at",
                         days_late.alias("days_late"))
            .where(F.col("days_late") > max_days))


def start_late_arrivals(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_days: int = 7, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append late lines to a Parquet table; the file sink commits exactly once."""
    late = late_lines(order_line_stream(spark, source, max_files_per_trigger), max_days)
    return (late.writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Deduplication of re-sent lines ---------------------------------------------------

def start_dedup_lines(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each line's first arrival; drop exact repeats and later re-sends.

    A streaming aggregation keyed on the seven business columns (NULL equal to
    NULL) keeps the earliest arrival of every line in the state store, which is
    partitioned by key across the cluster and checkpointed, so a restart keeps
    the set of seen lines. Each micro-batch writes the lines it touched to its
    own folder: a new line is written in the batch it first arrives; a later
    copy rewrites the same earliest arrival. ``read_dedup_lines`` keeps one row
    per line.
    """
    lines = order_line_stream(spark, source, max_files_per_trigger)
    firsts = lines.groupBy(*LINE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return (firsts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_dedup_lines(spark: SparkSession, output: str) -> DataFrame:
    """One row per distinct line with its earliest arrival."""
    written = spark.read.parquet(output)
    return written.groupBy(*LINE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at")).select(*ALL_LINE_COLUMNS)


# DuckDB statements of the final results, over the whole table at once.

STREAM_DAILY_REVENUE_SQL = ("SELECT order_date, CAST(count(*) AS BIGINT) AS order_lines, "
                            "CAST(sum(sales_amount) AS DECIMAL(29,4)) AS revenue FROM order_lines GROUP BY order_date")
STREAM_LATE_ARRIVALS_SQL = (
    "SELECT order_number, product_key, customer_key, order_date, loaded_at, days_late FROM "
    "(SELECT *, CAST(date_diff('day', order_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS days_late "
    "FROM order_lines) WHERE days_late > 7")
