"""Typed loading fails loudly on missing columns and unreadable values."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from shoplens.plans import queries
from shoplens.session import list_children, read_text, shared_folder, write_text
from shoplens.sources.schemas import TABLES
from shoplens.sources.star import SchemaMismatch, conform, load_star, write_table


def test_load_star_types(spark, data_root):
    star = load_star(spark, os.path.join(data_root, "sf0.001"))
    for name, df in star.items():
        assert df.schema.simpleString() == TABLES[name].simpleString()


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "2020-01-01")], "customer_key bigint, first_name string")
    with pytest.raises(SchemaMismatch, match="last_name"):
        conform(df, TABLES["shoppers"], "shoppers")


def test_unreadable_value_fails(spark):
    # A key stored as text that is not a number must not turn into NULL.
    df = spark.createDataFrame([("x1", "A", "B", "A B", "Male", None, "Oslo")],
                               "customer_key string, first_name string, last_name string, full_name string, "
                               "gender string, first_purchase_date date, city string")
    typed = conform(df, TABLES["shoppers"], "shoppers")
    with pytest.raises(Exception):
        typed.collect()


def test_write_table_refuses_overwrite(spark, scratch):
    df = spark.range(3)
    path = os.path.join(scratch, "t")
    assert write_table(df, path).count() == 3
    with pytest.raises(FileExistsError):
        write_table(df, path)
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("table, column, value", [
    ("shoppers", "customer_key", "'x123'"), ("shoppers", "customer_key", "1.7D"), ("monthly_budget", "budget", "1.23456D"),
    ("monthly_budget", "budget", "'1.23456'")])
def test_values_that_do_not_fit_fail_the_load(spark, data_root, scratch, table, column, value):
    for name in TABLES:
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == table:
            rows = rows.withColumn(column, F.expr(value))
        rows.write.parquet(f"{scratch}/{name}.parquet")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match=f"column {column}: not a"):
                queries.load_star(spark, scratch).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_timestamps_without_zone_are_utc(spark):
    rows = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-14 02:30:00' AS loaded_at")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        schema = TABLES["order_lines"]
        typed = conform(rows, type(schema)([schema["loaded_at"]]))
        assert typed.select(F.unix_seconds("loaded_at")).first()[0] == 1615689000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_small_files_on_the_file_system_of_the_data(spark, scratch):
    write_text(spark, f"{scratch}/a/b.json", "größer")
    assert read_text(spark, f"file:{scratch}/a/b.json") == "größer"
    assert list_children(spark, f"{scratch}/a") == ["b.json"] and list_children(spark, f"{scratch}/none") == []


def test_a_cluster_needs_a_shared_folder():
    class Nothing:
        master = "yarn"
        conf = {}
        getCheckpointDir = staticmethod(lambda: None)
    Nothing.sparkContext = Nothing
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(Nothing)
