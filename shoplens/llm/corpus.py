"""Reading corpus tables, storing intermediate tables and walking text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import run_folder


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    Later steps then start from files that survive lost executors, and joins
    see a plain scan, so adaptive execution can split hot keys on either side.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column ``row`` beside its ``text``, so that computed columns can't clash with the table's own."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), "text")


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes, NULL as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


# Texts held as Python objects at a time: so many, and so many bytes unless a single text has more.
ROWS_AT_ONCE = 512
BYTES_AT_ONCE = 16 << 20


def portions(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and number of rows of the portions in which rows of these sizes are worked on."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        room = (ends[start - 1] if start else 0) + BYTES_AT_ONCE
        rows = max(1, min(int(np.searchsorted(ends, room, side="right")) - start, ROWS_AT_ONCE))
        yield start, rows
        start += rows


def map_texts(docs: DataFrame, schema: str, make: Callable[[], Callable[[list[bytes]], list[pa.Array]]],
              keys: Iterable[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Append columns computed from whole texts to the ``keys`` columns.

    ``make`` runs once per task and returns the function that turns a list of
    UTF-8 texts into one Arrow array per column of ``schema`` (a DDL string of
    the appended columns). Key columns pass through as they are, NULL included.
    """
    keys = list(keys)
    kept = docs.select(*keys, F.col(text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for batch in batches:
            work = work or make()
            for start, rows in portions(pc.binary_length(batch.column(len(keys))).fill_null(0).to_numpy(zero_copy_only=False)):
                part = batch.slice(start, rows)
                made = work(utf8(part.column(len(keys))))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(keys))), *made],
                                                 names=[*keys, *names])

    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return kept.mapInArrow(run, ", ".join([*fields, schema]))


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``doc_id``, ``label`` and ``text`` of the documents of at most ``sample`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``; an id with several gets the smallest.
    The ids are chosen by their hash, so they are the same in every run, and are
    few enough to be sent to the texts, which stay where they are.
    """
    chosen = (labels.groupBy("doc_id").agg(F.min("label").alias("label")).join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


