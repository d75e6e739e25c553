"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by the text's digest. A new batch of documents is reduced to one row
per digest, a sort-merge anti-join with the index finds the texts not seen
before, and those are appended. The index side of that join needs no shuffle.

Two texts are equal when they are identical after removing every space, tab,
line feed, vertical tab, form feed and carriage return. NULL counts as empty.
Of equal texts in a batch the row with the most code points stays, then the one
with the smallest ``doc_id`` (NULL last); of rows that also share the id, one.
A text that an earlier batch brought is dropped whatever its length.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import store
from shoplens.session import run_folder

ASCII_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str = "text"):
    """Lower-case hex SHA-256 of the text without white space, in UTF-8."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), ASCII_SPACE, "").cast("binary"), 256)


class DigestIndex:
    """The index stored at ``path``; opening a path without one creates it.

    ``buckets`` is fixed when the index is made; choose it so that a bucket's
    digests fit a task (about 100 bytes a text).
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 32):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id {id_type}, copies BIGINT, "
                  f"batch STRING) USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str, row_no: str | None = None) -> DataFrame:
        """Index a batch and return one row per document of it.

        ``docs`` has ``doc_id`` and ``text``, and may name a column that numbers
        its rows. Returns ``doc_id``, ``row_no`` (that number, else a made one), ``keep_id``, ``group_size`` (rows with
        this text in the batch and in the batch that first brought it), ``kept``
        and ``text_sha256``. A batch added again
        under the same name gives the same answer and is not indexed twice, so
        a job that was stopped can simply run again.
        """
        number = F.col(row_no) if row_no else F.monotonically_increasing_id()
        prints = store(docs.select("doc_id", number.alias("row_no"), text_digest().alias("digest"),
                                   F.length(F.coalesce("text", F.lit(""))).alias("chars")), "text-digests")
        order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"),
                         F.col("row_no").alias("row"))
        groups = store(prints.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("copies")),
                       "digest-groups")
        earlier = self.rows().where(F.col("batch") != batch).hint("merge")
        fresh = store(groups.join(earlier, "digest", "left_anti")
                      .select("digest", F.col("first.id").alias("keep_id"), "copies", F.col("first.row").alias("keep_row")),
                      "new-digests")
        if self.rows().where(F.col("batch") == batch).isEmpty():
            (fresh.select("digest", "keep_id", "copies", F.lit(batch).alias("batch"))
             .repartition(self.buckets, "digest").write.format("parquet").mode("append")
             .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.table))
        seen = (groups.select("digest", F.col("copies").alias("more"))
                .join(earlier, "digest")
                .select("digest", "keep_id", (F.col("copies") + F.col("more")).alias("copies"),
                        F.lit(None).cast("long").alias("keep_row")))
        keepers = store(fresh.unionByName(seen), "digest-keepers")
        return prints.join(keepers, "digest").select(
            "doc_id", "row_no", "keep_id", F.col("copies").alias("group_size"),
            F.coalesce(F.col("row_no") == F.col("keep_row"), F.lit(False)).alias("kept"),
            F.col("digest").alias("text_sha256"))


def first_copies(docs: DataFrame) -> DataFrame:
    """One row per distinct text of ``docs``, decided as in a new index of that batch."""
    spark = docs.sparkSession
    rows = store(docs.select(F.monotonically_increasing_id().alias("row_no"),
                             F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")), "documents")
    index = DigestIndex(spark, run_folder(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString())
    kept = index.add(rows.select("row.doc_id", "row.text", "row_no"), "all", "row_no").where("kept")
    return rows.join(kept.select("row_no"), "row_no", "left_semi").select("row.*")
