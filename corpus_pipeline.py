"""From raw documents to token ids: five stages, each stored before the next one reads it.

A stage takes ``(spark, docs, base_dir)`` and returns the documents that go on,
with the columns they came with; the last returns token ids in place of the
text. NULL texts count as empty, and every stage accepts an empty table and
columns of any name beside ``doc_id`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, digest_index, mixing, passage_quality, queries, simhash
from shoplens.llm.corpus import read_table, store, whole_rows


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below one half."""
    scored = passage_quality.score_documents(whole_rows(docs), queries.quality_model(spark, base_dir), ("row",))
    return scored.where("score >= 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each distinct text, white space aside."""
    return digest_index.first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.group_heads(docs, shingle_words=3, max_bits=2)


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str, most_rate: float = 4.0) -> DataFrame:
    """Repeat documents so that tokens per language meet the target shares; each is used at least once.

    ``most_rate`` bounds how often a document is used on average, so that a few
    documents of a rare language are not repeated without end. Languages that
    miss their share for it are logged with the share they get; infinity lifts the bound.
    """
    mixture = queries.language_mixture(spark, base_dir, docs, least_rate=1.0, most_rate=most_rate)
    rated = mixing.rates(whole_rows(docs), mixture, ("row",))
    copies = mixing.copies("rate", "row")
    return rated.select("row", F.explode(F.sequence(F.lit(1), copies)).alias("copy")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document in place of its text, with their number and whether they decode to the text (``decodes``)."""
    tokens = bpe.encode_documents(whole_rows(docs), queries.tokenizer_path(), ("row",), checked=True)
    made = ("text", "n_tokens", "token_ids", "decodes")
    others = [F.col("row")[name].alias(name) for name in docs.columns if name not in made]
    return tokens.select(*others, (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "decodes")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("language mix", mix_languages),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
