"""The operators applied to the corpus tables under a base folder, with production parameters.

Every function takes ``(spark, base_dir)`` and reads whole tables and whole texts.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, digest_index, mixing, ngram_model, page_cut, passage_quality, rule_ledger, simhash, spelling
from shoplens.llm.corpus import read_table, store
from shoplens.llm.piece_counts import count_pieces
from shoplens.llm.recount import source_divergence
from shoplens.llm.site_lines import drop_site_boilerplate, page_lines
from shoplens.llm.term_counts import count_terms
from shoplens.session import run_folder

# Target shares of tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.18, "de": 0.18, "es": 0.14}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(parts: int = 3) -> Column:
    """The documents that no model learns from: a third, or another part."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 1, F.lit(False))


def quality_model(spark: SparkSession, base_dir: str) -> passage_quality.PassageAttention:
    """A quality model learned from labelled documents outside the held-out third."""
    labels = read_table(spark, base_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return passage_quality.train(read_table(spark, base_dir, "documents"), labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``."""
    scores = passage_quality.score_documents(read_table(spark, base_dir, "documents"), quality_model(spark, base_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    docs = read_table(spark, base_dir, "documents")
    index = digest_index.DigestIndex(spark, run_folder(spark, "digest-index"),
                                     docs.schema["doc_id"].dataType.simpleString())
    return index.add(docs, "documents").drop("row_no")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate group: ``doc_id, fingerprint, component_id``."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def language_mixture(spark: SparkSession, base_dir: str, docs: DataFrame, **bounds: float) -> mixing.Mixture:
    """Rates for ``docs`` that meet the language weights; the classifier learns from reviewed documents."""
    corpus = read_table(spark, base_dir, "documents")
    languages = corpus.select("doc_id", F.col("lang").alias("label")).join(
        read_table(spark, base_dir, "labels").select("doc_id"), "doc_id", "left_semi")
    model = mixing.train(corpus, languages, list(LANGUAGE_WEIGHTS))
    return mixing.fit(docs, model, LANGUAGE_WEIGHTS, **bounds)


def document_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document: ``doc_id, n_tokens, posteriors, rate``."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.rates(docs, language_mixture(spark, base_dir, docs))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    tokens = bpe.encode_documents(read_table(spark, base_dir, "documents"), tokenizer_path())
    tokens = tokens.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                           F.sha2("token_ids", 256).alias("ids_sha256"))
    decoded = bpe.decode_documents(tokens, tokenizer_path(), ("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measurements and verdict of every document under the strict policy."""
    entries = rule_ledger.ledger(read_table(spark, base_dir, "documents"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          rule_ledger.fails(rule_ledger.BASE).alias("base_failed"),
                          (~rule_ledger.fails(rule_ledger.POLICIES["strict"])).alias("kept"), "failures")


def piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy word-piece counts of every document: ``doc_id, n_words, n_pieces``."""
    return count_pieces(read_table(spark, base_dir, "documents"), tokenizer_path())


def site_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every web page without the lines that most pages of its host share: ``page_id, site, text, n_lines, n_dropped``."""
    # The markup is removed once; both passes over the lines read the stored result.
    pages = store(read_table(spark, base_dir, "pages").select("page_id", F.try_parse_url("url", F.lit("HOST")).alias("host"),
                                                              page_lines("html").alias("text")), "page-lines")
    return drop_site_boilerplate(pages, "host", share=0.4, least_pages=2, key="page_id", margin=2.0)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, base_dir, "pages")
    return page_cut.extract(pages, page_cut.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


# Letters A-Z, a-z and U+00C0 to U+00FF as single bytes, A-Z in lower case; everything else parts words.
LETTERS = bytes(b if b >= 0xC0 or chr(b).isalpha() and b < 128 else 32 for b in range(256)).lower()
# One of so many runs of letters of a document loses a letter.
TYPO_EVERY = 31


def mistyped_words(of: tuple[str, ...], text: str) -> Counter:
    """Words of seven letters or more with their counts, after a fixed draw by document and word has left out some letters.

    The left-out letters are made up: they plant typing errors whose right forms are known.
    """
    seed = zlib.crc32(f"{of[0]}:".encode())
    found: Counter = Counter()
    for run, n in Counter(text.encode("latin-1", "replace").translate(LETTERS).split()).items():
        draw = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), seed)
        if draw % TYPO_EVERY == 0:
            run = run[:draw % len(run)] + run[draw % len(run) + 1:]
        if len(run) >= 7:
            found[run if run.isascii() else run.decode("latin-1").encode()] += n
    return found


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every repeated word with the form it is a variant of: ``word, form, root, n, n_near, form_n``."""
    words = count_terms(read_table(spark, base_dir, "documents"), ["doc_id"], mistyped_words)
    return spelling.variant_forms(words.where("n >= 2").withColumnRenamed("term", "word"))


def source_term_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each source's terms differ from its language's and other sources': ``lang, source, part, item, value, rank``."""
    return source_divergence(read_table(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under a word-pair model of four fifths of them.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    docs = read_table(spark, base_dir, "documents")
    model = ngram_model.train(docs.where(~held_out(5)), order=2)
    scored = ngram_model.score_documents(docs, model)
    return scored.select("doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", F.lit(model.trained_on).alias("train_tokens"),
                         "base_score", "score")
