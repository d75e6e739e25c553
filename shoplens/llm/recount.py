"""Compare the term frequencies of every source with those of its language and of the other sources.

Two passes over the texts. The first finds each language's vocabulary: the terms
in at least a few of its documents, counted exactly. The second counts how often
each source uses them. For that the vocabulary is dealt into shards, and each
shard gets a minimal perfect hash: a function that maps its terms to the numbers
from 0 up without gaps. A task adds counts up in one plain array per source and
shard, and any other term is recognised because the term stored under its number
is a different one.

Shards are sent to the tasks in loads of bounded size, with one pass over the
texts per load, so a larger vocabulary takes more passes, not more memory.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.corpus import store
from shoplens.llm.term_counts import count_terms

# ASCII letters and all bytes of characters beyond ASCII, A-Z in lower case; everything else parts terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256))[:128].lower() + bytes(range(128, 256))
# Counters of one shard over all sources of a language, bytes of shards sent at a time, and counters that a task holds
# before it hands them over.
SHARD_CELLS, LOAD_BYTES, HELD_COUNTERS = 2_000_000, 64_000_000, 8_000_000
SHARD_TERMS = 50_000
SCALE = 1_000_000_000
TOP_TERMS = 200


def term_list(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def digests(terms: list[bytes]) -> np.ndarray:
    """The terms' hashes, equal to those of Spark's ``xxhash64``."""
    return np.array([xxhash.xxh64_intdigest(term, 42) for term in terms], dtype=np.uint64)


class PerfectHash:
    """Numbers from 0 to ``len(terms) - 1`` for different terms, and -1 for any other.

    Terms are thrown at a bit array; those that hit a bit alone stay there, the
    others are thrown at a new array, and so on. A term's number is the count
    of set bits before its own. The terms are stored by number to tell others apart.
    """

    def __init__(self, terms: list[bytes]):
        self.bits: list[np.ndarray] = []
        left = digests(terms)
        while len(left):
            places = self.places(left, len(self.bits), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.bits.append(alone)
            left = left[~alone[places]]
        self.starts = np.cumsum([0, *(bits.sum() for bits in self.bits)])
        self.before = [start + np.cumsum(bits, dtype=np.int32) - 1 for start, bits in zip(self.starts, self.bits)]
        self.terms = pa.array(terms, pa.large_binary()).take(pa.array(np.argsort(self.slots(digests(terms)))))

    @staticmethod
    def places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Numbers of terms by their hashes; terms that are not stored get any number or -1."""
        found = np.full(len(digests), -1, dtype=np.int64)
        unplaced = np.arange(len(digests))
        for level, bits in enumerate(self.bits):
            places = self.places(digests[unplaced], level, len(bits))
            hit = bits[places]
            found[unplaced[hit]] = self.before[level][places[hit]]
            unplaced = unplaced[~hit]
        return found

    def lookup(self, terms: pa.Array, digests: np.ndarray) -> np.ndarray:
        found = self.slots(digests)
        same = pc.fill_null(pc.equal(self.terms.take(pa.array(found, mask=found < 0)), terms), False)
        return np.where(same.to_numpy(zero_copy_only=False), found, -1)


def perfect_hashes(terms: DataFrame, shard_terms: int) -> DataFrame:
    """``lang, shard, shards``, the shard's ``terms`` by number and its pickled ``hash``, from ``lang, term``."""
    def build(table: pa.Table) -> pa.Table:
        of = PerfectHash(table["term"].cast(pa.binary()).to_pylist())
        return table.select(["lang", "shard", "shards"])[:1].append_column(
            "terms", pa.array([of.terms.to_pylist()], pa.list_(pa.binary())).cast(pa.list_(pa.string()))).append_column(
            "hash", pa.array([pickle.dumps(of)], pa.binary()))

    sizes = terms.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).cast("int").alias("shards"))
    dealt = terms.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int"))
    # A large language has many shards, so they are dealt out by shard too.
    return dealt.repartition("lang", "shard").groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, shards int, terms array<string>, hash binary")


def recount(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``lang, source, shard`` with the numbers of its terms (``slots``) and their ``counts``, in parts to be added up."""
    sent = docs.sparkSession.sparkContext.broadcast([(row["lang"], row["shard"], row["shards"], bytes(row["hash"]))
                                                     for row in hashes.select("lang", "shard", "shards", "hash").collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, dict[int, PerfectHash]] = {}
        number = {}
        for lang, shard, of, made in sent.value:
            shards.setdefault(lang, {})[shard] = pickle.loads(made)
            number[lang] = of
        held: dict[tuple[str, str, int], np.ndarray] = {}

        def hand_over() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), counts in held.items():
                slots = np.flatnonzero(counts).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([source]), pa.array([shard], pa.int32()),
                                                  pa.array([slots]), pa.array([counts[slots]])], names=["lang", "source", "shard", "slots", "counts"])
            held.clear()

        for batch in batches:
            found: dict[tuple[str, str], Counter] = {}
            for row in range(batch.num_rows):
                lang, source, text = (column[row].as_py() for column in batch.columns)
                if lang in shards:
                    found.setdefault((lang, source), Counter()).update(term_list(text))
            for (lang, source), counts in found.items():
                terms, n, hashed = pa.array(list(counts), pa.large_binary()), np.array(list(counts.values())), digests(list(counts))
                shard_of = hashed.view(np.int64) % number[lang]
                for shard, of in shards[lang].items():
                    here = np.flatnonzero(shard_of == shard)
                    slots = of.lookup(terms.take(pa.array(here)), hashed[here])
                    into = held.setdefault((lang, source, shard), np.zeros(len(of.terms), dtype=np.int64))
                    into[slots[slots >= 0]] += n[here[slots >= 0]]
                if sum(map(len, held.values())) > HELD_COUNTERS:
                    yield from hand_over()
        yield from hand_over()
    return docs.mapInArrow(run, "lang string, source string, shard int, slots array<int>, counts array<bigint>")


def scaled_shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Shares of the counts in their total, with one added to each count, in parts of ``SCALE`` and never 0."""
    exact = counts if (total + 1) * SCALE < 2**63 else counts.astype(object)
    return (1 + SCALE * (exact + 1) // (total + terms)).astype(np.int64)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_shard(table: pa.Table) -> pa.Table:
    """Compare all sources of a language on the terms of one shard.

    The table has a row per source with its ``total`` and the number of
    ``vocabulary`` terms of the language, the rows of ``recount``, and one row
    with the shard's ``terms``.
    """
    rows = table.to_pylist()
    totals = {row["source"]: row["total"] for row in rows if row["total"] is not None}
    sources = sorted(totals)
    size = next(row["vocabulary"] for row in rows if row["total"] is not None)
    terms = next((row["terms"] for row in rows if row["terms"] is not None), [])
    counts = np.zeros((len(sources), len(terms)), dtype=np.int64)
    for row in rows:
        if row["slots"]:
            counts[sources.index(row["source"]), row["slots"]] += np.array(row["counts"])
    found = {name: [] for name in ("source", "part", "item", "value")}

    def add(source: str, part: str, items: list[str], values: np.ndarray) -> None:
        found["source"] += [source] * len(items)
        found["part"] += [part] * len(items)
        found["item"] += items
        found["value"] += values.tolist()

    if not size:
        for source in sources:
            others = [other for other in sources if other != source]
            add(source, "pair", others, np.zeros(len(others), dtype=np.int64))
    else:
        shares = np.stack([scaled_shares(row, totals[source], size) for row, source in zip(counts, sources)])
        overall = scaled_shares(counts.sum(axis=0), sum(totals.values()), size)
        alphabet = np.argsort(np.array([term.encode() for term in terms], dtype=object)).argsort() if terms else np.array([], dtype=int)
        for at, source in enumerate(sources):
            others = np.flatnonzero(np.arange(len(sources)) != at)
            add(source, "pair", [sources[other] for other in others], divergence(shares[at], shares[others]).sum(axis=1))
            more = np.flatnonzero((counts[at] > 0) & (shares[at] > overall))
            value = divergence(shares[at, more], overall[more])
            best = np.lexsort((alphabet[more], -value))[:TOP_TERMS]
            add(source, "term", [terms[slot] for slot in more[best]], value[best])
    lang = rows[0]["lang"]
    return pa.table({"lang": pa.array([lang] * len(found["item"]), pa.string()), "source": pa.array(found["source"], pa.string()),
                     "part": pa.array(found["part"], pa.string()), "item": pa.array(found["item"], pa.string()),
                     "value": pa.array(found["value"], pa.int64())})


def source_divergence(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """How far each source's use of terms is from that of the other sources and of its whole language.

    ``docs`` has ``lang``, ``source`` and ``text``; NULL counts as empty. Only terms in at least
    ``least_docs`` documents of a language count. Part ``pair`` compares a
    source with each other source of the language, part ``term`` lists the terms
    that it uses more than the language does, the ``TOP_TERMS`` most striking
    ones. Returns ``lang, source, part, item, value, rank``.
    """
    docs = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    groups = store(docs.select("lang", "source").distinct(), "sources")
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0]
    if most is None:
        return docs.sparkSession.createDataFrame([], RESULT)
    terms = store(count_terms(docs, ["lang"], lambda of, text: Counter(set(term_list(text))), split_by=1)
                  .where(F.col("n") >= least_docs).select("lang", "term"), "vocabulary")
    hashes = store(perfect_hashes(terms, max(1, min(SHARD_TERMS, SHARD_CELLS // most))), "perfect-hashes")

    loads: list[list] = [[]]
    room = LOAD_BYTES
    for row in hashes.select("lang", "shard", F.octet_length("hash").alias("size")).orderBy("lang", "shard").collect():
        if loads[-1] and row["size"] > room:
            loads.append([])
            room = LOAD_BYTES
        loads[-1].append(F.struct(F.lit(row["lang"]).alias("lang"), F.lit(row["shard"]).alias("shard")))
        room -= row["size"]
    counts = reduce(DataFrame.unionByName, [
        store(recount(docs, hashes.where(F.struct("lang", "shard").isin(load) if load else F.lit(False))), "source-counts") for load in loads])

    total = F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b))
    totals = groups.join(counts.groupBy("lang", "source").agg(total.alias("total")), ["lang", "source"], "left")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    shards = hashes.groupBy("lang").agg(F.max("shards").alias("shards"))
    every = totals.join(sizes, "lang", "left").join(shards, "lang", "left").select(
        "lang", F.explode(F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)).alias("shard"), "source",
        F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"))
    rows = every.unionByName(counts, True).unionByName(hashes.select("lang", "shard", "terms"), True)
    parts = store(rows.groupBy("lang", "shard").applyInArrow(compare_shard, "lang string, source string, part string, item string, value bigint"),
                  "divergences")
    # A term is in one shard only, so adding up changes nothing for it.
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", place)
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)).select("lang", "source", "part", "item", "value", "rank"))


RESULT = "lang string, source string, part string, item string, value bigint, rank int"
