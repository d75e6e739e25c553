"""Near-duplicate groups by SimHash fingerprints and deletion-variant signatures.

A document's fingerprint has 64 bits: each word shingle is hashed, and a bit is
1 if more than half of the hashes have it set. Two documents are linked when
their fingerprints differ in at most two bits, and links chain into groups.

Candidates come from an index, not from comparing pairs. A fingerprint is cut
into two halves; if two fingerprints differ in at most two bits, one half
differs in at most one. Each half is therefore indexed once per bit with that
bit deleted: fingerprints that share such a variant are candidates and are
verified on all 64 bits.

A variant that three or more fingerprints share is not expanded into pairs.
Its fingerprints go to a second index, on every 64-bit value at most one bit
away. Two fingerprints share such a value exactly when they differ in at most
two bits, a value has at most 65 of them, and linking each to the smallest
keeps all groups. So work grows with the number of different fingerprints, also
inside very large groups of near copies. Equal fingerprints are one entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import smallest_reachable
from shoplens.llm.corpus import map_texts, store

HALF = (1 << 32) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The text's fingerprint; 0 without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    every shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle. Shingles are joined by single spaces.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(shingle), 42) for shingle in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns and ``code``, the fingerprint as a signed 64-bit number. NULL counts as empty."""
    def make():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], dtype="<u8")
                                       .view("<i8"))]
    return map_texts(docs, "code bigint", make, keys)


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def half_variants(code: Column) -> Column:
    """The 64 index keys of a fingerprint: bit position above, the half without that bit below."""
    low, high = code.bitwiseAND(F.lit(HALF)), F.shiftrightunsigned(code, 32)
    return F.array(*(half.bitwiseAND(F.lit(HALF & ~(1 << bit))).bitwiseOR(F.lit((32 * side + bit) << 32))
                     for side, half in enumerate((low, high)) for bit in range(32)))


def near_values(code: Column) -> Column:
    """The fingerprint and the 64 values that differ from it in one bit."""
    return F.array(code, *(code.bitwiseXOR(F.lit(signed(1 << bit))) for bit in range(64)))


def one_bit_links(codes: DataFrame) -> DataFrame:
    """Links between different fingerprints one bit apart: the whole fingerprint is the only segment."""
    variants = codes.select("code", F.posexplode(F.array(*(
        F.col("code").bitwiseAND(F.lit(signed(~(1 << bit) & ((1 << 64) - 1)))) for bit in range(64)))))
    return variants.groupBy("pos", "col").agg(F.min("code").alias("a"), F.max("code").alias("b")).where("a <> b").select(
        "a", "b")


def links(codes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all different fingerprints at most two bits apart."""
    # Each row becomes 64, so the few files that hold the fingerprints are dealt out first.
    codes = codes.repartition(int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "code")
    variants = codes.select("code", F.explode(half_variants(F.col("code"))).alias("variant"))
    shared = store(variants.groupBy("variant").agg(F.count("*").alias("n"), F.min("code").alias("a"),
                                                   F.max("code").alias("b")).where("n > 1"), "shared-variants")
    pairs = shared.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2).select("a", "b")
    crowded = store(variants.join(shared.where("n > 2").select("variant"), "variant", "left_semi")
                    .select("code").distinct(), "crowded-fingerprints")
    gathered = (crowded.select("code", F.explode(near_values(F.col("code"))).alias("value"))
                .groupBy("value").agg(F.collect_set("code").alias("codes")).where(F.size("codes") > 1))
    stars = gathered.select(F.array_min("codes").alias("a"), F.explode("codes").alias("b")).where("a <> b")
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document with its fingerprint and its group.

    Returns the ``keys`` columns, ``code`` and ``component_id``: the smallest
    first key reachable over links, the document's own included (NULL only if
    the whole group has no other). ``max_bits`` is 0, 1 or 2. Texts without
    words have fingerprint 0 and are linked like any other.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = store(fingerprints(docs, shingle_words, keys), "fingerprints")
    codes = store(prints.groupBy("code").agg(F.min(keys[0]).alias("first_id")), "distinct-fingerprints")
    if max_bits == 0:
        return prints.join(codes.withColumnRenamed("first_id", "component_id"), "code").select(
            *keys, "code", "component_id")
    roots = smallest_reachable(links(codes) if max_bits == 2 else one_bit_links(codes))
    rooted = store(codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
                   .withColumn("root", F.coalesce("root", "code")), "rooted-fingerprints")
    firsts = store(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    groups = store(rooted.join(firsts, "root").select("code", "component_id"), "fingerprint-groups")
    return prints.join(groups, "code").select(*keys, "code", "component_id")


def group_heads(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each near-duplicate group: the smallest ``doc_id`` (NULL last), and of repeated ids one row."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                     F.monotonically_increasing_id().alias("row_no"))
    rows = store(docs.select(place.alias("place"), F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")),
                 "documents")
    found = near_duplicates(rows.select("place", "row.text"), shingle_words, max_bits, ("place",))
    heads = found.where("place.row_no = component_id.row_no").select("place")
    return rows.join(heads.select(F.col("place.row_no").alias("head")), F.col("place.row_no") == F.col("head"),
                     "left_semi").select("row.*")
