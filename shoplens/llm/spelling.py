"""Group spelling variants: words one letter apart, and the frequent form each rare one stands for.

Words are indexed by grams of variable length. A gram starts at every letter;
it has two letters, and goes on to three or four while what it has so far is
frequent among the words, so no gram is much more common than it has to be. The
frequent grams form the dictionary; each makes up more than a fixed share of all
grams, which bounds their number.

One edit at a place can only change the grams that cover it, and those that the
dictionary would let reach it. For every word and place that bound says which
grams stay. Two words are one edit apart if, for some place, they agree on all
grams that stay and on the few letters before the place that such grams may
leave uncovered. To merge the lists of all those grams is to find the words with
the same digest of them, an equality join. So long lists of common grams are
never walked, and a group holds no more words than there are letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import store

# The dictionary holds grams that make up more than this share of all grams, so fewer than its inverse.
FREQUENT = 1 / 50_000
# Multipliers of the digests: odd numbers with well-spread bits.
SPREAD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
# How a word takes part in a group: as it is, with a letter taken out, or with a repeated letter taken out a second time.
WHOLE, CUT, CUT_AGAIN = 0, 1, 2


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length in ``words``, and their letters as a matrix with one byte a letter."""
    letters = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.array([len(word) for word in letters])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        yield places, np.frombuffer(b"".join(letters[place] for place in places), dtype=np.uint8).reshape(len(places), length)


def grams(letters: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the grams of ``size`` letters at every place where one fits."""
    count = max(letters.shape[1] - size + 1, 0)
    return sum(letters[:, at:at + count].astype(np.uint32) << np.uint32(8 * (size - 1 - at)) for at in range(size))


def gram_dictionary(words: DataFrame, frequent: float) -> np.ndarray:
    """Which grams of two and three letters are frequent enough to be continued, as a table by gram number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 24, dtype=np.int64)
        for batch in batches:
            for _, letters in by_length(batch.column(0)):
                for size in (2, 3):
                    found, n = np.unique(grams(letters, size), return_counts=True)
                    counts[found] += n
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["gram", "n"])

    counts = store(words.select("word").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    table = np.zeros(1 << 24, dtype=bool)
    table[[row["gram"] for row in counts.where(F.col("n") > frequent * total).select("gram").collect()]] = True
    return table


def mix(digest: np.ndarray, value: np.ndarray | int, spread: np.uint64) -> np.ndarray:
    digest = (digest ^ np.asarray(value).astype(np.uint64)) * spread
    return digest ^ (digest >> np.uint64(29))


def edit_keys(letters: np.ndarray, dictionary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words of one length: the digest of what one edit leaves, and the words' part in it, place by place."""
    count, length = letters.shape
    padded = np.pad(letters, ((0, 0), (3, 4)))
    frequent = [np.pad(dictionary[grams(letters, size)], ((0, 0), (3, size + 3))) for size in (2, 3)]
    gram = grams(padded, 4)[:, 3:3 + length]
    three = frequent[0][:, 3:3 + length]
    gram = np.where(three, np.where(three & frequent[1][:, 3:3 + length], gram, gram & ~np.uint32(0xFF)), gram & ~np.uint32(0xFFFF))
    before, after = np.zeros((2, length + 1, count), dtype=np.uint64)
    for place in range(length):
        before[place + 1] = mix(before[place], gram[:, place], SPREAD[0])
    for place in reversed(range(length)):
        after[place] = mix(after[place + 1], gram[:, place], SPREAD[1])
    rows = np.arange(count)
    for place in range(length + 1):
        # The first gram that an edit here may change: the letter before always begins one.
        two_back, three_back = frequent[0][:, place + 1], frequent[0][:, place] & frequent[1][:, place]
        back = np.minimum(np.where(three_back, 3, np.where(two_back, 2, 1)), place)
        near = grams(padded[:, place:place + 3], 3)[:, 0] & ((np.uint32(1) << (8 * back).astype(np.uint32)) - np.uint32(1))
        left = mix(mix(before[place - back, rows], near, SPREAD[2]), place, SPREAD[3])
        yield mix(mix(left, after[place], SPREAD[2]), length - place, SPREAD[3]), np.full(count, WHOLE, dtype=np.int8)
        if place < length:
            again = (letters[:, place] == letters[:, place - 1]) if place else np.zeros(count, dtype=bool)
            yield (mix(mix(left, after[place + 1], SPREAD[2]), length - place - 1, SPREAD[3]),
                   np.where(again, CUT_AGAIN, CUT).astype(np.int8))


def index(words: DataFrame, dictionary: np.ndarray) -> DataFrame:
    """One row per word and edit: ``key``, ``part``, and the word's ``id`` and count ``n``."""
    sent = words.sparkSession.sparkContext.broadcast(np.flatnonzero(dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = np.zeros(1 << 24, dtype=bool)
        dictionary[sent.value] = True
        for batch in batches:
            ids, n = (batch.column(at).to_numpy() for at in (1, 2))
            for places, letters in by_length(batch.column(0)):
                keys, parts = zip(*edit_keys(letters, dictionary))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(parts)),
                     pa.array(np.tile(ids[places], len(keys))), pa.array(np.tile(n[places], len(keys)))], names=["key", "part", "id", "n"])
    return words.select("word", "id", "n").mapInArrow(run, "key bigint, part tinyint, id bigint, n bigint")


def near_words(words: DataFrame, frequent: float = FREQUENT) -> DataFrame:
    """``id``, ``n_near``, and ``best`` with its count ``best_n``, the most frequent near word, of the words that have any near.

    Near words differ by one inserted, deleted or replaced letter. Of equally
    frequent ones that with the smallest ``id`` is the best.
    """
    # Two cut words are one replacement apart; a cut and a whole one are one deletion apart, counted at one place only.
    apart = lambda a, b: (a["part"] >= CUT) & (b["part"] >= CUT) | (a["part"] + b["part"] == CUT)
    met = (index(words, gram_dictionary(words, frequent)).groupBy("key").agg(F.collect_list(F.struct("id", "n", "part")).alias("held"))
           .where(F.size("held") > 1).select("held", F.explode("held").alias("own")))
    others = F.filter("held", lambda other: (other["id"] != F.col("own.id")) & apart(other, F.col("own")))
    ranked = F.array_min(F.transform(others, lambda other: F.struct((-other["n"]).alias("rank"), other["id"].alias("id"))))
    return (met.select("own.id", F.size(others).alias("near"), ranked.alias("best")).where("near > 0")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("id", "n_near", F.col("best.id").alias("best"), (-F.col("best.rank")).alias("best_n")))


def variant_forms(words: DataFrame, times: int = 10, frequent: float = FREQUENT) -> DataFrame:
    """Every word with the form that it is a variant of.

    ``words`` has different ``word``s, whose letters are below U+0100, and their
    counts ``n``. A word's ``form`` is its most frequent near word, if that is at
    least ``times`` as frequent; ``root`` follows the forms to the last one.
    Returns ``word, form, root, n, n_near, form_n``.
    """
    # Numbers in the order of the words stand for them in the index, however long they are.
    words = store(words.select("word", "n").orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = store(near_words(words, frequent), "near-words")
    forms = near.join(words.select("id", "n"), "id").where(F.col("best_n") >= times * F.col("n")).select("id", "best", "best_n")
    named = forms.join(words.select(F.col("id").alias("best"), F.col("word").alias("form")), "best").select("id", "form", "best_n")
    found = store(words.join(near.select("id", "n_near"), "id", "left").join(named, "id", "left").select(
        "word", "form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best_n").alias("form_n")), "word-forms")
    # Each round follows twice as many forms; counts grow with every form, so chains are short.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                 F.col("further").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
