from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import ngram_model, queries

BEGIN, END = "<begin>", "<end>"


def tokens(text: str | None) -> list[str]:
    low = "".join(char.lower() if char.isascii() else char for char in text or "")
    return ["".join(word) for word in low.replace("\v", " ").replace("\f", " ").replace("\t", " ").replace("\n", " ").split(" ") if word] + [END]


class PlainModel:
    """The same smoothing with dictionaries of words."""

    def __init__(self, texts: list, order: int):
        self.order, self.counts = order, {}
        grams = Counter()
        for text in texts:
            words = [BEGIN] * (order - 1) + tokens(text)
            grams.update(tuple(words[at - order + 1:at + 1]) for at in range(order - 1, len(words)))
        for size in range(order, 0, -1):
            self.counts[size] = grams
            grams = Counter(gram[1:] for gram in grams)
        self.followed = {size: defaultdict(list) for size in self.counts}
        for size, grams in self.counts.items():
            for gram, n in grams.items():
                self.followed[size][gram[:-1]].append(n)

    def discounts(self, size: int) -> list[float]:
        n1, n2, n3, n4 = (sum(n == wanted for n in self.counts[size].values()) for wanted in (1, 2, 3, 4))
        if not n1 * n2 * n3:
            return [0, 0.5, 1, 1.5]
        share = n1 / (n1 + 2 * n2)
        return [0] + [min(max(step - (step + 1) * share * more / less, 0.01), step - 0.01) for step, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]

    def chance(self, gram: tuple) -> float:
        size = len(gram)
        lower = self.chance(gram[1:]) if size > 1 else 1 / (len(self.counts[1]) + 1)
        followed = self.followed[size].get(gram[:-1])
        if not followed:
            return lower
        taken, count = self.discounts(size), self.counts[size].get(gram, 0)
        return (max(count - taken[min(count, 3)], 0) + sum(taken[min(n, 3)] for n in followed) * lower) / sum(followed)

    def score(self, text: str | None) -> float:
        words = [BEGIN] * (self.order - 1) + tokens(text)
        return sum(math.log10(self.chance(tuple(words[at - self.order + 1:at + 1]))) for at in range(self.order - 1, len(words)))


def made_up_texts(count: int) -> list:
    draw = random.Random(2)
    vocabulary = ["The", "the", "über", "ÜBER", "漢字", "a", "bb", "aa", "x" * 5000, "end"] + [f"word{n}" for n in range(60)]
    texts = [draw.choice([" ", "\n", " \t", "  "]).join(draw.choices(vocabulary, range(80, 10, -1), k=draw.randint(0, 40))) for _ in range(count)]
    return texts + [None, "", " \n", texts[0], texts[0]]


@pytest.mark.parametrize("order, shard_bytes", [(1, 10**9), (2, 20_000), (3, 9_000)])
def test_scores_equal_a_plain_model(spark, order, shard_bytes):
    texts = made_up_texts(150)
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    model = ngram_model.train(docs.where("doc_id % 4 > 0"), order, shard_bytes)
    plain = PlainModel([text for i, text in enumerate(texts) if i % 4], order)
    found = {row.doc_id: row.score for row in ngram_model.score_documents(docs, model).collect()}
    assert found == pytest.approx({i: plain.score(text) for i, text in enumerate(texts)}, rel=1e-9)
    # After any context the probabilities of all known words, the end and one unknown word add up to 1.
    words = {gram[0] for gram in plain.counts[1]} | {"unknown"}
    assert sum(plain.chance((*["the"] * (order - 1), word)) for word in words) == pytest.approx(1)


def test_registered_query(spark, tmp_path):
    rows = list(enumerate(made_up_texts(200)))
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    counts = Counter(token for i, text in rows if not held_out[i] for token in tokens(text))
    total, words = sum(counts.values()), len(counts)
    found = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        said = tokens(dict(rows)[row.doc_id])
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (words + 1))) for token in said)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[row.doc_id], len(said), sum(t in counts for t in said), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_root):
    found = queries.language_model_scores(spark, f"{data_root}/sf0.01").where("held_out").toPandas()
    assert found["score"].sum() > found["base_score"].sum()


def test_long_words_and_texts_are_hashed_whole(monkeypatch):
    texts = [b"a " * 3000, b"b" * 5000 + b" c", b"", b"A\x0bb"]
    whole, words = ngram_model.token_stream(texts, 2)
    monkeypatch.setattr(ngram_model, "HASHED_BYTES", 7)
    parts, same = ngram_model.token_stream(texts, 2)
    assert np.array_equal(whole, parts) and list(words) == list(same) == [3000, 2, 0, 2]


def test_no_documents_and_odd_rows(spark, odd, empty):
    assert ngram_model.score_documents(empty, ngram_model.train(odd)).count() == 0
    untrained = ngram_model.score_documents(odd, ngram_model.train(empty)).collect()
    assert len(untrained) == odd.count() and all(row.score == 0 for row in untrained)


def test_counted_pairs_are_handed_over_small():
    draw = np.random.default_rng(5)
    words = ngram_model.spread(np.arange(1, 20_001, dtype=np.uint64))
    pairs = words[np.minimum(draw.zipf(1.3, (100_000, 2)), len(words)) - 1]
    (row,) = ngram_model.dealt("grams2", pairs, np.ones((len(pairs), 1), dtype=np.int64), 1)
    size, data = row["size"][0].as_py(), row["grams"][0].as_py()
    _, different, counts = ngram_model.added_up(pairs, np.ones((len(pairs), 1), dtype=np.int64))
    found = ngram_model.unpacked_grams(data, size, 2)
    order = np.lexsort(found.T), np.lexsort(different.T)
    assert np.array_equal(found[order[0]], different[order[1]])
    assert np.array_equal(ngram_model.unpacked(row["counts"][0].as_py(), size, 1)[order[0]], counts[order[1]])
    assert len(data) < 7 * size
