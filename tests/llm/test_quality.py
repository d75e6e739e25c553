from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import passage_quality, queries, rule_ledger


def test_held_out_labels_are_predicted(spark, data_root):
    base = f"{data_root}/sf0.01"
    scored = queries.document_quality(spark, base).where("held_out").join(
        spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    model = passage_quality.PassageAttention(width=5, hidden=4, gates=3)
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    rows, starts, labels = draw.normal(size=(9, 5)), np.array([0, 2, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(rows, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))
    for name, slope in model.gradients(rows, starts, labels).items():
        flat = model.w[name].reshape(-1)
        for i in range(min(6, len(flat))):
            flat[i] += 1e-5
            up = loss()
            flat[i] -= 2e-5
            down = loss()
            flat[i] += 1e-5
            assert abs((up - down) / 2e-5 - slope.reshape(-1)[i]) < 1e-6, name


def test_odd_rows_and_missing_labels(odd, empty):
    model = passage_quality.train(odd, odd.withColumn("label", F.lit(1)))
    scores = [r.score for r in passage_quality.score_documents(odd, model).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
    unlearned = passage_quality.train(empty, empty.withColumn("label", F.lit(1)))
    assert passage_quality.score_documents(odd, unlearned).count() == odd.count()
    assert passage_quality.score_documents(empty, model).count() == 0


def slow_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_measures_match_the_definition():
    draw = np.random.default_rng(2)
    for _ in range(300):
        words = [str(w) for w in draw.integers(0, draw.integers(2, 20), draw.integers(0, 40))]
        found = rule_ledger.measure(" ".join(words).encode())
        assert (found[0], found[4]) == (len(words), slow_repeats(words))
    text = "é #a\nx\n\n \nx\nx \n|".encode()
    assert rule_ledger.measure(text)[:4] == (6, 7, 2, 1)


def test_ledger_policies_and_ablations(spark, odd, empty):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good), (2, good.upper()), (3, "a b"), (4, ("same old words " * 30)), (5, None),
                                  (6, "|||||| " + good)], "doc_id bigint, text string")
    entries = rule_ledger.ledger(docs).persist()
    verdict = {r.doc_id: (r.base, r.strict) for r in entries.select(
        "doc_id", rule_ledger.fails(rule_ledger.BASE).alias("base"),
        rule_ledger.fails(rule_ledger.POLICIES["strict"]).alias("strict")).collect()}
    assert verdict == {1: (False, False), 2: (False, True), 3: (True, True), 4: (True, True), 5: (True, True), 6: (False, False)}
    found = {r.rule: (r.fail, r.only_this, r.rejected_without) for r in rule_ledger.ablations(entries, "strict").collect()}
    assert found["shouting"] == (1, 1, 3) and found["too_few_words"][0] == 2
    assert rule_ledger.ledger(odd).count() == odd.count() and rule_ledger.ledger(empty).count() == 0


def test_long_word_salads_fail_like_short_ones(spark):
    draw = np.random.default_rng(0)
    salad = [f"word{i}" for i in draw.integers(0, 150, 20_000)]
    prose = [f"word{i}" for i in draw.integers(0, 3000, 20_000)]
    docs = spark.createDataFrame([(n, kind, " ".join(words[:n])) for n in (1999, 2000, 2001, 2100, 20_000)
                                  for kind, words in (("salad", salad), ("prose", prose))], "doc_id bigint, kind string, text string")
    rules = ("few_different_words", "few_different_words_a_block")
    found = rule_ledger.ledger(docs, ("doc_id", "kind")).where(rule_ledger.fails(rules)).collect()
    assert sorted((row.doc_id, row.kind) for row in found) == [(n, "salad") for n in (1999, 2000, 2001, 2100, 20_000)]
