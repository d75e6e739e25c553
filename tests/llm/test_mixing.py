from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import mixing, queries

WEIGHTS = {"en": 0.3, "de": 0.7}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of two languages, nine to one."""
    rows = [(i, ("der die das und nicht " if i % 10 == 0 else "the and of with that ") * (i % 7 + 1), "de" if i % 10 == 0 else "en")
            for i in range(400)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, label string")


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_expected_tokens_meet_the_weights(docs, least):
    model = mixing.train(docs, docs, list(WEIGHTS))
    found = mixing.rates(docs, mixing.fit(docs, model, WEIGHTS, least_rate=least)).toPandas()
    posteriors = np.stack(found["posteriors"])
    totals = (found["rate"] * found["n_tokens"]).to_numpy() @ posteriors
    assert found["rate"].min() >= least
    assert np.allclose(totals / totals.sum(), list(WEIGHTS.values()), atol=0.002)


def nearest_totals(tokens, posteriors, goal, bounds) -> np.ndarray:
    """Bounded least squares by very many plain gradient steps with momentum."""
    length = 1 / np.linalg.eigvalsh((posteriors * tokens[:, None]).T @ posteriors)[-1]
    rates = ahead = np.clip(np.ones(len(tokens)), *bounds)
    for count in range(1, 15_000):
        moved = np.clip(ahead + length * posteriors @ (goal - (tokens * ahead) @ posteriors), *bounds)
        ahead, rates = moved + (count - 1) / (count + 2) * (moved - rates), moved
    return (tokens * rates) @ posteriors


@pytest.mark.parametrize("bounds", [(0, np.inf), (1, np.inf), (0, 4), (1, 4), (1, 1.5)])
@pytest.mark.parametrize("spread", [[0.3, 0.1, 0.1, 0.05], [5, 5, 5, 5], [3, 1, 1, 0.3]])
@pytest.mark.parametrize("share", [[0.4, 0.2, 0.2, 0.2], [0.05, 0.05, 0.05, 0.85]])
def test_soft_memberships_come_as_near_as_brute_force(bounds, spread, share):
    draw = np.random.default_rng(7)
    posteriors, tokens, share = draw.dirichlet(spread, 1000), draw.integers(0, 2000, 1000).astype(float), np.array(share)
    step, totals = mixing.fit_step(lambda work: work(tokens, posteriors), share, None, bounds)
    plain = tokens @ posteriors
    goal = share * (plain.sum() if bounds[0] < 1 else (plain / share).max())
    gap, best = (np.linalg.norm(goal - found) / goal.sum() for found in (totals, nearest_totals(tokens, posteriors, goal, bounds)))
    assert gap <= best + 3e-4 and gap <= np.linalg.norm(goal - plain) / goal.sum()
    assert np.allclose(totals, (tokens * mixing.stepped(posteriors, step, bounds)) @ posteriors)


def test_repeats_stay_within_their_bound(docs):
    model = mixing.train(docs, docs, list(WEIGHTS))
    found = mixing.rates(docs, mixing.fit(docs, model, WEIGHTS, least_rate=1.0, most_rate=3.0)).toPandas()
    german = np.stack(found["posteriors"])[:, 1] > 0.5
    assert np.allclose(found["rate"][german], 3, atol=0.05) and np.allclose(found["rate"][~german], 1, atol=0.05)


def test_missed_targets_are_reported(docs, caplog):
    model = mixing.train(docs, docs, list(WEIGHTS))
    assert not mixing.fit(docs, model, WEIGHTS, least_rate=1.0).missed() and not caplog.messages
    bounded = mixing.fit(docs, model, WEIGHTS, least_rate=1.0, most_rate=3.0)
    found = mixing.rates(docs, bounded).toPandas()
    totals = (found["rate"] * found["n_tokens"]).to_numpy() @ np.stack(found["posteriors"])
    assert np.allclose(list(bounded.reached.values()), totals / totals.sum()) and bounded.reached["de"] < 0.3
    assert bounded.missed() == {name: (WEIGHTS[name], bounded.reached[name]) for name in WEIGHTS}
    assert len(caplog.messages) == 2 and "its target is 70.0 %" in caplog.text


def test_targets_out_of_reach_and_odd_rows(spark, docs, odd, empty):
    english = docs.where("label = 'en'")
    model = mixing.train(docs, docs, list(WEIGHTS))
    assert mixing.rates(english, mixing.fit(english, model, WEIGHTS)).where("rate < 0 or isnan(rate)").count() == 0
    assert mixing.rates(odd, mixing.fit(odd, model, WEIGHTS)).count() == odd.count()
    assert mixing.rates(empty, mixing.fit(empty, model, WEIGHTS)).count() == 0
    unlearned = mixing.train(empty, empty.withColumn("label", F.lit("en")), list(WEIGHTS))
    assert mixing.rates(odd, mixing.fit(odd, unlearned, WEIGHTS)).count() == odd.count()


def test_copies_are_right_on_average(spark):
    found = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(1.3).alias("rate")).select(mixing.copies().alias("n"))
    assert abs(found.agg(F.avg("n")).first()[0] - 1.3) < 0.02


def test_languages_are_recognised(spark, data_root):
    base = f"{data_root}/sf0.01"
    rated = queries.document_rates(spark, base).join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    names = F.array(*map(F.lit, queries.LANGUAGE_WEIGHTS))
    best = F.element_at(names, F.array_position("posteriors", F.array_max("posteriors")).cast("int"))
    assert rated.where("n_tokens > 20").agg(F.avg((best == F.col("lang")).cast("int"))).first()[0] > 0.97
