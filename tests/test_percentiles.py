"""Exact percentiles equal a brute-force sort; approximate ones stay within 1% in rank."""

from __future__ import annotations

import math
import random

import pytest

from shoplens.functions.percentiles import approx_percentiles, exact_percentiles, round6

FRACTIONS = [0.0, 0.25, 0.33, 0.45, 0.66, 0.75, 0.95, 1.0]


def brute(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    pos = p * (len(xs) - 1)
    k0 = math.floor(pos)
    k1 = min(k0 + 1, len(xs) - 1)
    lo, hi = xs[k0], xs[k1]
    return round6(lo if lo == hi else lo + (hi - lo) * (pos - k0))


@pytest.mark.parametrize("kind", ["distinct", "hot_value", "negative", "tiny"])
def test_exact_matches_sort(spark, kind):
    rng = random.Random(7)
    if kind == "distinct":
        values = [rng.uniform(-1000, 1e6) for _ in range(60_000)]
    elif kind == "hot_value":
        # A third of all values share one amount, as a heavily sold cheap product would.
        values = [4.99 if rng.random() < 0.34 else round(rng.uniform(0, 5000), 2) for _ in range(60_000)]
    elif kind == "negative":
        values = [float(rng.randint(-200, 50)) for _ in range(30_000)]
    else:
        values = [3.0, None, 1.0]
    values += [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    # A small collect limit forces the bracket narrowing on the larger inputs.
    got = exact_percentiles(df, "x", FRACTIONS, max_collect=200, accuracy=500)
    assert got == [brute(values, p) for p in FRACTIONS]


def test_exact_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_percentiles(df, "x", [0.5]) == [None]


def test_approx_within_one_percent_rank(spark):
    rng = random.Random(3)
    values = [rng.expovariate(0.01) for _ in range(50_000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(6)
    xs = sorted(values)
    n = len(xs)
    for p, got in zip(FRACTIONS, approx_percentiles(df, "x", FRACTIONS)):
        lo = xs[max(0, math.floor(p * (n - 1) - 0.01 * n))]
        hi = xs[min(n - 1, math.ceil(p * (n - 1) + 0.01 * n))]
        assert round6(lo) <= got <= round6(hi)
