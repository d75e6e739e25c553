"""Continuous percentiles over whole columns, exact or approximate.

The exact percentile of fraction ``p`` over ``n`` sorted values is the value at
position ``p * (n - 1)`` (from 0), interpolated linearly between neighbours.
Spark's built-in ``percentile`` merges a map of every distinct value in one
task, which does not scale to hundreds of millions of customer totals. The
method here never moves more than a bounded set of rows to one place:

1. One aggregation counts the values and asks a quantile sketch
   (``percentile_approx``) for values a little below and above each target.
2. Exact counts of the values below and up to those bounds verify that the
   ranks needed lie inside the bracket; a bracket that misses is widened, so
   the result never depends on the sketch being right.
3. Brackets whose distinct values are still too many are narrowed again with
   the sketch, restricted to the bracket.
4. The distinct values of each small bracket, with their counts, are
   collected (at most ``max_collect`` rows) and the ranks are read off.

Ties are handled by counting, so a value shared by a third of all rows costs
nothing extra. Results are rounded to 6 places, which absorbs floating-point
noise of the interpolation.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def round6(x: float | None) -> float | None:
    """Round half away from zero at 6 places, as SQL ``round(x, 6)`` on doubles."""
    if x is None:
        return None
    y = x * 1e6
    r = math.floor(abs(y) + 0.5)
    return math.copysign(r, y) / 1e6


def _interpolate(lo: float, hi: float, frac: float) -> float:
    return lo if frac == 0 or lo == hi else lo + (hi - lo) * frac


def _targets(p: float, n: int) -> tuple[float, int, int]:
    pos = p * (n - 1)
    k0 = math.floor(pos)
    k1 = min(k0 + 1, n - 1) if pos > k0 else k0
    return pos, k0, k1


def exact_percentiles(df: DataFrame, column: str, fractions: list[float], **options) -> list[float | None]:
    """Exact continuous percentiles of non-NULL ``column`` values, rounded to 6 places."""
    return exact_percentiles_of(df, {column: list(fractions)}, **options)[column]


def exact_percentiles_of(df: DataFrame, targets: dict[str, list[float]], *, accuracy: int = 10_000,
                         max_collect: int = 20_000, max_rounds: int = 12) -> dict[str, list[float | None]]:
    """Exact percentiles of several columns of ``df``, sharing every pass.

    Runs a few small Spark jobs whatever the number of columns; the driver
    only ever receives scalars and at most ``max_collect`` (value, count) rows
    per bracket and round.
    """
    cols = list(targets)
    val = {c: F.col(c).cast("double") for c in cols}
    margin = 4.0 / accuracy
    probes = {c: sorted({min(1.0, max(0.0, p + d)) for p in targets[c] for d in (-margin, margin)}) for c in cols}
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(val[c]).alias(f"n{i}"), F.min(val[c]).alias(f"lo{i}"), F.max(val[c]).alias(f"hi{i}"),
                 F.percentile_approx(val[c], probes[c], accuracy).alias(f"q{i}")]
    head = df.agg(*aggs).first()

    out: dict[str, list[float | None]] = {}
    small, brackets = [], []
    for i, c in enumerate(cols):
        n = int(head[f"n{i}"])
        if n == 0:
            out[c] = [None] * len(targets[c])
            continue
        if n <= max_collect:
            small.append(c)
            continue
        vmin, vmax = float(head[f"lo{i}"]), float(head[f"hi{i}"])
        sketch = dict(zip(probes[c], head[f"q{i}"]))
        for p in targets[c]:
            pos, k0, k1 = _targets(p, n)
            lo = float(sketch[max(0.0, p - margin)]) if p - margin > 0 else vmin
            hi = float(sketch[min(1.0, p + margin)]) if p + margin < 1 else vmax
            brackets.append({"col": c, "n": n, "vmin": vmin, "vmax": vmax, "pos": pos, "k0": k0, "k1": k1,
                             "lo": lo, "hi": hi, "lt": None, "le": None})

    if small:
        # Few values: their distinct values with counts fit one bounded collect.
        parts = [df.where(val[c].isNotNull()).groupBy(val[c].alias("v")).agg(F.count(F.lit(1)).alias("c"))
                 .withColumn("col", F.lit(c)) for c in small]
        rows = reduce(DataFrame.unionByName, parts).collect()
        for c in small:
            ranked, cum = [], 0
            for row in sorted((r for r in rows if r["col"] == c), key=lambda r: r["v"]):
                ranked.append((cum, float(row["v"])))
                cum += int(row["c"])
            out[c] = [round6(_interpolate(_at(ranked, k0), _at(ranked, k1), pos - k0))
                      for pos, k0, k1 in (_targets(p, cum) for p in targets[c])]

    for _ in range(max_rounds):
        todo = [b for b in brackets if "values" not in b]
        if not todo:
            break
        aggs = []
        for i, b in enumerate(todo):
            v = val[b["col"]]
            inside = (v >= F.lit(b["lo"])) & (v <= F.lit(b["hi"]))
            aggs += [F.count_if(v < F.lit(b["lo"])).alias(f"lt{i}"), F.count_if(v <= F.lit(b["hi"])).alias(f"le{i}"),
                     F.approx_count_distinct(F.when(inside, v)).alias(f"d{i}")]
        counts = df.agg(*aggs).first()
        collectable, narrow = [], []
        for i, b in enumerate(todo):
            lt, le, distinct = int(counts[f"lt{i}"]), int(counts[f"le{i}"]), int(counts[f"d{i}"])
            widened = False
            if lt > b["k0"]:
                b["lo"], lt, widened = b["vmin"], 0, True
            if le <= b["k1"]:
                b["hi"], le, widened = b["vmax"], b["n"], True
            b["lt"], b["le"] = lt, le
            if b["lo"] == b["hi"]:
                b["values"] = (b["lo"], b["lo"])
            elif widened:
                continue
            elif distinct <= max_collect or le - lt <= max_collect:
                collectable.append(b)
            else:
                narrow.append(b)

        if collectable:
            parts = []
            for i, b in enumerate(collectable):
                v = val[b["col"]]
                inside = (v >= F.lit(b["lo"])) & (v <= F.lit(b["hi"]))
                parts.append(df.where(inside).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
                             .orderBy("v").limit(max_collect + 1).withColumn("bracket", F.lit(i)))
            rows = reduce(DataFrame.unionByName, parts).collect()
            for i, b in enumerate(collectable):
                mine = sorted((r for r in rows if r["bracket"] == i), key=lambda r: r["v"])
                if len(mine) > max_collect:
                    narrow.append(b)
                    continue
                cum, got = b["lt"], {}
                for row in mine:
                    cnt = int(row["c"])
                    for key in ("k0", "k1"):
                        if key not in got and b[key] < cum + cnt:
                            got[key] = float(row["v"])
                    cum += cnt
                    if len(got) == 2:
                        break
                b["values"] = (got["k0"], got["k1"])

        if narrow:
            aggs = []
            for i, b in enumerate(narrow):
                v = val[b["col"]]
                m = b["le"] - b["lt"]
                rel = (b["k0"] - b["lt"]) / max(m - 1, 1)
                qs = [max(0.0, rel - margin), min(1.0, rel + margin)]
                inside = (v >= F.lit(b["lo"])) & (v <= F.lit(b["hi"]))
                aggs.append(F.percentile_approx(F.when(inside, v), qs, accuracy).alias(f"q{i}"))
            found = df.agg(*aggs).first()
            for i, b in enumerate(narrow):
                new_lo, new_hi = (float(x) for x in found[f"q{i}"])
                m = max(b["le"] - b["lt"] - 1, 1)
                if (b["k0"] - b["lt"]) / m - margin > 0:
                    b["lo"] = max(b["lo"], new_lo)
                if (b["k1"] - b["lt"]) / m + margin < 1:
                    b["hi"] = min(b["hi"], new_hi)
    if any("values" not in b for b in brackets):
        raise RuntimeError("exact percentile did not converge")

    for c in cols:
        if c not in out:
            mine = [b for b in brackets if b["col"] == c]
            out[c] = [round6(_interpolate(b["values"][0], b["values"][1], b["pos"] - b["k0"])) for b in mine]
    return out


def _at(ranked: list[tuple[int, float]], rank: int) -> float:
    """Value at a 0-based rank, given (first rank, value) pairs in value order."""
    lo_i, hi_i = 0, len(ranked) - 1
    while lo_i < hi_i:
        mid = (lo_i + hi_i + 1) // 2
        if ranked[mid][0] <= rank:
            lo_i = mid
        else:
            hi_i = mid - 1
    return ranked[lo_i][1]


def approx_percentiles(df: DataFrame, column: str, fractions: list[float], *,
                       accuracy: int = 10_000) -> list[float | None]:
    """Sketch-based percentiles in one pass; rank error about ``n / accuracy``.

    The default accuracy keeps the rank error near 0.01% of the values, far
    inside a 1% budget, with memory per task bounded by the accuracy.
    """
    row = (df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
           .agg(F.percentile_approx("v", fractions, accuracy).alias("q")).first())
    if row["q"] is None:
        return [None] * len(fractions)
    return [round6(float(x)) for x in row["q"]]
