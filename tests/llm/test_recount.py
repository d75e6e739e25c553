from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shoplens.llm import queries, recount


def brute_force(rows: list[tuple], top: int = 200) -> set[tuple]:
    """The audit's definition with plain dictionaries and whole numbers."""
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        in_docs[lang or ""].update(set(terms(text)))
        counts[lang or "", source or ""].update(terms(text))
    found = set()
    for lang in {lang for lang, _ in counts}:
        kept = sorted((term for term, n in in_docs[lang].items() if n >= 3), key=str.encode)
        groups = {source: {term: n[term] for term in kept} for (of, source), n in counts.items() if of == lang}
        share = lambda n: {term: 1 + 10**9 * (n[term] + 1) // (sum(n.values()) + len(kept)) for term in kept}
        p, q = {source: share(n) for source, n in groups.items()}, share({term: sum(n[term] for n in groups.values()) for term in kept})
        for source, n in groups.items():
            pairs = [(-sum((p[source][t] - p[other][t])**2 // p[other][t] for t in kept), other) for other in groups if other != source]
            more = [(-((p[source][t] - q[t])**2 // q[t]), t) for t in kept if n[t] and p[source][t] > q[t]]
            for part, items in (("pair", pairs), ("term", more)):
                ranked = sorted(items, key=lambda item: (item[0], item[1].encode()))
                found |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1) if part == "pair" or rank <= top}
    return found


def made_up_documents() -> list[tuple]:
    """One source with a third of the texts, a language of rare terms only, NULLs, symbols and letters beyond ASCII."""
    draw = random.Random(1)
    vocabulary = ["".join(draw.choice("abcdéß漢😀XY") for _ in range(draw.randint(1, 4))) for _ in range(900)]
    rows = [(i, " -1[".join(draw.choices(vocabulary, range(1, 901), k=draw.randint(0, 90))), draw.choice(["en", "en", "de", None]),
             draw.choice(["big", "big", "b", "c", None])) for i in range(300)]
    return rows + [(900, "once only", "fr", "b"), (901, None, "fr", "c"), (902, "", "it", "b")]


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_brute_force(spark, tmp_path, monkeypatch, small):
    if small:
        # Many shards in several loads give the same.
        for name, value in {"SHARD_TERMS": 60, "LOAD_BYTES": 10_000}.items():
            monkeypatch.setattr(recount, name, value)
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_term_audit(spark, str(tmp_path)).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == brute_force(rows)


def test_perfect_hash_numbers_terms_without_gaps():
    terms = [str(n).encode() for n in range(5000)]
    of = recount.PerfectHash(terms)
    asked = terms[::-1] + [b"other", b"", b"5000"]
    found = of.lookup(recount.pa.array(asked, recount.pa.large_binary()), recount.digests(asked))
    assert sorted(found[:5000]) == list(range(5000)) and list(found[5000:]) == [-1, -1, -1]
    assert [of.terms[slot].as_py() for slot in found[:5000]] == terms[::-1]


def test_counts_beyond_64_bits_stay_exact():
    total = 10**13
    found = recount.scaled_shares(recount.np.array([0, total // 3, total]), total, 7)
    assert found.tolist() == [1 + 10**9 * (n + 1) // (total + 7) for n in (0, total // 3, total)]


def test_no_documents_and_odd_rows(spark, odd, empty):
    with_source = lambda docs: docs.withColumn("source", recount.F.col("lang"))
    assert recount.source_divergence(with_source(empty)).count() == 0
    assert recount.source_divergence(with_source(odd)).count() >= 0
