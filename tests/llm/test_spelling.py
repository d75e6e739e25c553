from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from shoplens.llm import queries, spelling


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``, tried out letter by letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:at] + b[at + 1:] == a for at in range(len(b)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 10 * counts[word]}
    root = {}
    for word in counts:
        last = word
        while last in form:
            last = form[last]
        root[word] = last
    return {word: (form.get(word), root[word], n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


def made_up_words(count: int) -> dict[str, int]:
    """Words of few syllables and repeated letters, so that many are near each other, with long chains of forms."""
    draw = random.Random(5)
    words = {"".join(draw.choice(["an", "the", "ño", "aa", "x"]) for _ in range(draw.randint(3, 7))) for _ in range(count)}
    for word in list(words)[:count // 3]:
        place = draw.randrange(len(word) + 1)
        words.add(word[:place] + draw.choice("aéxÿ") + word[place:])
    return {word: draw.choice([2, 3, 30, 31, 400, 5000]) for word in sorted(words)}


@pytest.mark.parametrize("frequent", [0.0001, 0.02, 2.0])
def test_forms_equal_brute_force(spark, frequent):
    counts = made_up_words(400) | {"a": 2, "b": 50, "y" * 3000: 4, "y" * 2999: 40, "y" * 3001: 40}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    found = spelling.variant_forms(words, frequent=frequent)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {row.word: tuple(row)[1:] for row in found.collect()} == brute_force(counts)


def test_registered_query_equals_brute_force(spark, tmp_path):
    # Made-up texts with upper case, letters beyond ASCII, other scripts, NULL and empty texts.
    draw = random.Random(3)
    stems = ["Wanderung", "mountain", "ÉCOLE-primaire", "bicyclette", "straße×übung", "漢字helmets漢", "short", "rücksäcke"]
    rows = [(i, " ".join(draw.choice(stems) for _ in range(60))) for i in range(80)] + [(80, None), (81, "")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts: Counter = Counter()
    for doc_id, text in rows:
        run = ""
        for char in (text or "") + " ":
            if char.isascii() and char.isalpha() or "À" <= char <= "ÿ":
                run += char.lower() if char.isascii() else char
            elif run:
                draw_of = zlib.crc32(f"{doc_id}:{run}".encode())
                counts[run if draw_of % 31 else run[:draw_of % len(run)] + run[draw_of % len(run) + 1:]] += 1
                run = ""
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    found = {row.word: tuple(row)[1:] for row in queries.spelling_variants(spark, str(tmp_path)).collect()}
    assert found == brute_force(counts) and any(form for form, *_ in found.values())


def test_no_words(spark):
    assert spelling.variant_forms(spark.createDataFrame([], "word string, n bigint")).count() == 0
