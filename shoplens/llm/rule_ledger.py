"""Quality rules evaluated once and stored as a ledger of failure bits.

A rule compares measurements of a text with a limit and owns one bit. The
ledger keeps the measurements and the bits of all failed rules, so a policy is
only a mask: applying another version, or asking what a rule rejects on its
own, reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import map_texts

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct_words",
            "n_block_words")
# Words of a block. The share of different words falls with length, so long texts are measured by blocks.
BLOCK = 2000

# Bit number, name and failing condition over the measurements. A bit never changes its meaning; new rules get new bits.
RULES = {
    "too_few_words": (0, "n_words < 50"),
    "repeated_windows": (1, "100 * n_repeat_words > 50 * n_words"),
    "symbols": (2, "100 * n_symbols > 10 * n_words"),
    "shouting": (3, "100 * n_upper > 30 * word_chars"),
    "repeated_lines": (4, "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines"),
    "word_length": (5, "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    "few_different_words": (6, "100 * n_distinct_words < 10 * n_words and n_words < 2000"),
    "few_different_words_a_block": (7, f"n_words >= {BLOCK} and 100 * n_block_words < 10 * {BLOCK} * ceil(n_words / {BLOCK})"),
}
BASE = ("too_few_words", "repeated_windows")
POLICIES = {"base": BASE, "strict": tuple(RULES)}


def measure(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of a text. Words are runs of anything but ASCII white space.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words inside a window of three
    words that occurs at least twice, its first place included. ``n_block_words``
    adds up the different words of each block; the last block of a long text
    reaches back to be as long as the others.
    """
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        end = 0
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    different = len(set(words))
    in_blocks = different if len(words) <= BLOCK else sum(
        len(set(words[start:start + BLOCK])) for start in (min(at, len(words) - BLOCK) for at in range(0, len(words), BLOCK)))
    return (len(words), len(joined.translate(None, CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(text) - len(text.translate(None, UPPER)),
            different, in_blocks)


def ledger(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns, all measurements and ``failures``, the bits of the rules that a text fails.

    NULL counts as empty: no words, so it fails ``too_few_words`` alone.
    """
    def make():
        return lambda texts: [pa.array(column, pa.int64()) for column in zip(*map(measure, texts))]
    measured = map_texts(docs, ", ".join(f"{name} bigint" for name in MEASURES), make, keys)
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in RULES.values()]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << RULES[rule][0] for rule in rules)


def fails(rules: tuple[str, ...]):
    """Whether a ledger row fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) != 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes: ``rule``, ``fail``, ``only_this`` and ``rejected_without``.

    ``only_this`` counts documents that no other rule of the policy rejects.
    Documents are first counted by their set of failed rules, a few rows
    whatever the corpus, and every figure is read off those sets.
    """
    rules = POLICIES[policy]
    sets = (entries.select(F.col("failures").bitwiseAND(F.lit(mask(rules))).alias("failed")).groupBy("failed")
            .agg(F.count("*").alias("n")))
    named = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).cast("long").alias("bit"))
                                for rule in rules))).alias("of")
    has = F.col("failed").bitwiseAND(F.col("of.bit")) != 0
    rest = F.col("failed").bitwiseAND(F.bitwise_not("of.bit")) != 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return sets.select("failed", "n", named).groupBy(F.col("of.rule").alias("rule")).agg(
        total(has).alias("fail"), total(has & ~rest).alias("only_this"), total(rest).alias("rejected_without"))
