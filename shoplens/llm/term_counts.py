"""Counting terms of a corpus without a row per occurrence.

Every task adds its texts up in a dictionary and hands over one row per term
whenever the dictionary is full, so what is shuffled follows the number of
different terms, and a term that fills a third of the corpus costs a task no
more than any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms, and bytes of terms, that a task holds before it hands them over.
HELD_TERMS, HELD_BYTES = 500_000, 32_000_000


def count_terms(docs: DataFrame, keys: list[str], terms: Callable[[tuple, str], Counter], split_by: int = 0) -> DataFrame:
    """``term`` with ``n``, its summed count, for each of the first ``split_by`` values of ``keys``.

    ``terms`` gets a document's ``keys`` as texts and its whole text, and returns
    its terms (in UTF-8) with their counts. NULL keys and texts count as empty.
    """
    named = keys[:split_by]
    columns = [F.coalesce(F.col(key).cast("string"), F.lit("")).alias(key) for key in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Counter] = {}
        size = 0

        def hand_over() -> Iterator[pa.RecordBatch]:
            for group, counts in held.items():
                yield pa.RecordBatch.from_arrays([*(pa.repeat(pa.scalar(value, pa.string()), len(counts)) for value in group),
                                                  pa.array(list(counts), pa.binary()).cast(pa.string()),
                                                  pa.array(list(counts.values()), pa.int64())], names=[*named, "term", "n"])
            held.clear()

        for batch in batches:
            for row in range(batch.num_rows):
                *of, text = (column[row].as_py() for column in batch.columns)
                found = terms(tuple(of), text)
                counts = held.setdefault(tuple(of[:split_by]), Counter())
                before = len(counts)
                counts.update(found)
                size += (len(counts) - before) * (1 + sum(map(len, found)) // max(len(found), 1))
                if size > HELD_BYTES or sum(map(len, held.values())) > HELD_TERMS:
                    yield from hand_over()
                    size = 0
        yield from hand_over()

    schema = "".join(f"`{key}` string, " for key in named) + "term string, n bigint"
    return (docs.select(*columns, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
            .groupBy(*named, "term").agg(F.sum("n").alias("n")))
