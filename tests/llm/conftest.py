from __future__ import annotations

import pytest

# Made up for the tests: odd rows that every operator has to take. Repeated rows, NULL ids and texts, blank texts, a word
# longer than a page, and columns named like the operators' own.
ODD = [
    (1, "one two three four", "en", 7, 0.5), (1, "one two three four", "en", 7, 0.5), (2, "one  two three\nfour", "en", 7, 0.5),
    (3, None, None, None, None), (4, "", "", 0, 0.0), (5, " \t\n", "en", 1, 1.0), (None, "no id", "en", 1, 1.0),
    (None, "no id", "fr", 1, 1.0), (6, "x" * 50_000, "de", 1, 1.0), (7, "word " * 30_000, "es", 1, 1.0),
    (8, "größer 漢字 😀 <|endoftext|> end", "de", 2, 1.0),
]
COLUMNS = "doc_id bigint, text string, lang string, row_no bigint, score double"


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)
