"""Small documents that the tests of the corpus operators share."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, component string"

#: Made up for the tests: nulls, empty and blank texts, repeated rows, a very long text,
#: near copies, and extra columns named like results.
WORDS = [f"w{i * 7919 % 1009}" for i in range(60)]
ODD_ROWS = [
    (1, " ".join(WORDS)), (2, " ".join([*WORDS[:58], "other", "end"])), (3, " ".join(WORDS).upper()),
    (4, " ".join(reversed(WORDS))), (4, " ".join(reversed(WORDS))), (5, None), (6, ""), (7, " \n\t "),
    (8, "one two"), (9, "One  two"), (None, "no id here at all"), (10, "long " * 40_000), (11, "ünïcode — 中文 \x1c x"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, "en" if i != 8 else None, None if i == 6 else f"s{(i or 0) % 3}", None, None, "x") for i, text in ODD_ROWS]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
