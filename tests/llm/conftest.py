import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = [a + b + c for a in "bdklmnrst" for b in "aeiou" for c in ("", "n", "r", "s")]

# Small rows made up for these tests: nulls, blanks, repeats, a repeated and a null id.
ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "One\x0bONE"), (6, "a b c a b c\na b c a b c\n\nx"),
    (7, "é ü é\n ü é ü."), (7, "another text under the same id."), (None, "a text without an id."), (8, "one"),
    (9, "word " * 30_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with extra columns whose names an operator might use itself."""
    rows = [(i, t, None if i == 4 else "s", "x", 1, 2) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string, size int, n int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n):
    """``n`` invented words, different for every seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(SYLLABLES) + pick.choice(SYLLABLES) for _ in range(n))


def docs_of(spark, texts):
    """Documents numbered from 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
