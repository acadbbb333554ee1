"""Small made-up corpora, with odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi xo zu".split()


def made_up(seed: int, words: int) -> str:
    """Made-up words in sentences and lines."""
    dice = random.Random(seed)
    out = []
    for i in range(words):
        out.append("".join(dice.choices(SYLLABLES, k=dice.choice((1, 2, 2, 3)))) + dice.choice(("", "", "", ",", ".")))
        out.append("\n" if i % 17 == 16 else " ")
    return "".join(out).strip()


@pytest.fixture(scope="session")
def prose():
    return made_up


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated and non-ASCII texts, and texts without a plain word."""
    return [None, "", "  \n\t \n", "one", "É é\nÉ É", "a\n\n a \nA", "...", made_up(1, 60), made_up(1, 60), made_up(2, 30_000), "\x0b\x0c\r\n x y z", "日本語 テキスト 日本語"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts under ids with a null and a repeated row, and columns named like results."""
    rows = [(i if i else None, text, None, None if i % 4 == 0 else f"s{i % 3}", None) for i, text in enumerate(odd_texts)]
    frame = spark.createDataFrame([*rows, rows[7]], SCHEMA)
    return frame.selectExpr("*", "'x' AS score", "1 AS n_words", "'y' AS label", "2 AS size", "3 AS a", "4 AS target", "5 AS word", "6 AS shard")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts, numbered from 0."""

    def make(texts, sources=None):
        return spark.createDataFrame([(i, t, "en", sources[i] if sources else "s", None) for i, t in enumerate(texts)], SCHEMA)

    return make
