"""Groups of texts with much the same shingles, against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ridgeline.llm.minhash import candidates, near_duplicates


def shingles(text: str | None) -> frozenset:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def plain_groups(rows) -> list[tuple]:
    sets = [shingles(row.text) for row in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and root[i] != root[j] and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min((row.doc_id for row, own in zip(rows, root, strict=True) if own == r and row.doc_id is not None), default=None) for r in root}
    return sorted(((row.doc_id, len(own), least[r] if own else row.doc_id) for row, own, r in zip(rows, sets, root, strict=True)), key=repr)


def found_groups(docs, **options) -> list[tuple]:
    return sorted((tuple(row) for row in near_duplicates(docs, **options).select("doc_id", "n_shingles", "component_id").collect()), key=repr)


@pytest.fixture(scope="module")
def families(prose) -> list[str]:
    """Texts with changed copies, some around the limit, and a passage that many unlike texts share."""
    dice = random.Random(3)
    passage, texts = prose(99, 60), []
    for seed in range(25):
        words = prose(seed, 120).split()
        for changes in range(6):
            copy = list(words)
            for _ in range(changes):
                copy[dice.randrange(len(copy))] = f"changed{dice.randrange(1000)}"
            texts.append(" ".join(copy))
    return texts + [f"{passage} {prose(200 + i, 40)}" for i in range(40)]


def test_groups_are_those_of_all_pairs(documents, families):
    docs = documents(families)
    assert found_groups(docs) == plain_groups(docs.collect())


def test_long_lists_and_large_families_are_split(documents, families):
    docs = documents(families)
    assert found_groups(docs, list_sets=3, family_shingles=300) == plain_groups(docs.collect())


def test_odd_rows(odd_docs, no_docs):
    assert found_groups(odd_docs) == plain_groups(odd_docs.collect())
    assert found_groups(no_docs) == []


def test_lists_shuffle_only_keys(spark, capsys):
    """A signature follows its key only if the key shares a list."""
    rows = [(bytes([i]), [i % 3] * 20, bytes(64)) for i in range(9)]
    classes = spark.createDataFrame(rows, "set_key binary, posts array<bigint>, sketch binary")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        candidates(classes).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(list#", capsys.readouterr().out)
    assert shuffled
    assert not [columns for columns in shuffled if "sketch" in columns or "posts" in columns]
