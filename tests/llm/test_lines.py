"""Shared lines against a plain count of every line."""

from __future__ import annotations

import hashlib
import time
from collections import Counter

import pytest

from ridgeline.llm import jobs
from ridgeline.llm.lines import LineIndex, drop_shared_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(texts: list[str | None], least: int) -> list[tuple[int, int, str]]:
    lines = [(t or "").split("\n") for t in texts]
    keys = [[line.strip(SPACE).translate(LOWER) for line in doc] for doc in lines]
    held = Counter(key for doc in keys for key in set(doc))
    kept = [[line for line, key in zip(doc, ks, strict=True) if not key or held[key] < least] for doc, ks in zip(lines, keys, strict=True)]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(lines, kept, strict=True)]


def cleaned(docs, batches, least: int):
    index = LineIndex(docs.sparkSession)
    for batch in batches:
        index.add(batch)
    return index, sorted(drop_shared_lines(docs, index, least).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))


def test_lines_of_enough_documents_go_from_all(documents, prose):
    texts = [f"{prose(i, 20)}\n  Shared Line \r\nshared É\n\n{'once in five' if i % 5 == 0 else 'SHARED é'}" for i in range(20)] + ["shared line\nshared line"]
    docs = documents(texts)
    index, rows = cleaned(docs, [docs.where(f"doc_id % 5 = {k}") for k in range(5)], 5)
    assert [(r.n_lines, r.n_dropped, r.text) for r in rows] == expected(texts, 5)
    assert [len(level) for level in index.levels] == [1, 1], "four runs were merged into one on the next level"


def test_odd_rows(odd_docs, odd_texts):
    _, rows = cleaned(odd_docs, [odd_docs], 2)
    want = expected([*odd_texts[:8], odd_texts[7], *odd_texts[8:]], 2)
    assert [(r.n_lines, r.n_dropped, r.text) for r in rows] == want


def test_no_documents(no_docs):
    assert cleaned(no_docs, [no_docs], 2)[1] == []


def test_keys_known_to_be_shared_are_counted_no_further(documents):
    texts = [f"everywhere\n{'in some' if i % 4 == 0 else i}" for i in range(24)]
    docs = documents(texts)
    index = LineIndex(docs.sparkSession, enough=4)
    for batch in range(3):
        index.add(docs.where(f"doc_id DIV 8 = {batch}"))
    rows = drop_shared_lines(docs, index, 4).orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_dropped, r.text) for r in rows] == expected(texts, 4)
    assert [docs.sparkSession.read.parquet(path).where("documents >= 4").count() for path in index.paths()] == [1, 0, 0]
    with pytest.raises(ValueError):
        index.shared(5)


def test_job_over_files_in_a_folder_with_a_space(spark, documents, tmp_path):
    texts = [f"Shared\n{i}\n" for i in range(12)] + [None]
    documents(texts).repartition(5).write.parquet(str(tmp_path / "my data" / "documents.parquet"))
    rows = jobs.line_dedup(spark, str(tmp_path / "my data")).orderBy("doc_id").collect()
    want = [(i, lines, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, (lines, dropped, text) in enumerate(expected(texts, 10))]
    assert [tuple(row) for row in rows] == want


def test_very_many_shared_lines(documents):
    text = "\n".join(f"line {i}" for i in range(50_000))
    docs = documents([text, text + "\nown"])
    start = time.monotonic()
    assert [row.text for row in cleaned(docs, [docs], 2)[1]] == ["", "own"]
    assert time.monotonic() - start < 60
