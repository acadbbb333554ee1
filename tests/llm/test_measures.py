"""Text statistics, fingerprints and benchmark windows against plain versions."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash

from ridgeline.llm import decontamination, quality_rules, simhash
from ridgeline.llm.texts import plain, text_slices

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts(odd_texts, prose):
    again = prose(5, 40)
    return [t or "" for t in odd_texts if t is None or len(t) < 10_000] + [prose(3, 200), f"{again} x {again}", "#a* <b>\n#a* <b>\n\n\n$", f"{prose(4, 9)} {prose(4, 9)}"]


def statistics(text: str) -> list[int]:
    words, windows, seen, again = WORD.findall(text), {}, set(), 0
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for starts in windows.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), len(re.findall("[A-Z]", text)), len(set(words))]


def test_statistics(texts):
    got = quality_rules.measure(pa.array(texts, pa.large_string()))
    assert [[int(column[i]) for column in got] for i in range(len(texts))] == [statistics(t) for t in texts]


def fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(texts):
    assert simhash.simhash(pa.array(texts, pa.large_string())).view(np.uint64).tolist() == [fingerprint(t) for t in texts]


def test_slices_of_a_batch_give_the_same(texts):
    batch = pa.RecordBatch.from_pydict({"text": [None, *texts]})
    parts = [part.column("text") for part in text_slices(batch, 700)]
    assert len(parts) > 3
    assert np.concatenate([simhash.simhash(plain(part)) for part in parts]).tolist() == simhash.simhash(plain(batch.column("text"))).tolist()


def overlap(text: str, items: list[tuple[str | None, str | None]]) -> tuple[int, set[str]]:
    words, hit, found = PLAIN_WORD.findall(text.translate(LOWER)), set(), set()
    for name, item in items:
        own = PLAIN_WORD.findall((item or "").translate(LOWER))
        length = min(10, len(own))
        for i in range(len(own) - length + 1 if own else 0):
            for j in range(len(words) - length + 1):
                if words[j : j + length] == own[i : i + length]:
                    hit.update(range(j, j + length))
                    found |= {name} - {None}
    return len(hit), found


@pytest.fixture(scope="module")
def items(prose):
    return [("1", prose(3, 200)[100:300]), ("2", prose(5, 40)), ("2", "one!"), ("10", "É"), (None, "a"), ("4", None), ("5", "--"), ("6", prose(9, 12)), ("7", "x y")]


def test_windows(texts, items):
    windows = decontamination.windows_of(*map(list, zip(*items, strict=True)))
    found = decontamination.find_windows(pa.array(texts, pa.large_string()), windows)
    spans = decontamination.hit_spans(found)
    assert [(sum(s["end"] - s["start"] for s in own), ids) for own, ids in zip(spans, found.items, strict=True)] == [overlap(t, items) for t in texts]


def test_benchmark_in_blocks_gives_the_same(spark, odd_docs, items):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole, blocks = (decontamination.find_benchmark(odd_docs, benchmark, size).toPandas() for size in (1 << 20, 100))
    assert len(whole) == odd_docs.count()
    order = ["doc_id", "n_words"]
    pd.testing.assert_frame_equal(*(x.sort_values(order).reset_index(drop=True).astype(str) for x in (whole, blocks)))
    clean = decontamination.drop_contaminated(odd_docs, benchmark, 100)
    assert clean.columns == odd_docs.columns
    assert clean.count() == (whole["spans"].map(len) == 0).sum()
    assert decontamination.find_benchmark(odd_docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_rules_find_what_marks_bad_rows():
    dice = np.random.default_rng(0)
    rows = pd.DataFrame({name: dice.random(3000) for name in quality_rules.FEATURES})
    bad = ((rows["symbols_per_word"] > 0.8) & (rows["word_length"] < 0.5)) | (rows["distinct_share"] < 0.1)
    rules = quality_rules.learn_rules(rows[:2000], bad[:2000].to_numpy())
    caught = np.logical_or.reduce([quality_rules.holds(rule, rows[2000:]) for rule in rules])
    assert (caught == bad[2000:]).mean() > 0.97
    assert quality_rules.learn_rules(rows, np.zeros(3000, bool)) == []


def test_rules_as_a_column_agree_with_rules_on_rows(odd_docs):
    rules = [[quality_rules.Condition("words", True, 50.0), quality_rules.Condition("symbols_per_word", False, 0.5)], [quality_rules.Condition("word_length", False, 0.0)]]
    statistics = quality_rules.text_statistics(odd_docs)
    got = statistics.select("n_words", "word_chars", quality_rules.verdict(rules).alias("kept")).collect()
    assert len(got) == odd_docs.count()
    assert all(r.kept == (r.n_words <= 50 and r.word_chars > 0) for r in got)
    assert statistics.select(quality_rules.verdict([]).alias("kept")).where("NOT kept").count() == 0
