"""Mixes against targets filled up step by step."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ridgeline.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def filled_up(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight; what exceeds a source's limit is shared again among the others until none exceeds it."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    fixed: dict[str | None, float] = {}
    while True:
        free = [n for n in names if n not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = {n: 3.0 * sizes[n] for n in free if share[n] > 3 * sizes[n]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.mark.parametrize("sizes", [[40, 500, 60, 20, 1, 90], [300, 300], [1, 1, 1, 900]])
def test_mix_comes_near_its_targets(documents, prose, sizes):
    texts, sources = [], []
    for k, count in enumerate(sizes):
        texts += [prose(100 * k + i, 5 + i % 60) for i in range(count)]
        sources += [None if k == 1 else f"s{k}"] * count
    docs = documents(texts, sources)
    rows = {r.doc_id: r for r in mixing.mix(docs).collect()}
    total = {s: sum(len(WORD.findall(t)) for t, o in zip(texts, sources, strict=True) if o == s) for s in set(sources)}
    for source, target in filled_up(total).items():
        own = [rows[i] for i, s in enumerate(sources) if s == source]
        assert own[0].target == pytest.approx(target) and len({r.target for r in own}) == 1 and {r.source_size for r in own} == {total[source]}
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.01, abs=20)
    assert all(r.taken <= 3 * r.size == 3 * len(WORD.findall(texts[i])) for i, r in rows.items())
    assert rows == {r.doc_id: r for r in mixing.mix(docs.repartition(5)).collect()}

    repeated = mixing.repeat_to_mix(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in repeated} == {i: n for i, r in rows.items() if (n := int(r.taken / r.size + 0.5))}


def test_tiny_sources_beside_a_large_one_reach_their_targets(documents):
    sizes = {"large": [20_000] * 60, "small": [3, 4, 5], "tiny": [1]}
    docs = documents([" ".join(["word"] * n) for own in sizes.values() for n in own], [s for s, own in sizes.items() for _ in own])
    taken = {r.source: r.words for r in mixing.mix(docs).join(docs, "doc_id").groupBy("source").agg(F.sum("taken").alias("words")).collect()}
    assert taken == {source: round(target) for source, target in filled_up({s: sum(own) for s, own in sizes.items()}).items()}
    assert mixing.repeat_to_mix(docs).where("source <> 'large'").count() == 3 * 4


def test_odd_rows(odd_docs, no_docs):
    rows = mixing.mix(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    assert mixing.repeat_to_mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(no_docs).count() == mixing.repeat_to_mix(no_docs).count() == 0
    assert mixing.mix(odd_docs.where("doc_id IN (1, 2)")).agg({"taken": "sum"}).first()[0] == 0


def test_any_stretch_of_the_mix_is_near_the_weights(documents, prose):
    sizes = {"a": 300, "b": 500, "c": 200, "d": 1}
    docs = documents([prose(i, 5 + i % 40) for i in range(sum(sizes.values()))], [s for s, n in sizes.items() for _ in range(n)])
    rows = mixing.repeat_to_mix(docs, place="at").collect()
    assert [r["at"] for r in rows] == sorted(r["at"] for r in rows)
    words = [(r.source, len(WORD.findall(r.text))) for r in rows]
    total = sum(n for _, n in words)
    share = {s: sum(n for o, n in words if o == s) / total for s in sizes}
    for first in range(0, len(words) - 100, 25):
        stretch = words[first : first + 100]
        held = sum(n for _, n in stretch)
        for source in sizes:
            assert abs(sum(n for o, n in stretch if o == source) - share[source] * held) < 4 * 45

    taken = mixing.mix(docs).where("taken > size AND source_size > 1000").collect()
    assert taken and all(b - a > 200 for r in taken for a, b in zip(r.places, r.places[1:]))


def test_the_schedule_has_every_slot_once(spark):
    targets = spark.createDataFrame([(0, 30_000), (1, 1), (2, 12_345)], "number int, slots bigint")
    rows = mixing.schedule(targets).collect()
    assert sorted((r.number, r.slot) for r in rows) == [(n, k) for n, slots in ((0, 30_000), (1, 1), (2, 12_345)) for k in range(slots)]
    assert len({r.place for r in rows}) == len(rows)
    of_last = [r.place for r in sorted(rows, key=lambda r: r.slot) if r.number == 2]
    assert of_last == sorted(of_last) and max(b - a for a, b in zip(of_last, of_last[1:])) < 12
