"""Groups of near fingerprints against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ridgeline.llm.components import components
from ridgeline.llm.simhash import drop_near_duplicates, fingerprints, near_duplicates, near_links


def groups(codes: list[int], radius: int = 3) -> dict[int, int]:
    """The smallest code reachable from each, by links between all near pairs."""
    root = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= radius and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


@pytest.fixture(scope="module")
def codes() -> list[int]:
    """Random fingerprints, some with neighbours a few bits away, in chains and in a dense group."""
    dice = np.random.default_rng(7)
    found = dice.integers(0, 2**63, 150, dtype=np.int64).tolist()
    for code in found[:40]:
        for _ in range(int(dice.integers(1, 5))):
            for bit in dice.choice(64, int(dice.integers(1, 5)), replace=False).tolist():
                code ^= 1 << bit
            found.append(code)
    return sorted({c & (2**63 - 1) for c in [*found, *(found[0] ^ (1 << a) ^ (1 << b) for a in range(8) for b in range(8)), 0, 1]})


def test_links_connect_all_near_fingerprints(spark, codes):
    frame = spark.createDataFrame([(c,) for c in codes], "fingerprint bigint")
    links = near_links(frame)
    assert links.count() < 20 * len(codes)
    found = {r.node: r.root for r in components(links).collect()}
    assert {c: found.get(c, c) for c in codes} == groups(codes)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 150)]
    star = [(500, i) for i in range(300, 420)]
    found = components(spark.createDataFrame([*chain, *star, (7, 7)], "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in found} == {i: 100 for i in range(100, 151)} | {i: 300 for i in [*range(300, 420), 500]}


def test_documents(documents, prose):
    base = prose(1, 400)
    texts = [prose(8, 300), base, base + " one more", base.upper(), "", None, "a b", "a  B"]
    rows = near_duplicates(documents(texts)).orderBy("doc_id").collect()
    by_code = groups(sorted({r.fingerprint & (2**64 - 1) for r in rows}))
    of = {r.doc_id: by_code[r.fingerprint & (2**64 - 1)] for r in rows}
    assert [r.component_id for r in rows] == [min(d for d in of if of[d] == of[r.doc_id]) for r in rows]
    assert rows[3].component_id == 1 and rows[5].component_id == 4 and rows[7].component_id == 6


def test_odd_rows(odd_docs, no_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count() == fingerprints(odd_docs).count()
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and None in ids and 7 in ids and 8 not in ids
    assert drop_near_duplicates(no_docs).count() == near_duplicates(no_docs).count() == 0
