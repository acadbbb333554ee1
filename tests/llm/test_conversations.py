"""Repairs of conversations against trying all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridgeline.llm.conversations import cheapest_repair, edits, findings, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, score string"


def plain_repair(initials: list[str], faults: str) -> tuple[int, str]:
    """The best of all edits with at most two new rows in each place."""
    found = []
    news = ["", "I", "II"]
    for choice in itertools.product("DKR", repeat=len(initials)):
        for new in itertools.product(news, repeat=len(initials) + 1):
            roles, cost, letters = [[]], 0, ""
            for i, between in enumerate(new):
                letters += between
                cost += 3 * len(between)
                roles = [r + list(more) for r in roles for more in itertools.product("ua", repeat=len(between))]
                if i < len(initials):
                    letters += choice[i]
                    cost += {"D": 4, "K": 0, "R": 3}[choice[i]] + 3 * (choice[i] != "D" and faults[i] == "t")
                    if choice[i] != "D" and faults[i] in "bd":
                        cost += 1000
                    roles = roles if choice[i] == "D" else [r + [x] for r in roles for x in (initials[i] if choice[i] == "K" else "ua")]
            if any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in roles):
                found.append((cost, letters))
    return min(found)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from("--bdt")), max_size=3))
def test_repairs_are_the_best_of_all(rows):
    initials, faults = [role for role, _ in rows], "".join(fault for _, fault in rows)
    assert cheapest_repair(initials, faults) == plain_repair(initials, faults)


def test_a_long_conversation():
    assert cheapest_repair(["u", "a"] * 1500 + ["u"], "-" * 3001) == (3, "K" * 3001 + "I")


def test_report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Where?"), (1, 4, "assistant", "There."),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, None, "assistant", " \n"), (2, 3, "assistant", "Cut of"),
        (3, 5, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me!  ")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "conv_id bigint")
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(docs, ids).collect()}

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (2, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Where?\nassistant:There.")),
        2: (1, 1, 1, 1, 1, 11, "DKDK", sha("user:One.\nassistant:Cut of")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Who?\nassistant:Me!  "))}
    done = edits(docs, findings(docs)).where("conv_id = 2").select(F.concat("edit", "role")).collect()
    assert [row[0] for row in done] == ["Dassistant", "Kuser", "Duser", "Kassistant"]


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).count() == 0
