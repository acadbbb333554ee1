"""Repairs the structure of conversations at the least cost, and says how.

A sound conversation may start with a system row, and then user and assistant
take turns, the assistant last; one without rows is sound too. Roles count by
their initials. Rows are read by ``turn``, nulls first, then by role and text.
A row's first fault counts: blank, a duplicate of an earlier row, or truncated
(no full stop, exclamation or question mark at its end).

A repair is a sequence of edits: keep a row, give it another role, delete it, or
insert an empty one. The cheapest is found from the end backwards, with one
integer for each state a conversation can be in: its high digits hold the cost
so far, its low digits the edits' letters in order, zeros after the last. So
the least integer has the least cost, and among equal costs the letters that
come first in the alphabet, and the integer itself says what to do.

Conversations are streamed, so long texts don't add up in memory. Those of many
rows are slow: the integer has nine bits for each row. Null roles and texts count as one space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from ridgeline.llm.lines import SPACE
from ridgeline.workspace import written

#: Edits in alphabetical order; a letter's digit is its place, from 1.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, RELABEL = 1, 2, 3, 4
COST = {DELETE: 4, INSERT: 3, KEEP: 0, RELABEL: 3}
TRUNCATED_COST = 3
#: States: nothing yet, after system, after user, after assistant. A new row is a user's, or an assistant's after a user.
NEXT = (2, 2, 3, 2)
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
BATCH_ROWS = 500
COUNTS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def cheapest_repair(initials: list[str], faults: str) -> tuple[int, str]:
    """The cost and the letters of the best edits; a row's fault is b, d, t or a dash."""
    width = 3 * (3 * len(faults) + 4)
    letters, never = (1 << width) - 1, 1 << (width + 60)

    def edit(kind: int, rest: int, more: int = 0) -> int:
        cost = (rest >> width) + COST[kind] + more
        return (cost << width) | (kind << (width - 3)) | ((rest & letters) >> 3)

    def with_inserts(plain: list[int]) -> list[int]:
        best = plain
        for _ in range(2):  # a third insert would only lead back
            best = [min(own, edit(INSERT, best[new])) for own, new in zip(plain, NEXT, strict=True)]
        return best

    best = with_inserts([0, never, never, 0])
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        plain = [edit(DELETE, rest) for rest in best]
        if fault not in "bd":
            more = TRUNCATED_COST if fault == "t" else 0
            for state in range(4):
                plain[state] = min(plain[state], edit(RELABEL, best[NEXT[state]], more))
                if initial in KEPT[state]:
                    plain[state] = min(plain[state], edit(KEEP, best[KEPT[state][initial]], more))
        best = with_inserts(plain)
    digits = f"{best[0] & letters:0{width // 3}o}".rstrip("0")
    return best[0] >> width, "".join(LETTERS[int(digit) - 1] for digit in digits)


def ordered(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows together and in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def spoken(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])


def streamed(rows: DataFrame, columns: StructType, work: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    """What ``work`` makes of each partition's rows, taken and returned one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(row for batch in batches for row in batch.to_pylist())
        for some in batched(found, BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(some), to_arrow_schema(columns))

    return rows.mapInArrow(run, columns)


def by_conversation(rows: Iterator[dict]) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby(rows, lambda row: row["conv_id"])


def findings(conversations: DataFrame) -> DataFrame:
    """``conv_id``, missing turns (``gaps``), rows by fault, adjacent roles out of order (``illegal``), and the ``cost`` and ``audit`` letters of the repair."""
    end = F.right(F.btrim("text", F.lit(SPACE)), F.lit(1)).alias("end")
    said = [F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b")]
    rows = ordered(spoken(conversations)).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), end, *said)
    columns = StructType([rows.schema["conv_id"], *StructType.fromDDL(COUNTS)])
    return streamed(rows, columns, lambda found: ({"conv_id": key} | examined(list(group)) for key, group in by_conversation(found)))


def examined(rows: list[dict]) -> dict:
    seen, faults = set(), ""
    for row in rows:
        said = row["a"], row["b"]
        faults += "b" if not row["end"] else "d" if said in seen else "-" if row["end"] in ".!?" else "t"
        seen.add(said)
    initials = [row["initial"] for row in rows]
    turns = {row["turn"] for row in rows} - {None}
    cost, audit = cheapest_repair(initials, faults)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)), "cost": cost, "audit": audit}


def edits(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """``conv_id``, ``edit`` (its letter), ``role`` and ``text`` of every edit, in order; all but the deleted rows make up the repaired conversations.

    ``found`` are the conversations' findings; their letters travel ahead of the rows.
    """
    rows = spoken(conversations).withColumns({"audit": F.lit(None).cast("string"), "place": F.lit(1)})
    ahead = found.select("conv_id", *[F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in ("turn", "role", "text")], "audit", F.lit(0).alias("place"))
    columns = StructType([rows.schema["conv_id"]]).add("edit", StringType()).add("role", StringType()).add("text", StringType())
    return streamed(ordered(ahead.unionByName(rows), "place"), columns, lambda all_: (edit for _, group in by_conversation(all_) for edit in edited(group)))


def edited(rows: Iterator[dict]) -> Iterator[dict]:
    """The edits of one conversation, from a row with its letters and then its own rows."""
    first = next(rows)
    last = ""
    for letter in first["audit"]:
        row = {"role": "assistant" if last == "u" else "user", "text": ""}
        if letter != "I":
            own = next(rows)
            row = {"role": row["role"] if letter == "R" else own["role"], "text": own["text"]}
        if letter != "D":
            last = row["role"][:1]
        yield {"conv_id": first["conv_id"], "edit": letter} | row


def text_digests(edited_rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, of each repaired conversation's rows as ``role:text`` lines."""
    columns = StructType([edited_rows.schema["conv_id"]]).add("repaired_sha256", StringType())
    return streamed(edited_rows, columns, lambda rows: ({"conv_id": key, "repaired_sha256": digest(group)} for key, group in by_conversation(rows)))


def digest(rows: Iterator[dict]) -> str:
    found, between = hashlib.sha256(), ""
    for row in rows:
        if row["edit"] != "D":
            found.update(f"{between}{row['role']}:{row['text']}".encode())
            between = "\n"
    return found.hexdigest()


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The findings and ``repaired_sha256`` of each distinct ``conv_id`` in ``ids``; zeros, no letters and an empty text's digest where it has no rows."""
    found = written(findings(conversations), "findings")
    digests = text_digests(edits(conversations, found)).withColumnRenamed("conv_id", "digested")
    found = found.join(digests, F.expr("conv_id <=> digested")).drop("digested").withColumnRenamed("conv_id", "found")
    every = ids.select("conv_id").distinct().join(found, F.expr("conv_id <=> found"), "left").drop("found")
    counts = {name: 0 for name in StructType.fromDDL(COUNTS).names[:-1]}
    return every.na.fill(counts | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
