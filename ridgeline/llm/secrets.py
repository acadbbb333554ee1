"""Secret scans with a ledger of contents already scanned.

Every version of every document is addressed by the SHA-256 of its text. The
ledger holds one row for each content and rule version with the secrets found
there, so a scan reads only contents that the current rules haven't seen, each
of them once, and then joins the findings back to every document that has the
content. A scan that stops half-way has added nothing; the next one redoes it.

A null text counts as an empty one. Positions are in code points, ends
exclusive. Rows without a ``doc_id`` are scanned and returned like others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.texts import per_document
from ridgeline.workspace import written


class Rule(NamedTuple):
    """A match counts if the group has at least so many characters; one that doesn't still uses up its text.

    The secret is the whole match, or the group named ``secret`` if there is one.
    """

    kind: str
    pattern: str
    group: int
    least: int


#: In the order in which findings at the same place are listed. The first three are broad, the others known formats.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0, 1),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    # Starts at the first eyJ of a run of token characters: a later one can't match if that doesn't, so none is tried.
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?=eyJ))(?P<secret>eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)", 0, 1),
)
#: Cheap signs of which a text holds at least one if any rule can match it.
SIGNS = r"(?i)passw|secret|token|api_?key|AKIA|[0-9a-f]{24}|PRIVATE KEY|gh[pousr]_|xox[abprs]-|eyJ"

LEDGER = "content string, rules string, spans array<struct<kind: string, start: bigint, end: bigint>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([tuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def secrets_in(text: str, rules: tuple[Rule, ...]) -> Iterator[tuple[int, int, int, str]]:
    for order, rule in enumerate(rules):
        pattern = re.compile(rule.pattern, re.ASCII)
        secret = pattern.groupindex.get("secret", 0)
        for match in pattern.finditer(text):
            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                yield match.start(secret), order, match.end(secret), rule.kind


def find_spans(texts: pa.LargeStringArray, rules: tuple[Rule, ...]) -> list[pa.Array]:
    signs = pc.match_substring_regex(texts, SIGNS).to_pylist() if rules == RULES else [True] * len(texts)
    spans = [
        [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(secrets_in(text.as_py(), rules))] if sign else []
        for text, sign in zip(texts, signs, strict=True)
    ]
    return [pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``content`` and ``spans`` (kind, start, end) of every document; new contents are added to the ledger in that folder."""
    spark, version = docs.sparkSession, rules_version(rules)
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)  # makes the folder on the first scan
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.sha2("text", 256))
    versions = written(texts.select("doc_id", "content"), "versions")
    unseen = versions.join(known, "content", "left_anti").groupBy("content").agg(F.min("doc_id").alias("reader"))
    once = texts.join(written(unseen, "unseen").withColumnRenamed("content", "unseen"), F.expr("doc_id <=> reader AND content = unseen"))
    found = per_document(
        once.select(F.col("content").alias("doc_id"), "text"),
        "spans array<struct<kind: string, start: bigint, end: bigint>>", lambda batch: find_spans(batch, rules))
    found.select(F.col("doc_id").alias("content"), F.lit(version).alias("rules"), "spans").dropDuplicates(["content"]).write.mode("append").parquet(ledger)

    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)
    return versions.join(known, "content").select("doc_id", "content", "spans")
