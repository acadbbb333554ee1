"""Quality rules learned from labels: an ordered list of threshold conjunctions.

Every document gets plain statistics of its whole text. Sequential covering
then learns which of them mark bad documents: a rule grows by the condition
that tells bad from good best, is cut back on rows it hasn't seen, and takes
the documents it covers out of play before the next rule grows. The result is
a short list that people can read, and one Spark expression that applies it.

A null text counts as an empty one; its statistics are 0. Without labelled bad
documents the list is empty and keeps everything.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.texts import labelled_sample, per_document, running, sampled_from, sums, text_bytes, words_of

STATISTICS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_capitals bigint, n_distinct_words bigint"
)
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
#: A run of words that occurs again in the same text is a repetition from this length on.
REPEAT_WINDOW = 8

#: What rules may compare with thresholds.
FEATURES = {
    "words": "n_words",
    "word_length": "coalesce(try_divide(word_chars, n_words), 0)",
    "symbols_per_word": "coalesce(try_divide(n_symbols, n_words), 0)",
    "repeated_share": "coalesce(try_divide(n_repeat_words, n_words), 0)",
    "capitals_per_char": "coalesce(try_divide(n_capitals, word_chars), 0)",
    "distinct_share": "coalesce(try_divide(n_distinct_words, n_words), 0)",
    "repeated_lines": "n_dup_lines",
}

#: Labelled documents of each label to learn from.
SAMPLE_ROWS = 8000
MAX_CONDITIONS = 4
CUTS = 64
#: A rule must be right this often, and cover this many bad documents, on the rows it grew from and on the others.
LEAST_PRECISION = 0.98
LEAST_COVER = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: pd.DataFrame) -> np.ndarray:
        values = features[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature]).cast("double")
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = list[Condition]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text."""
    return per_document(docs, STATISTICS, measure)


def measure(texts: pa.LargeStringArray) -> list[np.ndarray]:
    words = words_of(texts)
    ends = running(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    data = text_bytes(texts)
    coded = words.words.dictionary_encode().indices.to_numpy().astype(np.int64)
    distinct = ~pd.Series(coded * len(texts) + words.text_of).duplicated().to_numpy()
    return [
        np.diff(words.first),
        sums(pc.utf8_length(words.words).to_numpy(), words.first),
        sums(np.isin(data, list(SYMBOLS)), ends),
        repeated_lines(texts),
        sums(in_repeated_windows(coded, words.text_of, words.first), words.first),
        sums(np.isin(data, list(CAPITALS)), ends),
        sums(distinct, words.first),
    ]


def repeated_lines(texts: pa.LargeStringArray) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines, first = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    again = pd.Series(lines.dictionary_encode().indices.to_numpy().astype(np.int64) * len(texts) + text).duplicated().to_numpy()
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    return sums(again & worded, first - first[0])


def in_repeated_windows(words: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the words inside any window that its text holds twice or more.

    Numbers stand for words, then for runs of 2, 4 and 8 words, each made from
    two numbers of half the length, so equal numbers mean equal windows.
    """
    count, length, codes = len(words), 1, words
    while length < REPEAT_WINDOW:
        codes = pd.factorize(codes[: len(codes) - length] * (count + 1) + codes[length:])[0].astype(np.int64) if len(codes) > length else codes[:0]
        length *= 2
    start = np.arange(len(codes))
    inside = start + REPEAT_WINDOW <= first[1:][text[: len(codes)]]
    start = start[inside]
    repeated = start[pd.Series(codes[inside] * len(first) + text[start]).duplicated(keep=False).to_numpy()]
    opened = np.bincount(repeated, minlength=count + 1)[: count + 1]
    closed = np.bincount(repeated + REPEAT_WINDOW, minlength=count + 1)[: count + 1]
    return np.cumsum(opened - closed)[:count] > 0


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learns rules for bad documents from up to ``sample_rows`` documents of each value of ``labels.quality``.

    The sample's statistics, not its texts, reach the driver. Each row counts for all documents of its label that it was drawn from.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows)
    statistics = text_statistics(sample.withColumnRenamed("label", "doc_id")).select(F.col("doc_id").alias("label"), *(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()))
    rows = statistics.toPandas().sort_values([*FEATURES, "label"]).reset_index(drop=True)
    counts = sampled_from(labels, "quality", sample_rows)[rows["label"].to_numpy(int)]
    return learn_rules(rows[list(FEATURES)], rows["label"].to_numpy() == 0, counts)


def learn_rules(features: pd.DataFrame, bad: np.ndarray, counts: np.ndarray | None = None) -> list[Rule]:
    """Sequential covering: rules in order, until the next one isn't right often enough.

    ``counts`` says how many documents each row stands for, one by default.
    """
    counts = np.ones(len(bad)) if counts is None else counts
    rules: list[Rule] = []
    grows = np.arange(len(bad)) % 3 != 0
    left = np.ones(len(bad), bool)
    while (left & bad).sum() >= LEAST_COVER:
        seen, unseen = left & grows, left & ~grows
        rule = pruned(grown(features[seen], bad[seen], counts[seen]), features[unseen], bad[unseen], counts[unseen])
        covered = left & holds(rule, features)
        if not rule or (covered & bad).sum() < LEAST_COVER or counts[covered & bad].sum() < LEAST_PRECISION * counts[covered].sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def holds(rule: Rule, features: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(features) for condition in rule]) if rule else np.ones(len(features), bool)


def grown(features: pd.DataFrame, bad: np.ndarray, counts: np.ndarray) -> Rule:
    """Adds the condition of the greatest information gain until no good document is covered."""
    rule: Rule = []
    while len(rule) < MAX_CONDITIONS and bad.any() and not bad.all():
        best, most = None, 1e-9
        base = np.log2(counts[bad].sum() / counts.sum())
        for name in features:
            values = features[name].to_numpy()
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, CUTS), method="lower")):
                above = values > threshold
                for side in (above, ~above):
                    right = counts[side & bad].sum()
                    if right and (gain := right * (np.log2(right / counts[side].sum()) - base)) > most:
                        best, most = Condition(name, side is above, float(threshold)), gain
        if best is None:
            break
        rule.append(best)
        covered = best.holds(features)
        features, bad, counts = features[covered], bad[covered], counts[covered]
    return rule


def pruned(rule: Rule, features: pd.DataFrame, bad: np.ndarray, counts: np.ndarray) -> Rule:
    """The start of the rule that does best on rows it didn't grow from, the longest of equals."""

    def worth(length: int) -> tuple[float, int]:
        covered = holds(rule[:length], features)
        right, held = counts[covered & bad].sum(), counts[covered].sum()
        return (2 * right - held) / max(1, held), length

    return rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: false at the first rule that holds, in order, over the columns of ``text_statistics``."""
    found = F.when(F.lit(False), False)
    for rule in rules:
        holding = F.lit(True)
        for condition in rule:
            holding = holding & condition.column()
        found = found.when(holding, False)
    return found.otherwise(True)
