"""Toxicity by multiple-instance learning.

Labels say which documents are toxic, not which sentences. Each sentence gets a
chance of being toxic from its words, and a document is toxic unless all of its
sentences are clean (a noisy-or). Fitting that to document labels finds the
words, and so the sentences, that make documents toxic.

A sentence ends at ``.``, ``!``, ``?`` or a line break. Its words are runs of
letters and digits with A-Z lower-cased. Empty and null texts have one sentence
without words. Without labels of both kinds every sentence scores near 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridgeline.llm.logistic import sigmoid
from ridgeline.llm.texts import Words, alphanumeric_table, mapped_bytes, per_document, running, sample_texts, words_of

#: Labelled documents of each label to learn from, and documents a word must occur in to get a weight.
SAMPLE_ROWS = 3000
LEAST_DOCUMENTS = 3
#: Least likelihood ratio of a word or stem that gets a weight, and lengths of stems, which catch inflected words.
LEAST_RATIO = 12.0
STEM_LENGTHS = (4, 5, 6, 7)
STEPS = 300
SENTENCE_ENDS = b".!?"


class WordWeights(NamedTuple):
    forms: pa.LargeStringArray
    weights: np.ndarray
    bias: float

    def sentence_chances(self, sentences: Words) -> np.ndarray:
        """For each sentence, its chance of being toxic."""
        coded = sentences.words.dictionary_encode()
        weight = np.zeros(len(coded.dictionary))
        for form in word_forms(coded.dictionary):
            known = pc.fill_null(pc.index_in(form, value_set=self.forms), len(self.forms)).to_numpy()
            weight += np.append(self.weights, 0.0)[known]
        return sigmoid(self.bias + sums_of_floats(weight[coded.indices.to_numpy()], sentences.first))

    def chance(self, texts: pa.LargeStringArray) -> np.ndarray:
        """For each text, the chance that any of its sentences is toxic."""
        sentences, first = sentences_of(texts)
        clean = np.log1p(-np.minimum(self.sentence_chances(words_of(sentences)), 1 - 1e-12))
        return np.clip(-np.expm1(sums_of_floats(clean, first)), 0, 1)


def word_forms(words: pa.LargeStringArray) -> list[pa.LargeStringArray]:
    """The lower-cased words, ended by a full stop, and their stems of several lengths (null where a word is shorter)."""
    lower = pc.utf8_lower(words)
    length = pc.utf8_length(lower)
    stems = [pc.if_else(pc.greater(length, n), pc.utf8_slice_codeunits(lower, 0, n), None) for n in STEM_LENGTHS]
    return [pc.binary_join_element_wise(lower, *pa.array(["", "."], pa.large_string())), *stems]


def sums_of_floats(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The total of each group's values, groups being ranges and perhaps empty."""
    groups = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.bincount(groups, weights=values, minlength=len(first) - 1)


def sentences_of(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Normalised sentences, each as many characters long as its source, and the first one of each text."""
    table = alphanumeric_table(b"\n")
    table[list(SENTENCE_ENDS)] = 10
    lists = pc.split_pattern(mapped_bytes(texts, table), "\n")
    return lists.flatten(), lists.offsets.to_numpy().astype(np.int64) - (lists.offsets[0].as_py() if len(lists) else 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> WordWeights:
    """Learns from up to ``sample_rows`` documents of each value of ``labels.toxic``."""
    return fit_words(*sample_texts(docs, labels, "toxic", sample_rows))


def fit_words(texts: list[str], label: np.ndarray) -> WordWeights:
    """Fits word weights to document labels through the noisy-or, by gradient steps of adapted size (Adam)."""
    sentences, first = sentences_of(pa.array(texts, pa.large_string()))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    forms, word, sentence = telling_forms(words_of(sentences), text, label)

    parameters = np.zeros(len(forms) + 1)
    parameters[-1] = -4.0
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    balance = np.where(label == 1, 1 / max(1, label.sum()), 1 / max(1, (1 - label).sum()))
    for step in range(1, STEPS + 1):
        chance = sigmoid(parameters[-1] + np.bincount(sentence, weights=parameters[word], minlength=len(sentences)))
        clean = np.exp(np.bincount(text, weights=np.log1p(-np.minimum(chance, 1 - 1e-12)), minlength=len(texts)))
        pull = balance * np.where(label == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = pull[text] * chance
        gradient = np.append(np.bincount(word, weights=slope[sentence], minlength=len(parameters) - 1), slope.sum())
        gradient[:-1] += 1e-4 * parameters[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        parameters -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return WordWeights(forms, parameters[:-1], float(parameters[-1]))


def telling_forms(sentences: Words, text: np.ndarray, label: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
    """The forms that mark toxic documents, and each place they occur: the form's number and the sentence.

    ``text`` has the document of each sentence. Forms of one length are looked at together, to save memory.
    """
    coded = sentences.words.dictionary_encode()
    sentence = sentences.text_of
    word, holder = np.divmod(np.unique(coded.indices.to_numpy().astype(np.int64) * len(label) + text[sentence]), max(1, len(label)))
    forms, numbers, places = [pa.array([], pa.large_string())], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for form in word_forms(coded.dictionary):
        kind = form.dictionary_encode()
        of_word = pc.fill_null(kind.indices, -1).to_numpy().astype(np.int64)
        known = of_word[word] >= 0
        held, holders = np.divmod(np.unique(of_word[word[known]] * len(label) + holder[known]), max(1, len(label)))
        telling = marks_toxic(np.bincount(held, minlength=len(kind.dictionary)), np.bincount(held, weights=label[holders], minlength=len(kind.dictionary)), label)
        number = np.append(np.where(telling, running(telling)[:-1] + sum(map(len, forms)), -1), -1)[of_word][coded.indices.to_numpy()]
        numbers.append(number[number >= 0])
        places.append(sentence[number >= 0])
        forms.append(kind.dictionary.filter(pa.array(telling)))
    return pa.concat_arrays(forms), np.concatenate(numbers), np.concatenate(places)


def marks_toxic(held: np.ndarray, toxic: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Whether the toxic share of the documents that hold a form is above the share of all by more than chance explains."""
    share = np.clip(label.mean() if len(label) else 0.5, 1e-9, 1 - 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.nan_to_num(toxic * np.log(toxic / (held * share))) + np.nan_to_num((held - toxic) * np.log((held - toxic) / (held * (1 - share)))))
    return (held >= LEAST_DOCUMENTS) & (toxic > held * share) & (ratio >= LEAST_RATIO)


def score_toxicity(docs: DataFrame, model: WordWeights) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every whole text."""
    return per_document(docs, "score double", lambda texts: [model.chance(texts)])


def locate_toxicity(docs: DataFrame, model: WordWeights, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and ``sentences``: start, end (code points, end exclusive) and chance of each sentence from ``least``."""

    def measure(texts: pa.LargeStringArray) -> list:
        sentences, first = sentences_of(texts)
        chance = model.sentence_chances(words_of(sentences))
        length = pc.utf8_length(sentences).to_numpy()
        begin = running(length + 1)
        begin = begin[:-1] - np.repeat(begin[first[:-1]], np.diff(first))
        spans = [
            [{"start": begin[i], "end": begin[i] + length[i], "chance": chance[i]} for i in np.flatnonzero(chance[a:b] >= least) + a]
            for a, b in zip(first, first[1:], strict=False)
        ]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))
        return [model.chance(texts), pa.array(spans, kind)]

    return per_document(docs, "score double, sentences array<struct<start: bigint, end: bigint, chance: double>>", measure)
