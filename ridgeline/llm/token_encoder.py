"""Token ids of whole texts, encoding each distinct word once.

Some tokenizers drop white space and never join characters across it. For them
a text's ids are those of its words, one after another, and most words have
been seen before. Ids of distinct words are kept per process, up to a number of
words; the others are encoded again when they return.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ridgeline.llm.texts import running, words_of

KEPT_WORDS = 1 << 19
WORDS_PER_CALL = 2000


class Ragged:
    """Lists of numbers, end to end."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths
        self.first = running(lengths)[:-1]

    def __add__(self, other: Ragged) -> Ragged:
        return Ragged(np.append(self.values, other.values), np.append(self.lengths, other.lengths))

    def take(self, places: np.ndarray) -> np.ndarray:
        """The values of the lists at these places, end to end."""
        lengths = self.lengths[places]
        before = running(lengths)
        return self.values[np.arange(before[-1]) + np.repeat(self.first[places] - before[:-1], lengths)]


class TokenEncoder:
    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        ending = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if ending and token.endswith(ending)]] = True
        self.words = pa.array([], pa.large_string())
        self.ids = Ragged(np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many each text has."""
        found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        lengths = np.array([len(x) for x in found], np.int64)
        return np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in found)]), lengths

    def encode_by_word(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for tokenizers that drop white space."""
        found = words_of(texts)
        coded = found.words.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words)
        new = coded.dictionary.filter(pc.is_null(place))
        ids = self.ids + self.encode_words(new)
        places = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.words) + np.arange(len(new))
        if len(self.words) + len(new) <= KEPT_WORDS:
            self.words, self.ids = pa.concat_arrays([self.words, new]), ids
        of_word = places[coded.indices.to_numpy()]
        return ids.take(of_word), np.diff(running(ids.lengths[of_word])[found.first])

    def encode_words(self, words: pa.LargeStringArray) -> Ragged:
        """Words of letters only are encoded many in a call and told apart by the ids that end a word; others singly."""
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        plain = words.filter(pa.array(letters)).to_pylist()
        calls = [" ".join(plain[i : i + WORDS_PER_CALL]) for i in range(0, len(plain), WORDS_PER_CALL)]
        ids, _ = self.encode(pa.array(calls, pa.large_string()))
        ends = np.flatnonzero(self.ends_word[ids])
        if len(ends) != len(plain):
            return Ragged(*self.encode(words))
        others = Ragged(*self.encode(words.filter(pa.array(~letters))))
        both = Ragged(ids, np.diff(ends, prepend=-1)) + others
        order = np.argsort(np.argsort(~letters, kind="stable"), kind="stable")
        return Ragged(both.take(order), both.lengths[order])


@cache
def token_encoder(definition: str) -> TokenEncoder:
    """The process's encoder for a tokenizer, with the words it has seen."""
    return TokenEncoder(definition)
