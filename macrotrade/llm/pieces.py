"""Tokenizing with each distinct word encoded once.

A tokenizer that drops white space encodes every stretch between white space by
itself, so a text's ids are those of its words in order. A worker remembers the ids of
the words it has met; most words of a text are then only looked up.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words remembered before starting anew, to bound a worker's memory.
MOST_WORDS = 1_000_000
BATCH = 1000


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A vocabulary file in ``folder``, by default that named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordPieces:
    """Ids of words under one tokenizer file, remembered as they are first met."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        plain, mixed = self.encode(["a", "b", "a b\n a", "A"]), self.encode(["a", "b", "a"])
        if plain[2] != sum(mixed, []):
            raise ValueError(f"{path}: this tokenizer does not drop white space")
        self.lowers = plain[3] == plain[0]
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.small = max(vocabulary.values()) < 1 << 16
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.counts: np.ndarray = np.zeros(0, np.int64)
        self.starts: np.ndarray = np.zeros(0, np.int64)
        self.ids: np.ndarray = np.zeros(0, np.uint32)

    def words(self, text: bytes | None) -> list[bytes]:
        """The stretches between white space, in lower case where that changes no id."""
        text = text or b""
        if self.lowers:
            lower = text.lower()
            if not any(s in lower for s in self.special):
                text = lower
        return text.split()

    def remember(self, words: list[bytes], counts: np.ndarray, ids: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.ids = np.append(self.ids, ids)

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode the words that are new.

        A word of letters and the punctuation after it have ids of their own, so
        punctuation does not make a word new. After İ they don't: in lower case it ends in
        a combining dot, which joins the punctuation.
        """
        if len(self.number) > MOST_WORDS:
            self.forget()
        new = set(words).difference(self.number)
        letters, other = set(), set()
        joined, cores, tails = [], [], []
        for word in new:
            text = word.decode("utf-8", "replace")
            if text.isalpha():
                letters.add(word)
                continue
            core = text.rstrip(string.punctuation)
            if core.isalpha() and not core.endswith("İ"):
                at = len(word) - len(text) + len(core)  # punctuation takes a byte each
                joined.append(word)
                cores.append(word[:at])
                tails.append(word[at:])
            else:
                other.add(word)
        self.learn_words(list(letters.union(cores).difference(self.number)))
        rest = list(other.union(tails).difference(self.number))
        found = self.encode([w.decode("utf-8", "replace") for w in rest])
        self.remember(rest, np.array([len(f) for f in found], np.int64),
                      np.array([i for f in found for i in f], np.uint32))
        if joined:
            parts = np.stack([np.fromiter(map(self.number.__getitem__, x), np.int64, len(x)) for x in (cores, tails)], axis=1)
            self.remember(joined, self.counts[parts].sum(axis=1), self.look_up(parts.ravel()))

    def learn_words(self, words: list[bytes]) -> None:
        """Encode words of letters together; the pieces that end a word tell them apart."""
        counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for i in range(0, len(words), BATCH):
            part = [w.decode() for w in words[i:i + BATCH]]
            found = np.array(self.encode([" ".join(part)])[0], np.uint32)
            last = np.flatnonzero(self.ends[found])
            if len(last) != len(part):
                each = self.encode(part)
                found = np.array([i for e in each for i in e], np.uint32)
                last = np.cumsum([len(e) for e in each]) - 1
            counts.append(np.diff(last, prepend=-1))
            ids.append(found)
        self.remember(words, np.concatenate(counts), np.concatenate(ids))

    def look_up(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of remembered words, one after the other."""
        counts = self.counts[numbers]
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(self.starts[numbers] - before, counts) + np.arange(counts.sum())]

    def sequences(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [self.words(t) for t in texts]
        # Each distinct word of the texts is looked up once.
        coded = pa.array([w for of_text in words for w in of_text], pa.large_binary()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self.learn(distinct)
        known = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        numbers = known[coded.indices.to_numpy()]
        ends = np.append(0, np.cumsum(self.counts[numbers]))[np.cumsum([len(w) for w in words], dtype=np.int64)]
        return np.split(self.look_up(numbers), ends[:-1])[:len(texts)]


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    """This process's ``WordPieces`` for a tokenizer file."""
    return WordPieces(path)
