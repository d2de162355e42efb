"""Token ids of whole texts, computed once per distinct word."""

from __future__ import annotations

import os
from array import array

import numpy as np
from tokenizers import Tokenizer

from encore.llm.spans import ragged_range

#: ASCII marks that no tokenizer rule joins to a letter before them.
TAIL = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across a space or newline, and ignores case.

    Words repeat far more often than texts, so each distinct word is encoded
    once and its ids are copied from then on. Words that differ only in the
    marks after their last letter, or in case, share their ids. At most
    ``max_words`` words are remembered.
    """

    def __init__(self, definition: str, max_words: int = 700_000):
        # Spark runs one worker per core; threads of the tokenizer's own would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        suffix = self.model.end_of_word_suffix or ""
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.parts: dict[str, bytes] = {"": b""}
        self.place: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn_parts(self, new: set[str]) -> None:
        """Encode words and marks, those of letters alone by quicker ways to the same ids."""
        others = []
        for part in new:
            if part.isascii() and part.isalpha():  # in lower case already: nothing to normalise or split
                self.parts[part] = array("I", [token.id for token in self.model.tokenize(part)]).tobytes()
            else:
                others.append(part)
        foreign = [part for part in others if part.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(foreign), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(foreign):  # each is one word to the tokenizer too
            self.parts.update(zip(foreign, (x.tobytes() for x in np.split(ids, ends[:-1]))))
            others = [part for part in others if not part.isalpha()]
        for part, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.parts[part] = array("I", encoded.ids).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that aren't known yet."""
        split = []
        for word in words:
            core = word.rstrip(TAIL)
            if not core or not core[-1].isalpha() or "<|" in word:  # special tokens stay whole
                core = word
            split.append((core.lower() if core.isascii() else core, word[len(core) :]))
        self._learn_parts({part for both in split for part in both if part not in self.parts})
        ids = [self.parts[core] + self.parts[tail] for core, tail in split]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, as the tokenizer gives them without special tokens."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        flat = [w for each in words for w in each]
        new = set(flat).difference(self.place)
        if len(self.place) + len(new) > self.max_words:
            self._forget()
            new = set(flat)
        if new:
            self._learn(list(new))
        at = np.fromiter(map(self.place.__getitem__, flat), np.int64, len(flat))
        sizes = self.starts[at + 1] - self.starts[at]
        ids = self.ids[np.repeat(self.starts[at], sizes) + ragged_range(sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([len(w) for w in words])] if words else np.zeros(0, int)
        return np.split(ids, ends[:-1]) if words else []
