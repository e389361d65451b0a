"""Token ids of texts by a public tokenizer, with each distinct word tokenised once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

#: Memory for the words known to one Python worker, about.  A full one learns no more: the common words come first.
REMEMBERED_BYTES = 120_000_000
#: What a known word takes with its ids, on average.
WORD_BYTES = 220
#: Longer words, and texts that are encoded whole, are not remembered.
LONGEST_WORD = 40
#: New words tokenised as one text, which takes little more than half the time.
TOGETHER = 50


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Both supported kinds of tokenizer never join characters across the gap
    between two words, so a text's ids are those of its words one after
    another.  ``keeps_spaces`` tells whether a word carries the space before
    it.  Texts in which the gap itself is ambiguous are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.keeps_spaces = len(self.tokenizer.encode("a b", add_special_tokens=False).ids) \
            != len(self.tokenizer.encode("a  b", add_special_tokens=False).ids)
        # A space before other white space, or characters that Python alone takes for white space.
        self.whole = re.compile(r" \s" if self.keeps_spaces else "[\x1c-\x1f]")
        # The ids with which a word begins, or else those with which a run of letters ends.
        vocabulary = self.tokenizer.get_vocab()
        self.marks = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marks[[i for token, i in vocabulary.items()
                    if (token.startswith("\u0120") if self.keeps_spaces else token.endswith("</w>"))]] = True
        self.starts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _alone(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self._ids(texts)]

    def _learn_starts(self, starts: list[str]) -> list[str]:
        new = list(set(starts).difference(self.starts))
        self.starts.update(zip(new, self._alone(new)))
        return new

    def _learn_words(self, lists: list[list[str]]) -> list[str]:
        before = " " if self.keeps_spaces else ""
        joined, alone = [], []
        new = list(set().union(*lists).difference(self.words))
        for word in new:
            (joined if (word if self.keeps_spaces else word.isalpha()) else alone).append(word)
        groups = [joined[i: i + TOGETHER] for i in range(0, len(joined), TOGETHER)]
        for group, ids in zip(groups, self._ids([before + " ".join(group) for group in groups])):
            ids = np.array(ids, "<u4")
            bounds = 4 * np.flatnonzero(self.marks[ids])
            if len(bounds) != len(group):  # a letter that the tokenizer takes apart
                alone += group
                continue
            bounds = [*bounds.tolist(), 4 * len(ids)] if self.keeps_spaces else [0, *(bounds + 4).tolist()]
            data = ids.tobytes()
            self.words.update(zip(group, [data[a:b] for a, b in pairwise(bounds)]))
        self.words.update(zip(alone, self._alone([before + word for word in alone])))
        return new

    def _forget(self, known: dict[str, bytes], new: list[str]) -> None:
        """Keep only short words of those just learned, and none once the known ones take too much memory."""
        full = self.held > REMEMBERED_BYTES
        for word in new if full else [word for word in new if len(word) > LONGEST_WORD]:
            del known[word]
        self.held += 0 if full else WORD_BYTES * len(new)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        starts, words = [], []
        for text in texts:
            text = text or ""
            if self.whole.search(text):
                start, rest = text, []
            elif self.keeps_spaces:
                start, *rest = text.split(" ")
            else:
                start, rest = "", text.split()
            starts.append(start)
            words.append(rest)
        new_starts, new_words = self._learn_starts(starts), self._learn_words(words)
        ids_of = self.words.__getitem__
        found = [self.starts[start] + b"".join(map(ids_of, rest)) for start, rest in zip(starts, words)]
        self._forget(self.starts, new_starts)
        self._forget(self.words, new_words)
        return found


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each definition and Python worker."""
    return WordTokenizer(definition)
