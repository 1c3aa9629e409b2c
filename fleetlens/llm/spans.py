"""Counts of kinds of characters and of repeats over many spans of text at once."""

from __future__ import annotations

import numpy as np

from fleetlens.llm.words import Words, run_hashes

#: Signs that stand for broken or generated text when there are many of them.
SYMBOLS = b"#*$%&|<>"

_BYTES = np.arange(256, dtype=np.uint8)
_KINDS = {
    "characters": (_BYTES & 0xC0) != 0x80,
    "capitals": (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    "digits": (_BYTES >= ord("0")) & (_BYTES <= ord("9")),
    "symbols": np.isin(_BYTES, list(SYMBOLS)),
    "bars": _BYTES == ord("|"),
    "shouts": _BYTES == ord("!"),
    "stops": np.isin(_BYTES, list(b".,;:?")),
    "lines": _BYTES == ord("\n"),
}


class Counts:
    """How much lies between two places in the text; all sums are made once."""

    def __init__(self, words: Words):
        self.words = words
        self.sums = {name: self._sum(kind[words.data]) for name, kind in _KINDS.items()}
        word_size = self.between("characters", words.start, words.end)
        same_text = words.text_of[1:] == words.text_of[:-1]
        again = np.zeros(len(words.hash), bool)
        again[1:] = (words.hash[1:] == words.hash[:-1]) & same_text
        self.sums |= {"word characters": self._sum(word_size), "repeats": self._sum(again),
                      "short words": self._sum(word_size <= 3)}

    @staticmethod
    def _sum(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])

    def between(self, name: str, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return self.sums[name][high] - self.sums[name][low]


class Lines:
    """Lines of all texts: where they begin and end, their words, and whether they repeat."""

    def __init__(self, words: Words):
        data, at = words.data, words.at
        breaks = np.flatnonzero(data == ord("\n"))
        text = np.searchsorted(at, breaks, "right") - 1
        full = np.arange(len(at) - 1)
        order = np.argsort(np.concatenate([text, full]), kind="stable")
        self.text = np.concatenate([text, full])[order]
        self.end = np.concatenate([breaks, at[1:]])[order]
        self.start = np.empty_like(self.end)
        self.start[1:] = self.end[:-1] + 1
        opens = np.flatnonzero(np.diff(self.text, prepend=-1))
        self.start[opens] = at[:-1]
        self.first_word = np.searchsorted(words.start, self.start)
        self.last_word = np.searchsorted(words.start, self.end)
        has_word = self.last_word > self.first_word
        line = np.flatnonzero(has_word)
        hashes = run_hashes(words.byte_codes(), self.start[line], self.end[line])
        self.repeated = np.zeros(len(self.text), bool)
        self.repeated[line] = seen_before(self.text[line], hashes)
        self.n_words = self.last_word - self.first_word


def seen_before(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the same hash stands earlier in the same text."""
    order = np.lexsort((hashes, text))
    same = np.zeros(len(order), bool)
    same[1:] = ((text[order][1:] == text[order][:-1])
                & (hashes[order][1:] == hashes[order][:-1]))
    out = np.zeros(len(order), bool)
    out[order] = same
    return out


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``part / whole``, and 0 where there is nothing."""
    return part / np.maximum(whole, 1)
