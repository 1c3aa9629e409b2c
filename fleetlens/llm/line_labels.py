"""Content or boilerplate, line by line, by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.boosting import fit_trees
from fleetlens.llm.labelled import labelled
from fleetlens.llm.spans import Counts, Lines, share
from fleetlens.llm.storage import table
from fleetlens.llm.words import Words, word_slices

#: Most labelled documents that the field is fitted on.
FITTED_DOCUMENTS = 4000
FOLDS, HELD_OUT = 4, 2
#: Share of the words that must stand in content lines.
LEAST_CONTENT = 0.5
LEAST_WORDS = 50
REPEATED_WINDOW = 3
BOILERPLATE, CONTENT = 0, 1
_FEATURES = 13


def line_features(words: Words, counts: Counts, lines: Lines) -> np.ndarray:
    """One row for each line with a word: lengths, kinds of characters, repeats, a constant."""
    some = np.flatnonzero(lines.n_words)
    low, high = lines.start[some], lines.end[some]
    first, last, n = lines.first_word[some], lines.last_word[some], lines.n_words[some]
    size = counts.between("characters", low, high)
    rate = lambda kind: share(counts.between(kind, low, high), size)
    word_rate = lambda kind: share(counts.between(kind, first, last), n)
    return np.stack([
        np.log(n), n <= 2, np.minimum(word_rate("word characters") / 10, 3),
        word_rate("repeats"), lines.repeated[some],
        *(np.sqrt(rate(kind)) for kind in ("capitals", "digits", "symbols", "bars",
                                             "shouts", "stops")),
        word_rate("short words"), np.ones(len(some))], 1).astype(np.float64)


class Steps:
    """Sequences of lines laid out by place, longest first, so all take each step together."""

    def __init__(self, size: np.ndarray):
        self.order = np.argsort(-size, kind="stable")
        self.begin = (np.cumsum(size) - size)[self.order]
        size = size[self.order]
        self.active = np.searchsorted(-size, -np.arange(1, size.max(initial=0) + 1), "right")

    def __iter__(self) -> Iterator[np.ndarray]:
        """The lines at each place, from first to last."""
        return (self.begin[:n] + place for place, n in enumerate(self.active))

    def __reversed__(self) -> Iterator[np.ndarray]:
        return (self.begin[:n] + place for place, n in reversed(list(enumerate(self.active))))


@dataclass
class LineField:
    """Weights of line features by label, and of each pair of neighbouring labels."""

    emit: np.ndarray
    move: np.ndarray

    def best_labels(self, x: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The likeliest labels of sequences of ``size`` lines each, by Viterbi decoding."""
        score, came = x @ self.emit, np.zeros((len(x), 2), np.int64)
        steps, before = Steps(size), None
        for at in steps:
            if before is not None:
                ways = score[before[:len(at)], :, None] + self.move
                came[at] = ways.argmax(axis=1)
                score[at] += ways.max(axis=1)
            before = at
        label, after = np.zeros(len(x), np.int64), np.zeros(0, np.int64)
        for at in reversed(steps):
            label[at] = score[at].argmax(axis=1)
            label[at[:len(after)]] = came[after, label[after]]
            after = at
        return label


def fit_field(x: np.ndarray, size: np.ndarray, label: np.ndarray, rounds: int = 300,
              penalty: float = 1e-3) -> LineField:
    """Fit the field to labelled lines by gradient ascent on their likelihood.

    The steps are as long as the steepest bend of the likelihood allows.
    """
    field = LineField(np.zeros((x.shape[1], 2)), np.zeros((2, 2)))
    steps = list(Steps(size))
    truth = np.eye(2)[label]
    length = 1 / (1 + np.linalg.eigvalsh(x.T @ x / max(len(x), 1))[-1] / 2)
    speed = [np.zeros_like(field.emit), np.zeros_like(field.move)]
    for _ in range(rounds if len(x) else 0):
        emission = x @ field.emit
        alpha, beta = emission.copy(), np.zeros_like(emission)
        for before, at in zip(steps, steps[1:]):
            alpha[at] += np.logaddexp.reduce(alpha[before[:len(at)], :, None] + field.move, 1)
        pairs, true_pairs = np.zeros((2, 2)), np.zeros((2, 2))
        for before, at in zip(steps[-2::-1], steps[:0:-1]):
            before = before[:len(at)]
            ahead = field.move + (emission + beta)[at][:, None, :]
            beta[before] = np.logaddexp.reduce(ahead, 2)
            total = np.logaddexp.reduce(alpha[at] + beta[at], 1)
            pairs += np.exp(alpha[before][:, :, None] + ahead - total[:, None, None]).sum(axis=0)
            true_pairs += truth[before].T @ truth[at]
        both = alpha + beta
        p = np.exp(both - np.logaddexp.reduce(both, 1, keepdims=True))
        change = [x.T @ (truth - p) / len(x) - penalty * field.emit,
                  (true_pairs - pairs) / len(x) - penalty * field.move]
        speed = [0.9 * s + c for s, c in zip(speed, change)]
        field = LineField(field.emit + length * speed[0], field.move + length * speed[1])
    return field


def learned_field(docs: DataFrame, labels: DataFrame, most: int = FITTED_DOCUMENTS) -> LineField:
    """Learn which lines are boilerplate from documents marked as of good or poor quality.

    Lines of good documents are content.  Lines of poor ones are boilerplate unless they look
    like lines of good documents.  Without poor documents every line is content.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in word_slices(batch.column(0)):
                lines = Lines(words)
                x = line_features(words, Counts(words), lines)
                at = np.searchsorted(lines.text[lines.n_words > 0], np.arange(high - low + 1))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
                    pa.array(at * _FEATURES, pa.int32()), pa.array(x.reshape(-1))),
                    batch.column(1).slice(low, high - low)], names=["x", "label"])

    rows = labelled(docs, labels, "quality", FOLDS, HELD_OUT, most).mapInArrow(
        measure, "x array<double>, label int").where(F.size("x") > 0).toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    size = np.array([len(r) // _FEATURES for r in rows["x"]], np.int64)
    good = np.repeat(rows["label"].to_numpy(), size)
    if good.all():
        constant = np.zeros((_FEATURES, 2))
        constant[-1, CONTENT] = 1
        return LineField(constant, np.zeros((2, 2)))
    # A line that poor documents have no more often than good ones looks like content.
    poor_share = 1 - good.mean()
    looks_good = fit_trees(x, good, trees=20, depth=3).predict(x) >= 1 - poor_share
    return fit_field(x, size, np.where((good == 1) | looks_good, CONTENT, BOILERPLATE))


def _base_counts(words: Words, counts: Counts, lines: Lines) -> dict[str, np.ndarray]:
    first, last, texts = words.first[:-1], words.first[1:], len(words.at) - 1
    ok = np.flatnonzero(words.has_window(REPEATED_WINDOW))
    text, hashes = words.text_of[ok], words.window_hashes(REPEATED_WINDOW)[ok]
    order = np.lexsort((hashes, text))
    same = ((text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1]))
    again = np.zeros(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, ok[again], 1)
    np.add.at(change, ok[again] + REPEATED_WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    return {"n_words": last - first, "word_chars": counts.between("word characters", first, last),
            "n_symbols": counts.between("symbols", words.at[:-1], words.at[1:]),
            "n_dup_lines": np.bincount(lines.text, lines.repeated, texts).astype(np.int64),
            "n_repeat_words": covered[last] - covered[first]}


def judge(docs: DataFrame, field: LineField, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Counts and verdict for each document.

    A document fails by its counts if it has fewer than ``LEAST_WORDS`` words, or if over half
    of them lie in word triples that occur more than once in it.  Any other is kept if at least
    ``LEAST_CONTENT`` of its words stand in lines labelled as content.  Null texts are empty.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in word_slices(batch.column(1)):
                sums, lines = Counts(words), Lines(words)
                base = _base_counts(words, sums, lines)
                some = np.flatnonzero(lines.n_words)
                size = np.bincount(lines.text[some], minlength=high - low)
                label = field.best_labels(line_features(words, sums, lines), size)
                content = np.bincount(lines.text[some], lines.n_words[some] * (label == CONTENT),
                                      high - low)
                n = base["n_words"]
                failed = (n < LEAST_WORDS) | (100 * base["n_repeat_words"] > 50 * n)
                held = share(content, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), *(pa.array(base[c]) for c in counts),
                     pa.array(failed), pa.array(~failed & (held >= LEAST_CONTENT)),
                     pa.array(held)],
                    names=["id", *counts, "base_failed", "kept", "content_share"])

    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(judged, ", ".join(["id long", *(f"{c} long" for c in counts),
                                              "base_failed boolean, kept boolean",
                                              "content_share double"])
                           ).withColumnRenamed("id", id_column)


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Count words, signs and repeats of every document and decide which ones to keep."""
    docs = table(spark, base, "documents")
    return judge(docs, learned_field(docs, table(spark, base, "labels")))
