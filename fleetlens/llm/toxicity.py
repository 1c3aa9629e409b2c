"""Toxicity by weak supervision.

Beginnings and whole forms of words that are far more frequent in toxic documents become
voters, and so do patterns of writing: masked, stretched and shouted words.  A generative model
estimates how often each voter fires on toxic and on other documents, and how voters that fire
together overlap.  Its posterior labels train a linear
classifier over many more word forms, which scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.labelled import FITTED_DOCUMENTS, labelled, report, scored
from fleetlens.llm.storage import saved, table
from fleetlens.llm.words import Words, find_words, mix, run_hashes, slices, text_bytes

FOLDS, HELD_OUT = 3, 1
#: Lengths in bytes of the word beginnings that are looked at, besides whole words.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A form is looked at if this share of the toxic documents hold it, and three at least.
LEAST_SUPPORT = 0.004
#: Share of toxic documents among those with a form, for a voter and for a feature.
VOTER_PRECISION, FEATURE_PRECISION = 0.8, 0.5
#: Shares of a text's words that a form can exceed; a rare form tells little in a long text.
RATES = np.array([0, 0.002, 0.0045, 0.008])

#: How much the given labels hold the label model; the rest is its own estimate.
LABEL_SHARE = 0.5
#: Signs that stand in for letters in masked words.
MASKS = b"*@#$"
#: Stand for the patterns among the hashes of forms.
MASKED, STRETCHED, SHOUTED = PATTERNS = np.arange(1, 4, dtype=np.uint64)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def forms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and hash of each whole word, then of the beginnings of words, length by length."""
    codes, text = words.byte_codes(), words.text_of
    yield text, mix(words.hash, 900)
    for size in BEGINNINGS:
        longer = words.end - words.start >= size
        start = words.start[longer]
        yield text[longer], mix(run_hashes(codes, start, start + size), 900 + size)


def patterns(raw: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and pattern of each masked, stretched or shouted word in the bytes ``raw``."""
    letter, n = _LETTER[raw], len(raw)
    masked = 1 + np.flatnonzero(np.isin(raw[1:-1], list(MASKS)) & letter[:-2] & letter[2:])
    same = (words.data[1:] == words.data[:-1]) & letter[1:]
    stretched = 1 + np.flatnonzero(same[1:] & same[:-1])
    capitals = np.concatenate([[0], np.cumsum((raw >= ord("A")) & (raw <= ord("Z")))])
    size = words.end - words.start
    shouted = words.start[(size > 2) & (capitals[words.end] - capitals[words.start] == size)]
    for pattern, places in zip(PATTERNS, (masked, stretched, shouted)):
        text = np.searchsorted(words.at, places[places < n], "right") - 1
        yield text, np.full(len(text), pattern)


def found_forms(texts: pa.Array) -> Iterator[tuple[Words, list[tuple[np.ndarray, np.ndarray]]]]:
    """Words, by slices, with text and hash of each form and pattern.

    Words are runs of letters in lower case; the signs around them don't matter.
    """
    data, at = text_bytes(texts)
    for low, high in slices(at):
        raw = data[at[low]:at[high]]
        text = _LOWER[raw]
        accented = np.flatnonzero((text[:-1] == 0xC3) & (text[1:] >= 0x80) & (text[1:] < 0x9F)) + 1
        text[accented] += 32  # À to Þ
        words = find_words(text, at[low:high + 1] - at[low], _LETTER)
        yield words, [*forms(words), *patterns(raw, words)]


class FormSigns:
    """Which of some forms stand in texts, and how densely.

    Each form has one sign for every rate in ``RATES``, which shows where the form's share of
    the words, less half an occurrence, exceeds the rate.
    """

    def __init__(self, known: np.ndarray):
        self.known = known
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[known & np.uint64(0xFFFFF)] = True

    def __call__(self, words: Words, forms: list[tuple[np.ndarray, np.ndarray]]
                 ) -> tuple[np.ndarray, np.ndarray]:
        """Text and sign, which is the place in ``known`` times the rates, plus the rate's."""
        places = [np.zeros(0, np.int64)]
        n = max(len(self.known), 1)
        for text, found in forms:
            some = np.flatnonzero(self.maybe[found & np.uint64(0xFFFFF)])
            found, text = found[some], text[some]
            place = np.minimum(np.searchsorted(self.known, found), n - 1)
            ok = self.known[place] == found if len(found) else np.zeros(0, bool)
            places.append(text[ok] * n + place[ok])
        place, count = np.unique(np.concatenate(places), return_counts=True)
        text, place = np.divmod(place, n)
        row, rate = np.nonzero(((count - 0.5) / np.maximum(np.diff(words.first)[text], 1))[:, None] > RATES)
        return text[row], place[row] * len(RATES) + rate


def distinct(text: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Hashes with one entry for each text that holds them."""
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return found[new]


def frequent_forms(toxic: DataFrame, least: float) -> np.ndarray:
    """Sorted hashes of the forms that at least ``least`` of these documents hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, forms in found_forms(batch.column(0)):
                value, n = np.unique(np.concatenate(
                    [distinct(text, found) for text, found in forms]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n)],
                                                 names=["form", "n"])

    rows = toxic.select("text").mapInArrow(count, "form long, n long").groupBy("form").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least).select("form").toArrow()
    return np.sort(rows["form"].to_numpy().view(np.uint64))


@dataclass
class SparseRows:
    """A matrix of zeros and ones, as the places of its ones."""

    row: np.ndarray
    column: np.ndarray
    shape: tuple[int, int]

    def times(self, weight: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weight[self.column], self.shape[0])

    def sums(self, weight: np.ndarray) -> np.ndarray:
        """For each column the sum of its rows' weights."""
        return np.bincount(self.column, weight[self.row], self.shape[1])

    def columns(self, some: np.ndarray) -> SparseRows:
        place = np.cumsum(some) - 1
        kept = some[self.column]
        return SparseRows(self.row[kept], place[self.column[kept]], (self.shape[0], some.sum()))

    def together(self, weight: np.ndarray, block: int = 1024) -> np.ndarray:
        """Sum of the weights of the rows that two columns share, for every two columns."""
        out = np.zeros((self.shape[1],) * 2, np.float32)
        rows, row = np.unique(self.row, return_inverse=True)
        order = np.argsort(row, kind="stable")
        row, column = row[order], self.column[order]
        for low in range(0, len(rows), block):
            some = slice(*np.searchsorted(row, [low, low + block]))
            part = np.zeros((min(block, len(rows) - low), self.shape[1]), np.float32)
            part[row[some] - low, column[some]] = np.sqrt(weight[rows[row[some]]])
            out += part.T @ part
        return out


def fit_votes(votes: SparseRows, label: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Posterior probability of label 1 for each row of votes (fired or not).

    Expectation maximisation.  The labels keep a share of the say, or else the two classes could
    drift into other traits of the texts.  A voter that doesn't fire abstains: it may not know
    the language.  One more voter fires where all others abstain.  Voters that fire together
    within a class share their weight: each counts by the inverse of its summed correlations.
    """
    silent = np.bincount(votes.row, minlength=len(label)) == 0
    posterior = label
    for _ in range(rounds):
        guess = LABEL_SHARE * label + (1 - LABEL_SHARE) * posterior
        log_odds = np.full(len(label), np.log((guess.sum() + 1) / ((1 - guess).sum() + 1)))
        fires, quiet, spread = [], [], np.eye(votes.shape[1]) * 1e-9
        for weight in (guess, 1 - guess):
            p = (votes.sums(weight) + 0.1) / (weight.sum() + 1)
            spread += votes.together(weight) - weight.sum() * np.outer(p, p)
            fires.append(p)
            quiet.append((weight @ silent + 0.1) / (weight.sum() + 1))
        scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        overlap = np.abs(spread) / np.outer(scale, scale)
        count = 1 / np.maximum((overlap * (overlap > 0.2)).sum(axis=1), 1)
        log_odds += votes.times(count * np.log(fires[0] / fires[1]))
        log_odds += silent * np.log(quiet[0] / quiet[1])
        before, posterior = posterior, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(posterior - before).max(initial=0) < 1e-3:
            break
    return posterior


def fit_linear(x: SparseRows, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant.

    Newton's method.  Each step is solved by conjugate gradients, which need no dense matrix.
    """
    n, k = x.shape
    ridge = np.append(np.full(k, penalty), 1e-6)
    times = lambda weight: x.times(weight[:-1]) + weight[-1]
    sums = lambda rows: np.append(x.sums(rows), rows.sum())
    weight = np.zeros(k + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(times(weight), -30, 30)))
        bend = np.maximum(p * (1 - p), 1e-3)
        rest = sums(y - p) - ridge * weight
        scale = 1 / (sums(bend) + ridge)
        step, towards, old = np.zeros(k + 1), np.zeros(k + 1), 1.0
        first = rest @ (scale * rest)
        for _ in range(60):
            size = rest @ (scale * rest)
            if size <= 1e-6 * first:
                break
            towards = scale * rest + size / old * towards
            curved = sums(bend * times(towards)) + ridge * towards
            length = size / (towards @ curved)
            step += length * towards
            rest = rest - length * curved
            old = size
        weight += step
        if np.abs(step).max() < 1e-3:
            break
    return weight


@dataclass
class ToxicForms:
    """A linear classifier: sorted word forms, weights of their signs, and the constant."""

    known: np.ndarray
    weight: np.ndarray
    constant: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        signs, parts = FormSigns(self.known), []
        for words, forms in found_forms(texts):
            text, sign = signs(words, forms)
            parts.append(np.bincount(text, self.weight[sign], len(words.at) - 1))
        total = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(total + self.constant, -30, 30)))


def signs_of(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """``label`` and ``signs`` of each labelled text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = FormSigns(known)
        for batch in batches:
            rows = []
            for words, forms in found_forms(batch.column(0)):
                text, sign = signs(words, forms)
                rows += np.split(sign, np.searchsorted(text, np.arange(1, len(words.at) - 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(rows, pa.list_(pa.int64()))], names=["label", "signs"])

    return texts.mapInArrow(measure, "label int, signs array<long>")


def fit_toxicity(texts: DataFrame) -> ToxicForms:
    """Learn from rows of ``text`` and ``label``.  Without toxic rows all texts score low."""
    texts = saved(texts, "labelled-texts")
    toxic = texts.where("label = 1")
    known = frequent_forms(toxic, max(3, LEAST_SUPPORT * toxic.count()))
    counts = signs_of(texts, known).select("label", F.explode("signs").alias("sign")).groupBy(
        "sign").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).toArrow().sort_by(
        "sign")
    sign, toxic = counts["sign"].to_numpy(), counts["toxic"].to_numpy()
    precision = (toxic + 0.5) / (counts["n"].to_numpy() + 1)
    pattern = np.isin(known[sign // len(RATES)], PATTERNS)
    useful = pattern | (precision >= FEATURE_PRECISION) & (toxic >= 3)
    voter = (pattern | (precision >= VOTER_PRECISION))[useful]
    form, place = np.unique(sign[useful] // len(RATES), return_inverse=True)
    known, chosen = known[form], place * len(RATES) + sign[useful] % len(RATES)

    rows = signs_of(texts, known).toArrow()
    label = rows["label"].to_numpy().astype(np.float64)
    signs = rows["signs"].combine_chunks()
    column = np.full(len(known) * len(RATES), -1)
    column[chosen] = np.arange(len(chosen))
    found = column[signs.flatten().to_numpy()]
    row = np.repeat(np.arange(len(label)), signs.value_lengths().to_numpy())
    x = SparseRows(row[found >= 0], found[found >= 0], (len(label), len(chosen)))
    learned = fit_linear(x, fit_votes(x.columns(voter), label))
    weight = np.zeros(max(len(known), 1) * len(RATES))
    weight[chosen] = learned[:-1]
    return ToxicForms(known, weight, float(learned[-1]))


def toxicity(docs: DataFrame, labels: DataFrame, most: int = FITTED_DOCUMENTS) -> Column:
    """The probability that a document of ``docs`` is marked as toxic.

    Up to ``most`` labelled documents outside the held-out fold are learned from.  Null texts
    score as empty ones.  Without labels every document scores 0.5.
    """
    model = fit_toxicity(labelled(docs, labels, "toxic", FOLDS, HELD_OUT, most))
    return scored(docs["text"], lambda: model.predict)


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    return report(docs, toxicity(docs, labels), FOLDS, HELD_OUT)
