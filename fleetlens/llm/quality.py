"""Document quality by gradient-boosted trees over statistics of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from fleetlens.llm.boosting import fit_trees
from fleetlens.llm.labelled import FITTED_DOCUMENTS, labelled, report, scored
from fleetlens.llm.spans import Counts, Lines, seen_before, share
from fleetlens.llm.storage import table
from fleetlens.llm.words import word_slices

FOLDS, HELD_OUT = 4, 2
#: Documents that score less are rejected.
LEAST_QUALITY = 0.5


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text: its length, kinds of characters, and repeats."""
    parts = []
    for _, _, words in word_slices(texts):
        counts, lines = Counts(words), Lines(words)
        low, high = words.at[:-1], words.at[1:]
        first, last = words.first[:-1], words.first[1:]
        n_words, size = last - first, counts.between("characters", low, high)
        n_lines = counts.between("lines", low, high) + 1
        old_words = np.concatenate([[0], np.cumsum(seen_before(words.text_of, words.hash))])
        old_lines = np.bincount(lines.text, lines.repeated, len(low))
        parts.append(np.stack([
            np.log1p(n_words), np.log1p(n_lines), share(n_words, n_lines),
            share(counts.between("word characters", first, last), n_words),
            share(counts.between("short words", first, last), n_words),
            share(counts.between("repeats", first, last), n_words),
            share(old_words[last] - old_words[first], n_words), share(old_lines, n_lines),
            *(share(counts.between(kind, low, high), size)
              for kind in ("capitals", "digits", "symbols", "shouts", "stops"))], 1))
    return np.concatenate(parts) if parts else np.zeros((0, 13))


def quality(docs: DataFrame, labels: DataFrame, most: int = FITTED_DOCUMENTS) -> Column:
    """The probability that a document of ``docs`` is marked as of good quality.

    The trees learn from up to ``most`` labelled documents outside the held-out fold.  Null
    texts score as empty ones.  Without labels every document scores 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(rows.reshape(-1), 13).cast(
                    pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    known = labelled(docs, labels, "quality", FOLDS, HELD_OUT, most).mapInArrow(
        measure, "x array<double>, label int").toArrow()
    x = known["x"].combine_chunks().flatten().to_numpy().reshape(-1, 13)
    trees = fit_trees(x, known["label"].to_numpy())
    return scored(docs["text"], lambda: lambda texts: trees.predict(statistics(texts)))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    return report(docs, quality(docs, labels), FOLDS, HELD_OUT)
