"""Labelled documents to learn from, and documents scored by what was learned."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on.
FITTED_DOCUMENTS = 20_000
#: Score from which a document counts as having the label.
DECISION = 0.7


def fold(id_column: Column, folds: int) -> Column:
    """One of ``folds`` groups, by the CRC-32 of the id's decimal text."""
    return F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(folds))


def labelled(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
             most: int = FITTED_DOCUMENTS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``most`` labelled documents.

    Documents of the fold ``held_out`` and those without a label stay out.  The rows with the
    smallest hash of their id are taken, so the choice is the same each time.
    """
    known = labels.where(labels[label].isin(0, 1) & (fold(labels["doc_id"], folds) != held_out)
                         ).select("doc_id", labels[label].cast("int").alias("label")
                                  ).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def scored(text: Column, score: Callable[[], Callable[[pa.Array], np.ndarray]]) -> Column:
    """The score of each text; null counts as empty.

    ``score`` runs once a task and returns the function that scores an Arrow array of texts.
    """
    @F.arrow_udf("double")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_texts = score()
        for texts in batches:
            yield pa.array(of_texts(texts), pa.float64())

    return of_batches(F.coalesce(text, F.lit("")))


def report(docs: DataFrame, score: Column, folds: int, held_out: int) -> DataFrame:
    """Id, fold, score and decision of each document."""
    return docs.select("doc_id", score.alias("score")).select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"))
