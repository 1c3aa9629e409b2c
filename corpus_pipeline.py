"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept.  Between stages the documents are written to the
session's shared work folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.labelled import DECISION
from fleetlens.llm.near_copies import without_near_copies
from fleetlens.llm.packing import packed
from fleetlens.llm.passages import drop_repeated_passages
from fleetlens.llm.quality import LEAST_QUALITY, quality
from fleetlens.llm.storage import saved, table
from fleetlens.llm.toxicity import toxicity


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose quality score is too low."""
    return docs.where(quality(docs, table(spark, base, "labels")) >= LEAST_QUALITY)


def harmless_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop toxic documents."""
    return docs.where(toxicity(docs, table(spark, base, "labels")) < DECISION)


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return without_near_copies(docs)


def new_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that an earlier document has already."""
    cut = drop_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packed(docs)


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near copies", distinct_documents),
    ("repeated passages", new_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``base``."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
