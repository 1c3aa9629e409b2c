"""Hard negatives for contrastive training, by an angular triangle filter.

An anchor's positives are the vectors of its own label with the highest scores; its hard
negatives are vectors of other labels that score nearly as high as a positive.  Scores are inner
products of vectors rounded to integers, so they are exact.

Every vector's angles to a few reference directions are stored.  Two vectors are at least as far
apart as these angles differ, and at most as far as they add up to, which gives an interval for
the cosine and, times both lengths, for the score.  Only vectors whose interval overlaps the
wanted one are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Longest rounded vector whose products are exact in double precision, also times 100.
MOST_LENGTH = 2.0**26
POSITIVES, NEGATIVES = 5, 3
#: A negative scores at least and at most so many percent of its positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
REFERENCES = 16
#: Vectors and anchors that meet in one task, and anchors whose bounds are held at a time.
TILE_VECTORS, BLOCK_ANCHORS, BOUNDED_ANCHORS = 8192, 1024, 64
#: Angles are off by less than this in single precision.
ANGLE_ERROR = 1e-3


@cache
def directions(dimensions: int) -> np.ndarray:
    """Reference directions at right angles to each other, the same each time; one a column."""
    draw = np.random.default_rng(dimensions).normal(size=(dimensions, REFERENCES))
    return np.linalg.qr(draw)[0] if dimensions else draw


def rounded(vectors: DataFrame) -> DataFrame:
    """``codes``, their ``length`` and ``angles`` to the references for each vector."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, lengths, angles = [], [], []
            for vector in batch["vector"]:
                code = np.floor(SCALE * np.array(vector.as_py(), np.float64))
                length = np.linalg.norm(code)
                cosines = code @ directions(len(code)) / max(length, 1)
                codes.append(code if length < MOST_LENGTH else None)
                lengths.append(length)
                angles.append(np.arccos(np.clip(cosines, -1, 1)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["anchor"], pa.array(codes, pa.list_(pa.int32())),
                 pa.array(lengths, pa.float64()), pa.array(angles, pa.list_(pa.float32()))],
                names=["id", "label", "anchor", "codes", "length", "angles"])

    return vectors.mapInArrow(measure, "id long, label string, anchor boolean, codes array<int>, "
                                       "length double, angles array<float>").where("codes is not null")


@dataclass
class Vectors:
    """Some vectors of one tile, as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    length: np.ndarray
    angles: np.ndarray

    def __getitem__(self, some: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[some], self.labels[some], self.codes[some], self.length[some],
                       self.angles[some])


def vectors_of(rows: pa.Table) -> Vectors:
    def matrix(name: str) -> np.ndarray:
        flat = np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks])
        return flat.reshape(len(rows), len(flat) // len(rows))

    length = rows["length"].to_numpy()
    exact = np.float32 if length.max() ** 2 < 2**24 else np.float64
    labels = rows["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    return Vectors(rows["id"].to_numpy(), labels, matrix("codes").astype(exact), length,
                   matrix("angles"))


def score_bounds(anchors: Vectors, others: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with each other vector."""
    shape = len(anchors.ids), len(others.ids)
    near, far = np.zeros(shape, np.float32), np.full(shape, np.pi, np.float32)
    for one, other in zip(anchors.angles.T, others.angles.T):
        both = one[:, None] + other
        np.minimum(far, np.minimum(both, np.float32(2 * np.pi) - both), out=far)
        np.maximum(near, np.abs(one[:, None] - other), out=near)
    size = anchors.length[:, None] * others.length
    slack = 1 + 1e-6 * size
    return (np.cos(np.minimum(far + ANGLE_ERROR, np.pi)) * size - slack,
            np.cos(np.maximum(near - ANGLE_ERROR, 0)) * size + slack)


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by the smaller id."""
    some = np.arange(len(scores))
    if len(scores) > n:
        some = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    return some[np.lexsort((ids[some], -scores[some]))[:n]]


def split(rows: pa.Table) -> Iterator[tuple[Vectors, Vectors, np.ndarray]]:
    """Anchors of a tile, a few at a time, its other vectors, and the anchors' rows."""
    everything, asks = vectors_of(rows), rows["asks"].to_numpy(zero_copy_only=False)
    anchors, others = np.flatnonzero(asks), everything[~asks]
    for low in range(0, len(anchors) if len(others.ids) else 0, BOUNDED_ANCHORS):
        some = anchors[low:low + BOUNDED_ANCHORS]
        yield everything[some], others, some


def tile_positives(rows: pa.Table, n: int) -> pa.Table:
    """The ``n`` best vectors of each anchor's label in this tile."""
    found = [(np.zeros(0, np.int64),) * 3]
    for anchors, others, _ in split(rows):
        least, most = score_bounds(anchors, others)
        for i, anchor in enumerate(anchors.ids):
            same = np.flatnonzero((others.labels == anchors.labels[i]) & (others.ids != anchor))
            if len(same) > n:
                same = same[most[i, same] >= np.partition(least[i, same], -n)[-n]]
            scores = (others.codes[same] @ anchors.codes[i]).astype(np.int64)
            top = best(scores, others.ids[same], n)
            found.append((np.full(len(top), anchor), others.ids[same][top], scores[top]))
    return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score"],
                             map(np.concatenate, zip(*found)))))


def tile_negatives(rows: pa.Table, n: int) -> pa.Table:
    """The ``n`` best vectors of other labels in this tile for each anchor and positive."""
    found = [(np.zeros(0, np.int64),) * 5]
    positives = rows["positives"]
    for anchors, others, places in split(rows):
        least, most = score_bounds(anchors, others)
        for i, place in enumerate(places):
            wanted = positives[int(place)].as_py() or []
            goals = [p["positive_score"] for p in wanted if p["positive_score"] >= 0]
            if not goals:  # nothing lies between 50 and 95 percent of a negative score
                continue
            some = np.flatnonzero((others.labels != anchors.labels[i])
                                  & (100 * most[i] >= LEAST_PERCENT * min(goals))
                                  & (100 * least[i] <= MOST_PERCENT * max(goals)))
            scores = (others.codes[some] @ anchors.codes[i]).astype(np.int64)
            for positive in wanted:
                goal = positive["positive_score"]
                fits = np.flatnonzero((100 * scores >= LEAST_PERCENT * goal)
                                      & (100 * scores <= MOST_PERCENT * goal))
                top = fits[best(scores[fits], others.ids[some][fits], n)]
                found.append((np.full(len(top), anchors.ids[i]),
                              np.full(len(top), positive["positive_id"]), np.full(len(top), goal),
                              others.ids[some][top], scores[top]))
    return pa.table(dict(zip(
        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
        map(np.concatenate, zip(*found)))))


def met(rows: DataFrame) -> DataFrame:
    """Every vector once for each block of anchors, and every anchor once for each tile.

    Rows of one ``block`` and ``tile`` meet in one task; ``asks`` tells the anchors from the
    vectors they are compared with.  The tasks take long for the little they read, so their number
    is given.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy("size").agg(
        F.ceil(F.count("*") / TILE_VECTORS).alias("tiles"),
        F.ceil(F.greatest(F.count_if("anchor"), F.lit(1)) / BLOCK_ANCHORS).alias("blocks"))
    place = lambda block, tile, asks: F.struct(block.cast("long").alias("block"),
                                               tile.cast("long").alias("tile"),
                                               F.lit(asks).alias("asks"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles"))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks"))
    places = F.concat(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: place(b, tile, False)),
        F.when(F.col("anchor"), F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                                            lambda t: place(block, t, True))
               ).otherwise(F.array().cast("array<struct<block: long, tile: long, asks: boolean>>")))
    return rows.join(sizes, "size").select(*rows.columns, F.inline(places)).drop(
        "anchor").repartition(tasks, "size", "block", "tile")


def ranked(rows: DataFrame, group: list[str], name: str, n: int) -> DataFrame:
    """The ``n`` best rows of each group with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchor: Column, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Anchor, positive and negative ids with both scores and the negative's ``rank``.

    ``anchor`` tells which rows of ``vectors`` look for negatives.  Rows take no part if their id,
    label or vector is null, if the vector holds a null, NaN or infinity, or if it is 262,144 or
    longer.  Ids are longs; of rows that share one, the one of the smallest label and vector
    counts.  Vectors of different numbers of components don't meet.  Equal scores go by the
    smaller id.
    """
    rows = vectors.select(vectors[id_column].cast("long").alias("id"),
                          vectors[label_column].cast("string").alias("label"),
                          vectors[vector_column].cast("array<double>").alias("vector"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).groupBy(
        "id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    table = saved(rounded(usable).withColumn("size", F.size("codes")), "rounded-vectors")
    tile = ["size", "block", "tile"]

    pairs = met(table).groupBy(*tile).applyInArrow(
        lambda rows: tile_positives(rows, positives),
        "anchor_id long, positive_id long, positive_score long")
    found = ranked(pairs, ["anchor_id"], "positive", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = saved(table.join(found, F.col("id") == F.col("anchor_id"), "left").drop("anchor_id"),
                   "vectors-with-positives")
    triples = met(asking).groupBy(*tile).applyInArrow(
        lambda rows: tile_negatives(rows, negatives),
        "anchor_id long, positive_id long, positive_score long, negative_id long, "
        "negative_score long")
    return ranked(triples, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
