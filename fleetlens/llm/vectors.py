"""Near copies among embedding vectors, by tiles of int8 products.

Vectors of one label are dealt into tiles and every two tiles are multiplied once.  Rounded to
int8, a unit vector is off by a known distance, which bounds how far a product can be from the
cosine.  Only pairs that the bound leaves open are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.storage import saved, table

COSINE = 0.93
TILE_VECTORS = 2048
#: Rows of a tile multiplied at a time, which bounds the memory of the products.
BLOCK_VECTORS = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, and the distance of each from its code."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale, axis=1, keepdims=True)


def close_pairs(left: np.ndarray, right: np.ndarray, least: float
                ) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors whose cosine is ``least`` or more.

    With x = x' + e and y = y' + f, xy differs from x'y' by at most |e||y'| + |f||x|, and
    |y'| is at most 1 + |f|.  Integer products are exact in single precision up to 1,040
    dimensions; beyond those they are summed in double precision.
    """
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    codes_l, scale_l, off_l = quantised(left)
    codes_r, scale_r, off_r = quantised(right)
    codes_r = codes_r.astype(exact).T
    rows, columns = [], []
    for low in range(0, len(left), BLOCK_VECTORS):
        part = slice(low, low + BLOCK_VECTORS)
        product = (codes_l[part].astype(exact) @ codes_r) * (scale_l[part] * scale_r.T)
        error = off_l[part] * (1 + off_r.T) + off_r.T + 1e-6
        i, j = np.nonzero(product + error >= least)
        sure = product[i, j] - error[i, j] >= least
        for open_pairs in np.array_split(np.flatnonzero(~sure), 1 + (~sure).sum() // 100_000):
            sure[open_pairs] = np.einsum("ij,ij->i", left[low + i[open_pairs]],
                                         right[j[open_pairs]]) >= least
        rows.append(low + i[sure])
        columns.append(j[sure])
    return np.concatenate(rows), np.concatenate(columns)


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one connected to it by the links a-b."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def compare_tiles(key: tuple, rows: pa.Table, least: float = COSINE) -> pa.Table:
    """Links of each vector between two tiles, or within one, and a node that it connects to.

    There is one row a vector, however many pairs are close.
    """
    rows = rows.sort_by("id")
    flat = rows["vector"].combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    vectors = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(
        np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    tile = rows["tile"].to_numpy()
    one, other = np.flatnonzero(tile == key[1].as_py()), np.flatnonzero(tile == key[2].as_py())
    links = np.zeros(len(rows), np.int64)
    if not len(one) or not len(other):
        return pa.table({"id": ids[:0], "links": links[:0], "to": ids[:0]})
    a, b = close_pairs(vectors[one], vectors[other], least)
    a, b = one[a], other[b]
    apart = a != b
    a, b = a[apart], b[apart]
    np.add.at(links, a, copies[b])
    if key[1] != key[2]:
        np.add.at(links, b, copies[a])
    root = smallest_reachable(len(rows), a, b)
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "to": ids[root[some]]})


def linked_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", least: float = COSINE,
                   tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """Each row's id with ``n_links``, ``component_id`` and ``kept``.

    Rows link when their labels and lengths are equal and their cosine is ``least`` or more.  A
    null label or vector links with nothing, nor does a vector of zeros or one that holds a null,
    NaN or infinity.  Equal vectors are compared once and counted as often as they occur.  Ids
    are longs; rows that share one id count as separate vectors of one component.
    """
    rows = vectors.select(vectors[id_column].cast("long").alias("id"),
                          vectors[label_column].alias("label"),
                          vectors[vector_column].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.md5(F.concat_ws(
        " ", F.col("label").cast("string"), F.col("vector").cast("array<string>")))))
    distinct = saved(rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")), "distinct-vectors")

    group = [F.col("label"), F.size("vector").alias("length")]
    tiles = distinct.groupBy(*group).agg(F.ceil(F.count("*") / tile_vectors).alias("tiles"))
    dealt = distinct.select("id", "copies", "vector", *group).join(
        tiles, ["label", "length"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    found = saved(dealt.withColumn("other", other).select(
        "id", "copies", "vector", "tile", F.struct("label", "length").alias("group"),
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
        .groupBy("group", "low", "high").applyInArrow(
        lambda key, table: compare_tiles(key, table, least), "id long, links long, to long"),
        "vector-links")

    joined = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.select("key", "id", "copies").join(links, "id", "left").join(
        joined, F.col("id") == F.col("node"), "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.select("id", "key").join(classes, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among all embeddings, compared within each label."""
    return linked_vectors(table(spark, base, "embeddings"))
