"""Remove passages that repeat across or within documents.

Windows of words are searched level by level, each twice as long as the last.  Only what
repeats at one length can repeat at twice that length, so only windows made of repeated ones
are looked up at the next level.  At the first level one short window stands for each span of
the next length: the one with the least hash, which equal spans share.

Documents are dealt into packs of bounded size.  A pack reports each distinct hash once,
however often it occurs, so a passage found everywhere costs one entry per pack.  Windows are
told apart by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetlens.llm.storage import table
from fleetlens.llm.words import Words, word_slices

WINDOW_WORDS = 20
FIRST_LEVEL_WORDS = 10
PACK_BYTES = 8 << 20

_HASHES = "bucket int, pack int, hashes binary, detail binary"


def rolling(pick: np.ufunc, x: np.ndarray, n: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``n`` neighbours, in logarithmically many steps."""
    if len(x) < n:
        return x[:0]
    size = 1
    while 2 * size <= n:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[:len(x) - (n - size)], x[n - size:]) if n > size else x


def contains(known: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Whether each of ``x`` is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(x), bool)
    at = np.searchsorted(known, x)
    return known[np.minimum(at, len(known) - 1)] == x


def first_level(words: Words, short: int) -> np.ndarray:
    """Hashes of the short windows that stand for spans of twice their length."""
    hashes = words.window_hashes(short)
    least = rolling(np.minimum, hashes, short + 1)
    least = np.where(words.has_window(2 * short), least, 0)
    edge = np.zeros(short, np.uint64)
    return hashes[rolling(np.maximum, np.concatenate([edge, least, edge]), short + 1) == hashes]


def survivors(words: Words, length: int, repeated: np.ndarray, first: bool) -> np.ndarray:
    """Windows of ``length`` words whose halves repeat, by the level before."""
    half = words.window_hashes(length // 2)
    if first:
        found = contains(repeated, rolling(np.minimum, half, length // 2 + 1))
    else:
        part = contains(repeated, half)
        found = part[:len(part) - length // 2] & part[length // 2:]
    return found[:len(words.has_window(length))] & words.has_window(length)


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def _ids(docs: pa.Table, name: str) -> np.ndarray:
    """Document ids; null comes before all others."""
    return _column(docs, name).cast(pa.int64()).fill_null(-2**63).to_numpy(zero_copy_only=False)


def _known(blobs: pa.Table) -> np.ndarray:
    parts = [np.frombuffer(b.as_py(), np.uint64) for b in blobs.column("hashes")]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _by_bucket(pack: int, buckets: int, hashes: np.ndarray, detail: np.ndarray) -> pa.Table:
    """One row per bucket of hashes; ``hashes`` are distinct and sorted."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    present = np.unique(bucket)
    low, high = np.searchsorted(bucket, present), np.searchsorted(bucket, present, "right")
    return pa.table({
        "bucket": pa.array(present, pa.int32()),
        "pack": pa.array(np.full(len(present), pack), pa.int32()),
        "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
        "detail": pa.array([detail[a:b].tobytes() for a, b in zip(low, high)], pa.binary())})


def _unpack(rows: pa.Table, detail: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = [np.frombuffer(b.as_py(), np.uint64) for b in rows.column("hashes")]
    pack = np.repeat(rows.column("pack").to_numpy(), [len(h) for h in hashes])
    return (np.concatenate(hashes), pack,
            np.concatenate([np.frombuffer(b.as_py(), detail) for b in rows.column("detail")]))


def _to_packs(hashes: np.ndarray, pack: np.ndarray) -> pa.Table:
    order = np.argsort(pack, kind="stable")
    present, low = np.unique(pack[order], return_index=True)
    return pa.table({
        "pack": pa.array(present, pa.int32()),
        "hashes": pa.array([h.tobytes() for h in np.split(hashes[order], low[1:])]
                           if len(present) else [], pa.binary())})


def _repeated(rows: pa.Table) -> pa.Table:
    """Tell every pack which of its hashes occur elsewhere too, or more than once in it."""
    hashes, pack, often = _unpack(rows, np.dtype(bool))
    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    keep = (count[group] > 1) | often
    return _to_packs(hashes[keep], pack[keep])


_PLACE = np.dtype([("id", np.int64), ("word", np.int64)])


def _not_first(rows: pa.Table) -> pa.Table:
    """Tell every pack which of its hashes start earlier in another pack."""
    hashes, pack, place = _unpack(rows, _PLACE)
    order = np.lexsort((pack, place["word"], place["id"], hashes))
    hashes, pack = hashes[order], pack[order]
    later = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    return _to_packs(hashes[later], pack[later])


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           window: int = WINDOW_WORDS, first: int = FIRST_LEVEL_WORDS
                           ) -> DataFrame:
    """Cut each word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document; of rows
    with one id, the order is arbitrary but fixed.  ``window`` is ``first`` doubled once or
    more.  Returns the rows with what is left of the text (null texts become empty) and the
    columns ``n_words`` and ``n_removed``, which replace any of these names.
    """
    if window % first or math.log2(window // first) % 1 or window == first:
        raise ValueError("the window must be the first length doubled once or more")
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    ids, text = f"c{names.index(id_column)}", f"c{names.index(text_column)}"
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    packs = size // PACK_BYTES + 1
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    dealt = plain.withColumn("pack", F.pmod(F.xxhash64(ids, text), F.lit(packs)).cast("int"))

    def start(key: tuple, rows: pa.Table) -> pa.Table:
        found = [first_level(w, first) for _, _, w in word_slices(_column(rows, text))]
        hashes, count = np.unique(np.concatenate(found), return_counts=True)
        return _by_bucket(key[0].as_py(), packs, hashes, count > 1)

    by_pack = dealt.groupBy("pack")
    level = by_pack.applyInArrow(start, _HASHES).groupBy("bucket").applyInArrow(
        _repeated, "pack int, hashes binary")

    def extend(length: int):
        def step(key: tuple, rows: pa.Table, blobs: pa.Table) -> pa.Table:
            if not len(rows):
                return _by_bucket(0, packs, np.zeros(0, np.uint64), np.zeros(0, bool))
            rows = rows.take(np.argsort(_ids(rows, ids), kind="stable"))
            number, known, hashes, places = _ids(rows, ids), _known(blobs), [], []
            for low, _, words in word_slices(_column(rows, text)):
                at = np.flatnonzero(survivors(words, length, known, length == 2 * first))
                place = np.empty(len(at), _PLACE)
                place["id"] = number[low + words.text_of[at]]
                place["word"] = at - words.first[words.text_of[at]]
                hashes.append(words.window_hashes(length)[at])
                places.append(place)
            hashes, places = np.concatenate(hashes), np.concatenate(places)
            hashes, at, count = np.unique(hashes, return_index=True, return_counts=True)
            return _by_bucket(key[0].as_py(), packs, hashes,
                              places[at] if length == window else count > 1)
        return step

    length = first
    while length < window:
        length *= 2
        level = by_pack.cogroup(level.groupBy("pack")).applyInArrow(
            extend(length), _HASHES).groupBy("bucket").applyInArrow(
            _not_first if length == window else _repeated, "pack int, hashes binary")

    def cut(rows: pa.Table, blobs: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(_ids(rows, ids), kind="stable"))
        earlier = _known(blobs)
        found = [(low, high, words, words.window_hashes(window), words.has_window(window))
                 for low, high, words in word_slices(_column(rows, text))]
        hashes = np.concatenate([h[ok] for *_, h, ok in found] or [earlier[:0]])
        opening = np.zeros(len(hashes), bool)
        opening[np.unique(hashes, return_index=True)[1]] = True
        repeats = ~opening | contains(earlier, hashes)
        texts, n_words, n_removed, used = [], [], [], 0
        for low, high, words, _, ok in found:
            starts = np.flatnonzero(ok)[repeats[used:used + ok.sum()]]
            used += ok.sum()
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            covered = np.cumsum(change)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(covered)])
            n_words.append(np.diff(words.first))
            n_removed.append(np.diff(total[words.first]))
            texts.append(_without(words, covered))
        out = rows.drop_columns(["pack"])
        out = out.set_column(out.column_names.index(text), text,
                             pa.chunked_array(texts, pa.string()))
        empty = [np.zeros(0, np.int64)]
        return (out.append_column("n_words", pa.array(np.concatenate(n_words or empty)))
                .append_column("n_removed", pa.array(np.concatenate(n_removed or empty))))

    schema = StructType([*plain.schema, StructField("n_words", LongType()),
                         StructField("n_removed", LongType())])
    return by_pack.cogroup(level.groupBy("pack")).applyInArrow(cut, schema).toDF(
        *names, "n_words", "n_removed")


def _without(words: Words, covered: np.ndarray) -> pa.Array:
    """Texts without the covered words and the white space after each."""
    following = np.append(words.start[1:], len(words.data))
    following = np.minimum(following, words.at[1:][words.text_of])
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.start[covered]] += 1
    np.subtract.at(change, following[covered], 1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    at = np.concatenate([[0], np.cumsum(keep)])[words.at]
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)),
                                       pa.py_buffer(words.data[keep]))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Cut repeated passages of 20 words or more; count words and digest what is left."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
