"""Log probabilities of texts under a model of word pairs learned from the corpus.

How often words and pairs of neighbouring words occur is kept in a log-frequency Bloom filter: a
count is rounded to a level on a logarithmic scale, and the filter holds an entry for every level
up to it.  Asking for level after level until one is missing gives the count back, without the
words.  Counts of pairs are smoothed by those of their second word.

The filter is made in parts, by the hashes of words and pairs, so that no task holds all of it.
Up to ``BROADCAST_BYTES`` it is sent to all workers.  A larger one stays where its parts are, and
the questions go there; the answers are the same.

Beside the model's score there is a plain one from exact counts of single words.  The commonest
``COMMON_WORDS`` are sent to all workers, and the others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.labelled import fold
from fleetlens.llm.storage import saved, table
from fleetlens.llm.words import find_words, mix, slices, text_bytes

FOLDS, HELD_OUT = 10, 0
#: A word's count is raised by this, so that unknown words have a probability, too.
ADDED = 0.1
#: How many observations the second word's own frequency counts for in a pair's probability.
SMOOTHING = 20.0
#: Ratio between the counts of neighbouring levels.
LEVEL_RATIO = 1.5
#: Bits of the filter for each entry, and how many of them an entry sets.
ENTRY_BITS, SET_BITS = 12, 4
#: Characters of text, in all documents, for each part of the counts.
PART_CHARACTERS = 1 << 23
#: Every worker process holds its own copy of what is broadcast, so a larger filter stays apart.
BROADCAST_BYTES, COMMON_WORDS = 1 << 24, 1 << 20
#: Packs of texts whose questions a part of the filter answers at a time.
ANSWERED_PACKS = 32
#: Up to ``2**RUN_BITS`` neighbouring texts go to the same pack.
RUN_BITS = 7
#: Words that a task gathers before it hands on their counts.
GATHERED_WORDS = 1 << 20

#: Stands for the end of a text, and before its first word.
END = np.uint64(0x5851F42D4C957F2D)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_bounds = np.ceil(LEVEL_RATIO ** np.arange(120.0))
#: The count that each level stands for: the middle of those rounded to it, and 0 for none.
LEVEL_COUNT = np.concatenate([[0], (_bounds[:-1] + _bounds[1:] - 1) / 2])


def token_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of the texts with their tokens' hashes and the text of each; every text has an end."""
    data, at = text_bytes(texts)
    for low, high in slices(at):
        words = find_words(_LOWER[data[at[low]:at[high]]], at[low:high + 1] - at[low])
        yield (low, high, np.insert(words.hash, words.first[1:], END),
               np.repeat(np.arange(high - low), np.diff(words.first) + 1))


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; the end of a text comes before the next."""
    return mix(tokens + mix(np.concatenate([[END], tokens[:-1]]), 31), 32)


def packed(values: np.ndarray) -> bytes:
    """Compress whole numbers; the bytes of equal weight stand together."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64)[:, 0]


def packed_keys(keys: np.ndarray) -> bytes:
    """Compress sorted hashes by their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of their counts, which are 1 if not given."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    if counts is None:
        return keys[new], np.diff(np.append(new, len(keys))).astype(np.uint64)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def part_bounds(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of ``2**bits`` parts begins among sorted keys, and where the last one ends."""
    first = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else []
    return np.concatenate([[0], np.searchsorted(keys, first), [len(keys)]]).astype(np.int64)


def entries(keys: np.ndarray, level: int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Place and bits of each key's entry for a level, in a filter of ``size`` 64-bit words."""
    found = mix(keys, level)
    bits = np.zeros(len(keys), np.uint64)
    for k in range(SET_BITS):
        bits |= np.uint64(1) << (found >> np.uint64(6 * k) & np.uint64(63))
    return (found >> np.uint64(24)) % np.asarray(size, np.uint64), bits


def filter_part(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A log-frequency Bloom filter of keys with their counts."""
    levels = np.searchsorted(_bounds, counts, "right")
    size = ceil(levels.sum() * ENTRY_BITS / 64) + 1
    out = np.zeros(size, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        place, bits = entries(keys[levels >= level], level, size)
        np.bitwise_or.at(out, place, bits)
    return out


def levels_in(words: np.ndarray, start: np.ndarray, bits: int, keys: np.ndarray) -> np.ndarray:
    """Level of each key in the filter parts ``words[start[i]:start[i + 1]]``, 0 if it has none."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), int)
    first, size = start[part], np.diff(start)[part]
    out = np.zeros(len(keys), np.int64)
    left = np.flatnonzero(size)
    for level in range(1, len(LEVEL_COUNT)):
        place, wanted = entries(keys[left], level, size[left])
        held = words[first[left] + place.astype(np.int64)]
        left = left[held & wanted == wanted]
        if not len(left):
            break
        out[left] = level
    return out


PART = ("part long, filter binary, words binary, counts binary, n_words long, n_tokens long, "
        "often array<long>")


def counted_parts(texts: DataFrame, bits: int) -> DataFrame:
    """Counts of the words and pairs of ``texts`` in ``2**bits`` parts by their hashes.

    Each part has the filter of its words and pairs, and the words with their exact counts;
    ``often`` tells how many words have 1, 2 to 3, 4 to 7 and so on.
    """
    names = ["part", "words", "counts", "pairs", "pair_counts"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(found: list[np.ndarray]) -> pa.RecordBatch:
            words, counts = counted(np.concatenate(found))
            pairs, pair_counts = counted(np.concatenate([pair_hashes(x) for x in found]))
            at, pairs_at = part_bounds(words, bits), part_bounds(pairs, bits)
            rows = [(part, packed_keys(words[i:j]), packed(counts[i:j]), packed_keys(pairs[k:m]),
                     packed(pair_counts[k:m])) for part, (i, j, k, m) in enumerate(
                zip(at, at[1:], pairs_at, pairs_at[1:])) if j > i or m > k]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] + [pa.binary()] * 4)],
                names=names)

        found: list[np.ndarray] = []
        for batch in batches:
            for _, _, tokens, _ in token_slices(batch.column(0)):
                found.append(tokens)
                if sum(map(len, found)) >= GATHERED_WORDS:
                    yield report(found)
                    found = []
        if found:
            yield report(found)

    def merge(rows: pa.Table) -> pa.Table:
        def total(keys: str, counts: str) -> tuple[np.ndarray, np.ndarray]:
            return counted(np.concatenate([unpacked_keys(x.as_py()) for x in rows[keys]]),
                           np.concatenate([unpacked(x.as_py()) for x in rows[counts]]))

        words, counts = total("words", "counts")
        pairs, pair_counts = total("pairs", "pair_counts")
        held = filter_part(np.concatenate([words, pairs]), np.concatenate([counts, pair_counts]))
        often = np.bincount(np.log2(counts).astype(np.int64), minlength=1)
        return pa.table({
            "part": rows["part"][:1], "filter": [held.tobytes()], "words": [packed_keys(words)],
            "counts": [packed(counts)], "n_words": [len(words)], "n_tokens": [int(counts.sum())],
            "often": [often]})

    return texts.select("text").mapInArrow(
        gather, "part long, words binary, counts binary, pairs binary, pair_counts binary").groupBy(
        "part").applyInArrow(merge, PART)


def word_counts(parts: DataFrame, condition: str) -> DataFrame:
    """``word`` and its count ``n`` for the words that meet a condition on ``n``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch["words"], batch["counts"]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unpacked_keys(words.as_py()).view(np.int64)),
                     pa.array(unpacked(counts.as_py()).view(np.int64))], names=["word", "n"])

    return parts.select("words", "counts").mapInArrow(rows, "word long, n long").where(condition)


class Scores:
    """Scores texts by the levels of their words and pairs and by the commonest words' counts."""

    def __init__(self, n_tokens: int, n_words: int, common: pa.Table):
        self.n_tokens, self.total = n_tokens, n_tokens + ADDED * (n_words + 1)
        words = common["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        self.words, self.counts = words[order], common["n"].to_numpy()[order]

    def __call__(self, tokens: np.ndarray, text: np.ndarray, n: int,
                 levels: Callable[[np.ndarray], np.ndarray]) -> list[pa.Array]:
        """Columns of ``SCORED`` for ``n`` texts; the base score leaves out words in ``rare``."""
        words, place = np.unique(tokens, return_inverse=True)
        pairs, pair_place = np.unique(pair_hashes(tokens), return_inverse=True)
        level = levels(np.concatenate([words, pairs]))
        count = LEVEL_COUNT[level[:len(words)]][place]
        before = np.concatenate([LEVEL_COUNT[level[:len(words)][words == END]], count[:-1]])
        both = np.minimum(LEVEL_COUNT[level[len(words):]][pair_place], np.minimum(before, count))
        alone = (count + ADDED) / self.total
        score = np.log10((both + SMOOTHING * alone) / (before + SMOOTHING))

        exact = np.zeros(len(words), np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            exact = np.where(self.words[at] == words, self.counts[at], 0)
        exact = exact[place]
        rare = np.flatnonzero(exact == 0)
        per_text = np.bincount(text, minlength=n)
        base = np.bincount(text, np.log10(exact + ADDED), n) - per_text * np.log10(self.total)
        ends = np.searchsorted(text[rare], np.arange(n + 1)).astype(np.int32)
        return [pa.array(per_text), pa.array(np.bincount(text[exact > 0], minlength=n)),
                pa.array(base), pa.array(np.bincount(text, score, n)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[rare].view(np.int64)))]


SCORED = "n_tokens long, n_known long, base_score double, score double, rare array<long>"
SCORED_NAMES = ["id", "n_tokens", "n_known", "base_score", "score", "rare"]


def scored_by_workers(texts: DataFrame, parts: DataFrame, bits: int, scores: Scores) -> DataFrame:
    """Scores of ``texts``, for which every worker holds the whole filter."""
    rows = parts.select("part", "filter").toArrow().sort_by("part")
    size = np.zeros(1 << bits, np.int64)
    size[rows["part"].to_numpy()] = [len(x.as_buffer()) // 8 for x in rows["filter"]]
    held = np.frombuffer(b"".join(x.as_buffer() for x in rows["filter"]), np.uint64)
    shared = texts.sparkSession.sparkContext.broadcast(
        (scores, held, np.concatenate([[0], np.cumsum(size)])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, held, start = shared.value
        for batch in batches:
            for low, high, tokens, text in token_slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(low, high - low),
                     *scores(tokens, text, high - low,
                             lambda keys: levels_in(held, start, bits, keys))], names=SCORED_NAMES)

    scored = saved(texts.mapInArrow(score, f"id long, {SCORED}"), "scores")
    shared.destroy()  # or else executors would hold it beside the next one
    return scored


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each run of texts that go to one pack; they cross the network twice as fast."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        pack, data = batch["pack"].to_numpy(), []
        at = np.flatnonzero(np.diff(pack, prepend=-1, append=-1))
        for i, j in zip(at, at[1:]):
            run = batch.select(["id", "text"]).slice(i, j - i)
            with pa.BufferOutputStream() as out:
                with pa.ipc.new_stream(out, run.schema, options=options) as writer:
                    writer.write_batch(run)
                data.append(out.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(pack[at[:-1]]), pa.array(data, pa.binary())], names=["pack", "texts"])


def pack_slices(rows: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The ids of a pack's texts in slices, their tokens, and the text of each token."""
    for data in rows["texts"]:
        for batch in pa.ipc.open_stream(data.as_buffer()):
            for low, high, tokens, text in token_slices(batch["text"]):
                yield batch["id"].slice(low, high - low), tokens, text


def pack_keys(rows: pa.Table) -> np.ndarray:
    """Distinct hashes of all words and pairs in a pack, sorted."""
    found = [counted(np.concatenate([tokens, pair_hashes(tokens)]))[0]
             for _, tokens, _ in pack_slices(rows)]
    return counted(np.concatenate(found))[0]


def scored_by_parts(texts: DataFrame, parts: DataFrame, bits: int, scores: Scores) -> DataFrame:
    """The same scores, but the questions are sent to the filter's parts.

    Texts are dealt into packs.  Each pack asks every part once for all its words and pairs, and
    the levels come back in the order of the questions.
    """
    shared = texts.sparkSession.sparkContext.broadcast(scores)
    # Texts that lie together stay together, which lets them be compressed.
    packs = texts.withColumn(
        "pack", F.pmod(F.xxhash64(F.shiftright("id", RUN_BITS)), F.lit(1 << bits))).mapInArrow(
        packed_texts, "pack long, texts binary")

    def ask(rows: pa.Table) -> pa.Table:
        keys, pack = pack_keys(rows), rows["pack"][0].as_py()
        at = part_bounds(keys, bits)
        out = [(part, pack, packed_keys(keys[i:j]))
               for part, (i, j) in enumerate(zip(at, at[1:])) if j > i]
        return pa.table(dict(zip(["part", "pack", "keys"], map(pa.array, zip(*out)))))

    def answer(held: pa.Table, questions: pa.Table) -> pa.Table:
        words = np.frombuffer(held["filter"][0].as_py() if len(held) else b"", np.uint64)
        start, found = np.array([0, len(words)]), []
        for some in questions.to_batches(max_chunksize=ANSWERED_PACKS):
            keys = [unpacked_keys(x.as_py()) for x in some["keys"]]
            levels = levels_in(words, start, 0, np.concatenate(keys)).astype(np.uint8)
            found += [x.tobytes() for x in np.split(levels, np.cumsum([*map(len, keys)])[:-1])]
        return questions.drop_columns(["keys"]).append_column("levels", pa.array(found, pa.binary()))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        keys = pack_keys(rows)
        level = np.frombuffer(
            b"".join(x.as_py() for x in answers.sort_by("part")["levels"]), np.uint8)
        return pa.Table.from_batches([pa.RecordBatch.from_arrays(
            [ids, *shared.value(tokens, text, len(ids),
                                lambda some: level[np.searchsorted(keys, some)])],
            names=SCORED_NAMES) for ids, tokens, text in pack_slices(rows)])

    questions = packs.groupBy("pack").applyInArrow(ask, "part long, pack long, keys binary")
    answers = parts.select("part", "filter").groupBy("part").cogroup(
        questions.groupBy("part")).applyInArrow(answer, "part long, pack long, levels binary")
    scored = saved(packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        score, f"id long, {SCORED}"), "scores")
    shared.destroy()
    return scored


def log_probabilities(docs: DataFrame, learn: str, text_column: str = "text",
                      broadcast_bytes: int = BROADCAST_BYTES, common_words: int = COMMON_WORDS
                      ) -> DataFrame:
    """``docs`` with the log10 probability of each text and what it rests on.

    ``learn`` is a condition that chooses the rows to learn from.  Words are parted by white space,
    and A to Z count as lower case; a text's end is a token of its own, so an empty text has one.
    Null texts count as empty.  New columns, in place of any with their names: ``n_tokens``,
    ``n_known`` (tokens that were learned), ``train_tokens``, ``base_score`` by exact counts of
    single tokens and ``score`` by pairs.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    key = "_".join([*docs.columns, "id"])  # longer than any column's name, so it is new
    rows = saved(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-texts",
                 compression="zstd")
    text = F.coalesce(rows[text_column], F.lit("")).alias("text")
    characters = rows.agg(F.sum(F.length(text))).first()[0] or 0
    bits = max(0, ceil(log2(max(characters, 1) / PART_CHARACTERS)))
    parts = saved(counted_parts(rows.where(learn).select(text), bits), "word-counts")

    n_tokens, n_words, size = parts.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0)),
        F.coalesce(F.sum(F.length("filter")), F.lit(0))).first()
    least, among = 1, n_words
    for power, n in parts.select(F.posexplode("often").alias("power", "n")).groupBy("power").agg(
            F.sum("n")).orderBy("power").collect():
        if among <= common_words:
            break
        least, among = 2 << power, among - n
    scores = Scores(n_tokens, n_words, word_counts(parts, f"n >= {least}").toArrow())
    way = scored_by_workers if size <= broadcast_bytes else scored_by_parts
    scored = way(rows.select(F.col(key).alias("id"), text), parts, bits, scores)

    rare = scored.select("id", F.explode("rare").alias("word")).join(
        word_counts(parts, f"n < {least}"), "word").groupBy("id").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + ADDED) - F.log10(F.lit(ADDED))
                                          ).alias("raised"))
    whole = scored.join(rare, "id", "left").select(
        F.col("id").alias(key), "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("raised", F.lit(0.0))).alias("base_score"), "score")
    return rows.drop(*new).join(whole, key).drop(key)


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document; those of one fold aren't learned from."""
    docs = table(spark, base, "documents").select(
        "doc_id", "text", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"))
    return log_probabilities(docs, "not held_out").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
