"""Near copies among documents by consistent weighted sampling.

Documents are weighted sets of shingles, five words each.  A shingle weighs how often it
occurs, times less the more of all documents hold it: boilerplate counts for less.  A first pass
without this discount finds groups of copies, and each counts as one document there, so that a
large group doesn't discount its own text.  Improved
consistent weighted sampling picks shingles so that two documents share a pick as often as
their weighted Jaccard similarity says.  Documents that share a band of picks are compared
exactly.

Within a band's group every document is compared with the one of the smallest id.  Where that
leaves some unconnected, the group is dealt into tiles of bounded size, and each tile is compared
as a whole.  Only groups that are still not connected then compare their tiles with each other.  A
tile gets the shingles of its documents once and returns only links that connect something new,
never a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.storage import saved, table
from fleetlens.llm.words import Words, mix, word_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents of similarity 0.8 share no band with a probability of 0.0006.
BANDS, BAND_PICKS = 14, 4
#: Similar documents share fewer of their picks with a probability of about 0.000004.
LEAST_SHARED = 0.55
#: Groups are compared in tiles of documents that weigh about so much together.
TILE_WEIGHT = 400_000
#: From this share of all documents on, a shingle weighs less.
COMMON_SHARE = 0.01
#: Shingles whose picks are drawn at once, few enough to stay in the processor's cache.
SAMPLED_SHINGLES = 1 << 15
#: Slices of text whose shingles are counted together, and the share reported of them.  Tasks count
#: so many documents at least, or else each would report what two of its documents share.
COUNTED_SLICES, REPORTED_SHARE, COUNTED_DOCUMENTS = 32, 0.001, 5000

#: What tells rows apart.  Rows without an id come last; the others are in the order of their ids.
ROW = "struct<no_id: boolean, id: long, digest: string>"

#: No common shingles: their hashes and weights.
NONE_COMMON = np.zeros(0, np.uint64), np.zeros(0)

_ROW_BITS = np.uint64(44)


def shingles(words: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct shingle, in that order.

    A text of fewer than ``n`` words has one shingle of all its words, and one without words
    none.
    """
    ok = words.has_window(n)
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < n))
    text = np.concatenate([words.text_of[:len(ok)][ok], short])
    hashes = np.concatenate([words.window_hashes(n)[ok], words.text_hashes()[short]])
    row = np.cumsum(size > 0) - 1
    keys, count = np.unique(row[text].astype(np.uint64) << _ROW_BITS
                            | hashes >> np.uint64(64 - int(_ROW_BITS)), return_counts=True)
    return (np.flatnonzero(size > 0)[(keys >> _ROW_BITS).astype(np.int64)],
            keys & ((np.uint64(1) << _ROW_BITS) - np.uint64(1)), count)


def inverse_frequency(share: np.ndarray) -> np.ndarray:
    """Weight of shingles found in a share of all documents; 1 for all up to ``COMMON_SHARE``."""
    return (1 - np.log(np.maximum(share, COMMON_SHARE))) / (1 - np.log(COMMON_SHARE))


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in at least ``COMMON_SHARE`` of ``texts``, sorted, and their weights.

    There can't be more than ``1 / COMMON_SHARE`` times the shingles of an average document,
    however many documents there are.  Each run of documents reports the shingles that reach a
    tenth of that share there.  Those that may then reach it over all are counted in every document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        documents = 0

        def report() -> pa.RecordBatch:
            value, often = np.unique(np.concatenate(found), return_counts=True)
            keep = often >= REPORTED_SHARE * documents
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(value[keep].astype(np.int64), -1)),
                 pa.array(np.append(often[keep], documents)),
                 pa.array(np.full(keep.sum() + 1, documents))], names=["shingle", "n", "among"])

        for batch in batches:
            for low, high, words in word_slices(batch.column(0)):
                found.append(shingles(words)[1])
                documents += high - low
                if len(found) == COUNTED_SLICES:
                    yield report()
                    found, documents = [], 0
        if found:
            yield report()

    tasks = texts.count() // COUNTED_DOCUMENTS + 1
    counts = saved(texts.select("text").coalesce(tasks).mapInArrow(
        count, "shingle long, n long, among long").groupBy("shingle").agg(
        F.sum("n").alias("n"), F.sum("among").alias("among")), "shingle-counts")
    total = (counts.where("shingle = -1").first() or (0, 0))[1]
    most = F.col("n") + REPORTED_SHARE * (total - F.col("among"))
    likely = counts.where((F.col("shingle") >= 0) & (most >= COMMON_SHARE * total) & (most >= 2)
                          ).orderBy("shingle").toArrow()["shingle"].to_numpy()

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(likely), np.int64)
        for batch in batches:
            for _, _, words in word_slices(batch.column(0)):
                found = shingles(words)[1].astype(np.int64)
                at = np.minimum(np.searchsorted(likely, found), len(likely) - 1)
                n += np.bincount(at[likely[at] == found], minlength=len(likely))
        yield pa.RecordBatch.from_arrays([pa.array(likely), pa.array(n)], names=["shingle", "n"])

    if not len(likely):
        return np.zeros(0, np.uint64), np.zeros(0)
    rows = texts.select("text").mapInArrow(recount, "shingle long, n long").groupBy(
        "shingle").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= COMMON_SHARE * total) & (F.col("n") > 1)).orderBy("shingle").toArrow()
    share = rows["n"].to_numpy() / total
    return rows["shingle"].to_numpy().astype(np.uint64), inverse_frequency(share)


def weights(shingle: np.ndarray, count: np.ndarray, common: tuple[np.ndarray, np.ndarray]
            ) -> np.ndarray:
    """Weight of each shingle of a document: its count there, less if it is common."""
    out = count.astype(np.float64)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], shingle), len(common[0]) - 1)
        known = common[0][at] == shingle
        out[known] *= common[1][at[known]]
    return out


class Sampler:
    """Improved consistent weighted sampling: ``picks`` samples of each weighted set.

    For every pick a shingle has two gamma values and a uniform one.  They stand together in a
    table and are looked up by 16 bits of the shingle's hash, so all documents see the same ones.
    What follows from them for a weight of 1, which most shingles have, is in the table, too.  Of
    shingles with the same entry the one of the smallest hash is picked, in all documents alike.
    """

    def __init__(self, picks: int, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.picks = picks
        self.rate = draw.gamma(2, 1, 1 << 16)
        self.log_c = np.log(draw.gamma(2, 1, 1 << 16))
        self.shift = draw.uniform(size=1 << 16)
        self.of_weight_1 = self._value(np.arange(1 << 16), 0)

    def _value(self, entry: np.ndarray, level: np.ndarray | int) -> np.ndarray:
        return (self.log_c[entry] - self.rate[entry] * (level - self.shift[entry] + 1)
                ).astype(np.float32)

    def __call__(self, text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """One row of picks for each distinct ``text``; equal texts stand together."""
        start = np.flatnonzero(np.diff(text, prepend=-1))
        bound = np.append(start, len(text))
        out = np.empty((len(start), self.picks), np.uint64)
        low = 0
        while low < len(start):
            high = max(low + 1, int(np.searchsorted(
                bound, bound[low] + SAMPLED_SHINGLES, "right")) - 1)
            part = slice(bound[low], bound[high])
            self._draw(shingle[part], weight[part], start[low:high] - bound[low], out[low:high])
            low = high
        return out

    def _draw(self, shingle: np.ndarray, weight: np.ndarray, start: np.ndarray, out: np.ndarray
              ) -> None:
        size = np.diff(np.append(start, len(shingle)))
        other = np.flatnonzero(weight != 1)  # the level of weight 1 is 0
        log_weight = np.log(weight[other])
        level = np.zeros(len(shingle), np.int64)
        for k in range(self.picks):
            if k % 4 == 0:
                entries = mix(shingle, 100 + k).view(np.uint16).reshape(-1, 4).T.astype(np.intp)
            entry = entries[k % 4]
            value = self.of_weight_1[entry]
            if len(other):
                some = entry[other]
                level[other] = np.floor(log_weight / self.rate[some] + self.shift[some])
                value[other] = self._value(some, level[other])
            least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, start), size))
            first = least[np.searchsorted(least, start)]
            out[:, k] = mix(shingle[first] + level[first].astype(np.uint64), k)


def sketched(texts: DataFrame, common: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``row``, total ``weight``, a byte of each pick, and the ``bands`` of a document.

    If some shingles are ``common``, only documents with such shingles are sketched.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = Sampler(BANDS * BAND_PICKS)
        for batch in batches:
            for low, high, words in word_slices(batch.column(1)):
                text, shingle, count = shingles(words)
                some = np.ones(high - low, bool)
                if common:
                    some = np.bincount(text[np.isin(shingle, common[0])], minlength=high - low) > 0
                    text, shingle, count = (x[some[text]] for x in (text, shingle, count))
                weight = weights(shingle, count, common or NONE_COMMON)
                rows = np.unique(text)
                size = np.zeros(high - low, np.int64)
                bands = np.zeros(0, np.uint64)
                signs = np.zeros((high - low, BANDS * BAND_PICKS), np.uint8)
                if len(rows):
                    picks = sample(text, shingle, weight)
                    signs[rows] = picks.astype(np.uint8)
                    picks = picks.reshape(-1, BANDS, BAND_PICKS)
                    bands = np.full(picks.shape[:2], 1, np.uint64) * np.arange(
                        BANDS, dtype=np.uint64)
                    for k in range(BAND_PICKS):
                        bands = mix(bands + picks[:, :, k])
                    size[rows] = BANDS
                at = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                total = np.bincount(text, weight, high - low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(total, pa.float64()),
                     pa.array([r.tobytes() for r in signs]),
                     pa.ListArray.from_arrays(pa.array(at), pa.array(
                         bands.reshape(-1).view(np.int64)))],
                    names=["row", "weight", "picks", "bands"]).filter(pa.array(some))

    return texts.select("row", "text").mapInArrow(
        sketch, f"row {ROW}, weight double, picks binary, bands array<long>")


def weighted_sets(texts: pa.Array, common: tuple[np.ndarray, np.ndarray]
                  ) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted shingles of each text and their weights."""
    out = []
    for low, high, words in word_slices(texts):
        text, shingle, count = shingles(words)
        weight = weights(shingle, count, common)
        at = np.searchsorted(text, np.arange(high - low + 1))
        out += [(shingle[i:j], weight[i:j]) for i, j in zip(at, at[1:])]
    return out


def similar(pairs: DataFrame, texts: DataFrame, common: tuple[np.ndarray, np.ndarray],
            least: float) -> DataFrame:
    """``a``, ``b`` and whether their weighted Jaccard similarity is ``least`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.slice(low, 500)
                left = some.column(2).dictionary_encode()  # one text stands beside many
                known = weighted_sets(left.dictionary, common)
                passed = []
                for i, (b, weight_b) in zip(left.indices.to_pylist(),
                                            weighted_sets(some.column(3), common)):
                    a, weight_a = known[i]
                    at = np.minimum(np.searchsorted(a, b), max(len(a) - 1, 0))
                    both = a[at] == b if len(a) else np.zeros(len(b), bool)
                    shared = np.minimum(weight_a[at[both]], weight_b[both]).sum()
                    passed.append(shared >= least * (weight_a.sum() + weight_b.sum() - shared))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(passed, pa.bool_())],
                    names=["a", "b", "similar"])

    joined = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long, similar boolean")


def band_members(distinct: DataFrame) -> DataFrame:
    """Each text in every group of texts that share a band, with the group's first text.

    Similar texts share many bands, so the same texts often form several groups; one of these is
    kept.  They are told by their number, the first id, and a hash of all ids.  Most texts share no
    band, so picks are added only to members of groups.  The table of picks grows with the texts,
    so it is never broadcast.
    """
    bands = distinct.select("id", F.explode("bands").alias("band"))
    groups = bands.groupBy("band").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("id")).alias("ids")).where("n > 1").groupBy(
        "first_id", "n", "ids").agg(F.min("band").alias("band"))
    sketches = distinct.select("id", "weight", "picks").hint("merge")
    firsts = groups.join(sketches.select(F.struct("id", "weight", "picks").alias("first")),
                         F.col("first_id") == F.col("first.id")).select("band", "first")
    return saved(bands.join(firsts, "band").join(sketches, "id"), "band-members")


def signs(picks: pa.Array) -> np.ndarray:
    """One row of bytes for each document's picks."""
    return np.frombuffer(b"".join(picks.to_pylist()), np.uint8).reshape(len(picks), -1)


def sharing_picks(pairs: DataFrame) -> DataFrame:
    """Pairs whose ``picks`` and ``other_picks`` agree often enough, without these columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = signs(batch["picks"]) == signs(batch["other_picks"])
            yield batch.drop_columns(["picks", "other_picks"]).filter(
                pa.array(alike.mean(axis=1) >= LEAST_SHARED))

    return pairs.mapInArrow(keep, pairs.drop("picks", "other_picks").schema)


def shingle_sets(texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``id``, ``shingles`` and their ``weights`` for each text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.slice(low, 500)
                sets = weighted_sets(some.column(1), common)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([x.astype(np.int64) for x, _ in sets],
                                              pa.list_(pa.int64())),
                     pa.array([w for _, w in sets], pa.list_(pa.float64()))],
                    names=["id", "shingles", "weights"])

    return texts.select("id", "text").mapInArrow(
        measure, "id long, shingles array<long>, weights array<double>")


def tile_links(rows: pa.Table, least: float) -> pa.Table:
    """Links ``a``, ``b`` that connect the components of similar documents in these rows.

    A document outside the largest component is compared with all others at once: its weights are
    spread over the shingles, and each document sums up the smaller one of both weights.
    """
    rows = rows.sort_by("id")
    ids, component = rows["id"].to_numpy(), rows["component"].to_numpy().copy()
    flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks])
    size = np.concatenate([c.value_lengths().to_numpy() for c in rows["shingles"].chunks])
    at = np.concatenate([[0], np.cumsum(size)])
    known, shingle = np.unique(flat("shingles"), return_inverse=True)
    weight, spread = flat("weights"), np.zeros(len(known))
    total = np.add.reduceat(weight, at[:-1])  # no document here is without a shingle
    value, often = np.unique(component, return_counts=True)
    largest, links = value[often.argmax()], []
    for i in np.flatnonzero(component != largest):
        if component[i] == largest:
            continue
        own = slice(at[i], at[i + 1])
        spread[shingle[own]] = weight[own]
        shared = np.add.reduceat(np.minimum(spread[shingle], weight), at[:-1])
        spread[shingle[own]] = 0
        close = np.flatnonzero((shared >= least * (total + total[i] - shared))
                               & (component != component[i]))
        found, first = np.unique(component[close], return_index=True)
        links += [(ids[i], ids[j]) for j in close[first]]
        together = np.append(found, component[i])
        component[np.isin(component, together)] = largest if largest in found else component[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def close_links(members: DataFrame, texts: DataFrame, common: tuple[np.ndarray, np.ndarray],
                least: float) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever is similar within each group.

    Texts whose weights differ too much can't be similar.
    """
    pairs = members.where((F.col("id") != F.col("first.id")) & (
        F.least("first.weight", "weight") >= least * F.greatest("first.weight", "weight")))
    pairs = sharing_picks(pairs.select(
        F.col("first.id").alias("a"), F.col("id").alias("b"), "picks",
        F.col("first.picks").alias("other_picks")).distinct())
    links = saved(similar(pairs.distinct(), texts, common, least).where("similar").select("a", "b"),
                  "links-to-first")
    sets = None
    for step in ("within-tiles", "between-tiles"):
        joined = saved(components(links), "components")
        rows = members.join(joined, F.col("id") == F.col("node"), "left").select(
            "band", "id", "weight", F.coalesce("component", "id").alias("component"))
        apart = rows.groupBy("band").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.ceil(F.sum("weight") / TILE_WEIGHT).alias("tiles")).where("low < high").select(
            "band", "tiles")
        rows = rows.join(apart if sets is None else apart.where("tiles > 1"), "band").withColumn(
            "tile", F.pmod(F.xxhash64("id"), "tiles"))
        if sets is None:
            rows = saved(rows, "open-members")
            sets = saved(shingle_sets(texts.join(rows.select("id").distinct(), "id", "left_semi"),
                                      common), "shingle-sets")
            rows = rows.withColumn("other", F.col("tile"))
        else:
            rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            rows = rows.where("other != tile")
        found = rows.join(sets, "id").select(
            "band", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"),
            "id", "component", "shingles", "weights").groupBy("band", "one", "two").applyInArrow(
            lambda rows: tile_links(rows, least), "a long, b long")
        links = saved(joined.toDF("a", "b").union(found), f"links-{step}")
    return links


def row_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """The ``ROW`` of each document; null texts count as empty."""
    row_id = docs[id_column].cast("long")
    return F.struct(row_id.isNull().alias("no_id"), row_id.alias("id"),
                    F.md5(F.coalesce(docs[text_column], F.lit(""))).alias("digest")).cast(ROW)


def grouped_texts(texts: DataFrame, sketches: DataFrame, common: tuple[np.ndarray, np.ndarray],
                  least: float) -> DataFrame:
    """Each ``row`` and the ``first`` row among its copies and near copies.

    Each distinct text has a number of its own, in the order of its first row, so ids may be null
    or repeated.
    """
    distinct = saved(sketches.groupBy("row.digest").agg(
        F.min("row").alias("row"), F.first("weight").alias("weight"),
        F.first("picks").alias("picks"), F.first("bands").alias("bands")).orderBy("row")
        .withColumn("id", F.monotonically_increasing_id()), "distinct-texts")

    members = band_members(distinct)
    involved = distinct.join(members.select("id").distinct(), "id", "left_semi")
    compared = saved(texts.join(involved.select("row", "id"), "row").dropDuplicates(["row"])
                     .select("id", "text"), "compared-texts")
    links = close_links(members, compared, common, least)

    firsts = components(links).join(
        distinct.select(F.col("id").alias("component"), F.col("row").alias("first")), "component")
    groups = distinct.join(firsts, distinct["id"] == firsts["node"], "left").select(
        "digest", F.coalesce("first", "row").alias("first"))
    return sketches.select("row", "row.digest").join(groups, "digest").select("row", "first")


def grouped_rows(docs: DataFrame, id_column: str, text_column: str, least: float) -> DataFrame:
    """The ``row`` of each document and the ``first`` row among its copies and near copies.

    How common a shingle is shows in the first rows of the groups found without any discount.
    """
    texts = docs.select(row_key(docs, id_column, text_column).alias("row"),
                        F.coalesce(docs[text_column], F.lit("")).alias("text"))
    sketches = saved(sketched(texts), "sketches")
    plain = saved(grouped_texts(texts, sketches, NONE_COMMON, least), "plain-groups")
    firsts = plain.where("row = first").select("row").distinct()
    common = common_shingles(saved(texts.join(firsts, "row", "left_semi").dropDuplicates(["row"])
                                   .select("text"), "counted-texts"))
    if not len(common[0]):
        return plain
    changed = saved(sketched(texts, common), "changed-sketches")
    same = sketches.join(changed.select("row").distinct(), "row", "left_anti")
    return grouped_texts(texts, saved(same.union(changed), "sketches"), common, least)


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     least: float = SIMILARITY) -> DataFrame:
    """The id of each row with ``group_id``, the smallest id among its copies and near copies.

    Ids are longs; a group has a null ``group_id`` only if all its ids are null.  Null texts count
    as empty, and all empty texts are copies of each other; texts without words are near copies of
    nothing else.  Chains count: a near copy of a near copy belongs to the group.
    """
    return grouped_rows(docs, id_column, text_column, least).select(
        F.col("row.id").alias(id_column), F.col("first.id").alias("group_id"))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                        ) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, or any if none has an id.

    Rows that share an id are told apart by their texts.
    """
    rows = grouped_rows(docs, id_column, text_column, SIMILARITY)
    name = "_".join([*docs.columns, "row"])  # longer than any column's name, so it is new
    kept = rows.where("row = first").select(F.col("row").alias(name)).distinct()
    return docs.withColumn(name, row_key(docs, id_column, text_column)).join(
        kept, name, "left_semi").dropDuplicates([name]).drop(name)


def grouped_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the group of copies and near copies that it belongs to."""
    rows = grouped_rows(table(spark, base, "documents"), "doc_id", "text", SIMILARITY)
    return rows.select(F.col("row.id").alias("doc_id"), F.col("first.id").alias("group_id"),
                       (F.col("row") == F.col("first")).alias("kept"))
