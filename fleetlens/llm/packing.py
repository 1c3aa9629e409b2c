"""Pack tokenised documents into sequences of bounded length by best fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from fleetlens.llm.pretokens import tokenizer_encoder
from fleetlens.llm.storage import saved, table

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Pieces packed together.  With so many, best fit leaves hardly any room unused.
GROUP_PIECES = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text", most: int = SEQUENCE_TOKENS,
                 end: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise each text, add the end id, and cut what is longer than ``most`` tokens.

    ``tokenizer`` is the tokenizer's JSON text.  Returns the id with ``piece`` (from 0),
    ``start`` (tokens before it), ``length`` and ``tokens`` (little-endian unsigned 32-bit
    ids).  All pieces of a cut text but the first are full.  Null texts count as empty and
    consist of the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(tokenizer)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                some = batch.slice(low, 1000)
                row, piece, start, length, tokens = [], [], [], [], []
                for i, text in enumerate(some.column(1)):
                    ids = np.append(encoder(text.as_py() or ""), np.int32(end)).astype("<u4")
                    bounds = [0, *range(len(ids) % most or most, len(ids) + 1, most)]
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:] if len(ids) > most
                                                   else [len(ids)])):
                        row.append(i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        tokens.append(ids[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(tokens, pa.binary())],
                    names=["id", "piece", "start", "length", "tokens"])

    columns = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = StructType([
        StructField("id", columns.schema["id"].dataType), StructField("piece", IntegerType()),
        StructField("start", LongType()), StructField("length", LongType()),
        StructField("tokens", BinaryType())])
    return columns.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


class OpenBins:
    """A segment tree over remaining capacities that counts the open bins of each.

    Leaf ``r`` holds the bins with room for exactly ``r`` tokens and each inner node the sum
    below it, so the tightest bin for a document is found in logarithmic time.
    """

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, number: int, room: int) -> None:
        self.bins[room].append(number)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the bin with the least room for ``length`` tokens: its number and room."""
        count, node = self.count, length + self.leaves
        while not count[node]:
            while node & 1:  # a right child: what is right of it lies under an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.bins[room].pop(), room


def best_fit(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there, longest first into the tightest bin."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, bins = OpenBins(most), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_bins.take(length)
        if found is None:
            found, bins = (bins, most), bins + 1
        number[i], offset[i] = found[0], most - found[1]
        if found[1] > length:
            open_bins.put(found[0], found[1] - length)
    return number, offset


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
         ) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``most`` tokens.

    Rows are dealt at random into groups of about ``group_pieces``, equal rows as well; each group
    is packed by itself, so the work spreads and no task grows with the input.
    """
    pieces = saved(pieces, "pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def place(table: pa.Table) -> pa.Table:
        number, offset = best_fit(table.column("length").to_numpy(), most)
        group = table.column("packing_group").to_numpy().astype(np.int64)
        return (table.drop_columns(["packing_group"])
                .append_column("sequence_id", pa.array(number * groups + group))
                .append_column("offset", pa.array(offset)))

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("int")
    return pieces.withColumn("packing_group", group).groupBy("packing_group").applyInArrow(
        place, schema)


def packed(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Pack documents; each piece with its place and a checksum of its tokens.

    ``folder`` holds the tokenizer and is ``$TOKENIZER_DIR`` by default.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)) as text:
        pieces = token_pieces(docs, text.read())
    return pack(pieces.select("doc_id", "piece", "start", "length",
                              F.crc32("tokens").alias("ids_crc32")))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack every document into as few sequences of at most 2,048 tokens as possible."""
    return packed(table(spark, base, "documents"))
