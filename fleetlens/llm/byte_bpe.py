"""Byte-level BPE encoding and decoding through a sentencepiece model made from the ranks.

Each byte of a token stands as one character, so the vocabulary becomes ordinary pieces.  A
piece scores its negative rank: sentencepiece joins the best-scoring pair first, which is the
pair of lowest rank.  The text isn't normalised.  Encoding works on each match of the split
pattern separately; decoding looks the bytes of each id up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.pretokens import SPLIT_PATTERN, TextEncoder, list_array
from fleetlens.llm.storage import table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Bytes are written as the characters from here on, none of which is white space.
FIRST_CHARACTER = 0x100
_AS_CHARACTERS = {b: chr(FIRST_CHARACTER + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank from a file of lines ``base64 rank``, with ranks from 0 on."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the positions in ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, token in enumerate(tokens):
        piece = model.pieces.add()
        piece.piece = token.decode("latin-1").translate(_AS_CHARACTERS)
        piece.score = -float(rank)
    unknown = model.pieces.add()
    unknown.piece, unknown.score, unknown.type = "<unk>", 0.0, pb.ModelProto.SentencePiece.UNKNOWN
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    spec = model.normalizer_spec
    spec.name = "identity"
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return model.SerializeToString()


def part_encoder(tokens: list[bytes]):
    """A function that gives the ids of one text part."""
    import regex
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
    matches = regex.compile(SPLIT_PATTERN).findall
    rank = {token: i for i, token in enumerate(tokens)}

    def encode(part: str) -> list[int]:
        ids: list[int] = []
        for match in matches(part):
            data = match.encode()
            known = rank.get(data)
            if known is None:
                ids += processor.encode(data.decode("latin-1").translate(_AS_CHARACTERS))
            else:
                ids.append(known)
        return ids

    return encode


def encode(text: Column, tokens: list[bytes]) -> Column:
    """Token ids of each whole text as ``array<int>``; a null text has no ids."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(part_encoder(tokens))
        for texts in batches:
            yield list_array([encoder(t.as_py() or "") for t in texts], pa.int32())

    return ids_of(text)


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that the ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        length = np.array([len(t) for t in tokens], np.int64)
        begin = np.concatenate([[0], np.cumsum(length)])
        data = np.frombuffer(b"".join(tokens), np.uint8)
        for rows in batches:
            out = []
            for row in rows:
                token = np.asarray(row.values) if row.is_valid else np.zeros(0, np.int64)
                size = length[token]
                at = np.repeat(begin[token] - np.cumsum(size) + size, size)
                out.append(data[at + np.arange(len(at))].tobytes())
            yield pa.array(out, pa.binary())

    return bytes_of(ids)


def encoded_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Encode and decode every document; report lengths and digests of ids and bytes.

    ``folder`` holds the vocabulary and is ``$TOKENIZER_DIR`` by default.  A null text counts
    as empty: no ids and no bytes.
    """
    tokens = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = table(spark, base, "documents")
    ids = docs.select("doc_id", encode(docs["text"], tokens).alias("ids"))
    return ids.withColumn("decoded", decode(F.col("ids"), tokens)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
