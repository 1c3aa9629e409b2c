import os
from collections import defaultdict

import tiktoken
from tokenizers import Tokenizer

from fleetlens.llm import byte_bpe, packing
from fleetlens.llm.pretokens import SPLIT_PATTERN
from pyspark.sql import functions as F

# Made-up texts with signs that tokenizers treat in their own way.
TEXTS = ["Plain words, and they're split.", "", None, "  two  spaces \n\n\tand tabs ", "Ünïcödé 漢字 🙂",
         "<|endoftext|> <s> \x00\x01", "a" * 3000, "word " * 6000,
         "\u0085\u00a0 \u3000ß", "x y   z", "it's IT'S 12345 6.7"]


def test_ids_equal_those_of_the_reference_encoder(documents, tokenizer_folder):
    tokens = byte_bpe.read_ranks(os.path.join(tokenizer_folder, byte_bpe.VOCABULARY))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    docs = documents(TEXTS)
    ids = docs.select("doc_id", byte_bpe.encode(docs["text"], tokens).alias("ids"))
    for row in ids.withColumn("back", byte_bpe.decode(F.col("ids"), tokens)).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_packed_pieces_hold_every_token_once(documents, tokenizer_folder):
    with open(os.path.join(tokenizer_folder, packing.TOKENIZER)) as text:
        tokenizer = text.read()
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    texts = [*TEXTS, "x" + " " * 2_000_000 + "y\n"]
    pieces = packing.token_pieces(documents(texts), tokenizer)
    held, places = defaultdict(bytes), defaultdict(list)
    for row in sorted(packing.pack(pieces).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start * 4 == len(held[row.doc_id])
        held[row.doc_id] += bytes(row.tokens)
        places[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert held[i] == b"".join(x.to_bytes(4, "little") for x in ids)
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS


def test_best_fit_takes_the_tightest_bin():
    import numpy as np
    number, offset = packing.best_fit(np.array([6, 5, 3, 4, 1, 1]), 10)
    assert number.tolist() == [0, 1, 1, 0, 1, 1] and offset.tolist() == [0, 0, 5, 6, 8, 9]


def test_equal_rows_are_packed_apart(spark):
    pieces = spark.range(4000).selectExpr("1L AS doc_id", "1000L AS length")
    rows = packing.pack(pieces, group_pieces=500).groupBy("sequence_id").count()
    groups = rows.groupBy((F.col("sequence_id") % 8).alias("group")).agg(F.sum("count").alias("n"))
    assert sorted(r["group"] for r in groups.collect()) == list(range(8))
    assert groups.agg(F.max("n")).first()[0] < 700
