"""Digests and checksums in the reports of whole tables, against plain computation."""

import hashlib
import os
import re
import zlib

import pytest
import tiktoken
from fleetlens.llm import byte_bpe, packing, passages
from fleetlens.llm.pretokens import SPLIT_PATTERN
from tests.llm.test_passages import plain
from tests.llm.test_tokens import TEXTS
from tokenizers import Tokenizer


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture
def folder(documents, tmp_path):
    """A made-up table of documents; two share a passage."""
    passage = " ".join(f"w{i}" for i in range(30))
    texts = dict(enumerate([*TEXTS, f"a b {passage}", f"{passage}\n c\td "]))
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), texts


def test_digests_of_encoded_documents(spark, folder, tokenizer_folder):
    base, texts = folder
    tokens = byte_bpe.read_ranks(os.path.join(tokenizer_folder, byte_bpe.VOCABULARY))
    encoder = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    rows = byte_bpe.encoded_documents(spark, base).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = encoder.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == digest(",".join(map(str, ids)).encode())
        assert row.decoded_sha256 == digest(text.encode())


def test_checksums_of_packed_documents(spark, folder, tokenizer_folder):
    base, texts = folder
    encoder = Tokenizer.from_file(os.path.join(tokenizer_folder, packing.TOKENIZER))
    encoder.encode_special_tokens = True
    rows = packing.packed_documents(spark, base).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    for row in rows:
        ids = encoder.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [0]
        part = ids[row.start:row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))


def test_digests_of_what_is_left_of_documents(spark, folder):
    base, texts = folder
    left = plain(texts)
    rows = passages.documents_without_repeats(spark, base).collect()
    assert len(rows) == len(texts) and any(r.n_removed for r in rows)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(left[row.doc_id]))
        assert row.kept_sha256 == digest(" ".join(left[row.doc_id]).encode())
