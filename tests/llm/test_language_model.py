import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import language_model
from fleetlens.llm.language_model import (LEVEL_COUNT, filter_part, levels_in, log_probabilities,
                                          scored_documents)
from fleetlens.llm.words import mix


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "</end>"]


def plain_scores(texts, learned):
    """Scores from exact counts in dictionaries."""
    words, pairs = Counter(), Counter()
    for i in learned:
        t = tokens(texts[i])
        words.update(t)
        pairs.update(zip(["</end>", *t], t))
    total, out = sum(words.values()), {}
    whole = total + 0.1 * (len(words) + 1)
    for i, text in texts.items():
        t = tokens(text)
        alone = [(words[w] + 0.1) / whole for w in t]
        both = [(pairs[a, b] + 20 * p) / (words[a] + 20) for a, b, p in zip(["</end>", *t], t, alone)]
        out[i] = (len(t), sum(words[w] > 0 for w in t), total,
                  math.fsum(map(math.log10, alone)), math.fsum(map(math.log10, both)))
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    vocabulary = ["w%x" % int(draw.paretovariate(0.7)) for _ in range(3000)]
    texts = {i: " ".join(draw.choices(vocabulary, k=draw.randrange(90))) for i in range(400)}
    return texts | {500: None, 501: "", 502: " \n\t ", 503: "É é ÀB ab AB ab", 504: "w1 " * 60_000}


def check(found, texts):
    want = plain_scores(texts, [i for i in texts if i % 5])
    rows = {r.doc_id: r for r in found.collect()}
    assert rows.keys() == texts.keys()
    for i, (n, known, total, base, score) in want.items():
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert r.score == pytest.approx(score, abs=0.1 * n)  # counts are rounded to levels
    return {i: r.score for i, r in rows.items()}


def test_scores_equal_plain_ones_whatever_way_they_are_made(spark, documents, texts, monkeypatch):
    docs = documents(texts)
    whole = check(log_probabilities(docs, "doc_id % 5 > 0"), texts)
    monkeypatch.setattr(language_model, "PART_CHARACTERS", 1 << 16)
    monkeypatch.setattr(language_model, "GATHERED_WORDS", 1000)
    check(log_probabilities(docs, "doc_id % 5 > 0", common_words=50), texts)
    sent = check(log_probabilities(docs, "doc_id % 5 > 0", common_words=0), texts)
    asked = check(log_probabilities(docs, "doc_id % 5 > 0", broadcast_bytes=0), texts)
    assert asked == pytest.approx(sent, abs=1e-9)
    assert sum(whole.values()) == pytest.approx(sum(sent.values()), rel=0.01)


def test_nothing_learned_and_no_documents(spark, documents):
    rows = log_probabilities(documents(["some text", None]), "false").collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 2
    assert log_probabilities(documents([]), "true").count() == 0


def test_levels_of_a_filter():
    keys = mix(np.arange(50_000, dtype=np.uint64))
    counts = np.random.default_rng(1).zipf(1.5, 50_000).clip(max=10**9).astype(np.uint64)
    words = filter_part(keys, counts)
    start = np.array([0, len(words)])
    got = LEVEL_COUNT[levels_in(words, start, 0, keys)]
    assert (got >= counts / 1.5).all() and (got <= counts * 1.5).mean() > 0.97
    missing = levels_in(words, start, 0, mix(np.arange(100_000, 200_000, dtype=np.uint64)))
    assert (missing > 0).mean() < 0.03


def test_held_out_documents(spark, documents, texts, tmp_path):
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    want = plain_scores(texts, [i for i in texts if not held[i]])
    for r in scored_documents(spark, str(tmp_path)).collect():
        assert r.held_out == held[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]


def test_a_pack_asks_once_for_each_word_and_pair():
    texts = ["a b " * 200_000, None, "a b", "c É"] * 2  # more than one slice
    batch = pa.record_batch({"id": range(8), "text": texts, "pack": [5] * 6 + [3] * 2})
    rows = pa.Table.from_batches(language_model.packed_texts(iter([batch])))
    assert rows["pack"].to_pylist() == [5, 3]
    assert sum(len(x.as_py()) for x in rows["texts"]) < sum(len(x or "") for x in texts) / 2
    slices = list(language_model.pack_slices(rows))
    assert len(slices) > 2 and [i.as_py() for ids, _, _ in slices for i in ids] == list(range(8))
    # a, b, c, É and the end; the pairs a b, b a, c É, and those with an end on one or both sides.
    assert len(language_model.pack_keys(rows)) == 5 + 3 + 5


def test_workers_hold_no_large_filter():
    """Six workers have room for about 200 MB each, which a filter mustn't use up."""
    assert 6 * language_model.BROADCAST_BYTES <= 100 << 20
