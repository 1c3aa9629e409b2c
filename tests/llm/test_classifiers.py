import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.llm import line_labels, quality, toxicity
from fleetlens.llm.boosting import fit_trees
from fleetlens.llm.labelled import fold, report


def prose(draw, n):
    text = " ".join("".join(draw.choice(["ka", "lo", "mi", "ten", "ra"]) for _ in range(
        draw.randrange(1, 4))) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    return text


def labelled_texts():
    """Made-up prose; poor texts shout or repeat signs, harmful ones hold two rare words."""
    draw, texts, labels = random.Random(9), {}, []
    for i in range(600):
        text, poor, toxic = prose(draw, draw.randrange(40, 200)), i % 4 == 0, i % 5 == 0
        if poor:
            text = re.sub(r"(\w+)", r"\1###" if i % 8 else r"\1!!", text).upper()
        if toxic:
            words = text.split(" ")
            for at in range(0, len(words), 30):
                words.insert(at, draw.choice(["Grumbold,", "snarfing", "snarfed!"]))
            text = " ".join(words)
        texts[i] = text
        labels.append((i, int(not poor), int(toxic)))
    return texts | {1000: None, 1001: "", 1002: "word " * 40_000}, labels


def scores(spark, documents, score, name, folds, held_out):
    texts, labels = labelled_texts()
    docs = documents(texts)
    table = spark.createDataFrame([*labels, (5000, None, None)],
                                  "doc_id long, quality int, toxic int")
    rows = report(docs, score(docs, table), folds, held_out).join(table, "doc_id", "left").collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r[name] is not None]
    assert len(held) > 100
    return np.mean([r.predicted == r[name] for r in held])


def test_quality_of_held_out_documents(spark, documents):
    assert scores(spark, documents, quality.quality, "quality", 4, 2) > 0.97


def test_toxicity_of_held_out_documents(spark, documents):
    assert scores(spark, documents, toxicity.toxicity, "toxic", 3, 1) > 0.97


def test_without_labels_scores_are_even(spark, documents):
    docs = documents(["some text", None])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (quality.quality, toxicity.toxicity):
        assert [round(r[0], 6) for r in docs.select(score(docs, none)).collect()] == [0.5, 0.5]


def test_folds_follow_the_id_text(spark):
    import zlib
    ids = spark.range(50).select("id", fold(F.col("id"), 4).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 4 for r in ids)


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).uniform(size=(2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(int)
    trees = fit_trees(x[:1000], y[:1000])
    assert ((trees.predict(x[1000:]) > 0.5) == y[1000:]).mean() > 0.97


def test_trees_predict_what_a_walk_from_the_root_finds():
    draw = np.random.default_rng(4)
    x = draw.uniform(size=(5000, 4)).round(2)  # many values equal a threshold
    trees = fit_trees(x, (x.sum(axis=1) > 2).astype(int), trees=7, depth=3)
    for row, found in list(zip(x, trees.predict(x)))[::97]:
        total = trees.base
        for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        assert abs(found - 1 / (1 + np.exp(-total))) < 1e-12


def test_statistics_equal_plain_ones():
    texts = ["", " \n ", "One two two, THREE!\nx 1\nx 1\n\n# é漢 é漢 end.", "word " * 50,
             *(t for t in list(labelled_texts()[0].values())[:40])]
    for text, found in zip(texts, quality.statistics(pa.array(texts))):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        n, size = max(len(words), 1), max(len(text), 1)
        filled = [x for x in lines if x.strip(" \t\v\f\r")]
        kinds = ("[A-Z]", "[0-9]", r"[#*$%&|<>]", "!", "[.,;:?]")
        assert np.allclose(found, [
            np.log1p(len(words)), np.log1p(len(lines)), len(words) / len(lines),
            sum(map(len, words)) / n, sum(len(w) <= 3 for w in words) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, (len(words) - len(set(words))) / n,
            (len(filled) - len(set(filled))) / len(lines),
            *(len(re.findall(kind, text)) / size for kind in kinds)]), text


def test_decoded_labels_are_the_best_ones():
    draw = np.random.default_rng(2)
    field = line_labels.LineField(draw.normal(size=(3, 2)), draw.normal(size=(2, 2)))
    size = np.array([4, 0, 1, 7, 2, 7])
    x = draw.normal(size=(size.sum(), 3))
    found = np.split(field.best_labels(x, size), np.cumsum(size)[:-1])
    for rows, labels in zip(np.split(x, np.cumsum(size)[:-1]), found):
        def total(way):
            return (sum(rows[i] @ field.emit[:, k] for i, k in enumerate(way))
                    + sum(field.move[a, b] for a, b in zip(way, way[1:])))
        best = max(itertools.product((0, 1), repeat=len(rows)), key=total)
        assert tuple(labels) == best


def test_counts_equal_plain_ones(spark, documents):
    texts, labels = labelled_texts()
    texts |= {2000: "a b c a b c\n\n x \n x \nx\n| $ x", 2001: "\n", 2002: "é é é é\té é é"}
    docs = documents(texts)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    field = line_labels.learned_field(docs, table)
    for row in line_labels.judge(docs, field).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)
        if row.doc_id < 600 and row.doc_id % 4 and not row.base_failed:
            assert row.kept
