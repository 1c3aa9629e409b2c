"""The stages from raw documents to packed sequences, one after another."""

import random
from collections import defaultdict

import corpus_pipeline
from fleetlens.llm.packing import SEQUENCE_TOKENS, TOKENIZER
from tests.llm.test_classifiers import labelled_texts, prose
from tokenizers import Tokenizer


def test_stages_keep_what_is_good_and_new(spark, tmp_path, tokenizer_folder):
    texts, labels = labelled_texts()
    good = [i for i, right, toxic in labels if right and not toxic]
    draw = random.Random(3)
    # Made-up documents: a copy, a near copy, and one that ends with a passage of an earlier one.
    source = max(good, key=lambda i: len(texts[i]))
    own = prose(draw, 120)
    passage = " ".join(texts[good[0]].split()[:35])
    texts |= {2001: texts[source], 2002: texts[source] + " lo", 2003: f"{own} {passage}"}
    rows = [(i, text, "xx", "made up", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    pieces, sequences = defaultdict(int), defaultdict(int)
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[row.doc_id] += row.length
        sequences[row.sequence_id] += row.length
    assert max(sequences.values()) <= SEQUENCE_TOKENS

    judged = {i for i, _, _ in labels}
    wrong = judged & pieces.keys() ^ set(good)
    assert len(wrong) <= 0.02 * len(judged)
    assert source in pieces and not {2001, 2002} & pieces.keys()

    plain = Tokenizer.from_file(f"{tokenizer_folder}/{TOKENIZER}")
    tokens = lambda text: len(plain.encode(text, add_special_tokens=False).ids) + 1
    assert pieces[source] == tokens(texts[source])
    assert pieces[2003] == tokens(f"{own} ")


def test_stages_return_the_columns_of_documents(spark, documents):
    docs = documents(["some words", None, ""])
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.new_passages):
        assert stage(spark, docs, "").columns == docs.columns
