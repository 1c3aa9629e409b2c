import hashlib
import random
import re

from pyspark.sql import functions as F

from fleetlens.llm.middles import Lines, fill_in_middle, rearranged_documents, restored


def plain_form(doc_id, text, spm=50):
    """Cut by slicing a list of lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(lines)
    if not text or re.search("<[PSM]>", text):
        return text or "", n, "plain", None, None
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    form = "spm" if h[3] % 100 < spm else "psm"
    output = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
    return output, n, form, len(p), len(m)


def made_up_texts():
    draw = random.Random(5)
    texts = ["".join(draw.choice(["é", "a b", "\n", "\n\n", "😀", "<", "S>", "\r", "\t"])
                     for _ in range(draw.randrange(60))) for _ in range(150)]
    return [*texts, None, "", "\n", "no line feed", "<P> stands here", "<M>", "x\n" * 30_000,
            "long " * 50_000, "\x00\n \x85 line"]


def test_cuts_equal_plain_ones(spark, documents):
    texts = made_up_texts()
    rows = fill_in_middle(documents(texts)).withColumn(
        "restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.output, r.n, r.form, r.prefix_chars, r.middle_chars) == plain_form(
            r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb"), (None, None)],
                                 "doc_id long, text string")
    rows = fill_in_middle(docs).collect()
    assert sorted(r.output for r in rows) == sorted(
        plain_form(i, t)[0] for i, t in [(1, "a\nb\nc")] * 2 + [(None, "a\nb"), (None, None)])
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in fill_in_middle(docs, rearranged_percent=0).collect()} == {"plain"}


def test_beginnings_of_lines():
    text = "".join("x" * (i * 7 % 11) + "\n" for i in range(1000)) + "end"
    lines, place = Lines(text), 0
    assert lines.n == 1001 and len(lines.lanes) > 3
    for rank, line in enumerate(text.splitlines(keepends=True)):
        assert lines.begin(rank) == place
        place += len(line)
    assert lines.begin(1001) == len(text)


def test_digests(spark, documents, tmp_path):
    texts = made_up_texts()
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in rearranged_documents(spark, str(tmp_path)).collect():
        assert r.output_sha256 == digest(plain_form(r.doc_id, texts[r.doc_id])[0])
        assert r.restored_sha256 == digest(texts[r.doc_id] or "")
