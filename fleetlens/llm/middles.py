"""Documents rearranged so that a model learns to fill in their middle.

A document is cut at two places between lines, and its middle is moved to the end.  An indexable
skip list over the lines finds where a line begins: each lane skips over several entries of the
lane below, and every entry holds how many lines and how many characters it spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Shares of documents, in percent, that are rearranged, and of those that begin with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 100, 50
SEED = 7
#: Entries of a lane that one entry of the next lane spans.
SKIPPED = 8


class Lines:
    """A skip list over the lines of a text; a line ends with its line feed.

    ``lanes`` go from the express lane with the widest entries down to the single lines.  An
    entry is its width in lines and its width in code points.
    """

    def __init__(self, text: str):
        widths = [len(line) + 1 for line in text.split("\n")]
        widths[-1] -= 1
        if not widths[-1]:
            widths.pop()
        lane = [(1, width) for width in widths]
        self.n, self.lanes = len(lane), [lane]
        while len(lane) > SKIPPED:
            lane = [tuple(map(sum, zip(*lane[i:i + SKIPPED]))) for i in range(0, len(lane), SKIPPED)]
            self.lanes.insert(0, lane)

    def begin(self, rank: int) -> int:
        """Code points before line ``rank``, counted from 0; all of them for ``rank`` = n."""
        place = points = 0
        for lane in self.lanes:
            place *= SKIPPED
            while place < len(lane) and lane[place][0] <= rank:
                rank -= lane[place][0]
                points += lane[place][1]
                place += 1
        return points


def rearranged(text: str, one: int, other: int, suffix_first: bool) -> tuple[str, int, int, int]:
    """The new text, its number of lines, and the lengths of its prefix and middle."""
    lines = Lines(text)
    low, high = sorted((one % (lines.n + 1), other % (lines.n + 1)))
    start, end = lines.begin(low), lines.begin(high)
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    parts = ((SUFFIX, suffix, PREFIX, prefix) if suffix_first else (PREFIX, prefix, SUFFIX, suffix))
    return "".join([*parts, MIDDLE, middle]), lines.n, start, end - start


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   seed: int = SEED, rearranged_percent: int = REARRANGED_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Each row's id with its new ``output``, its ``form``, lines ``n`` and lengths of the parts.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``.  Empty
    texts stay plain, as do texts that hold a marker already, so every output can be undone.  Null
    texts count as empty.  Cuts and forms follow from the id alone: rows that share one are cut
    by the same numbers, and a null id counts as empty text.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_column].cast("string"),
                                                          F.lit(""))), 256)
    number = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (number(2) % 100 >= rearranged_percent)
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise(
        "psm")

    @F.arrow_udf("output string, n long, prefix_chars long, middle_chars long")
    def arrange(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, ones, others, forms in batches:
            rows = []
            for text, one, other, form in zip(texts, ones, others, forms):
                text, form = text.as_py(), form.as_py()
                if form == "plain":
                    n = text.count("\n") + (text != "" and not text.endswith("\n"))
                    rows.append((text, n, None, None))
                else:
                    rows.append(rearranged(text, one.as_py(), other.as_py(), form == "spm"))
            output, *numbers = zip(*rows) if rows else ((),) * 4
            yield pa.StructArray.from_arrays(
                [pa.array(output, pa.string()), *(pa.array(x, pa.int64()) for x in numbers)],
                names=["output", "n", "prefix_chars", "middle_chars"])

    rows = docs.select(docs[id_column].alias(id_column), form.alias("form"),
                       arrange(text, number(0), number(1), form).alias("new"))
    return rows.select(id_column, "form", "new.*")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda k: F.get(parts, F.lit(k))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(
        form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Form, cuts and digests of every document, and of the text rebuilt from its output."""
    rows = fill_in_middle(table(spark, base, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias(
                           "restored_sha256"))
