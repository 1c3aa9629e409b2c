"""Conversations formatted for training, in windows of bounded length.

Prefix sums of the turns' tokens cut each conversation into spans of whole turns.  A window
holds the system turn, some history before its span, and the span.  Only what assistants say in
the span is learned from; history was learned from where it was new.

Turns are first put in order over the whole table, so a very long conversation lies in many
parts and is summed, cut and joined like any other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.pretokens import token_count
from fleetlens.llm.storage import saved

TOKENIZER = "byte_bpe_50k.json"
WINDOW_TOKENS, HISTORY_TOKENS = 2048, 512

#: A turn reads ``<s>role``, a line feed, the text, ``</s>``.
OPEN, CLOSE = "<s>", "</s>"
#: After its first character each of these gets a backslash inside a text; so does what already
#: looks like that, which makes the way back exact.  [INST] is a mark of related templates.
_CONTROL = r"(?=/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescaped(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*){_CONTROL}", r"\1\2", text)


def ordered_turns(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Rendered turns with ``place``, which grows along conversations and their turns.

    ``part`` counts the sorted pieces of the table; ``head`` are the characters before the text.
    """
    role = F.coalesce("role", F.lit(""))
    name = escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"),
                             F.lit("\\n")))
    text = F.coalesce("text", F.lit(""))
    order = ["conv", "turn", "role", "text"]
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv"), "turn",
                                 role.alias("role"), text.alias("text"))
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv", "role", F.monotonically_increasing_id().alias("place"),
        F.concat(F.lit(OPEN), name, F.lit("\n"), escaped(F.col("text")), F.lit(CLOSE))
        .alias("rendered"), (F.length(name) + len(OPEN) + 1).alias("head"))
    return saved(turns.withColumn("tokens", token_count(F.col("rendered"), tokenizer))
                 .withColumn("part", F.shiftright("place", 33)), "turns")


def with_sums(turns: DataFrame) -> DataFrame:
    """Add ``before``, the tokens before each turn, and the conversation's ``system`` turn.

    A conversation is summed within each part.  What earlier parts hold of it is added for the
    conversations that reach over a part's end; there is at most one for each part.  A system
    turn that opens its conversation isn't counted and has no row of its own.
    """
    within = Window.partitionBy("conv", "part").orderBy("place")
    opening = F.when(F.col("role") == "system", F.struct("rendered", "tokens", "role", "head"))
    totals = turns.groupBy("conv", "part").agg(
        F.sum("tokens").alias("tokens"), F.min_by(opening, "place").alias("system"))
    by_part = Window.partitionBy("conv").orderBy("part")
    carried = totals.select(
        "conv", "part", F.row_number().over(by_part).alias("n"),
        F.sum("tokens").over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("system").over(by_part).alias("opening")).where("n > 1").drop("n")
    local = turns.select(
        "*", F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.first(opening).over(within).alias("own"), F.row_number().over(within).alias("n"))
    both = local.alias("t").join(
        F.broadcast(carried.alias("c")),
        F.col("t.conv").eqNullSafe(F.col("c.conv")) & (F.col("t.part") == F.col("c.part")), "left")
    continued = F.col("earlier").isNotNull()
    system = F.when(continued, F.col("opening")).otherwise(F.col("own"))
    return both.select(
        "t.conv", "place", "role", "rendered", "head", "tokens", system.alias("system"),
        (F.col("upto") - F.col("tokens") + F.coalesce("earlier", F.lit(0))
         - F.coalesce(system["tokens"], F.lit(0))).alias("before"),
        (~continued & (F.col("n") == 1)).alias("opens"))


def format_conversations(conversations: DataFrame, tokenizer: str, most: int = WINDOW_TOKENS,
                         history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of at most ``most`` tokens: ``conv_id``, ``window``, ``text`` and ``loss``.

    ``tokenizer`` is a tokenizer's JSON text.  ``loss`` lists the characters to learn from as
    ``start`` and ``end``; ``repeated`` is the number of turns at the start that earlier windows
    have already.  Windows are numbered in order, with gaps.  A window is longer only where one
    turn and the system turn leave no choice; then it has no history.

    Turns are ordered by ``turn`` (null first), then by role and text.  Repeated rows are turns
    of their own.  A null role or text is empty, and null conversation ids are one conversation.
    """
    turns = with_sums(ordered_turns(conversations, tokenizer))
    system_only = turns.where(F.col("opens") & (F.col("role") == "system"))
    room = F.greatest(most - history - F.coalesce(F.col("system.tokens"), F.lit(0)), F.lit(1))
    cell = F.floor(F.col("before") / room)
    over = F.floor((F.col("before") + F.col("tokens") - 1) / room) > cell
    # A turn over the end of a cell is a span of its own, so no span exceeds the room.
    turns = saved(turns.where(~F.col("opens") | (F.col("role") != "system")).withColumn(
        "window", 2 * cell + over.cast("long")), "summed-turns")
    turn = F.struct("place", "rendered", "head", "role")
    own = turns.select("conv", "window", F.struct(turn.alias("turn"), F.lit(False).alias("old"))
                       .alias("item"))

    spans = turns.groupBy("conv", "window").agg(
        F.min("before").alias("start"), F.sum("tokens").alias("size"),
        F.first("system.tokens").alias("system_tokens"))
    spans = spans.where(F.col("size") + F.coalesce("system_tokens", F.lit(0)) + history <= most)
    near = F.floor(F.col("before") / history)
    old = turns.withColumn("near", F.explode(F.array(near, near + 1))).alias("t").join(
        spans.withColumn("near", F.floor(F.col("start") / history)).alias("s"),
        F.col("t.conv").eqNullSafe(F.col("s.conv")) & (F.col("t.near") == F.col("s.near"))
        & (F.col("before") + F.col("tokens") <= F.col("start"))
        & (F.col("start") - F.col("before") <= history))
    old = old.select("t.conv", "s.window", F.struct(turn.alias("turn"), F.lit(True).alias("old"))
                     .alias("item"))

    # A system turn is new in the first window; alone, it is a window.
    systems = turns.groupBy("conv", "window").agg(F.first("system").alias("system"),
                                                  F.min("before").alias("start"))
    systems = systems.where("system is not null").select("conv", "window", _system_item(
        F.col("system"), F.col("start") > 0))
    alone = system_only.join(turns.where("before = 0").select(F.col("conv").alias("other")),
                             F.col("conv").eqNullSafe(F.col("other")), "left_anti")
    alone = alone.select("conv", F.lit(0).cast("long").alias("window"),
                         _system_item(F.col("system"), F.lit(False)))
    windows = own.union(old).union(systems).union(alone).groupBy("conv", "window").agg(
        F.sort_array(F.collect_list("item")).alias("items"))

    size = F.transform("items", lambda x: F.length(x["turn"]["rendered"]))
    learned = F.transform("items", lambda x, i: F.when(
        ~x["old"] & (x["turn"]["role"] == "assistant"), F.struct(
            (F.aggregate(F.slice("size", 1, i), F.lit(0), lambda a, b: a + b)
             + x["turn"]["head"]).alias("start"),
            (F.aggregate(F.slice("size", 1, i + 1), F.lit(0), lambda a, b: a + b)
             - len(CLOSE)).alias("end"))))
    return windows.withColumn("size", size).select(
        F.col("conv").alias("conv_id"), "window",
        F.array_join(F.transform("items", lambda x: x["turn"]["rendered"]), "").alias("text"),
        F.filter(learned, lambda x: x.isNotNull()).alias("loss"),
        F.size(F.filter("items", lambda x: x["old"])).alias("repeated"))


def _system_item(system: Column, old: Column) -> Column:
    """A system turn as a window's first item."""
    turn = F.struct(F.lit(-1).cast("long").alias("place"), system["rendered"].alias("rendered"),
                    system["head"].alias("head"), system["role"].alias("role"))
    return F.struct(turn.alias("turn"), old.alias("old")).alias("item")


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, from its formatted windows alone.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn that is new in its
    window; ``loss_sha256`` covers the text to learn from.  Windows are streamed in order, so
    a conversation of any length takes the memory of one window.
    """
    turn = re.compile(f"{OPEN}(.*?)\n(.*?){CLOSE}", re.DOTALL)
    role_of = lambda name: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1],
                                  unescaped(name))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                 "formatted_chars", "n_windows"]
        done: list[tuple] = []
        conv, state = None, None

        def finish() -> None:
            if state:
                done.append((conv, state[0], state[1].hexdigest(), state[2],
                             state[3].hexdigest(), state[4], state[5]))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(),
                     pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    finish()
                    conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                text = row["text"]
                for role, said in turn.findall(text)[row["repeated"]:]:
                    state[0] += 1
                    state[1].update(f"{role_of(role)}\n{unescaped(said)}\n".encode())
                for span in row["loss"]:
                    learned = unescaped(text[span["start"]:span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
                state[5] += 1
            if done:
                yield batch_of(done)
                done.clear()
        finish()
        if done:
            yield batch_of(done)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                "loss_sha256 string, formatted_chars long, n_windows long")


def formatted_digests(conversations: DataFrame, folder: str | None = None) -> DataFrame:
    """Format all conversations and report what their windows hold.

    ``folder`` holds the tokenizer and is ``$TOKENIZER_DIR`` by default.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)) as text:
        return read_back(format_conversations(conversations, text.read()))
