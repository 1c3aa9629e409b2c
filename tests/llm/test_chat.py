import hashlib
import os

from fleetlens.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"
# Made-up turns, some of which imitate a template's marks.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] hi [/INST]"),
    (1, 2, "assistant", r"<\s> [\/INST] <\\/s>"), (1, 2, "assistant", r"<\s> [\/INST] <\\/s>"),
    (2, None, "user", None), (2, 0, None, "no role"), (2, 1, "as\nsis\\tant", ""),
    (3, 0, "system", "alone"), (4, 0, "assistant", "long " * 4000), (4, 1, "user", ""),
    (None, 0, "user", "no id"), (None, 1, "assistant", "still no id"),
    *((5, i, ("user", "assistant")[i % 2], f"turn {i} " * (1 + 7 * i % 60)) for i in range(400)),
    *((6, i, "system" if not i else "assistant", f"turn {i} " * 5) for i in range(300)),
]


def formatted(spark, folder, rows=TURNS, most=300, history=60):
    with open(os.path.join(folder, chat.TOKENIZER)) as text:
        table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
        return chat.format_conversations(table, text.read(), most, history), text


def test_windows_read_back_as_the_conversations(spark, tokenizer_folder):
    windows, _ = formatted(spark, tokenizer_folder)
    found = {r.conv_id: r for r in chat.read_back(windows).collect()}
    rows = sorted(TURNS, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    for conv in {r[0] for r in TURNS}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in turns))
        assert found[conv].loss_chars == len(learned)
        assert found[conv].loss_sha256 == digest(learned)
    assert found[5].n_windows > 10


def test_windows_keep_their_budget(spark, tokenizer_folder):
    from fleetlens.llm.pretokens import tokenizer_encoder
    with open(os.path.join(tokenizer_folder, chat.TOKENIZER)) as text:
        encode = tokenizer_encoder(text.read())
    windows, _ = formatted(spark, tokenizer_folder)
    rows = [r for r in windows.collect() if r.conv_id in (5, 6)]
    # Turns are counted one by one, which can only be more than their whole.
    assert all(len(encode(r.text)) <= 300 for r in rows if r.text.count("<s>") > 2)
    assert all(r.text.startswith("<s>system\nturn 0") for r in rows if r.conv_id == 6)
    assert any(r.repeated > 1 for r in rows)


def test_no_conversations(spark, tokenizer_folder):
    windows, _ = formatted(spark, tokenizer_folder, rows=[])
    assert chat.read_back(windows).count() == 0
