import random
import re

from fleetlens.llm.passages import drop_repeated_passages


def plain(texts):
    """What is left of each text, judged window by window."""
    seen, cover, split = {}, {}, {}
    for i in sorted(texts):
        split[i] = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        for at in range(len(split[i]) - 19):
            window = tuple(split[i][at:at + 20])
            if window in seen:
                cover.setdefault(i, set()).update(range(at, at + 20))
            seen.setdefault(window, i)
    return {i: [w for k, w in enumerate(split[i]) if k not in cover.get(i, ())] for i in texts}


def test_same_words_stay_as_window_by_window(documents):
    draw = random.Random(4)
    word = lambda: draw.choice(["é", "a", "bb", "c,", "d d"]) + str(draw.randrange(40))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 60)]
    texts = {}
    for i in range(60):
        parts = [[word() for _ in range(draw.randrange(60))], draw.choice(passages),
                 [word() for _ in range(draw.randrange(30))], draw.choice(passages)]
        texts[i * 3] = draw.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)
    texts |= {1: None, 2: "", 4: "x " * 50, 5: " ".join(passages[3]) + "\n", 7: texts[0]}
    texts[8] = " ".join(word() for _ in range(20_000))
    left = drop_repeated_passages(documents(texts))
    assert {"score", "id"} <= set(left.columns)
    expected = plain(texts)
    for row in left.collect():
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text) == expected[row.doc_id], row.doc_id
        assert row.n_words - row.n_removed == len(expected[row.doc_id])


def test_a_document_without_an_id_comes_first(documents):
    passage = " ".join(f"w{i}" for i in range(25))  # made up
    rows = drop_repeated_passages(documents({1: passage, None: f"{passage} x"})).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {None: 0, 1: 25}


def test_no_documents(documents):
    assert drop_repeated_passages(documents(["a"]).limit(0)).count() == 0
