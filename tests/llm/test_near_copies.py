import random
from collections import Counter

import numpy as np
import pyarrow as pa

from fleetlens.llm import near_copies
from fleetlens.llm.near_copies import near_copy_groups, without_near_copies


def words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(3000)}" for _ in range(n)]


def edited(base, seed, edits):
    draw, out = random.Random(seed), list(base)
    for at in draw.sample(range(len(out)), edits):
        out[at] = f"e{draw.randrange(10**6)}"
    return out


def shingle_counts(text):
    w = text.split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def plain_groups(texts):
    """Groups by comparing all pairs; shingles are counted over one document of each group that
    is found without weights."""
    held = {i: shingle_counts(t or "") for i, t in texts.items()}
    firsts = set(groups_of_pairs(texts, held, Counter(), 1).values())
    share = Counter(s for i in firsts for s in held[i])
    return groups_of_pairs(texts, held, share, len(firsts))


def connected(nodes, links):
    """The smallest node that each one is connected to."""
    group = {i: i for i in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def groups_of_pairs(texts, held, share, documents):
    def weight(s):
        part = share[s] / documents
        if share[s] < 2 or part < near_copies.COMMON_SHARE:
            return 1
        return (1 + np.log(1 / part)) / (1 + np.log(1 / near_copies.COMMON_SHARE))
    group = {i: i for i in texts}
    def find(i):
        while group[i] != i:
            i = group[i]
        return i
    for a in texts:
        for b in texts:
            if a < b:
                x, y = held[a], held[b]
                low = sum(weight(s) * min(x[s], y[s]) for s in x.keys() & y.keys())
                high = sum(weight(s) * max(x[s], y[s]) for s in x.keys() | y.keys())
                if (texts[a] or "") == (texts[b] or "") or high and low >= 0.8 * high:
                    a_root, b_root = sorted((find(a), find(b)))
                    group[b_root] = a_root
    return {i: find(i) for i in texts}


def test_groups_equal_those_of_all_pairs(documents):
    texts = {}
    for base in range(12):
        original = words(base, 150)
        for copy in range(5):
            texts[len(texts)] = " ".join(edited(original, 100 * base + copy, copy))
    texts |= {900: None, 901: "", 902: "short text", 903: "short text", 904: " \n ",
              905: " ".join(words(77, 30_000)), 906: texts[3]}
    groups = near_copy_groups(documents(texts)).toPandas()
    assert dict(zip(groups.doc_id, groups.group_id)) == plain_groups(texts)


def test_a_large_group_is_connected(documents):
    original = words(1, 120)
    texts = {i: " ".join(edited(original, i, 2)) for i in range(200)}
    texts |= {1000 + i: " ".join(words(5000 + i, 100)) for i in range(20)}
    groups = near_copy_groups(documents(texts)).toPandas()
    assert dict(zip(groups.doc_id, groups.group_id)) == plain_groups(texts)


def test_tiles_of_a_group_meet(documents, monkeypatch):
    """Chains of similar texts that all share passages with the first one."""
    monkeypatch.setattr(near_copies, "TILE_WEIGHT", 2000)
    original, texts = words(1, 120), {}
    for chain in range(8):
        changed = original
        for step in range(10):
            changed = edited(changed, 10 * chain + step, 1)
            texts[len(texts)] = " ".join(changed)
    groups = near_copy_groups(documents(texts)).toPandas()
    assert dict(zip(groups.doc_id, groups.group_id)) == plain_groups(texts)


def test_links_within_a_tile_connect_all_similar_documents():
    draw, texts = np.random.default_rng(4), {}
    for base in range(6):
        for _ in range(15):
            some = np.sort(draw.choice(1000, 60, replace=False)) if not _ % 5 else some
            texts[len(texts)] = np.sort(np.unique(np.append(some[3:], draw.integers(0, 1000, 3))))
    rows = pa.table({"id": list(texts), "component": list(texts),
                     "shingles": pa.array([x.tolist() for x in texts.values()]),
                     "weights": pa.array([(1.0 + x % 3).tolist() for x in texts.values()])})
    found = near_copies.tile_links(rows, 0.7).to_pylist()
    alike = {(i, j) for i in texts for j in texts if i < j
             and (1.0 + np.intersect1d(texts[i], texts[j]) % 3).sum()
             >= 0.7 * (1.0 + np.union1d(texts[i], texts[j]) % 3).sum()}
    assert {(min(r.values()), max(r.values())) for r in found} <= alike
    assert connected(texts, [tuple(r.values()) for r in found]) == connected(texts, alike)
    assert len(found) == len(texts) - len(set(connected(texts, alike).values()))


def test_kept_documents_have_all_columns(documents):
    docs = documents(["a b c d e f", "a b c d e f", None, "other words stand here now"])
    kept = without_near_copies(docs)
    assert set(kept.columns) == set(docs.columns)
    assert {r.doc_id for r in kept.collect()} == {0, 2, 3}
    assert without_near_copies(docs.limit(0)).count() == 0


def test_picks_agree_as_often_as_sets_are_alike():
    draw = np.random.default_rng(3)
    shingle = np.sort(draw.choice(2**44, 1200, replace=False)).astype(np.uint64)
    weight = draw.uniform(0.5, 3, 1200)
    a, b = np.arange(0, 1000), np.arange(200, 1200)
    sample = near_copies.Sampler(2000)
    one, other = (sample(np.zeros(1000, int), shingle[x], weight[x])[0] for x in (a, b))
    alike = weight[200:1000].sum() / weight.sum()
    assert abs((one == other).mean() - alike) < 0.05


def test_a_document_without_id_links_others(documents):
    original = words(8, 150)
    rows = [(None, original), (4, edited(original, 1, 2)), (5, edited(original, 2, 2))]
    docs = documents([]).sparkSession.createDataFrame(
        [(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = near_copy_groups(docs, least=0.7).collect()
    assert len(found) == 3 and {r.group_id for r in found} == {4}


def test_documents_without_or_with_shared_ids_are_kept(documents):
    rows = [(None, "this text has no id"), (None, "this text has no id"), (None, "one more of them"),
            (7, "a text of its own"), (7, "quite another one"), (8, "one more of them")]
    docs = documents([]).sparkSession.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in without_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_a_large_group_does_not_discount_its_own_text(documents):
    original = words(3, 150)
    copy = list(original)
    copy[30] = copy[90] = "changed"  # 136 of 156 shingles are shared
    texts = {0: " ".join(original), 1: " ".join(copy)}
    texts |= {i: " ".join([*original, f"end{i}"]) for i in range(2, 10)}
    texts |= {i: " ".join(words(100 + i, 60)) for i in range(10, 30)}
    groups = near_copy_groups(documents(texts), least=0.85).toPandas()
    assert dict(zip(groups.doc_id, groups.group_id)) == {i: 0 if i < 10 else i for i in texts}


def test_shingles_are_counted_in_every_document(documents):
    many = documents([f"unique{i}" for i in range(1499)] + ["found in some"]).coalesce(1)
    few = documents([f"other{i}" for i in range(85)] + ["found in some"] * 15).coalesce(1)
    shingle, weight = near_copies.common_shingles(many.union(few))
    assert len(shingle) == len(weight) == 1  # 16 of 1,600


def test_texts_that_share_many_bands_form_one_group(spark):
    distinct = spark.createDataFrame(
        [(1, 3.0, b"a", [10, 20, 30, 70]), (2, 4.0, b"b", [10, 20, 40, 70]),
         (3, 5.0, b"c", [10, 50]), (4, 6.0, b"d", [60]), (5, 0.0, b"", []), (6, 7.0, b"e", [80]),
         (7, 8.0, b"f", [80])], "id long, weight double, picks binary, bands array<long>")
    found = near_copies.band_members(distinct)
    assert sorted((r["band"], r["id"], r["weight"], bytes(r["picks"]), r["first"]["id"],
                   r["first"]["weight"], bytes(r["first"]["picks"])) for r in found.collect()) == [
        (10, 1, 3.0, b"a", 1, 3.0, b"a"), (10, 2, 4.0, b"b", 1, 3.0, b"a"),
        (10, 3, 5.0, b"c", 1, 3.0, b"a"), (20, 1, 3.0, b"a", 1, 3.0, b"a"),
        (20, 2, 4.0, b"b", 1, 3.0, b"a"), (80, 6, 7.0, b"e", 6, 7.0, b"e"),
        (80, 7, 8.0, b"f", 6, 7.0, b"e")]
