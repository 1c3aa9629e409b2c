import numpy as np

from fleetlens.llm.vectors import close_pairs, linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def plain_links(rows, least):
    ids = [r[0] for r in rows]
    links = {i: set() for i in ids}
    for i, x, label, _ in rows:
        for j, y, other, _ in rows:
            if i == j or label is None or label != other or x is None or y is None:
                continue
            if len(x) != len(y) or None in x or None in y:
                continue
            a, b = np.array(x, np.float32).astype(float), np.array(y, np.float32).astype(float)
            size = np.linalg.norm(a) * np.linalg.norm(b)
            if np.isfinite(size) and size > 0 and a @ b / size >= least:
                links[i].add(j)
    return links


def test_links_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(1)
    rows = []
    for centre in draw.normal(size=(12, 16)):
        for spread in (0, 0.05, 0.2, 0.25, 0.3, 0.4):
            vector = (centre + spread * draw.normal(size=16)).tolist()
            rows.append((len(rows), vector, len(rows) % 2, "k"))
    rows += [(100 + i, rows[4][1], 0, "k") for i in range(3)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16,
           [1.0, 2.0]]
    rows += [(200 + i, v, 0, "k") for i, v in enumerate(odd)] + [(300, rows[4][1], None, "k")]
    links = plain_links(rows, 0.93)
    found = linked_vectors(spark.createDataFrame(rows, SCHEMA), tile_vectors=10).collect()
    assert {r.vec_id: r.n_links for r in found} == {i: len(x) for i, x in links.items()}
    for r in found:
        reached, edge = {r.vec_id}, {r.vec_id}
        while edge:
            edge = set().union(*(links[i] for i in edge)) - reached
            reached |= edge
        assert r.component_id == min(reached)
        assert r.kept == (r.vec_id == r.component_id)


def test_no_vectors(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_lose_no_pair():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = close_pairs(x, x, 0.9)
    assert set(zip(a, b)) == set(zip(*np.nonzero(np.einsum("ik,jk->ij", x, x) >= 0.9)))
