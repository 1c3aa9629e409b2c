import math

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import negatives
from fleetlens.llm.negatives import hard_negatives, score_bounds, vectors_of

SCHEMA = "vec_id long, embedding array<float>, label string, score string, rank int"


def plain_negatives(rows, every):
    """Every pair is scored with Python's own integers."""
    known = {}
    for i, vector, label, *_ in rows:
        if i is None or vector is None or label is None or None in vector:
            continue
        vector = np.array(vector, np.float32).astype(float)
        if np.isfinite(vector).all() and np.linalg.norm(vector) < 2**18:
            known.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for a, (label, vector) in known.items():
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in known.items()
                  if i != a and len(v) == len(vector)}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if known[i][0] == label][:5]:
            fits = [i for i in order if known[i][0] != label
                    and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(a, p, k, n, scores[p], scores[n]) for k, n in enumerate(fits[:3], 1)}
    return out


def mined(spark, rows, every=3):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(vectors, vectors["vec_id"] % every == 0).collect()
    assert len(set(found)) == len(found)
    return {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score,
             r.negative_score) for r in found}


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE_VECTORS", 40)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 15)
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=6) * (1 + i % 3)).tolist(), "abc"[i % 3 * (i % 2)], "x", 1)
            for i in range(150)]
    rows += [(150 + i, rows[i][1], "b", "x", 1) for i in range(12)]  # equal scores
    odd = [None, [], [0.0] * 6, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] * 6, [1e30] * 6,
           [1.0, 2.0], [3.0, 1.0], [-3.0, 1.0], [2.0, 2.0]]
    rows += [(300 + i, v, "ab"[i % 2], "x", 1) for i, v in enumerate(odd)]
    rows += [(400, rows[0][1], None, "x", 1), (None, rows[0][1], "a", "x", 1), rows[3], rows[3]]
    want = plain_negatives(rows, 3)
    assert len(want) > 300
    assert mined(spark, rows) == want


def test_no_vectors_and_single_vector(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(0, [1.0, 2.0], "a", "x", 1)]) == set()


def test_bounds_hold_and_leave_pairs_out(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=3).tolist(), "a", True) for i in range(200)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>, label string, anchor boolean")
    all_of = vectors_of(negatives.rounded(vectors.select("id", "label", "vector", "anchor"))
                        .toArrow())
    least, most = score_bounds(all_of, all_of)
    scores = all_of.codes.astype(float) @ all_of.codes.T.astype(float)
    assert (least <= scores).all() and (scores <= most).all()
    high = np.sort(scores, axis=1)[:, [-5]]
    assert (most < high).mean() > 0.5
