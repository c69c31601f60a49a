"""Hard negatives against a comparison of all vectors, and the curve that orders them."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from sheaf.llm import hard_negatives
from sheaf.llm.hard_negatives import hilbert_index, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score bigint, pack string"


def brute_force(rows, every, positives, negatives):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, a, label in usable:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), j, other) for j, b, other in usable if j != i)
        for positive, p, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            out += [(i, p, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def vectors(rng, n, width):
    centres = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(6)]
    return [(i, [float(np.float32(c + rng.gauss(0, 0.1))) for c in rng.choice(centres)], rng.randrange(4)) for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA)


def test_same_as_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PACK_ANCHORS", 7)
    rng = random.Random(4)
    rows = vectors(rng, 700, 12)
    rows += [(900 + i, rows[i % 3][1], i % 4) for i in range(40)]  # equal vectors: ties go to the smaller id
    rows += [(None, rows[0][1], 1), (1001, None, 1), (1002, rows[0][1], None), (1003, [math.nan] * 12, 1), (1005, [math.inf] * 12, 1),
             (1010, [None] * 12, 1), (1015, [0.0] * 12, 2), (1020, rows[5][1], 99), (1025, rows[1][1][:5], 1), (1030, [], 1)]
    got = mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 5 == 0).collect()
    expected = brute_force([(i, v if v is None else [*v, *[0.0] * (12 - len(v))], label) for i, v, label in rows], 5, 5, 10)
    assert sorted(map(tuple, got)) == expected and len(expected) > 1000


def test_large_components(spark):
    rows = [(i, [float(np.float32(x * 20_000)) for x in v], label) for i, v, label in vectors(random.Random(5), 60, 3)]
    got = mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0, 2, 3).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 10, 2, 3)


def test_empty_tables(spark):
    assert mine_hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame(spark, [(1, [1.0], 1), (2, [1.0], 1)]), F.lit(False)).count() == 0
    assert mine_hard_negatives(frame(spark, [(1, None, 1)]), F.lit(True)).count() == 0


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()
