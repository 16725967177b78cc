"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from remitflow.llm import hard_negatives as hn

KIND = "id bigint, label int, vector array<double>, slot int, place string"


def brute(rows, positives, negatives):
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    out = []
    for anchor in (i for i in whole if i % 10 == 0):
        label, mine = whole[anchor]
        score = {i: sum(a * b for a, b in zip(mine, v)) for i, (_, v) in whole.items()}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if whole[i][0] == label and i != anchor][:positives]:
            near = [i for i in best if whole[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(anchor, p, k, n, score[p], score[n]) for k, n in enumerate(near[:negatives], 1)]
    return sorted(out)


def found(spark, rows, **options):
    table = spark.createDataFrame([(*row, 1, "own") for row in rows], KIND).repartition(5)
    return sorted(map(tuple, hn.hard_negatives(table, F.col("id") % 10 == 0, **options).collect()))


def made_up(seed: int, count: int, dimensions: int):
    r = np.random.default_rng(seed)
    return [(i, int(r.integers(3)), (r.normal(size=dimensions) / 4 + 0.1).tolist()) for i in range(count)]


def test_equals_brute_force_with_ties_and_a_hot_vector(spark):
    rows = made_up(1, 300, 13)
    rows += [(300 + i, i % 2, rows[0][2]) for i in range(150)]
    assert found(spark, rows) == brute(rows, 5, 10)
    assert found(spark, rows, positives=2, negatives=3) == brute(rows, 2, 3)


def test_several_blocks_of_anchors(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS", 7)
    rows = made_up(2, 200, 8)
    assert found(spark, rows) == brute(rows, 5, 10)


def test_rows_that_take_no_part(spark):
    rows = made_up(3, 80, 8)
    odd = [
        (None, 1, rows[0][2]), (100, None, rows[0][2]), (110, 1, None), (120, 1, [None] * 8), (130, 1, [float("nan")] * 8),
        (140, 1, [float("inf")] * 8), (150, 1, [1e30] * 8),
    ]
    assert found(spark, rows + odd + rows[:9]) == brute(rows, 5, 10)
    short = [(200, 1, []), (201, 2, [0.5])]
    assert found(spark, rows + short) == brute(rows + short, 5, 10)
    assert found(spark, []) == found(spark, odd) == found(spark, rows[:1]) == []


def test_lookups_equal_inner_products():
    r = np.random.default_rng(4)
    for largest in (3, 400, 2**24):
        a, b = r.integers(-largest, largest, (5, 24)), r.integers(-largest, largest, (9, 24))
        assert (hn.scores(hn.bit_planes(b), hn.subset_sums(a, np.int64)) == b @ a.T).all()
    assert hn.matrix(pa.array([[1, 2], [], [3] * 9])).shape == (3, 16)
