"""The as-of lookup "first later row above a threshold" against brute force."""

from __future__ import annotations

import random

import pytest

from remitflow.operators import asof


def brute(series, queries):
    out = {}
    for qid, q_pos, q_thr in queries:
        hits = [p for p, v in series if (q_pos is None or p > q_pos) and v > q_thr]
        out[qid] = min(hits) if hits else None
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_exceeding_after_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    # made-up series: positions with gaps, values drifting upward with jitter and repeats
    positions = sorted(rnd.sample(range(0, 5000), 600))
    series = [(p, p // 3 + rnd.choice([0, 0, 5, -40, 200, -900])) for p in positions]
    queries = []
    for i in range(400):
        kind = rnd.random()
        if kind < 0.15:
            q_pos = None
        elif kind < 0.75:
            q_pos = rnd.choice(positions)
        else:
            q_pos = rnd.randrange(-10, 5100)
        base = rnd.choice(series)[1]
        queries.append((i, q_pos, base + rnd.choice([-300, -1, 0, 1, 10, 50, 400, 5000])))
    s = spark.createDataFrame(series, "s_pos long, s_val long")
    q = spark.createDataFrame(queries, "qid long, q_pos long, q_thr long")
    got = {r.qid: r.hit for r in asof.first_exceeding_after(s, q, 64).collect()}
    assert got == brute(series, queries)


def test_string_ids_and_no_series_rows_above(spark):
    series = [(1, 10), (2, 5), (3, 30), (4, 30), (5, 31)]
    queries = [("a", None, 29), ("b", 3, 30), ("c", 2, 100), ("d", 4, 29), ("e", None, 30)]
    s = spark.createDataFrame(series, "s_pos long, s_val long")
    q = spark.createDataFrame(queries, "qid string, q_pos long, q_thr long")
    got = {r.qid: r.hit for r in asof.first_exceeding_after(s, q, 2, "string").collect()}
    assert got == brute(series, queries)
