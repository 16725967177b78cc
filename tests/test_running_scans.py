"""Running aggregates where only some partition values are cut into buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from remitflow.operators import prefix


def test_busy_and_other_values_get_the_same_running_sums(spark):
    rows = [("busy" if i % 3 else f"k{i % 12}", 10 * i, i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    busy = prefix.busy_values(df, ["k"], rows=50)
    assert [r["k"] for r in busy.collect()] == ["busy"]
    sums = [prefix.Running("total", "sum", F.col("v")), prefix.Running("top", "max", F.col("v")), prefix.Running("prev", "last", F.col("v"))]
    got = prefix.running(df, ["k"], "seq", sums, 200, inclusive=False, null_safe=False, busy=busy)
    assert got.columns == ["k", "seq", "v", "total", "top", "prev"]
    want, seen = [], {}
    for k, seq, v in rows:
        before = seen.setdefault(k, [])
        want.append((k, seq, v, sum(before), max(before, default=None), before[-1] if before else None))
        before.append(v)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want
