"""Per-request reports on hand-made rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from remitflow.plans import requests as plans
from remitflow.sources.tables import SCHEMAS


def _write_requests(spark, rows, folder):
    given = spark.createDataFrame(rows, "seq long, request_id string, idempotency_key string, retry_count int")
    df = given.withColumn("processing_time_ms", F.lit(1000).cast("long"))
    df = df.select(
        *[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["payment_requests"].fields]
    )
    df.write.parquet(f"{folder}/payment_requests.parquet")


def test_generated_keys_avoid_existing_keys(spark, tmp_path):
    # made-up requests: the key of seq 1 is exactly the key that would be generated for seq 2
    clash = "AUTO-2-" + hashlib.sha256(b"2|r2|0").hexdigest()[:16]
    rows = [(1, "r1", clash, 0), (2, "r2", None, None), (3, "r3", "  ", 1), (4, "r4", "k4", 0)]
    folder = str(tmp_path / "t")
    _write_requests(spark, rows, folder)
    out = {r.seq: r.idempotency_key for r in plans.fill_request_defaults(spark, folder).collect()}
    assert out[1] == clash and out[4] == "k4"
    assert out[2] != clash and out[2].startswith("AUTO-2-")
    assert out[3].startswith("AUTO-3-")
    assert len(set(out.values())) == 4
    again = {r.seq: r.idempotency_key for r in plans.fill_request_defaults(spark, folder).collect()}
    assert again == out


def _distinct_requests(base):
    import pyarrow.parquet as pq

    seen = {}
    for r in pq.read_table(f"{base}/payment_requests.parquet").to_pylist():
        seen[r["seq"]] = r
    for r in seen.values():
        r["et"] = r["event_time_ms"] if r["event_time_ms"] is not None else r["processing_time_ms"]
    return list(seen.values())


def test_approx_latency_percentiles_keep_their_rank_bound(spark):
    import math

    from conftest import data_dir

    base = data_dir("sf0.01")
    groups: dict[int, list] = {}
    for r in _distinct_requests(base):
        groups.setdefault(r["et"] - r["et"] % 10000, []).append(r["elapsed_ms"])
    got = {r.window_start_ms: r for r in plans.approx_latency_percentiles(spark, base).collect()}
    assert got.keys() == groups.keys()
    for ws, vals in groups.items():
        g = got[ws]
        assert g.n == len(vals)
        v = sorted(x for x in vals if x is not None)
        for q, est in ((0.5, g.p50_ms), (0.95, g.p95_ms), (0.99, g.p99_ms)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * len(v))


def test_approx_distinct_keys_within_error(spark):
    from conftest import data_dir

    base = data_dir("sf0.01")
    hours: dict[int, list] = {}
    for r in _distinct_requests(base):
        hours.setdefault(r["et"] - r["et"] % 3_600_000, []).append(r["idempotency_key"])
    got = {r.hour_start_ms: r for r in plans.approx_distinct_keys(spark, base).collect()}
    assert got.keys() == hours.keys()
    close = 0
    for h, keys in hours.items():
        assert got[h].requests == len(keys)
        exact = len({k for k in keys if k is not None})
        close += abs(got[h].estimated_keys - exact) <= 0.05 * exact
    assert close >= 0.95 * len(hours)
