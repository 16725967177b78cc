"""Node status at a time, with many toggles on one node."""

from __future__ import annotations

import random

from remitflow.operators import nodes


def test_status_follows_every_toggle_of_a_busy_node(spark):
    # made-up log: A has nine tenths of 2000 toggles, some at the same time; C has none
    rng = random.Random(1)
    log = [(i, "A" if i % 10 else "B", rng.randint(0, 3000)) for i in range(2000)]
    roster = {"A": "ACTIVE", "B": "FAILED", "C": "FAILED"}
    asked = [(i, rng.choice(["A", "A", "B", "C", "X", None]), rng.randint(-100, 3200)) for i in range(3000)]
    got = nodes.status_at(
        spark.createDataFrame(asked, "seq long, node string, processing_time_ms long"),
        spark.createDataFrame(list(roster.items()), "node_id string, status string"),
        spark.createDataFrame(log + log[:50], "toggle_id long, node_id string, toggled_at_ms long"),
    )
    want = {}
    for seq, node, time in asked:
        flips = sum(n == node and t <= time for _, n, t in log)
        states = [roster.get(node), {"ACTIVE": "FAILED", "FAILED": "ACTIVE"}.get(roster.get(node))]
        want[seq] = states[flips % 2]
    rows = got.collect()
    assert len(rows) == len(asked)
    assert {r["seq"]: r["node_status"] for r in rows} == want
