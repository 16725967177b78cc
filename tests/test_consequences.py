"""What settlement leads to: refunds, effects of the mode, separate nodes, recovered claims and run percentiles."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import sequential_model as sm
from conftest import data_dir
from remitflow.operators import percentiles
from remitflow.plans import distributed, requests, settlement
from remitflow.plans.context import table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
ZERO = Decimal("0.00")


def found(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@FOLDERS
def test_refunds_go_in_order_from_the_closing_balances(spark, folder):
    inputs = sm.load_inputs(None, data_dir(folder))
    decided, balances, _ = sm.settle(*inputs)
    first, want = {}, {}
    for r in sm.distinct_by_seq(inputs[0]):
        key, sender, receiver = r["idempotency_key"], r["sender_account"], r["receiver_account"]
        if decided[r["seq"]][0] != "SUCCESS" or not sm.has_text(key):
            continue
        if first.setdefault(key, r["seq"]) != r["seq"]:
            pays = balances[receiver] >= r["amount"]
            if pays:
                balances[receiver] -= r["amount"]
                balances[sender] += r["amount"]
            want[r["seq"]] = (key, first[key], r["amount"], "REFUNDED" if pays else "INSUFFICIENT_FUNDS")
    assert found(settlement.refund_double_charges(spark, data_dir(folder))) == want


@FOLDERS
def test_nodes_with_their_own_accounts(spark, folder):
    base = data_dir(folder)
    rows, accounts, roster, toggles, claims = sm.load_inputs(None, base)
    target = found(requests.gateway_route(spark, base))
    rows = [r | {"node_id": target[r["seq"]][0]} for r in rows]
    nodes = {n: s for n, s in roster.items() if n in ("NODE_A", "NODE_B", "NODE_C")}
    decided, _, _ = sm.settle(rows, accounts, nodes, toggles, claims, per_node=True)
    codes = {"INVALID": 400, "UNKNOWN_NODE": 400, "NODE_FAILED": 503, "STALE": 503, "UNKNOWN_ACCOUNT": 503}
    want = {seq: (target[seq][0], *outcome, codes.get(outcome[1], 200)) for seq, outcome in decided.items()}
    assert found(distributed.gateway_settlement(spark, base)) == want

    balance, history = dict(accounts), defaultdict(list)
    for r in sm.distinct_by_seq(rows):
        if decided[r["seq"]][0] == "SUCCESS":
            balance[r["sender_account"]] -= r["amount"]
            balance[r["receiver_account"]] += r["amount"]
            for a in (r["sender_account"], r["receiver_account"]):
                history[a].append((r["seq"], balance[a]))
    want = {}
    for a, steps in history.items():
        below = [seq for seq, b in steps if b < min(0, accounts[a])]
        if below:
            want[a] = (below[0], min(b for _, b in steps), balance[a])
    assert found(distributed.node_overdrafts(spark, base)) == want


def test_percentiles_equal_sparks_own(spark, monkeypatch):
    """Hot groups, ties, nulls, single values, and sketches whose marks miss at first."""
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") < 9, F.col("id").cast("string")).alias("g"),
        F.when(F.col("id") % 11 != 0, F.pmod(F.xxhash64("id"), F.lit(4000)) / 7).alias("v"),
    )
    shares = {"low": 0.0, "p50": 0.5, "p99": 0.99, "high": 1.0}
    want = rows.where("v is not null").groupBy("g").agg(*(F.percentile("v", F.lit(q)).alias(n) for n, q in shares.items()))
    want = found(want)
    assert found(percentiles.exact_percentiles(rows, ["g"], "v", shares)) == want
    monkeypatch.setattr(percentiles, "MARGIN", 1e-6)
    monkeypatch.setattr(percentiles, "SKETCH", 8)
    assert found(percentiles.exact_percentiles(rows, ["g"], "v", shares)) == want
    assert found(percentiles.exact_percentiles(rows.limit(0), ["g"], "v", shares)) == {}


@FOLDERS
def test_primary_node_shows_its_own_balances(spark, folder):
    base = data_dir(folder)
    inputs = sm.load_inputs(None, base)
    _, balances, _ = sm.settle(*inputs, per_node=True)
    _, accounts, roster, toggles, _ = inputs
    up = sm.status_at(roster, sm.toggle_times(roster, toggles), "NODE_A", 2**62) == "ACTIVE"
    want = {a: (balances.get(("NODE_A", a), opening),) for a, opening in accounts.items()} if up else {}
    assert found(settlement.gateway_balances(spark, base)) == want


def _event_time(r):
    return r["event_time_ms"] if r["event_time_ms"] is not None else r["processing_time_ms"]


@FOLDERS
def test_deduplication_windows_of_several_lengths(spark, folder):
    rows = sm.distinct_by_seq(sm.load_inputs(None, data_dir(folder))[0])
    want = {}
    for hours in (6, 24):
        held, charged, success, peak = {}, defaultdict(list), 0, 0
        for r in rows:
            key, et = r["idempotency_key"], _event_time(r)
            held = {k: t for k, t in held.items() if t >= et - hours * 3_600_000}
            if key not in held or not sm.has_text(key):
                success += 1
                if sm.has_text(key):
                    held[key] = et
                    charged[key].append(max(r["amount"] or ZERO, ZERO))
            peak = max(peak, len(held))
        again = [amounts[1:] for amounts in charged.values() if len(amounts) > 1]
        want[hours] = (success, len(rows) - success, len(again), sum(map(sum, again), ZERO), peak)
    assert found(requests.dedup_window_sizing(spark, data_dir(folder), (6, 24))) == want


@FOLDERS
def test_corrections_of_published_windows(spark, folder):
    rows = sm.distinct_by_seq(sm.load_inputs(None, data_dir(folder))[0])
    published, final, last, latest = defaultdict(list), defaultdict(list), {}, -(2**62)
    for r in rows:
        window, key = _event_time(r) // 10_000 * 10_000, r["idempotency_key"]
        key = key if sm.has_text(key) else None
        final[window].append(key)
        if latest - 2000 >= window + 10_000:
            last[window] = r["seq"]
        else:
            published[window].append(key)
        latest = max(latest, _event_time(r))
    keys = lambda found: len(set(found) - {None})
    want = {w: (len(published[w]), len(final[w]), keys(published[w]), keys(final[w]), seq) for w, seq in last.items()}
    assert found(requests.window_corrections(spark, data_dir(folder))) == want
