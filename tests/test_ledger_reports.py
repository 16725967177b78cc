"""Ledger and settlement reports against a brute-force computation over the sequential model."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

import sequential_model as sm
from conftest import data_dir
from remitflow.plans import settlement as plans


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stream_run(request):
    base = data_dir(request.param)
    reqs, accounts, roster, toggles, claims = sm.load_inputs(None, base)
    rows = sm.distinct_by_seq(reqs)
    for r in rows:
        r["mode_n"] = sm.norm_mode(r["mode"])
        r["key"] = r["idempotency_key"] if sm.has_text(r["idempotency_key"]) else None
    status = sm.settle(reqs, accounts, roster, toggles, claims)[0]
    alo = sm.settle(reqs, accounts, roster, toggles, None, mode="ALO")[0]
    return base, rows, accounts, status, alo


def _balances_walk(rows, accounts, status):
    bal = dict(accounts)
    out = {}
    for r in rows:
        if status[r["seq"]][0] != "SUCCESS":
            continue
        s, t, a = r["sender_account"], r["receiver_account"], r["amount"]
        sb, rb = bal[s], bal[t]
        out[r["seq"]] = (sb, rb, sb - a, rb + a)
        if s != t:
            bal[s], bal[t] = sb - a, rb + a
    return out


def test_running_balances(spark, stream_run):
    base, rows, accounts, status, _ = stream_run
    want = _balances_walk(rows, accounts, status)
    got = {
        r.seq: (r.sender_before, r.receiver_before, r.sender_after, r.receiver_after)
        for r in plans.running_balances(spark, base).collect()
    }
    assert got == want


def test_transfer_journal(spark, stream_run):
    base, rows, accounts, status, _ = stream_run
    import pyarrow.parquet as pq

    start = max(pq.read_table(f"{base}/wal_journal.parquet", columns=["sequence_number"]).column(0).to_pylist(), default=0)
    walk = _balances_walk(rows, accounts, status)
    eos_ok = [r for r in rows if status[r["seq"]][0] == "SUCCESS" and r["mode_n"] == "EOS"]
    got = sorted(plans.transfer_journal(spark, base).collect(), key=lambda r: r.sequence_number)
    assert [g.sequence_number for g in got] == list(range(start + 1, start + 1 + len(eos_ok)))
    for g, r in zip(got, eos_ok):
        assert (g.payment_id, g.operation_type, g.status) == (r["request_id"], "TRANSFER", "COMMITTED")
        node = r["node_id"] if sm.has_text(r["node_id"]) else "NODE_A"
        assert g.node_id == node
        sb, rb, sa, ra = walk[r["seq"]]
        before, after = json.loads(g.data_before), json.loads(g.data_after)
        assert (Decimal(str(before["sender"])), Decimal(str(before["receiver"]))) == (sb, rb)
        assert (Decimal(str(after["sender"])), Decimal(str(after["receiver"]))) == (sa, ra)


def test_alo_double_charges(spark, stream_run):
    base, rows, _, _, alo = stream_run
    seen: dict[str, int] = {}
    want: dict[str, list] = {}
    for r in rows:
        if alo[r["seq"]][0] != "SUCCESS" or r["key"] is None:
            continue
        seen[r["key"]] = seen.get(r["key"], 0) + 1
        if seen[r["key"]] > 1:
            c = want.setdefault(r["sender_account"], [0, Decimal(0)])
            c[0] += 1
            c[1] += r["amount"]
    got = {r.sender_account: [r.extra_count, r.extra_amount] for r in plans.alo_double_charges(spark, base).collect()}
    assert got == want


def _eos_keyed(rows):
    return [r for r in rows if r["mode_n"] == "EOS" and r["key"] is not None]


def test_funds_then_success(spark, stream_run):
    base, rows, _, status, _ = stream_run
    by_key: dict[str, list] = {}
    for r in _eos_keyed(rows):
        by_key.setdefault(r["key"], []).append(r)
    want = {}
    for k, rs in by_key.items():
        refused = [r["seq"] for r in rs if status[r["seq"]][1] == "INSUFFICIENT_FUNDS"]
        if not refused:
            continue
        first = min(refused)
        after = [r["seq"] for r in rs if r["seq"] > first and status[r["seq"]][0] == "SUCCESS"]
        if after:
            succ = min(after)
            want[k] = (first, succ, sum(1 for s in refused if s < succ))
    got = {r.idempotency_key: (r.first_refused_seq, r.success_seq, r.refusals) for r in plans.funds_then_success(spark, base).collect()}
    assert got == want


def test_ttl_recharges(spark, stream_run):
    base, rows, _, status, _ = stream_run
    by_key: dict[str, list] = {}
    for r in _eos_keyed(rows):
        if status[r["seq"]][0] == "SUCCESS":
            by_key.setdefault(r["key"], []).append(r)
    want = {
        k: (len(rs), rs[0]["seq"], rs[-1]["seq"], sum(r["amount"] for r in rs)) for k, rs in by_key.items() if len(rs) >= 2
    }
    got = {r.idempotency_key: (r.successes, r.first_seq, r.last_seq, r.total_amount) for r in plans.ttl_recharges(spark, base).collect()}
    assert got == want


def test_payload_mismatch_duplicates(spark, stream_run):
    base, rows, _, status, _ = stream_run
    holder: dict[str, dict] = {}
    want = {}
    for r in rows:
        st = status[r["seq"]][0]
        if st == "DUPLICATE_REJECTED" and r["key"] in holder:
            h = holder[r["key"]]
            diff = [
                name
                for name, col in (("amount", "amount"), ("sender", "sender_account"), ("receiver", "receiver_account"))
                if r[col] != h[col]
            ]
            if diff:
                want[r["seq"]] = (h["seq"], ",".join(diff))
        if st == "SUCCESS" and r["mode_n"] == "EOS" and r["key"] is not None:
            holder[r["key"]] = r
    got = {r.seq: (r.winner_seq, r.diff) for r in plans.payload_mismatch_duplicates(spark, base).collect()}
    assert got == want


def test_result_codes_and_counts(spark, stream_run):
    base, rows, _, status, _ = stream_run
    bad_input = {"INVALID", "UNKNOWN_NODE", "STALE", "UNKNOWN_ACCOUNT"}
    want_codes = {
        r["seq"]: 503 if status[r["seq"]][1] == "NODE_FAILED" else 400 if status[r["seq"]][1] in bad_input else 200
        for r in rows
    }
    assert {r.seq: r.code for r in plans.result_codes(spark, base).collect()} == want_codes

    import pyarrow.parquet as pq

    want_counts: dict[tuple, int] = {}
    for r in rows:
        k = ("REQUEST", status[r["seq"]][0])
        want_counts[k] = want_counts.get(k, 0) + 1
    for st in pq.read_table(f"{base}/wal_journal.parquet", columns=["status"]).column(0).to_pylist():
        want_counts[("WAL", st)] = want_counts.get(("WAL", st), 0) + 1
    assert {(r.source, r.status): r.n for r in plans.status_counts(spark, base).collect()} == want_counts

    want_nodes: dict[str, list] = {}
    for r in rows:
        st, reason = status[r["seq"]]
        if st in ("SUCCESS", "DUPLICATE_REJECTED") or reason == "INSUFFICIENT_FUNDS":
            node = r["node_id"] if sm.has_text(r["node_id"]) else "NODE_A"
            c = want_nodes.setdefault(node, [0, 0, 0, 0])
            c[0] += 1
            c[1] += st == "SUCCESS"
            c[2] += st == "DUPLICATE_REJECTED"
            c[3] += reason == "INSUFFICIENT_FUNDS"
    got_nodes = {
        r.node_id: [r.processed, r.success, r.duplicates, r.funds_errors] for r in plans.node_processed_counts(spark, base).collect()
    }
    assert got_nodes == want_nodes


def test_postings_and_transactions(spark, stream_run):
    base, rows, _, status, _ = stream_run
    ok = [r for r in rows if status[r["seq"]][0] == "SUCCESS"]
    want_post = set()
    for r in ok:
        want_post.add((r["seq"], r["sender_account"], "DEBIT", -r["amount"]))
        want_post.add((r["seq"], r["receiver_account"], "CREDIT", r["amount"]))
    got_post = [(p.seq, p.account_id, p.side, p.delta) for p in plans.ledger_postings(spark, base).collect()]
    assert len(got_post) == 2 * len(ok) and set(got_post) == want_post

    txns = plans.payment_transactions(spark, base).collect()
    assert len({t.transaction_id for t in txns}) == len(txns) == len(ok)
    by_request = {r["request_id"]: r for r in ok}
    got_txn = {t.payment_request_id: t for t in txns}
    assert got_txn.keys() == by_request.keys()
    for rid, t in got_txn.items():
        r = by_request[rid]
        node = r["node_id"] if sm.has_text(r["node_id"]) else "NODE_A"
        assert (t.sender_account, t.receiver_account, t.amount, t.node_id, t.executed_ms) == (
            r["sender_account"], r["receiver_account"], r["amount"], node, r["processing_time_ms"]
        )
        if r["key"] is not None:
            assert t.idempotency_key == (r["key"] if r["mode_n"] == "EOS" else r["key"] + "_alo")
    again = {t.payment_request_id: t.transaction_id for t in plans.payment_transactions(spark, base).collect()}
    assert again == {t.payment_request_id: t.transaction_id for t in txns}


def test_per_node_balances(spark, stream_run):
    base, _, accounts, _, _ = stream_run
    reqs, accounts, roster, toggles, claims = sm.load_inputs(None, base)
    _, balances, _ = sm.settle(reqs, accounts, roster, toggles, claims, per_node=True)
    want = {(n, a): balances.get((n, a), opening) for n in ("NODE_A", "NODE_B", "NODE_C") for a, opening in accounts.items()}
    got = {(r.node_id, r.account_id): r.balance for r in plans.per_node_balances(spark, base).collect()}
    assert got == want


def test_balance_invariants_hold(spark, stream_run):
    base, _, accounts, _, _ = stream_run
    got = plans.balance_invariants(spark, base).first()
    assert got.opening_total == got.closing_total == sum(accounts.values())
    assert (got.below_floor, got.double_claims) == (0, 0)


def test_claim_store_stats_and_node_report(spark, stream_run):
    import pyarrow.parquet as pq

    base, rows, _, status, _ = stream_run
    reqs, accounts, roster, toggles, claims = sm.load_inputs(None, base)
    _, _, store = sm.settle(reqs, accounts, roster, toggles, claims)
    carried = {c["idempotency_key"]: c for c in pq.read_table(f"{base}/dedup_claims.parquet").to_pylist()}
    last_claim = {}
    for r in rows:
        if status[r["seq"]][0] == "SUCCESS" and r["mode_n"] == "EOS" and r["key"] is not None:
            last_claim[r["key"]] = r
    want_store = {}
    for k in store:
        r = last_claim.get(k)
        if r is not None:
            node = r["node_id"] if sm.has_text(r["node_id"]) else "NODE_A"
            r_et = r["event_time_ms"] if r["event_time_ms"] is not None else r["processing_time_ms"]
            want_store[k] = ("SUCCESS", node, r_et, r["processing_time_ms"])
        else:
            c = carried[k]
            want_store[k] = (c["result_status"], c["node_id"], c["event_time_ms"], c["processed_ms"])
    snap = plans.dedup_store_snapshot(spark, base).collect()
    assert {s.idempotency_key: (s.result_status, s.node_id, s.event_time_ms, s.processed_ms) for s in snap} == want_store
    assert [s.processed_ms for s in snap] == sorted((s.processed_ms for s in snap), reverse=True)

    st = [status[r["seq"]][0] for r in rows]
    eos_ok = sum(1 for r in rows if status[r["seq"]][0] == "SUCCESS" and r["mode_n"] == "EOS")
    ok = st.count("SUCCESS")
    got = plans.stats_summary(spark, base).first().asDict()
    assert got == {
        "total_requests": len(rows),
        "processed": ok,
        "duplicates": st.count("DUPLICATE_REJECTED"),
        "transactions": ok,
        "wal_entries": eos_ok,
        "dedup_size": len(store),
        "wal_overhead_pct": float(
            (Decimal(eos_ok) / max(ok, 1) * 100).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        ),
    }

    nodes = {n["node_id"]: n for n in pq.read_table(f"{base}/processing_nodes.parquet").to_pylist()}
    flips = {}
    for tid, node in {(t["toggle_id"], t["node_id"]) for t in toggles}:
        flips[node] = flips.get(node, 0) + 1
    handled = {}
    for r in rows:
        s, reason = status[r["seq"]]
        if s in ("SUCCESS", "DUPLICATE_REJECTED") or reason == "INSUFFICIENT_FUNDS":
            node = r["node_id"] if sm.has_text(r["node_id"]) else "NODE_A"
            handled[node] = handled.get(node, 0) + 1
    want_nodes = {}
    for nid, n in nodes.items():
        state = n["status"] if flips.get(nid, 0) % 2 == 0 else ("FAILED" if n["status"] == "ACTIVE" else "ACTIVE")
        want_nodes[nid] = (n["node_name"], state, n["processed_count"] + handled.get(nid, 0))
    got_nodes = {r.node_id: (r.node_name, r.status, r.processed_count) for r in plans.node_status_report(spark, base).collect()}
    assert got_nodes == want_nodes
