"""Settlement against the sequential model of the service, on real and hand-made rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

import sequential_model as sm
from conftest import data_dir
from remitflow.operators import ledger
from remitflow.plans import requests
from remitflow.operators.settlement import SettleOptions, settle
from remitflow.sources.tables import SCHEMAS, distinct_requests, read_table

REQ_COLS = [f.name for f in SCHEMAS["payment_requests"].fields]


def _spark_run(spark, base, opts, **kw):
    return settle(
        distinct_requests(read_table(spark, base, "payment_requests")),
        read_table(spark, base, "accounts"),
        read_table(spark, base, "processing_nodes"),
        read_table(spark, base, "node_toggles"),
        read_table(spark, base, "dedup_claims") if opts.use_claims else None,
        opts,
        **kw,
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "opts",
    [SettleOptions(), SettleOptions(mode="ALO", use_claims=False), SettleOptions(mode="EOS", use_claims=False), SettleOptions(per_node=True)],
    ids=["stream", "alo", "eos-empty-store", "per-node"],
)
def test_settlement_matches_sequential_model(spark, folder, opts):
    base = data_dir(folder)
    reqs, accounts, roster, toggles, claims = sm.load_inputs(None, base)
    want, balances, store = sm.settle(
        reqs, accounts, roster, toggles, claims if opts.use_claims else None, mode=opts.mode, per_node=opts.per_node
    )
    st = _spark_run(spark, base, opts)
    got = {r.seq: (r.status, r.reason) for r in st.decisions.select("seq", "status", "reason").collect()}
    assert got == want
    assert {r.idempotency_key for r in st.claims.collect()} == set(store)
    if not opts.per_node:
        closing = {r.account_id: r.balance for r in ledger.closing_balances(st.decisions, read_table(spark, base, "accounts")).collect()}
        for acct, bal in balances.items():
            assert closing[acct] == bal


def test_short_turns_match_the_model(spark):
    """Accounts and keys cut into turns of a few rows, in rounds to the end, give the same decisions."""
    base = data_dir("sf0.001")
    reqs, accounts, roster, toggles, claims = sm.load_inputs(None, base)
    want, _, _ = sm.settle(reqs, accounts, roster, toggles, claims)
    st = _spark_run(spark, base, SettleOptions(), turn_rows=100, last_rows=0)
    got = {r.seq: (r.status, r.reason) for r in st.decisions.select("seq", "status", "reason").collect()}
    assert got == want


def test_rounds_stay_few(spark):
    """Chains of accounts that wait for each other's credits take few rounds."""
    assert _spark_run(spark, data_dir("sf0.01"), SettleOptions(), last_rows=0).rounds <= 12


T0 = 1_735_689_600_000


def _req(seq, sender, receiver, amount, key, mode="EOS", node="NODE_A", et=None, proc=None):
    proc = T0 + seq * 1000 if proc is None else proc
    return {
        "seq": seq, "request_id": f"R{seq}", "idempotency_key": key, "sender_account": sender,
        "receiver_account": receiver, "amount": None if amount is None else Decimal(amount), "mode": mode,
        "node_id": node, "retry_count": 0, "event_time_ms": et, "processing_time_ms": proc,
        "elapsed_ms": 1.0, "wal_write_ms": 0.5,
    }


def _frames(spark, rows, accounts, toggles=(), claims=()):
    req = spark.createDataFrame([tuple(r[c] for c in REQ_COLS) for r in rows], SCHEMAS["payment_requests"])
    acc = spark.createDataFrame(
        [(a, None, Decimal(b), T0, None) for a, b in accounts.items()], SCHEMAS["accounts"]
    )
    nodes = spark.createDataFrame(
        [("NODE_A", "A", "ACTIVE", T0, 0), ("NODE_B", "B", "ACTIVE", T0, 0), ("NODE_D", "D", "FAILED", T0, 0)],
        SCHEMAS["processing_nodes"],
    )
    tog = spark.createDataFrame(list(toggles), SCHEMAS["node_toggles"])
    cl = spark.createDataFrame(
        [(k, "{}", st, None, et, "NODE_A", et) for k, et, st in claims], SCHEMAS["dedup_claims"]
    )
    return req, acc, nodes, tog, cl


def test_hand_made_edge_rows(spark):
    # made-up requests covering the odd cases of the service's checks
    rows = [
        _req(1, "A", "B", "100", "K1"),                 # success
        _req(2, "A", "B", "100", "K1"),                 # live duplicate
        _req(3, "C", "C", "5", "K2"),                   # self transfer
        _req(4, "C", "B", "50", "K3"),                  # refused for funds (C has 10)
        _req(5, "B", "C", "60", None, mode="alo"),      # at-least-once, credits C
        _req(6, "C", "B", "50", "K3"),                  # same key now succeeds: refusal did not claim
        _req(7, "A", "ZZ", "1", "K4"),                  # unknown receiver
        _req(8, "A", "B", "1", "K1"),                   # duplicate even though checks after would fail? no, dup first
        _req(9, " ", "B", "1", "K5"),                   # blank sender
        _req(10, "A", "B", "-1", "K6"),                 # bad amount
        _req(11, "A", "B", "1", "K7", node="NODE_X"),   # unknown node
        _req(12, "A", "B", "1", "K8", node="NODE_D"),   # failed node
        _req(13, "A", "B", "1", "K9", et=T0 - 40 * 86_400_000),  # stale
        _req(14, "A", "B", "1", "OLD"),                 # blocked by carried claim
        _req(15, "A", "B", "1", "K1", et=T0 + 3 * 86_400_000),   # purges K1: expired, succeeds again
        _req(16, "A", "B", "1", "OLD"),                 # carried claim expired by seq 15
        _req(17, "A", "B", "1", "   "),                 # blank key never claims
        _req(18, "A", "B", "1", "   "),
        _req(19, "A", "B", "1", "K10", mode=" ALO"),    # untrimmed: exactly-once
        _req(20, "A", "B", "1", "K11", node="NODE_B", proc=T0 + 20_500),  # node B toggled down
    ]
    accounts = {"A": "1000", "B": "0", "C": "10"}
    toggles = [(1, "NODE_B", T0 + 20_000), (1, "NODE_B", T0 + 20_000), (2, "node_b", T0 + 1)]
    claims = [("OLD", T0 - 1000, "PROCESSING")]
    req, acc, nodes, tog, cl = _frames(spark, rows, accounts, toggles, claims)
    st = settle(req, acc, nodes, tog, cl)
    got = {r.seq: (r.status, r.reason) for r in st.decisions.collect()}
    want, _, _ = sm.settle(
        rows, {k: Decimal(v) for k, v in accounts.items()},
        {"NODE_A": "ACTIVE", "NODE_B": "ACTIVE", "NODE_D": "FAILED"},
        [{"toggle_id": i, "node_id": n, "toggled_at_ms": t} for i, n, t in toggles],
        {k: et for k, et, _ in claims},
    )
    assert got == want
    assert got[2] == ("DUPLICATE_REJECTED", "DUPLICATE")
    assert got[4] == ("ERROR", "INSUFFICIENT_FUNDS")
    assert got[6] == ("SUCCESS", None)
    assert got[14] == ("DUPLICATE_REJECTED", "DUPLICATE")
    assert got[15] == ("SUCCESS", None)
    assert got[16] == ("SUCCESS", None)
    assert got[20] == ("ERROR", "NODE_FAILED")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_both_modes_in_one_run_equal_separate_runs(spark, folder):
    base = data_dir(folder)
    both = _spark_run(spark, base, SettleOptions(modes=("ALO", "EOS"), use_claims=False))
    got = {(r.mode, r.seq): (r.status, r.reason) for r in both.decisions.select("mode", "seq", "status", "reason").collect()}
    want = {}
    for mode in ("ALO", "EOS"):
        one = _spark_run(spark, base, SettleOptions(mode=mode, use_claims=False))
        want.update({(mode, r.seq): (r.status, r.reason) for r in one.decisions.select("seq", "status", "reason").collect()})
    assert got == want


def test_both_modes_keep_their_positions_without_the_columns_left_out(spark):
    """Made-up requests: the copies of both modes get their own outcomes, and carry no request id."""
    rows = [_req(1, "A", "B", "60", "K1"), _req(2, "A", "B", "60", "K1"), _req(4, "B", "A", "150", "K2"), _req(7, "A", "B", "30", "K1")]
    run = settle(*_frames(spark, rows, {"A": "100", "B": "0"}), SettleOptions(modes=("ALO", "EOS"), use_claims=False, leave_out=("request_id",)))
    assert "request_id" not in run.decisions.columns
    got = {(r.mode, r.seq): (r.status, r.holder_seq) for r in run.decisions.collect()}
    duplicate = ("DUPLICATE_REJECTED", 1)
    assert got == {
        ("ALO", 1): ("SUCCESS", None), ("ALO", 2): ("ERROR", None), ("ALO", 4): ("ERROR", None), ("ALO", 7): ("SUCCESS", None),
        ("EOS", 1): ("SUCCESS", None), ("EOS", 2): duplicate, ("EOS", 4): ("ERROR", None), ("EOS", 7): duplicate,
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gateway_stats_sum_reachable_nodes(spark, folder):
    from remitflow.plans import settlement as plans

    base = data_dir(folder)
    reqs, accounts, roster, toggles, claims = sm.load_inputs(None, base)
    want, _, store = sm.settle(reqs, accounts, roster, toggles, claims, per_node=True)
    flips = {}
    for t in {(t["toggle_id"], t["node_id"]) for t in toggles}:
        flips[t[1]] = flips.get(t[1], 0) + 1
    up = set()
    for node, status in roster.items():
        st = status if flips.get(node, 0) % 2 == 0 else ("FAILED" if status == "ACTIVE" else "ACTIVE")
        if st == "ACTIVE" and node in ("NODE_A", "NODE_B", "NODE_C"):
            up.add(node)
    rows = [r for r in sm.distinct_by_seq(reqs) if (r["node_id"] if sm.has_text(r["node_id"]) else "NODE_A") in up]
    ok = [r for r in rows if want[r["seq"]][0] == "SUCCESS"]
    got = plans.gateway_stats(spark, base).first()
    assert got.total_requests == len(rows)
    assert got.processed == got.transactions == len(ok)
    assert got.duplicates == sum(1 for r in rows if want[r["seq"]][0] == "DUPLICATE_REJECTED")
    assert got.wal_entries == got.wal_committed == sum(1 for r in ok if sm.norm_mode(r["mode"]) == "EOS")
    assert got.dedup_size == len(store)
    assert got.wal_overhead_pct == 0.0


def test_written_run_equals_reports_and_survives_replay(spark, tmp_path):
    from remitflow.plans import settlement as plans
    from remitflow.plans.storing import store_settlement

    base = data_dir("odd")
    out = str(tmp_path / "run")

    def snapshot(tables):
        return {n: sorted(map(tuple, t.read().collect()), key=repr) for n, t in tables.items()}

    first = snapshot(store_settlement(spark, base, out, "7"))
    again = snapshot(store_settlement(spark, base, out, "7"))
    assert first == again
    assert len(first["transactions"]) == plans.payment_transactions(spark, base).count()
    assert len(first["journal"]) == plans.transfer_journal(spark, base).count()
    assert len(first["balances"]) == plans.closing_balances(spark, base).count()
    decided = {r.seq: r.reason for r in plans.settle_payment_stream(spark, base).collect()}
    assert {r[0] for r in first["quarantine"]} == {s for s, why in decided.items() if why in ("INVALID", "STALE", "UNKNOWN_ACCOUNT")}
    faults = {r.seq: r.reason for r in requests.validate_requests(spark, base).where("not valid").collect()}
    assert {r[0]: r[5] for r in first["quarantine"] if r[0] in faults} == faults
    assert len(first["requests"]) == len(decided)

