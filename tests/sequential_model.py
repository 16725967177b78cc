"""A plain sequential model of the payment service, used as a test oracle.

It processes requests one at a time in ``seq`` order exactly as the service
describes its checks, with dictionaries for balances and claims and a heap
for claim expiry. It is only fast enough for test-sized inputs.
"""

from __future__ import annotations

import bisect
import heapq
import re
from decimal import Decimal

_NON_SPACE = re.compile(r"[^ \t\n\x0b\f\r]")

W_DEFAULT = 86_400_000
AGE_DEFAULT = 2_592_000_000


def has_text(s) -> bool:
    return s is not None and _NON_SPACE.search(s) is not None


def norm_mode(m) -> str:
    return "ALO" if m is not None and m.upper() == "ALO" else "EOS"


def status_at(roster, flips, node, t):
    st = roster[node]
    n = bisect.bisect_right(flips.get(node, []), t)
    if n % 2 == 1:
        st = "FAILED" if st == "ACTIVE" else "ACTIVE"
    return st


def distinct_by_seq(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def toggle_times(roster, toggles):
    by_id = {}
    for t in toggles:
        by_id.setdefault(t["toggle_id"], t)
    flips = {}
    for t in by_id.values():
        if t["node_id"] in roster:
            flips.setdefault(t["node_id"], []).append(t["toggled_at_ms"])
    for v in flips.values():
        v.sort()
    return flips


def settle(requests, accounts, roster, toggles, claims=None, mode=None, per_node=False,
           window=W_DEFAULT, max_age=AGE_DEFAULT, answers=None):
    """Return ``{seq: (status, reason)}``, final balances and the final claim store.

    ``accounts``: {account_id: opening Decimal}; ``roster``: {node_id: status};
    ``toggles``: rows with toggle_id, node_id, toggled_at_ms; ``claims``:
    {key: event_time_ms} of the carried-over store. ``answers`` is filled with the
    request that holds the key of each duplicate, None for a carried claim.
    """
    holders = {}
    flips = toggle_times(roster, toggles)
    balances = {}
    store = dict(claims or {})
    heap = [(et, k) for k, et in store.items()]
    heapq.heapify(heap)
    out = {}
    for r in distinct_by_seq(requests):
        m = mode or norm_mode(r.get("mode"))
        node = r["node_id"] if has_text(r.get("node_id")) else "NODE_A"
        et = r["event_time_ms"] if r.get("event_time_ms") is not None else r["processing_time_ms"]
        s, rc, amt = r.get("sender_account"), r.get("receiver_account"), r.get("amount")
        if not (has_text(s) and has_text(rc) and amt is not None and amt > 0):
            out[r["seq"]] = ("REJECTED", "INVALID")
            continue
        if node not in roster:
            out[r["seq"]] = ("ERROR", "UNKNOWN_NODE")
            continue
        if status_at(roster, flips, node, r["processing_time_ms"]) == "FAILED":
            out[r["seq"]] = ("ERROR", "NODE_FAILED")
            continue
        key = r.get("idempotency_key") if has_text(r.get("idempotency_key")) else None
        if m == "EOS":
            if r["processing_time_ms"] - et > max_age:
                out[r["seq"]] = ("ERROR", "STALE")
                continue
            while heap and heap[0][0] < et - window:
                cet, k = heapq.heappop(heap)
                if store.get(k) == cet:
                    del store[k]
            if key is not None and key in store:
                out[r["seq"]] = ("DUPLICATE_REJECTED", "DUPLICATE")
                if answers is not None:
                    answers[r["seq"]] = holders.get(key)
                continue
        if s not in accounts or rc not in accounts:
            out[r["seq"]] = ("ERROR", "UNKNOWN_ACCOUNT")
            continue
        ks = (node, s) if per_node else s
        kr = (node, rc) if per_node else rc
        bs = balances.get(ks, accounts[s])
        if bs < amt:
            out[r["seq"]] = ("ERROR", "INSUFFICIENT_FUNDS")
            continue
        balances[ks] = bs - amt
        balances[kr] = balances.get(kr, accounts[rc]) + amt
        out[r["seq"]] = ("SUCCESS", None)
        if m == "EOS" and key is not None:
            store[key] = et
            holders[key] = r
            heapq.heappush(heap, (et, key))
    return out, balances, store


def load_inputs(spark_or_none, base):
    """Read the service tables of ``base`` with pyarrow into the model's shapes."""
    import pyarrow.parquet as pq

    def rows(name):
        return pq.read_table(f"{base}/{name}.parquet").to_pylist()

    accounts = {a["account_id"]: Decimal(a["opening_balance"]) for a in rows("accounts")}
    roster = {n["node_id"]: n["status"] for n in rows("processing_nodes")}
    claims = {c["idempotency_key"]: c["event_time_ms"] for c in rows("dedup_claims")}
    return rows("payment_requests"), accounts, roster, rows("node_toggles"), claims
