"""Reference SQL of the reports that plain SQL can state, for cross-checking.

Each constant is a DuckDB query over the service tables registered as views
under their own names; the tests compare the Spark plans with them.
"""

_REQ = "WITH r AS (SELECT DISTINCT * FROM payment_requests)"
_TXT = "coalesce(regexp_matches({c}, '[^ \\t\\n\\x0B\\f\\r]'), false)"


def _has_text(c: str) -> str:
    return _TXT.format(c=c)


_ET = "coalesce(event_time_ms, processing_time_ms)"

VALID_REQUESTS_SQL = f"""{_REQ}
SELECT seq,
  ({_has_text('sender_account')} AND {_has_text('receiver_account')} AND coalesce(amount > 0, false)) AS valid,
  CASE WHEN NOT {_has_text('sender_account')} THEN 'MISSING_SENDER'
       WHEN NOT {_has_text('receiver_account')} THEN 'MISSING_RECEIVER'
       WHEN NOT coalesce(amount > 0, false) THEN 'BAD_AMOUNT' END AS reason
FROM r"""

NORMALIZED_MODE_SQL = f"""{_REQ}
SELECT seq, mode, CASE WHEN upper(mode) = 'ALO' THEN 'ALO' ELSE 'EOS' END AS mode_norm FROM r"""

STALE_REQUESTS_SQL = f"""{_REQ}
SELECT seq, processing_time_ms - {_ET} AS age_ms FROM r
WHERE coalesce(upper(mode) = 'ALO', false) = false AND processing_time_ms - {_ET} > 2592000000"""

EVENT_LAG_SQL = f"""{_REQ}
SELECT seq, greatest(0, processing_time_ms - {_ET}) AS lag_ms FROM r"""

TUMBLING_WINDOW_SQL = f"""{_REQ}
SELECT seq, {_ET} - ({_ET} % 10000) AS window_start_ms, {_ET} - ({_ET} % 10000) + 10000 AS window_end_ms FROM r"""

NODE_AFFINITY_SQL = f"""{_REQ}
SELECT seq, CASE WHEN {_has_text('node_id')} THEN node_id ELSE 'NODE_A' END AS effective_node,
  (CASE WHEN {_has_text('node_id')} THEN node_id ELSE 'NODE_A' END) = 'NODE_A' AS accepted,
  CASE WHEN (CASE WHEN {_has_text('node_id')} THEN node_id ELSE 'NODE_A' END) = 'NODE_A' THEN NULL
       ELSE 'cannot process ' || node_id END AS reason
FROM r"""

FIRST_ARRIVAL_SQL = f"""{_REQ},
k AS (SELECT seq, CASE WHEN {_has_text('idempotency_key')} THEN idempotency_key END AS key FROM r),
w AS (SELECT key, min(seq) AS winner_seq FROM k WHERE key IS NOT NULL GROUP BY key)
SELECT k.seq, CASE WHEN coalesce(w.winner_seq, k.seq) = k.seq THEN 'SUCCESS' ELSE 'DUPLICATE_REJECTED' END AS status,
  coalesce(w.winner_seq, k.seq) AS winner_seq
FROM k LEFT JOIN w ON k.key = w.key"""

CLAIMED_KEY_SQL = f"""{_REQ}
SELECT r.seq, r.idempotency_key, c.result_status, c.event_time_ms AS claim_event_time_ms
FROM r JOIN dedup_claims c ON r.idempotency_key = c.idempotency_key"""

UNKNOWN_ACCOUNT_SQL = f"""{_REQ},
j AS (SELECT r.seq, s.account_id AS s_ok, v.account_id AS r_ok FROM r
  LEFT JOIN accounts s ON r.sender_account = s.account_id
  LEFT JOIN accounts v ON r.receiver_account = v.account_id
  WHERE {_has_text('r.sender_account')} AND {_has_text('r.receiver_account')})
SELECT seq, CASE WHEN s_ok IS NULL AND r_ok IS NULL THEN 'BOTH' WHEN s_ok IS NULL THEN 'SENDER' ELSE 'RECEIVER' END AS missing
FROM j WHERE s_ok IS NULL OR r_ok IS NULL"""

WAL_MATCH_SQL = """
SELECT w.sequence_number, w.status,
  EXISTS (SELECT 1 FROM ledger_transactions t WHERE t.payment_request_id = w.payment_id) AS by_payment_id,
  EXISTS (SELECT 1 FROM ledger_transactions t WHERE t.idempotency_key = w.idempotency_key) AS by_key,
  EXISTS (SELECT 1 FROM ledger_transactions t WHERE t.payment_request_id = w.payment_id OR t.idempotency_key = w.idempotency_key) AS matched
FROM wal_journal w"""

WAL_RECOVERY_SQL = """
SELECT w.sequence_number, w.payment_id,
  CASE WHEN EXISTS (SELECT 1 FROM ledger_transactions t WHERE t.payment_request_id = w.payment_id OR t.idempotency_key = w.idempotency_key)
       THEN 'COMMITTED' ELSE 'ROLLED_BACK' END AS new_status
FROM wal_journal w WHERE w.status = 'PENDING'"""

RECONCILIATION_SQL = """
SELECT 'COMMITTED_WITHOUT_TXN' AS kind, CAST(w.sequence_number AS VARCHAR) AS ref FROM wal_journal w
WHERE w.status = 'COMMITTED' AND NOT EXISTS (SELECT 1 FROM ledger_transactions t
  WHERE t.payment_request_id = w.payment_id OR t.idempotency_key = w.idempotency_key)
UNION ALL
SELECT 'TXN_WITHOUT_ENTRY', t.transaction_id FROM ledger_transactions t
WHERE NOT coalesce(t.idempotency_key LIKE '%\\_alo' ESCAPE '\\', false) AND NOT EXISTS (SELECT 1 FROM wal_journal w
  WHERE w.payment_id = t.payment_request_id OR w.idempotency_key = t.idempotency_key)"""

RESTART_POINT_SQL = """
SELECT coalesce(max(sequence_number), 0) AS max_sequence, coalesce(max(sequence_number), 0) + 1 AS next_sequence FROM wal_journal"""

JOURNAL_TOP_SQL = """
SELECT sequence_number, operation_type, payment_id, idempotency_key, node_id, status, logged_ms
FROM wal_journal ORDER BY sequence_number DESC LIMIT 50"""

TRANSACTIONS_TOP_SQL = """
SELECT transaction_id, sender_account, receiver_account, amount, node_id, executed_ms
FROM ledger_transactions ORDER BY executed_ms DESC, transaction_id DESC LIMIT 50"""

PENDING_JOURNAL_SQL = """
SELECT sequence_number, payment_id, idempotency_key, node_id, logged_ms FROM wal_journal
WHERE status = 'PENDING' ORDER BY sequence_number"""

PER_NODE_JOURNAL_TOP_SQL = """
SELECT node_id, sequence_number, payment_id, status FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY sequence_number DESC) AS rk FROM wal_journal)
WHERE rk <= 50 ORDER BY node_id, sequence_number DESC"""

_FLAGS = f"""{_REQ},
e AS (SELECT seq, node_id, {_ET} AS et FROM r),
f AS (SELECT seq, node_id, et,
  max(et) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_et,
  lag(et) OVER (ORDER BY seq) AS prev_et,
  row_number() OVER (ORDER BY seq) - 1 AS position FROM e)"""

RUNNING_WATERMARK_SQL = f"""{_FLAGS}
SELECT seq, max_et, max_et - 2000 AS watermark_ms FROM f"""

LATE_EVENTS_SQL = f"""{_FLAGS}
SELECT seq, et AS event_time_ms, max_et - 2000 - et AS behind_ms FROM f WHERE et < max_et - 2000"""

OUT_OF_ORDER_SQL = f"""{_FLAGS}
SELECT seq, prev_et - et AS gap_ms FROM f WHERE et < prev_et"""

BACKPRESSURE_SQL = f"""{_FLAGS}
SELECT seq, position, position % 25 = 24 AS delayed FROM f"""

LATE_RATE_BY_NODE_SQL = f"""{_FLAGS}
SELECT node_id, count(*) AS requests, count(*) FILTER (WHERE et < max_et - 2000) AS late,
  round(count(*) FILTER (WHERE et < max_et - 2000) * 100.0 / count(*), 2) AS late_pct
FROM f GROUP BY node_id"""

DISTINCT_KEYS_PER_WINDOW_SQL = f"""{_REQ}
SELECT {_ET} - ({_ET} % 10000) AS window_start_ms, count(*) AS requests, count(DISTINCT idempotency_key) AS distinct_keys
FROM r GROUP BY 1"""

DATASET_SUMMARY_SQL = f"""{_REQ},
s AS (SELECT count(*) AS event_count,
  count(DISTINCT CASE WHEN {_has_text('idempotency_key')} THEN idempotency_key END) AS unique_payments FROM r)
SELECT event_count, unique_payments, event_count - unique_payments AS duplicate_events,
  round((event_count - unique_payments) / event_count, 4) AS duplicate_rate,
  (SELECT count(*) FROM payment_requests) - event_count AS redelivered_rows
FROM s"""

RETRY_PROFILE_SQL = f"""{_REQ}
SELECT idempotency_key, count(*) AS attempts, count(DISTINCT node_id) AS distinct_nodes, min(seq) AS first_seq,
  max(processing_time_ms) - min(processing_time_ms) AS span_ms, max(retry_count) AS max_retry_count
FROM r WHERE {_has_text('idempotency_key')} GROUP BY idempotency_key HAVING count(*) >= 2"""

WINDOW_AXIS_SQL = f"""{_REQ}
SELECT DISTINCT {_ET} - ({_ET} % 10000) AS window_start_ms FROM r ORDER BY 1"""

CLAMPED_SETTINGS_SQL = """
SELECT run_id,
  CAST(greatest(10, least(coalesce(events, 160), 1000)) AS INTEGER) AS events,
  CAST(greatest(0.0, least(coalesce(duplicate_rate, 0.3), 0.8)) AS DOUBLE) AS duplicate_rate,
  CAST(greatest(2, least(coalesce(window_seconds, 10), 60)) AS INTEGER) AS window_seconds,
  CAST(greatest(0, least(coalesce(delay_ms, 25), 100)) AS INTEGER) AS delay_ms,
  coalesce(seed, 117) AS seed
FROM run_settings"""

NODE_STATUS_ASOF_SQL = f"""{_REQ},
t AS (SELECT DISTINCT toggle_id, node_id, toggled_at_ms FROM node_toggles),
q AS (SELECT seq, CASE WHEN {_has_text('node_id')} THEN node_id ELSE 'NODE_A' END AS node, processing_time_ms FROM r)
SELECT q.seq, q.node,
  CASE WHEN n.node_id IS NULL THEN NULL
       WHEN (SELECT count(*) FROM t WHERE t.node_id = q.node AND t.toggled_at_ms <= q.processing_time_ms) % 2 = 0 THEN n.status
       WHEN n.status = 'ACTIVE' THEN 'FAILED' ELSE 'ACTIVE' END AS node_status
FROM q LEFT JOIN processing_nodes n ON n.node_id = q.node"""

GATEWAY_NODES_SQL = """
WITH t AS (SELECT node_id, count(DISTINCT toggle_id) AS flips FROM node_toggles GROUP BY node_id),
g AS (SELECT * FROM (VALUES ('NODE_A', 0), ('NODE_B', 1), ('NODE_C', 2)) v(node_id, o))
SELECT g.node_id, coalesce(n.node_name, g.node_id) AS node_name,
  CASE WHEN n.node_id IS NULL THEN 'FAILED'
       WHEN coalesce(t.flips, 0) % 2 = 0 THEN n.status
       WHEN n.status = 'ACTIVE' THEN 'FAILED' ELSE 'ACTIVE' END AS status,
  coalesce(n.processed_count, 0) AS processed_count
FROM g LEFT JOIN processing_nodes n ON n.node_id = g.node_id LEFT JOIN t ON t.node_id = g.node_id ORDER BY g.o"""

LATENCY_PERCENTILES_SQL = f"""{_REQ}
SELECT node_id, count(*) AS n, round(avg(elapsed_ms), 2) AS avg_ms,
  round(quantile_cont(elapsed_ms, 0.5), 2) AS p50_ms, round(quantile_cont(elapsed_ms, 0.95), 2) AS p95_ms,
  round(quantile_cont(elapsed_ms, 0.99), 2) AS p99_ms
FROM r GROUP BY node_id"""

CLAIMS_VIEW_SQL = """
SELECT idempotency_key,
  CASE WHEN length(coalesce(idempotency_key, '')) > 0 THEN substr(idempotency_key, 1, 8) || '...' ELSE '-' END AS short_key,
  result_status, node_id, strftime(make_timestamp(processed_ms * 1000), '%H:%M:%S') AS time_text
FROM dedup_claims ORDER BY processed_ms DESC, idempotency_key"""

TRANSACTION_VIEW_SQL = """
SELECT CASE WHEN length(coalesce(transaction_id, '')) > 0 THEN substr(transaction_id, 1, 8) || '...' ELSE '-' END AS short_id,
  sender_account, receiver_account, amount, node_id, strftime(make_timestamp(executed_ms * 1000), '%H:%M:%S') AS time_text
FROM ledger_transactions ORDER BY executed_ms DESC, transaction_id DESC LIMIT 50"""

PROCESSOR_CHECKPOINT_SQL = f"""{_REQ},
s AS (SELECT max({_ET}) AS last_event_time_ms, count(DISTINCT {_ET} - ({_ET} % 10000)) AS windows_persisted FROM r)
SELECT m.mode, s.last_event_time_ms, s.last_event_time_ms - 2000 AS watermark_ms, s.windows_persisted
FROM (VALUES ('ALO'), ('EOS')) m(mode), s"""

# Java String.hashCode: 31*h + unit over UTF-16 code units (a character outside
# the Basic Multilingual Plane is two surrogate units), wrapped to 32 bits.
_UTF16_UNITS = (
    "flatten(list_transform(string_split({c}, ''), lambda ch: CASE WHEN unicode(ch) > 65535 "
    "THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] "
    "ELSE [unicode(ch)] END))"
)
_HASH32 = "list_reduce({units}, lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT)"


def _java_hash(c: str) -> str:
    h = _HASH32.format(units=_UTF16_UNITS.format(c=c))
    return f"(CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END)"


GATEWAY_ROUTE_SQL = f"""{_REQ},
k AS (SELECT seq, node_id, idempotency_key,
  {_has_text('node_id')} AS explicit, {_has_text('idempotency_key')} AS keyed FROM r),
rr AS (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS turn FROM k WHERE NOT explicit AND NOT keyed)
SELECT k.seq,
  CASE WHEN explicit THEN node_id
       WHEN keyed THEN ['NODE_A', 'NODE_B', 'NODE_C'][((({_java_hash('idempotency_key')}) % 3 + 3) % 3) + 1]
       ELSE ['NODE_A', 'NODE_B', 'NODE_C'][(rr.turn % 3) + 1] END AS target_node
FROM k LEFT JOIN rr ON rr.seq = k.seq"""

EXPAND_RETRIES_SQL = f"""{_REQ}
SELECT seq, i::INTEGER AS attempt, ['NODE_A', 'NODE_B', 'NODE_C'][((i - 1) % 3) + 1] AS node_id,
  {_ET} + (i - 1) * 250 AS event_time_ms, (i - 1)::INTEGER AS retry_count,
  CASE WHEN i = 1 OR NOT {_has_text('idempotency_key')} THEN 'SUCCESS' ELSE 'DUPLICATE_REJECTED' END AS status
FROM r, generate_series(1, 3) g(i)
WHERE coalesce(retry_count, 0) = 0"""

NODE_FAILURE_IMPACT_SQL = f"""{_REQ},
t AS (SELECT DISTINCT toggle_id, node_id, toggled_at_ms FROM node_toggles),
q AS (SELECT seq, amount, processing_time_ms,
  CASE WHEN {_has_text('node_id')} THEN node_id ELSE 'NODE_A' END AS node FROM r
  WHERE {_has_text('sender_account')} AND {_has_text('receiver_account')} AND coalesce(amount > 0, false)),
s AS (SELECT q.*, n.status AS roster,
  (SELECT count(*) FROM t WHERE t.node_id = q.node AND t.toggled_at_ms <= q.processing_time_ms) AS flips
  FROM q JOIN processing_nodes n ON n.node_id = q.node)
SELECT node AS node_id, count(*) AS refused, sum(amount) AS refused_amount FROM s
WHERE (CASE WHEN flips % 2 = 0 THEN roster WHEN roster = 'ACTIVE' THEN 'FAILED' ELSE 'ACTIVE' END) = 'FAILED'
GROUP BY node"""

# Payment command fields: camelCase name, snake_case name.
_COMMAND_FIELDS = (
    ("senderAccount", "sender_account"),
    ("receiverAccount", "receiver_account"),
    ("amount", "amount"),
    ("nodeId", "node_id"),
    ("mode", "mode"),
    ("idempotencyKey", "idempotency_key"),
    ("retryCount", "retry_count"),
    ("eventTimeMs", "event_time_ms"),
)


def _json_field(camel: str, snake: str) -> str:
    """Text of a field under either spelling; the spelling written later in the body wins."""
    a = f"json_extract_string(body, '$.{camel}')"
    if camel == snake:
        return a
    b = f"json_extract_string(body, '$.{snake}')"

    def last(name: str) -> str:
        return (
            f"(CASE WHEN regexp_matches(body, '\"{name}\"\\s*:') "
            f"THEN length(body) - length(regexp_replace(body, '(?s)^.*\"{name}\"\\s*:', '')) ELSE 0 END)"
        )

    return f"(CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} WHEN {last(snake)} > {last(camel)} THEN {b} ELSE {a} END)"


INGEST_MESSAGES_SQL = (
    "WITH m AS (SELECT msg_id, received_ms, body, "
    "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok FROM payment_messages),\n"
    "p AS (SELECT msg_id, "
    + ", ".join(f"{_json_field(c, s)} AS {s}" for c, s in _COMMAND_FIELDS)
    + " FROM m WHERE ok),\n"
    "f AS (SELECT m.msg_id, m.received_ms, m.ok, "
    + ", ".join(f"p.{s}" for _, s in _COMMAND_FIELDS)
    + " FROM m LEFT JOIN p ON p.msg_id = m.msg_id),\n"
    "t AS (SELECT msg_id, ok, sender_account, receiver_account, "
    "try_cast(round(try_cast(amount AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount, node_id, "
    "CASE WHEN upper(mode) = 'ALO' THEN 'ALO' ELSE 'EOS' END AS mode, idempotency_key, "
    "CASE WHEN ok THEN CASE WHEN retry_count IS NULL THEN 0 ELSE try_cast(retry_count AS INTEGER) END END "
    "AS retry_count, "
    "CASE WHEN ok THEN CASE WHEN event_time_ms IS NULL THEN received_ms ELSE try_cast(event_time_ms AS BIGINT) END END "
    "AS event_time_ms FROM f),\n"
    "v AS (SELECT *, CASE WHEN NOT ok THEN 'PARSE_ERROR' "
    f"WHEN NOT {_has_text('sender_account')} THEN 'MISSING_SENDER' "
    f"WHEN NOT {_has_text('receiver_account')} THEN 'MISSING_RECEIVER' "
    "WHEN NOT coalesce(amount > 0, false) THEN 'BAD_AMOUNT' END AS reason FROM t)\n"
    "SELECT msg_id, sender_account, receiver_account, amount, node_id, mode, idempotency_key, "
    "retry_count, event_time_ms, reason IS NULL AS valid, reason FROM v"
)
