"""Settlement of the payment stream in arrival order.

The service decides each request in ``seq`` order: validation, node status,
then for exactly-once requests freshness, expiry of old claims and the
duplicate check, then account lookup and the funds check, and finally the
transfer. Everything but the funds check and the duplicate check is a
per-row decision. Those two couple the rows: a sender's balance depends on
every earlier accepted transfer touching that account, and a key is a
duplicate only while the claim of an earlier *accepted* request is live.

They are solved together in parallel rounds, see
:mod:`remitflow.operators.decisions`.

Claim expiry is known before these rounds: the purge at a request deletes
claims older (in event time) than its event time minus the window, and the
purging requests are the exactly-once requests that pass validation, node
and freshness checks, whatever happens to them later. The expiry position of
every possible claim is therefore an as-of lookup
(:func:`remitflow.operators.asof.first_exceeding_after`).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow import config
from remitflow.functions.columns import event_time, has_text, normalize_mode, transaction_id
from remitflow.llm.joins import left_join
from remitflow.operators import asof, decisions, nodes, prefix
from remitflow.session import intermediate_tables, reliable_checkpoint

NEVER = 2**62  # expiry position of a claim that never expires

# statuses and reasons
SUCCESS = "SUCCESS"
DUPLICATE_REJECTED = "DUPLICATE_REJECTED"
ERROR = "ERROR"
REJECTED = "REJECTED"
INVALID = "INVALID"
UNKNOWN_NODE = "UNKNOWN_NODE"
NODE_FAILED = "NODE_FAILED"
STALE = "STALE"
DUPLICATE = "DUPLICATE"
UNKNOWN_ACCOUNT = "UNKNOWN_ACCOUNT"
INSUFFICIENT_FUNDS = "INSUFFICIENT_FUNDS"


@dataclass(frozen=True)
class SettleOptions:
    """How to run the settlement.

    ``mode``: force every row to ``ALO`` or ``EOS``; None keeps the requested
    mode. ``per_node``: balances are kept per (node, account), as in the
    distributed deployment where each node holds its own account table.
    ``use_claims``: start from the carried-over deduplication store.
    ``modes``: settle the stream once per listed mode in the same run (each
    request forced to that mode, separate balances and claims per mode); the
    decisions then hold one row per (mode, seq).
    ``run_ms``: requests of each period of this length (by arrival) are a run of
    their own, with balances, claims and modes apart from the other runs; the column
    ``run`` of the decisions counts the periods since the epoch. All runs are
    settled side by side. It needs ``use_claims=False``, and arrival times that
    don't decrease with ``seq``.
    ``leave_out``: columns of the requests that the decisions don't carry.
    """

    mode: str | None = None
    per_node: bool = False
    use_claims: bool = True
    dedup_window_ms: int = config.DEDUP_WINDOW_MS
    max_event_age_ms: int = config.MAX_EVENT_AGE_MS
    modes: tuple[str, ...] | None = None
    run_ms: int | None = None
    leave_out: tuple[str, ...] = ()


@dataclass
class Settlement:
    """Result of a settlement run.

    ``decisions``: one row per distinct request with its status and reason
    and the columns downstream reports need; for a duplicate of a payment of this
    run, ``holder_seq`` and ``holder_amount`` are those of the payment that holds the
    key. ``claims``: the deduplication store after the last request, with the result
    of each payment as JSON. ``expired``: keys of carried claims that expired. ``width``: bucket width of ``seq`` used by
    the running scans, reusable by reports over the same stream.
    """

    decisions: DataFrame
    claims: DataFrame
    expired: DataFrame | None
    width: int
    rounds: int


def _ledger_key(node: str, account: str, opts: SettleOptions):
    parts = ([F.col("mode")] if opts.modes else []) + ([F.col(node)] if opts.per_node else []) + ([F.col("run")] if opts.run_ms else [])
    if parts:
        return F.when(F.col(account).isNotNull(), F.concat_ws("\u0001", *parts, F.col(account)))
    return F.col(account)


def _claim_key(opts: SettleOptions):
    """The key that a request claims: its idempotency key, apart for each run."""
    return F.when(F.col("key").isNotNull(), F.concat_ws("\u0001", "run", "key")) if opts.run_ms else F.col("key")


def _per_mode_copies(requests: DataFrame, modes: tuple[str, ...]) -> DataFrame:
    """One copy of every request per mode, ordered by ``seq * k + mode index``.

    The order within a mode is the arrival order, so the copies of all modes
    settle in one run; balances and claims are kept apart by mode.
    """
    k = len(modes)
    names = F.array(*[F.lit(m) for m in modes])
    return (
        requests.withColumn("__mode_i", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
        .withColumn("mode", F.element_at(names, F.col("__mode_i") + 1))
        .withColumn("seq", F.col("seq") * k + F.col("__mode_i"))
        .drop("__mode_i")
    )


def annotate(requests: DataFrame, proc_nodes: DataFrame, toggles: DataFrame, opts: SettleOptions) -> DataFrame:
    """Per-row facts that do not depend on other rows' outcomes."""
    mode = F.lit(opts.mode) if opts.mode else normalize_mode("mode")
    r = requests.select(
        "seq",
        "request_id",
        F.col("idempotency_key"),
        F.when(has_text("idempotency_key"), F.col("idempotency_key")).alias("key"),
        "sender_account",
        "receiver_account",
        "amount",
        mode.alias("mode"),
        nodes.resolved_node("node_id").alias("node_id"),
        F.col("node_id").alias("requested_node"),
        "retry_count",
        "event_time_ms",
        event_time().alias("et"),
        "processing_time_ms",
        F.floor(F.col("processing_time_ms") / F.lit(opts.run_ms or NEVER)).alias("run"),
        "elapsed_ms",
        "wal_write_ms",
    )
    r = nodes.status_at(r, proc_nodes, toggles, node_col="node_id")
    valid = has_text("sender_account") & has_text("receiver_account") & F.coalesce(F.col("amount") > 0, F.lit(False))
    eos = F.col("mode") == F.lit(config.EOS)
    stale = eos & ((F.col("processing_time_ms") - F.col("et")) > F.lit(opts.max_event_age_ms))
    pre_status = (
        F.when(~valid, F.lit(REJECTED))
        .when(F.col("node_status").isNull(), F.lit(ERROR))
        .when(F.col("node_status") == F.lit(nodes.FAILED), F.lit(ERROR))
        .when(stale, F.lit(ERROR))
    )
    pre_reason = (
        F.when(~valid, F.lit(INVALID))
        .when(F.col("node_status").isNull(), F.lit(UNKNOWN_NODE))
        .when(F.col("node_status") == F.lit(nodes.FAILED), F.lit(NODE_FAILED))
        .when(stale, F.lit(STALE))
    )
    return r.withColumn("pre_status", pre_status).withColumn("pre_reason", pre_reason).withColumn(
        "purger", eos & pre_reason.isNull()
    )


def _with_accounts(r: DataFrame, accounts: DataFrame, opts: SettleOptions) -> DataFrame:
    own = ["mode"] if opts.modes and "mode" in accounts.columns else []
    accounts = accounts.hint("shuffle_hash")  # a busy receiver's requests need no sort
    s = accounts.select(F.col("account_id").alias("sender_account"), F.col("opening_balance").alias("open_s"), *own)
    rc = accounts.select(F.col("account_id").alias("receiver_account"), F.lit(True).alias("known_r"), *own)
    return (
        r.join(s, ["sender_account", *own], "left")
        .join(rc, ["receiver_account", *own], "left")
        .withColumn("has_accounts", F.col("open_s").isNotNull() & F.col("known_r").isNotNull())
        .withColumn("acct_s", _ledger_key("node_id", "sender_account", opts))
        .withColumn("acct_r", _ledger_key("node_id", "receiver_account", opts))
        .drop("known_r")
    )


def claim_expiry(purgers: DataFrame, queries: DataFrame, width: int, qid_type: str) -> DataFrame:
    """Expiry position (first purging seq that deletes the claim) per query; NEVER if none."""
    hits = asof.first_exceeding_after(purgers, queries, width, qid_type)
    return hits.select("qid", F.coalesce(F.col("hit"), F.lit(NEVER)).alias("exp"))


def _claiming():
    return F.col("purger") & F.col("claim").isNotNull()


def _of_mode(facts: DataFrame, index: int, k: int) -> DataFrame:
    """The facts of one of ``k`` modes, with the positions of the requests themselves."""
    own = facts.where(F.pmod("seq", F.lit(k)) == index)
    for c in ("seq", "exp", "c_exp"):
        back = ((F.col(c) - F.pmod(F.col(c), F.lit(k))) / F.lit(k)).cast("long")
        own = own.withColumn(c, F.when(F.col(c) >= F.lit(NEVER), F.col(c)).otherwise(back))
    return own


def _decided(r: DataFrame, facts: DataFrame, width: int, busy: DataFrame) -> DataFrame:
    """Annotated requests with their status and reason. ``facts`` tells which of them were accepted."""
    # final duplicate check against accepted claims of the run
    keyed = facts.where(_claiming()).withColumn("payment", F.when(F.col("accepted"), F.struct("seq", "amount")))
    latest = [
        prefix.Running("max_a", "max", F.when(F.col("accepted"), F.col("exp"))),
        prefix.Running("holder", "last", F.col("payment")),
    ]
    held = prefix.running(keyed, ["claim"], "seq", latest, width, inclusive=False, null_safe=False, busy=busy).drop("payment")
    outcomes = held.unionByName(facts.where(~_claiming()), allowMissingColumns=True).drop("amount", "purger", "claim")
    d = r.join(outcomes, "seq", "left")
    for c in ("accepted", "carried_dup"):
        d = d.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    dup = F.col("purger") & F.col("key").isNotNull() & (
        F.col("carried_dup") | F.coalesce(F.col("max_a") > F.col("seq"), F.lit(False))
    )
    status = (
        F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
        .when(dup, F.lit(DUPLICATE_REJECTED))
        .when(~F.col("has_accounts"), F.lit(ERROR))
        .when(F.col("accepted"), F.lit(SUCCESS))
        .otherwise(F.lit(ERROR))
    )
    reason = (
        F.when(F.col("pre_status").isNotNull(), F.col("pre_reason"))
        .when(dup, F.lit(DUPLICATE))
        .when(~F.col("has_accounts"), F.lit(UNKNOWN_ACCOUNT))
        .when(F.col("accepted"), F.lit(None).cast("string"))
        .otherwise(F.lit(INSUFFICIENT_FUNDS))
    )
    d = d.withColumn("status", status).withColumn("reason", reason)
    # the live claim is the latest: a key is claimed again only after the claim before has gone
    from_run = (F.col("status") == DUPLICATE_REJECTED) & ~F.col("carried_dup")
    for c in ("seq", "amount"):
        d = d.withColumn(f"holder_{c}", F.when(from_run, F.col("holder")[c]))
    return d.drop("max_a", "accepted", "has_accounts", "holder")


def settle(
    requests: DataFrame,
    accounts: DataFrame,
    proc_nodes: DataFrame,
    toggles: DataFrame,
    claims: DataFrame | None,
    opts: SettleOptions = SettleOptions(),
    turn_rows: int = decisions.TURN_ROWS,
    last_rows: int = decisions.LAST_ROWS,
) -> Settlement:
    """Decide every distinct request; see the module docstring for the method.

    ``requests`` must hold one row per ``seq``. ``claims`` is the carried-over
    deduplication store (ignored unless ``opts.use_claims``). With ``opts.modes``,
    ``accounts`` may have a column ``mode`` and then an opening balance per mode.
    """
    if opts.run_ms and opts.use_claims:
        raise ValueError("separate runs start without claims: set use_claims=False")
    with intermediate_tables(requests.sparkSession):
        return _settled(requests, accounts, proc_nodes, toggles, claims, opts, turn_rows, last_rows)


def _settled(requests, accounts, proc_nodes, toggles, claims, opts: SettleOptions, turn_rows: int, last_rows: int) -> Settlement:
    W = opts.dedup_window_ms
    single = requests
    if opts.modes:
        requests = _per_mode_copies(requests, opts.modes)
    r = annotate(requests, proc_nodes, toggles, opts)
    # decisions read these few columns; the others are read again once all is decided
    narrow = ("seq", "key", "et", "purger", "amount", "sender_account", "receiver_account", "mode", "node_id", "run")
    known = _with_accounts(r.where(F.col("pre_reason").isNull()).select(*narrow), accounts, opts)
    facts = reliable_checkpoint(
        known.withColumn("claim", _claim_key(opts)).drop("sender_account", "receiver_account", "mode", "node_id", "run")
    )
    lo_seq, hi_seq, n_rows = facts.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first()
    width = prefix.width_for_span(lo_seq, hi_seq, rows=n_rows)

    purgers = facts.where(F.col("purger")).select(F.col("seq").alias("s_pos"), F.col("et").alias("s_val"))
    claimer = F.col("purger") & F.col("key").isNotNull() & F.col("has_accounts")
    # claims of this run's requests ("r" + seq) and carried claims ("c" + key) in one lookup
    asks = facts.where(claimer).select(
        F.concat(F.lit("r"), F.col("seq").cast("string")).alias("qid"),
        F.col("seq").alias("q_pos"),
        (F.col("et") + W).alias("q_thr"),
    )
    if claims is not None and opts.use_claims and (opts.mode != config.ALO):
        carried = claims.select(
            F.col("idempotency_key").alias("ckey"),
            F.col("result_status").alias("c_status"),
            F.col("node_id").alias("c_node"),
            F.col("event_time_ms").alias("c_et"),
            F.col("processed_ms").alias("c_processed_ms"),
            F.col("result_data").alias("c_data"),
        )
        asks = asks.unionByName(
            carried.select(
                F.concat(F.lit("c"), F.col("ckey")).alias("qid"),
                F.lit(None).cast("long").alias("q_pos"),
                (F.col("c_et") + W).alias("q_thr"),
            )
        )
    else:
        carried = None
    hits = reliable_checkpoint(claim_expiry(purgers, asks, width, "string"))
    tag, rest = F.substring(F.col("qid"), 1, 1), F.expr("substring(qid, 2)")
    exp_rows = hits.where(tag == F.lit("r")).select(rest.cast("long").alias("seq"), "exp")
    if carried is not None:
        cexp = hits.where(tag == F.lit("c")).select(rest.alias("ckey"), "exp")
        carried = reliable_checkpoint(carried.join(cexp, "ckey", "left"), keep=True)

    facts = facts.drop("et")
    if carried is not None:
        # few requests have a key from before the run, only these are shuffled
        facts = left_join(facts, carried.select(F.col("ckey").alias("key"), F.col("exp").alias("c_exp"), "c_status"), "key")
    else:
        facts = facts.withColumn("c_exp", F.lit(None).cast("long")).withColumn("c_status", F.lit(None).cast("string"))
    # a carried claim blocks a purging request while it is live
    facts = facts.withColumn(
        "carried_dup", F.col("purger") & F.col("key").isNotNull() & F.coalesce(F.col("seq") < F.col("c_exp"), F.lit(False))
    )
    claims_key = F.coalesce(claimer, F.lit(False))
    facts = facts.where(claims_key).join(exp_rows, "seq", "left").unionByName(facts.where(~claims_key), allowMissingColumns=True)
    facts = reliable_checkpoint(facts.drop("key"))

    open_rows = facts.where(F.col("has_accounts") & ~F.col("carried_dup")).select(
        "seq",
        "acct_s",
        "acct_r",
        "amount",
        "open_s",
        F.when(F.col("purger"), F.col("claim")).alias("key"),
        F.when(F.col("purger"), F.col("exp")).alias("exp"),
    )
    accepted, rounds = decisions.accept_payments(open_rows, width, turn_rows, last_rows)
    accepted = accepted.withColumn("accepted", F.lit(True))
    facts = facts.select("seq", "amount", "purger", "has_accounts", "claim", "exp", "c_exp", "c_status", "carried_dup")
    facts = facts.join(accepted, "seq", "left").withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
    facts = reliable_checkpoint(facts)

    busy = prefix.busy_values(facts.where(_claiming()), ["claim"])
    if opts.modes:
        # the modes share one shuffle of the requests, which are far wider than their outcomes
        width = width // len(opts.modes) + 1
        each = [
            _decided(annotate(single, proc_nodes, toggles, replace(opts, mode=m, modes=None)), _of_mode(facts, i, len(opts.modes)), width, busy)
            for i, m in enumerate(opts.modes)
        ]
        d = reduce(DataFrame.unionByName, each)
    else:
        d = _decided(r, facts, width, busy)
    d = d.drop(*opts.leave_out)
    decided = reliable_checkpoint(d, keep=True)

    run_claims = decided.where(
        (F.col("status") == SUCCESS) & (F.col("mode") == config.EOS) & F.col("key").isNotNull() & (F.col("exp") >= NEVER)
    ).select(
        F.col("key").alias("idempotency_key"),
        F.lit(SUCCESS).alias("result_status"),
        "node_id",
        F.col("et").alias("event_time_ms"),
        F.col("processing_time_ms").alias("processed_ms"),
        F.to_json(F.struct(transaction_id("seq").alias("transactionId"), "amount")).alias("result_data"),
        F.lit("run").alias("origin"),
    )
    if carried is not None:
        kept = carried.where(F.col("exp") >= NEVER).select(
            F.col("ckey").alias("idempotency_key"),
            F.col("c_status").alias("result_status"),
            F.col("c_node").alias("node_id"),
            F.col("c_et").alias("event_time_ms"),
            F.col("c_processed_ms").alias("processed_ms"),
            F.col("c_data").alias("result_data"),
            F.lit("carried").alias("origin"),
        )
        store = kept.unionByName(run_claims)
    else:
        store = run_claims
    expired = None if carried is None else carried.where(F.col("exp") < NEVER).select(F.col("ckey").alias("idempotency_key"))
    return Settlement(decisions=decided, claims=store, expired=expired, width=width, rounds=rounds)
