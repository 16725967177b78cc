"""Reports over a settlement run of the payment stream.

The settlement is computed once per session and options (see
:mod:`remitflow.plans.context`); every report here reads its decided rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow import config
from remitflow.functions.columns import has_text, round2, transaction_id
from remitflow.operators import ledger, nodes, prefix
from remitflow.operators import settlement as S
from remitflow.operators.decisions import accept_payments
from remitflow.plans import context
from remitflow.plans.context import table
from remitflow.session import reliable_checkpoint


def _stream(spark: SparkSession, base: str) -> S.Settlement:
    return context.settled(spark, base, context.STREAM)


def settle_payment_stream(spark: SparkSession, base: str) -> DataFrame:
    """Status and reason of every request, decided in arrival order."""
    return _stream(spark, base).decisions.select("seq", "request_id", "mode", "node_id", "status", "reason")


def alo_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Every request processed at-least-once: no dedup, no freshness check."""
    d = context.settled(spark, base, context.ALO_ONLY).decisions
    txn_key = F.when((F.col("status") == S.SUCCESS) & has_text("idempotency_key"), F.concat(F.col("idempotency_key"), F.lit(config.ALO_KEY_SUFFIX)))
    return d.select("seq", "status", "reason", txn_key.alias("txn_key"))


def alo_double_charges(spark: SparkSession, base: str) -> DataFrame:
    """Per sender, money charged again by at-least-once retries of one key."""
    ok = ledger.successes(context.settled(spark, base, context.ALO_ONLY).decisions).where(has_text("idempotency_key"))
    first = ok.groupBy("idempotency_key").agg(F.min("seq").alias("first_seq"))
    extra = ok.join(first, "idempotency_key").where(F.col("seq") > F.col("first_seq"))
    return extra.groupBy("sender_account").agg(
        F.count(F.lit(1)).alias("extra_count"), F.sum("amount").cast("decimal(18,2)").alias("extra_amount")
    )


def closing_balances(spark: SparkSession, base: str) -> DataFrame:
    """Balance of every account after all accepted transfers."""
    return ledger.closing_balances(_stream(spark, base).decisions, table(spark, base, "accounts"))


def ledger_postings(spark: SparkSession, base: str) -> DataFrame:
    """Debit and credit posting of each successful transfer."""
    return ledger.postings(_stream(spark, base).decisions)


def running_balances(spark: SparkSession, base: str) -> DataFrame:
    """Sender and receiver balances before and after each successful transfer."""
    st = _stream(spark, base)
    return ledger.running_balances(st.decisions, table(spark, base, "accounts"), st.width)


def payment_transactions(spark: SparkSession, base: str) -> DataFrame:
    """One transaction row per accepted request."""
    return ledger.transactions(_stream(spark, base).decisions)


def transfer_journal(spark: SparkSession, base: str) -> DataFrame:
    """Journal rows of the exactly-once transfers, continuing the stored journal."""
    st = _stream(spark, base)
    first = ledger.restart_point(table(spark, base, "wal_journal")) + 1
    j = ledger.journal(st.decisions, table(spark, base, "accounts"), first, st.width)
    return j.drop("seq")


def journal_restart_point(spark: SparkSession, base: str) -> DataFrame:
    """Largest journal sequence number and the next one to write."""
    return table(spark, base, "wal_journal").agg(F.coalesce(F.max("sequence_number"), F.lit(0)).cast("long").alias("max_sequence")).select(
        "max_sequence", (F.col("max_sequence") + 1).alias("next_sequence")
    )


def per_node_balances(spark: SparkSession, base: str) -> DataFrame:
    """Closing balance per (node, account) when each node holds its own accounts."""
    d = context.settled(spark, base, context.PER_NODE).decisions
    return ledger.per_node_closing_balances(d, table(spark, base, "accounts"))


def gateway_balances(spark: SparkSession, base: str) -> DataFrame:
    """Balances held by the primary node; empty while that node is down at the end."""
    up = nodes.final_status(table(spark, base, "processing_nodes"), table(spark, base, "node_toggles")).where(
        F.col("status") == nodes.ACTIVE
    )
    b = per_node_balances(spark, base).where(F.col("node_id") == config.DEFAULT_NODE)
    return b.join(up.select("node_id"), "node_id", "left_semi").select("account_id", "balance")


def gateway_stats(spark: SparkSession, base: str) -> DataFrame:
    """Gateway dashboard totals: each reachable node's counters summed.

    In the distributed deployment every node keeps its own requests,
    transactions and journal, so the gateway adds up the counters of the
    configured nodes it can reach (a node failed at the end of the span, or
    missing from the roster, adds nothing). The deduplication store is shared,
    so its size is counted once, and the gateway reports no journal overhead.
    """
    st = context.settled(spark, base, context.PER_NODE)
    final = nodes.final_status(table(spark, base, "processing_nodes"), table(spark, base, "node_toggles"))
    # at most the gateway's three configured nodes
    reachable = nodes.gateway_roster(final).where(F.col("status") == nodes.ACTIVE).select("node_id")
    d = st.decisions.join(F.broadcast(reachable), "node_id", "left_semi")
    ok = F.col("status") == S.SUCCESS
    eos_ok = ok & (F.col("mode") == config.EOS)
    totals = d.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(ok).alias("processed"),
        F.count_if(F.col("status") == S.DUPLICATE_REJECTED).alias("duplicates"),
        F.count_if(ok).alias("transactions"),
        F.count_if(eos_ok).alias("wal_entries"),
        F.count_if(eos_ok).alias("wal_committed"),
    )
    size = st.claims.count()
    return totals.select("*", F.lit(size).cast("long").alias("dedup_size"), F.lit(0.0).alias("wal_overhead_pct"))


def balance_invariants(spark: SparkSession, base: str) -> DataFrame:
    """Money conserved, no balance below its floor, one live success per key."""
    st = _stream(spark, base)
    acc = table(spark, base, "accounts")
    closing = ledger.closing_balances(st.decisions, acc)
    totals = closing.agg(
        F.sum("opening_balance").cast("decimal(38,2)").alias("opening_total"),
        F.sum("balance").cast("decimal(38,2)").alias("closing_total"),
    ).first()
    below = ledger.balance_floor_breaches(st.decisions, acc, st.width).count()
    eos_ok = st.decisions.where((F.col("status") == S.SUCCESS) & (F.col("mode") == config.EOS) & F.col("key").isNotNull())
    later = eos_ok.select("key", F.col("seq").alias("later_seq"))
    # a key succeeds again only after its claim has expired, so it has few successes
    doubles = eos_ok.select("key", "seq", "exp").join(later, "key").where("later_seq > seq and later_seq < exp").count()
    return spark.createDataFrame(
        [(totals["opening_total"], totals["closing_total"], below, doubles)],
        "opening_total decimal(38,2), closing_total decimal(38,2), below_floor bigint, double_claims bigint",
    )


def dedup_store_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Deduplication store after the run, newest claim first."""
    return _stream(spark, base).claims.select(
        "idempotency_key", "result_status", "node_id", "event_time_ms", "processed_ms"
    ).orderBy(F.desc("processed_ms"), "idempotency_key")


def stats_summary(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard totals after the run."""
    st = _stream(spark, base)
    size = st.claims.count()
    ok = F.col("status") == S.SUCCESS
    return st.decisions.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(ok).alias("processed"),
        F.count_if(F.col("status") == S.DUPLICATE_REJECTED).alias("duplicates"),
        F.count_if(ok).alias("transactions"),
        F.count_if(ok & (F.col("mode") == config.EOS)).alias("wal_entries"),
    ).select(
        "*",
        F.lit(size).cast("long").alias("dedup_size"),
        round2(F.col("wal_entries") / F.greatest(F.col("processed"), F.lit(1)) * 100).alias("wal_overhead_pct"),
    )


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requests per final status and journal rows per stored status."""
    req = _stream(spark, base).decisions.groupBy("status").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("REQUEST").alias("source"), "status", "n"
    )
    wal = table(spark, base, "wal_journal").groupBy("status").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("WAL").alias("source"), "status", "n"
    )
    return req.unionByName(wal)


def _processed(d: DataFrame) -> DataFrame:
    hit = (F.col("status").isin(S.SUCCESS, S.DUPLICATE_REJECTED)) | (F.col("reason") == S.INSUFFICIENT_FUNDS)
    return d.where(hit).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("status") == S.SUCCESS).alias("success"),
        F.count_if(F.col("status") == S.DUPLICATE_REJECTED).alias("duplicates"),
        F.count_if(F.col("reason") == S.INSUFFICIENT_FUNDS).alias("funds_errors"),
    )


def node_processed_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requests each node actually processed."""
    return _processed(_stream(spark, base).decisions)


def node_status_report(spark: SparkSession, base: str) -> DataFrame:
    """Roster with end-of-span status and handled-request counts."""
    final = nodes.final_status(table(spark, base, "processing_nodes"), table(spark, base, "node_toggles"))
    p = _processed(_stream(spark, base).decisions).select("node_id", F.col("processed").alias("handled"))
    return final.join(p, "node_id", "left").select(
        "node_id", "node_name", "status", (F.col("processed_count") + F.coalesce(F.col("handled"), F.lit(0))).alias("processed_count")
    )


def gateway_node_list(spark: SparkSession, base: str) -> DataFrame:
    """The gateway's three configured nodes; a missing one shows as FAILED."""
    final = nodes.final_status(table(spark, base, "processing_nodes"), table(spark, base, "node_toggles"))
    return nodes.gateway_roster(final)


def response_code():
    """Response code of a decision: 503 failed node, 400 bad input, else 200."""
    bad = F.col("reason").isin(S.INVALID, S.UNKNOWN_NODE, S.STALE, S.UNKNOWN_ACCOUNT)
    return F.when(F.col("reason") == S.NODE_FAILED, F.lit(503)).when(bad, F.lit(400)).otherwise(F.lit(200)).cast("int")


def result_codes(spark: SparkSession, base: str) -> DataFrame:
    """Response code of each request: 503 failed node, 400 bad input, else 200."""
    return _stream(spark, base).decisions.select("seq", response_code().alias("code"))


def duplicate_answers(spark: SparkSession, base: str) -> DataFrame:
    """For every rejected duplicate, the result of the payment that holds its key.

    A payment of this run answers with its own transaction; a claim carried over from
    an earlier run answers with the result stored in it, as far as that is readable.
    """
    duplicates = _stream(spark, base).decisions.where(F.col("status") == S.DUPLICATE_REJECTED)
    own = duplicates.where(~F.col("carried_dup")).select(
        "seq", "idempotency_key", F.col("holder_seq").alias("first_seq"), F.lit(S.SUCCESS).alias("result_status"),
        transaction_id("holder_seq").alias("transaction_id"), F.col("holder_amount").alias("amount"),
    )
    stored = F.when(F.json_object_keys("result_data").isNotNull(), F.col("result_data"))
    carried = duplicates.where("carried_dup").join(table(spark, base, "dedup_claims").select("idempotency_key", "result_status", "result_data"), "idempotency_key")
    carried = carried.select(
        "seq", "idempotency_key", F.lit(None).cast("long").alias("first_seq"), "result_status",
        F.get_json_object(stored, "$.transactionId").alias("transaction_id"),
        F.round(F.get_json_object(stored, "$.amount").try_cast("decimal(38,10)"), 2).alias("amount"),
    )
    return own.unionByName(carried).withColumn("amount", F.col("amount").try_cast("decimal(18,2)"))


def refund_double_charges(spark: SparkSession, base: str) -> DataFrame:
    """Every charge of a payment beyond its first, refunded as far as the receiver can pay it back.

    Refunds are payments from receiver to sender. They are decided in order after the
    last request, from the closing balances, by the same rounds as the requests.
    """
    st = _stream(spark, base)
    paid = ledger.successes(st.decisions).where(F.col("key").isNotNull())
    first = paid.groupBy("key").agg(F.min("seq").alias("first_seq"))
    surplus = paid.join(first, "key").where(F.col("seq") > F.col("first_seq"))
    closing = closing_balances(spark, base).select(F.col("account_id").alias("acct_s"), F.col("balance").alias("open_s"))
    none = F.lit(None)
    refunds = surplus.select(
        "seq", F.col("receiver_account").alias("acct_s"), F.col("sender_account").alias("acct_r"), "amount",
        none.cast("string").alias("key"), none.cast("long").alias("exp"),
    ).join(closing, "acct_s")
    done, _ = accept_payments(reliable_checkpoint(refunds), st.width)
    status = F.when(F.col("refunded"), F.lit("REFUNDED")).otherwise(F.lit(S.INSUFFICIENT_FUNDS))
    return surplus.join(done.withColumn("refunded", F.lit(True)), "seq", "left").select(
        "seq", F.col("key").alias("idempotency_key"), "first_seq", F.col("amount").cast("decimal(18,2)").alias("amount"), status.alias("status")
    )


def payment_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """What became of each payment over all its retries: charges, money, wait and last status."""
    paid = F.col("status") == S.SUCCESS
    first = lambda c, seq: F.min_by(c, seq)
    rows = _stream(spark, base).decisions.where(F.col("key").isNotNull())
    return rows.groupBy(F.col("key").alias("idempotency_key")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(paid).alias("charges"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("charged_amount"),
        F.min(F.when(paid, F.col("seq"))).alias("first_charge_seq"),
        (first("processing_time_ms", F.when(paid, F.col("seq"))) - first("processing_time_ms", F.col("seq"))).alias("wait_ms"),
        F.max_by("status", "seq").alias("last_status"),
        F.max_by("reason", "seq").alias("last_reason"),
    )


def account_statements(spark: SparkSession, base: str) -> DataFrame:
    """Per account and day with transfers: balance brought forward, money sent and received, closing balance."""
    ok = ledger.successes(_stream(spark, base).decisions)
    day = F.to_date(F.timestamp_millis("processing_time_ms")).alias("statement_day")
    none = F.lit(0).cast("decimal(18,2)")
    sent = ok.select(F.col("sender_account").alias("account_id"), day, F.col("amount").alias("out"), none.alias("in"), F.lit(1).alias("side"))
    received = ok.select(F.col("receiver_account").alias("account_id"), day, none.alias("out"), F.col("amount").alias("in"), F.lit(-1).alias("side"))
    days = sent.unionByName(received).groupBy("account_id", "statement_day").agg(
        F.sum("out").alias("sent"), F.sum("in").alias("received"),
        F.count_if(F.col("side") == 1).alias("sent_count"), F.count_if(F.col("side") == -1).alias("received_count"),
    )
    # one row per account and day, so even the busiest account has few
    so_far = Window.partitionBy("account_id").orderBy("statement_day").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.col("opening_balance") + F.sum(F.col("received") - F.col("sent")).over(so_far)
    rows = days.join(table(spark, base, "accounts").select("account_id", "opening_balance"), "account_id").withColumn("closing", closing)
    money = {c: F.col(c).cast("decimal(18,2)").alias(c) for c in ("sent", "received", "closing")}
    opening = (F.col("closing") - F.col("received") + F.col("sent")).cast("decimal(18,2)").alias("opening")
    return rows.select("account_id", "statement_day", opening, money["sent"], money["received"], "sent_count", "received_count", money["closing"])


def funds_then_success(spark: SparkSession, base: str) -> DataFrame:
    """Keys first refused for funds that later succeeded."""
    d = _stream(spark, base).decisions.where((F.col("mode") == config.EOS) & F.col("key").isNotNull())
    refused = d.where(F.col("reason") == S.INSUFFICIENT_FUNDS)
    first = refused.groupBy("key").agg(F.min("seq").alias("first_refused_seq"))
    succ = d.where(F.col("status") == S.SUCCESS).join(first, "key").where(F.col("seq") > F.col("first_refused_seq"))
    after = succ.groupBy("key", "first_refused_seq").agg(F.min("seq").alias("success_seq"))
    n = refused.join(after.select("key", "success_seq"), "key").where(F.col("seq") < F.col("success_seq")).groupBy("key").agg(
        F.count(F.lit(1)).alias("refusals")
    )
    return after.join(n, "key").select(F.col("key").alias("idempotency_key"), "first_refused_seq", "success_seq", "refusals")


def ttl_recharges(spark: SparkSession, base: str) -> DataFrame:
    """Keys charged more than once because the earlier claim expired."""
    d = _stream(spark, base).decisions.where((F.col("mode") == config.EOS) & F.col("key").isNotNull() & (F.col("status") == S.SUCCESS))
    return (
        d.groupBy(F.col("key").alias("idempotency_key"))
        .agg(
            F.count(F.lit(1)).alias("successes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
        )
        .where(F.col("successes") >= 2)
    )


def payload_mismatch_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Rejected duplicates whose payload differs from the winning request's."""
    st = _stream(spark, base)
    d = st.decisions.where(F.col("key").isNotNull())
    winner = F.when(
        (F.col("status") == S.SUCCESS) & (F.col("mode") == config.EOS),
        F.struct(F.col("seq").alias("w_seq"), F.col("amount").alias("w_amt"), F.col("sender_account").alias("w_s"), F.col("receiver_account").alias("w_r")),
    )
    held = prefix.running(
        d.select("key", "seq", "status", "amount", "sender_account", "receiver_account", winner.alias("w")),
        ["key"], "seq", [prefix.Running("held", "last", F.col("w"))], st.width, inclusive=False, null_safe=False,
    )
    dup = held.where((F.col("status") == S.DUPLICATE_REJECTED) & F.col("held").isNotNull())
    diff = F.concat_ws(
        ",",
        F.when(~F.col("amount").eqNullSafe(F.col("held.w_amt")), F.lit("amount")),
        F.when(~F.col("sender_account").eqNullSafe(F.col("held.w_s")), F.lit("sender")),
        F.when(~F.col("receiver_account").eqNullSafe(F.col("held.w_r")), F.lit("receiver")),
    )
    return dup.select("seq", F.col("held.w_seq").alias("winner_seq"), diff.alias("diff")).where(F.col("diff") != "")


def stuck_claim_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Requests rejected by a carried-over claim that never completed."""
    d = _stream(spark, base).decisions
    return d.where(
        (F.col("status") == S.DUPLICATE_REJECTED) & F.col("carried_dup") & (F.col("c_status") == "PROCESSING")
    ).select("seq", "idempotency_key")


def top_receivers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts receiving the most money (top-k report)."""
    ok = ledger.successes(_stream(spark, base).decisions).where(F.col("sender_account") != F.col("receiver_account"))
    agg = ok.groupBy("receiver_account").agg(
        F.sum("amount").cast("decimal(38,2)").alias("inflow"), F.count(F.lit(1)).alias("transfers")
    )
    order = [F.desc("inflow"), F.col("receiver_account")]
    # the ranking window sees only the n rows left by the top-k
    top = agg.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "receiver_account", "inflow", "transfers"
    ).orderBy("rank")
