"""Audit journal reconciliation and recovery after a failure.

Matching a journal row to a transaction means ``payment_id =
payment_request_id`` *or* equal idempotency keys. A single join on an OR
condition plans as a nested loop over both tables, so each side of the OR is
an equi semi join of its own and the two flags are combined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow import config
from remitflow.functions.columns import has_text

PENDING = "PENDING"
COMMITTED = "COMMITTED"
ROLLED_BACK = "ROLLED_BACK"


def transaction_match(wal: DataFrame, txns: DataFrame) -> DataFrame:
    """Every journal row with flags: matched by payment id, by key, either."""
    ids = txns.select(F.col("payment_request_id").alias("payment_id")).where(F.col("payment_id").isNotNull())
    keys = txns.select(F.col("idempotency_key")).where(F.col("idempotency_key").isNotNull())
    by_id = wal.join(ids, "payment_id", "left_semi").select("sequence_number", F.lit(True).alias("by_payment_id"))
    by_key = wal.join(keys, "idempotency_key", "left_semi").select("sequence_number", F.lit(True).alias("by_key"))
    return (
        wal.join(by_id, "sequence_number", "left")
        .join(by_key, "sequence_number", "left")
        .withColumn("by_payment_id", F.coalesce(F.col("by_payment_id"), F.lit(False)))
        .withColumn("by_key", F.coalesce(F.col("by_key"), F.lit(False)))
        .withColumn("matched", F.col("by_payment_id") | F.col("by_key"))
    )


def recover(wal: DataFrame, txns: DataFrame) -> DataFrame:
    """New status of every PENDING row: COMMITTED when a transaction matches, else ROLLED_BACK.

    Balances are never touched: a matched transfer was applied, an unmatched
    one never was.
    """
    pending = wal.where(F.col("status") == PENDING)
    return transaction_match(pending, txns).select(
        "sequence_number",
        "payment_id",
        F.when(F.col("matched"), F.lit(COMMITTED)).otherwise(F.lit(ROLLED_BACK)).alias("new_status"),
    )


def recovered_journal(wal: DataFrame, txns: DataFrame) -> DataFrame:
    """The whole journal with PENDING rows resolved (the table recovery rewrites).

    Resolved rows get the time of the recovery as ``committed_ms``.
    """
    return with_resolved(wal, recover(wal, txns))


def with_resolved(wal: DataFrame, resolved: DataFrame) -> DataFrame:
    """``wal`` with the new statuses that :func:`recover` found."""
    res = resolved.select("sequence_number", "new_status")
    done = F.col("new_status").isNotNull()
    return (
        wal.join(res, "sequence_number", "left")
        .withColumn("committed_ms", F.when(done, F.unix_millis(F.current_timestamp())).otherwise(F.col("committed_ms")))
        .withColumn("status", F.coalesce(F.col("new_status"), F.col("status")))
        .drop("new_status")
    )


def recovery_totals(resolved: DataFrame) -> DataFrame:
    """pending_found and rolled_back of one recovery run."""
    return resolved.agg(
        F.count(F.lit(1)).alias("pending_found"),
        F.count_if(F.col("new_status") == ROLLED_BACK).alias("rolled_back"),
    )


def recovered_claims(claims: DataFrame, journal: DataFrame) -> DataFrame:
    """The deduplication store after a failure, from a recovered ``journal``.

    A claim that never completed is completed if the journal has its payment, and
    released otherwise. A payment of the journal without a claim gets one again.
    """
    paid = journal.where((F.col("status") == COMMITTED) & has_text("idempotency_key"))
    latest = F.max_by(F.struct(F.col("node_id").alias("paid_node"), F.col("logged_ms").alias("paid_ms")), "sequence_number").alias("paid")
    paid = paid.groupBy("idempotency_key").agg(latest)
    open_claim = F.col("result_status") == "PROCESSING"
    action = (
        F.when(F.col("result_status").isNull(), F.lit("RESTORED"))
        .when(~open_claim, F.lit("KEPT"))
        .when(F.col("paid").isNotNull(), F.lit("COMPLETED"))
    )
    rows = claims.join(paid, "idempotency_key", "full").withColumn("action", action).where("action is not null")
    return rows.select(
        "idempotency_key",
        F.when(F.col("action") == "KEPT", F.col("result_status")).otherwise(F.lit("SUCCESS")).alias("result_status"),
        F.when(F.col("action") == "RESTORED", F.col("paid.paid_node")).otherwise(F.col("node_id")).alias("node_id"),
        F.when(F.col("action") == "RESTORED", F.col("paid.paid_ms")).otherwise(F.col("event_time_ms")).alias("event_time_ms"),
        "action",
    )


def number_faults(entries: DataFrame, range_size: int = 1 << 20) -> DataFrame:
    """Gaps and repeats in the numbers of journal ``entries`` (entry_id, sequence_number).

    Copies of one entry count once. The number before each is looked up inside a
    range of ``range_size`` numbers; only the first of a range needs the last of
    an earlier one, which a summary with one row for each range gives.
    """
    holders = entries.select("entry_id", "sequence_number").distinct().groupBy("sequence_number").agg(F.count("*").alias("n"))
    part = F.floor(F.col("sequence_number") / range_size)
    numbers = holders.withColumn("part", part)
    ends = numbers.groupBy("part").agg(F.max("sequence_number").alias("last"))
    ends = ends.select("part", F.lag("last").over(Window.orderBy("part")).alias("before"))
    previous = F.lag("sequence_number").over(Window.partitionBy("part").orderBy("sequence_number"))
    numbers = numbers.withColumn("previous", previous).join(ends, "part")
    numbers = numbers.withColumn("previous", F.coalesce("previous", "before"))
    gaps = numbers.where("sequence_number > previous + 1").select(
        F.lit("GAP").alias("kind"), (F.col("previous") + 1).alias("first_sequence"),
        (F.col("sequence_number") - 1).alias("last_sequence"), (F.col("sequence_number") - F.col("previous") - 1).alias("entries"),
    )
    repeats = holders.where("n > 1").select(
        F.lit("REPEAT").alias("kind"), F.col("sequence_number").alias("first_sequence"),
        F.col("sequence_number").alias("last_sequence"), F.col("n").alias("entries"),
    )
    return gaps.unionByName(repeats)


def reconcile(wal: DataFrame, txns: DataFrame) -> DataFrame:
    """Committed entries without a transfer, and exactly-once transfers without an entry."""
    committed = transaction_match(wal.where(F.col("status") == COMMITTED), txns).where(~F.col("matched"))
    a = committed.select(F.lit("COMMITTED_WITHOUT_TXN").alias("kind"), F.col("sequence_number").cast("string").alias("ref"))
    eos_tx = txns.where(~F.coalesce(F.col("idempotency_key").endswith(config.ALO_KEY_SUFFIX), F.lit(False)))
    wids = wal.select(F.col("payment_id").alias("payment_request_id")).where(F.col("payment_request_id").isNotNull())
    wkeys = wal.select("idempotency_key").where(F.col("idempotency_key").isNotNull())
    unmatched = eos_tx.join(wids, "payment_request_id", "left_anti").join(wkeys, "idempotency_key", "left_anti")
    b = unmatched.select(F.lit("TXN_WITHOUT_ENTRY").alias("kind"), F.col("transaction_id").alias("ref"))
    return a.unionByName(b)
