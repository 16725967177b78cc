"""Ledger views of a settlement: postings, balances, transactions, journal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow import config
from remitflow.functions.columns import transaction_id
from remitflow.operators import prefix
from remitflow.operators.settlement import SUCCESS

MONEY = "decimal(18,2)"


def successes(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("status") == SUCCESS)


def postings(decisions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Double entry: each success debits the sender and credits the receiver; ``keep`` names further columns."""
    ok = successes(decisions)
    debit = ok.select(
        "seq", F.col("sender_account").alias("account_id"), F.lit("DEBIT").alias("side"),
        (-F.col("amount")).cast(MONEY).alias("delta"), *keep,
    )
    credit = ok.select(
        "seq", F.col("receiver_account").alias("account_id"), F.lit("CREDIT").alias("side"),
        F.col("amount").cast(MONEY).alias("delta"), *keep,
    )
    return debit.unionByName(credit)


def closing_balances(decisions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening balance plus the net of all successful postings, per account.

    Postings are pre-aggregated per account (map-side partial sums) before the
    join to the account table, so the merchant account costs one row.
    """
    net = postings(decisions).groupBy("account_id").agg(F.sum("delta").alias("net"))
    return accounts.select("account_id", "opening_balance").join(net, "account_id", "left").select(
        "account_id",
        "opening_balance",
        (F.col("opening_balance") + F.coalesce(F.col("net"), F.lit(0))).cast(MONEY).alias("balance"),
    )


def per_node_closing_balances(decisions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Closing balance per (node, account) when every node keeps its own accounts."""
    ok = successes(decisions)
    moves = ok.select("node_id", F.col("sender_account").alias("account_id"), (-F.col("amount")).alias("d")).unionByName(
        ok.select("node_id", F.col("receiver_account").alias("account_id"), F.col("amount").alias("d"))
    )
    net = moves.groupBy("node_id", "account_id").agg(F.sum("d").alias("net"))
    grid = accounts.select(
        F.explode(F.array(*[F.lit(n) for n in config.GATEWAY_NODES])).alias("node_id"),
        "account_id",
        "opening_balance",
    )
    return grid.join(net, ["node_id", "account_id"], "left").select(
        "node_id",
        "account_id",
        (F.col("opening_balance") + F.coalesce(F.col("net"), F.lit(0))).cast(MONEY).alias("balance"),
    )


def running_balances(decisions: DataFrame, accounts: DataFrame, width: int) -> DataFrame:
    """Sender and receiver balance right before and after each successful transfer.

    For every success two lookups (sender, receiver) read the running sum of
    earlier postings on their account; lookups sort before the postings of
    the same request, so a self transfer sees the balance before itself.
    """
    ok = successes(decisions).select("seq", "sender_account", "receiver_account", "amount")
    rows = (
        ok.select(F.col("sender_account").alias("acct"), (F.col("seq") * 4).alias("o"), F.col("seq").alias("q"), F.lit("s").alias("role"), F.lit(None).cast(MONEY).alias("d"))
        .unionByName(ok.select(F.col("receiver_account").alias("acct"), (F.col("seq") * 4 + 1).alias("o"), F.col("seq").alias("q"), F.lit("r").alias("role"), F.lit(None).cast(MONEY).alias("d")))
        .unionByName(ok.select(F.col("sender_account").alias("acct"), (F.col("seq") * 4 + 2).alias("o"), F.lit(None).cast("long").alias("q"), F.lit(None).cast("string").alias("role"), (-F.col("amount")).cast(MONEY).alias("d")))
        .unionByName(ok.select(F.col("receiver_account").alias("acct"), (F.col("seq") * 4 + 3).alias("o"), F.lit(None).cast("long").alias("q"), F.lit(None).cast("string").alias("role"), F.col("amount").cast(MONEY).alias("d")))
    )
    summed = prefix.running(rows, ["acct"], "o", [prefix.Running("before", "sum", F.col("d"))], width * 4, inclusive=False, null_safe=False)
    opening = accounts.select(F.col("account_id").alias("acct"), "opening_balance")
    looked = summed.where(F.col("q").isNotNull()).join(opening, "acct", "left").select(
        F.col("q").alias("seq"), "role", (F.col("opening_balance") + F.col("before")).cast(MONEY).alias("bal")
    )
    s = looked.where(F.col("role") == "s").select("seq", F.col("bal").alias("sender_before"))
    r = looked.where(F.col("role") == "r").select("seq", F.col("bal").alias("receiver_before"))
    return ok.join(s, "seq").join(r, "seq").select(
        "seq",
        "sender_before",
        "receiver_before",
        (F.col("sender_before") - F.col("amount")).cast(MONEY).alias("sender_after"),
        (F.col("receiver_before") + F.col("amount")).cast(MONEY).alias("receiver_after"),
    )


def balance_floor_breaches(decisions: DataFrame, accounts: DataFrame, width: int) -> DataFrame:
    """Accounts whose balance after some success is below ``min(0, opening)``."""
    p = postings(decisions).withColumn("o", F.col("seq") * 2 + F.when(F.col("side") == "DEBIT", 0).otherwise(1))
    run = prefix.running(p, ["account_id"], "o", [prefix.Running("net", "sum", F.col("delta"))], width * 2, null_safe=False)
    lowest = run.groupBy("account_id").agg(F.min("net").alias("low"))
    return (
        accounts.select("account_id", "opening_balance")
        .join(lowest, "account_id")
        .where(F.col("opening_balance") + F.col("low") < F.least(F.lit(0), F.col("opening_balance")))
    )


def transactions(decisions: DataFrame) -> DataFrame:
    """One transaction row per success; at-least-once keys carry the ``_alo`` suffix."""
    ok = successes(decisions)
    key = F.when(F.col("mode") == config.ALO, F.concat(F.col("idempotency_key"), F.lit(config.ALO_KEY_SUFFIX))).otherwise(
        F.col("idempotency_key")
    )
    return ok.select(
        transaction_id("seq").alias("transaction_id"),
        F.col("request_id").alias("payment_request_id"),
        key.alias("idempotency_key"),
        "sender_account",
        "receiver_account",
        F.col("amount").cast(MONEY).alias("amount"),
        "node_id",
        F.col("processing_time_ms").alias("executed_ms"),
    )


def restart_point(wal: DataFrame) -> int:
    """Largest journal sequence number written so far, 0 for an empty journal."""
    return int(wal.agg(F.coalesce(F.max("sequence_number"), F.lit(0))).first()[0])


def journal(decisions: DataFrame, accounts: DataFrame, first: int, width: int) -> DataFrame:
    """Committed TRANSFER journal rows for exactly-once successes, numbered from ``first``.

    The gap-free numbering is a running count over ``seq``, done with the
    two-level scan so that it does not collect the stream in one task.
    """
    eos = successes(decisions).where(F.col("mode") == config.EOS)
    numbered = prefix.positions(eos.select("seq"), [], "seq", width, "pos")
    bal = running_balances(decisions, accounts, width)
    img_before = F.to_json(F.struct(F.col("sender_before").alias("sender"), F.col("receiver_before").alias("receiver")))
    img_after = F.to_json(F.struct(F.col("sender_after").alias("sender"), F.col("receiver_after").alias("receiver")))
    return (
        eos.join(numbered, "seq")
        .join(bal, "seq")
        .select(
            (F.lit(first) + F.col("pos")).cast("long").alias("sequence_number"),
            F.lit("TRANSFER").alias("operation_type"),
            F.col("request_id").alias("payment_id"),
            "idempotency_key",
            "node_id",
            F.lit("COMMITTED").alias("status"),
            img_before.alias("data_before"),
            img_after.alias("data_after"),
            "seq",
        )
    )
