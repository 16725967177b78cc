"""Jobs that store results under one folder, each table replaced in one step.

Every job can run again: it replaces what it stored before and leaves the rest, see
:mod:`remitflow.sources.stored`. ``root`` is the folder of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow import config
from remitflow.operators import journal as J
from remitflow.operators import ledger, metrics
from remitflow.operators import settlement as S
from remitflow.plans import benchmark, context
from remitflow.plans.context import table
from remitflow.plans.messages import settled_messages
from remitflow.plans.requests import first_fault
from remitflow.session import reliable_checkpoint
from remitflow.sources.stored import StoredTable, reserve_numbers

MESSAGE_FIELDS = ("msg_id", "sender_account", "receiver_account", "amount", "node_id", "mode", "idempotency_key", "retry_count", "event_time_ms")


def stored(spark: SparkSession, root: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{root.rstrip('/')}/{name}")


def _put_all(spark: SparkSession, root: str, frames: dict[str, DataFrame], part: str) -> dict[str, StoredTable]:
    tables = {name: stored(spark, root, name) for name in frames}
    for name, rows in frames.items():
        tables[name].put(rows, part)
    return tables


def _run_outputs(spark: SparkSession, base: str, root: str, run: S.Settlement, run_id: str) -> dict[str, DataFrame]:
    """Statuses, transactions, journal rows, claims and balances of a settlement.

    The journal rows get numbers that no other run or stream over ``root`` has.
    """
    accounts, d = table(spark, base, "accounts"), run.decisions
    entries = ledger.successes(d).where(F.col("mode") == config.EOS).count()
    first_free = ledger.restart_point(table(spark, base, "wal_journal")) + 1
    first = reserve_numbers(stored(spark, root, "journal_numbers"), run_id, entries, first_free)
    return {
        "requests": d.select("seq", "request_id", "mode", "node_id", "status", "reason"),
        "transactions": ledger.transactions(d),
        "journal": ledger.journal(d, accounts, first, run.width).drop("seq"),
        "claims": run.claims.drop("origin"),
        "balances": ledger.closing_balances(d, accounts),
    }


def store_settlement(spark: SparkSession, base: str, root: str, run_id: str) -> dict[str, StoredTable]:
    """Settle the request stream and store every output of the run.

    Beside the outputs of the settlement, the quarantine gets every request that was
    invalid, too old or of an unknown account, with the first check that it failed.
    """
    run = context.settled(spark, base, context.STREAM)
    fault = F.when(F.col("reason") == S.INVALID, first_fault()).otherwise(F.col("reason"))
    refused = run.decisions.where(F.col("reason").isin(S.INVALID, S.STALE, S.UNKNOWN_ACCOUNT)).select(
        "seq", "request_id", "sender_account", "receiver_account", "amount", fault.alias("reason")
    )
    return _put_all(spark, root, _run_outputs(spark, base, root, run, run_id) | {"quarantine": refused}, run_id)


def store_messages(spark: SparkSession, base: str, root: str, run_id: str) -> dict[str, StoredTable]:
    """Parse and settle the raw messages; store the typed commands, the refused ones with reason, and all outputs."""
    commands, run = settled_messages(spark, base)
    frames = {
        "commands": commands.where("valid").select(*MESSAGE_FIELDS),
        "message_quarantine": commands.where("not valid").select(*MESSAGE_FIELDS, "reason"),
    }
    return _put_all(spark, root, frames | _run_outputs(spark, base, root, run, run_id), run_id)


def store_benchmark(spark: SparkSession, base: str, root: str) -> dict[str, StoredTable]:
    """Store the run row, the window rows and the restart snapshot of each mode, in place of earlier ones."""
    tables = {name: stored(spark, root, name) for name in ("runs", "windows", "checkpoints")}
    tables["runs"].merge(benchmark.benchmark_compare(spark, base), ["mode"])
    tables["windows"].merge(benchmark.window_metrics(spark, base), ["mode", "window_start_ms"])
    tables["checkpoints"].merge(benchmark.processor_checkpoint(spark, base), ["mode"])
    return tables


def store_daily_runs(spark: SparkSession, base: str, root: str) -> dict[str, StoredTable]:
    """Run the benchmark for every day of the stream and store its runs, their windows and the snapshot of each mode.

    A day that is run again replaces its rows; days that the stream no longer holds stay.
    """
    rows = reliable_checkpoint(benchmark.daily_runs(spark, base))
    by = ("run_day", "mode")
    tables = {name: stored(spark, root, name) for name in ("daily_runs", "daily_windows", "checkpoints")}
    tables["daily_runs"].merge(benchmark.daily_summary(rows), list(by))
    tables["daily_windows"].merge(metrics.window_metrics(rows, by=by), [*by, "window_start_ms"])
    tables["checkpoints"].merge(benchmark.processor_checkpoint(spark, base), ["mode"])
    return tables


def stored_history(spark: SparkSession, root: str) -> DataFrame | None:
    """All stored daily runs, newest first, with the newest of each mode marked; None before the first."""
    runs = stored(spark, root, "daily_runs").read()
    return None if runs is None else benchmark.with_latest(runs).orderBy(F.desc("run_day"), "mode")


def recover_journal(spark: SparkSession, base: str, root: str) -> tuple[int, int]:
    """Resolve the pending entries of the journal, replace it, and return how many were pending and rolled back.

    The first recovery reads the journal at ``base``, later ones the stored one.
    """
    journal = stored(spark, root, "recovered_journal")
    entries = journal.read()
    entries = table(spark, base, "wal_journal") if entries is None else entries
    transactions = table(spark, base, "ledger_transactions")
    resolved = reliable_checkpoint(J.recover(entries, transactions))
    totals = J.recovery_totals(resolved).first()
    if totals["pending_found"] or not journal.version():
        journal.put(J.with_resolved(entries, resolved))
    return totals["pending_found"], totals["rolled_back"]
