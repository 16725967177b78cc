"""Readers of the service tables, with explicit schemas.

Tables are Parquet datasets named ``<base>/<table>.parquet``. Reading with a
declared schema keeps scans from inferring types and lets Catalyst prune the
columns a job does not use and push its filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "payment_requests": _schema(
        ("seq", T.LongType()),
        ("request_id", T.StringType()),
        ("idempotency_key", T.StringType()),
        ("sender_account", T.StringType()),
        ("receiver_account", T.StringType()),
        ("amount", MONEY),
        ("mode", T.StringType()),
        ("node_id", T.StringType()),
        ("retry_count", T.IntegerType()),
        ("event_time_ms", T.LongType()),
        ("processing_time_ms", T.LongType()),
        ("elapsed_ms", T.DoubleType()),
        ("wal_write_ms", T.DoubleType()),
    ),
    "payment_messages": _schema(
        ("msg_id", T.LongType()),
        ("received_ms", T.LongType()),
        ("channel", T.StringType()),
        ("body", T.StringType()),
    ),
    "accounts": _schema(
        ("account_id", T.StringType()),
        ("owner_name", T.StringType()),
        ("opening_balance", MONEY),
        ("created_ms", T.LongType()),
        ("updated_ms", T.LongType()),
    ),
    "processing_nodes": _schema(
        ("node_id", T.StringType()),
        ("node_name", T.StringType()),
        ("status", T.StringType()),
        ("last_heartbeat_ms", T.LongType()),
        ("processed_count", T.LongType()),
    ),
    "node_toggles": _schema(
        ("toggle_id", T.LongType()),
        ("node_id", T.StringType()),
        ("toggled_at_ms", T.LongType()),
    ),
    "dedup_claims": _schema(
        ("idempotency_key", T.StringType()),
        ("original_request", T.StringType()),
        ("result_status", T.StringType()),
        ("result_data", T.StringType()),
        ("processed_ms", T.LongType()),
        ("node_id", T.StringType()),
        ("event_time_ms", T.LongType()),
    ),
    "ledger_transactions": _schema(
        ("transaction_id", T.StringType()),
        ("payment_request_id", T.StringType()),
        ("idempotency_key", T.StringType()),
        ("sender_account", T.StringType()),
        ("receiver_account", T.StringType()),
        ("amount", MONEY),
        ("executed_ms", T.LongType()),
        ("node_id", T.StringType()),
    ),
    "wal_journal": _schema(
        ("sequence_number", T.LongType()),
        ("operation_type", T.StringType()),
        ("payment_id", T.StringType()),
        ("idempotency_key", T.StringType()),
        ("data_before", T.StringType()),
        ("data_after", T.StringType()),
        ("node_id", T.StringType()),
        ("status", T.StringType()),
        ("logged_ms", T.LongType()),
        ("committed_ms", T.LongType()),
    ),
    "journal_log": _schema(
        ("entry_id", T.LongType()),
        ("sequence_number", T.LongType()),
        ("payment_id", T.StringType()),
        ("node_id", T.StringType()),
        ("logged_ms", T.LongType()),
    ),
    "run_settings": _schema(
        ("run_id", T.LongType()),
        ("events", T.IntegerType()),
        ("duplicate_rate", T.DoubleType()),
        ("window_seconds", T.IntegerType()),
        ("delay_ms", T.IntegerType()),
        ("seed", T.LongType()),
        ("requested_ms", T.LongType()),
    ),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one service table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def table_version(spark: SparkSession, base: str, name: str) -> tuple[int, int, int]:
    """Files, bytes and modification time of a table; another value means that it was written anew."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = store.getContentSummary(path)
    return content.getFileCount(), content.getLength(), store.getFileStatus(path).getModificationTime()


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: the stream redelivers some requests as exact copies.

    Copies are equal in every column, so keeping any one of them is exact.
    This is a shuffle on ``seq``; every later per-request plan builds on it.
    """
    return requests.dropDuplicates(["seq"])


def read_requests(spark: SparkSession, base: str) -> DataFrame:
    """The request stream with repeated deliveries removed."""
    return distinct_requests(read_table(spark, base, "payment_requests"))


def distinct_toggles(toggles: DataFrame) -> DataFrame:
    """One row per ``toggle_id``; a logged-twice toggle flips the node once."""
    return toggles.dropDuplicates(["toggle_id"])
