"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

TABLES = (
    "payment_requests", "payment_messages", "accounts", "processing_nodes", "node_toggles",
    "dedup_claims", "ledger_transactions", "wal_journal", "run_settings",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from remitflow.session import build_session

    s = build_session(
        "local[8]",
        spark__sql__shuffle__partitions="8",
        spark__driver__memory="8g",
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="remitflow-test-"))
    yield s


@pytest.fixture(scope="session")
def duck_views():
    """A DuckDB connection per table folder with the tables as views."""
    import duckdb

    cons = {}

    def get(name: str):
        if name not in cons:
            con = duckdb.connect()
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(name)}/{t}.parquet')")
            cons[name] = con
        return cons[name]

    return get
