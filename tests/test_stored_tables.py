"""Stored tables: replaced in one step, the same after a repeated run, the old ones after a stop."""

from __future__ import annotations

import pytest

from conftest import data_dir
from remitflow.plans import settlement, storing


def rows(table, drop=()):
    return sorted((tuple(r) for r in table.read().drop(*drop).collect()), key=repr)


@pytest.fixture
def numbers(spark):
    return spark.range(3).selectExpr("id", "id * 2 AS double")


def test_runs_and_messages_over_one_journal_never_share_a_number(spark, tmp_path):
    base, root = data_dir("odd"), str(tmp_path)
    storing.store_settlement(spark, base, root, "monday")
    first = rows(storing.stored(spark, root, "journal"))
    storing.store_settlement(spark, base, root, "tuesday")
    tables = storing.store_messages(spark, base, root, "messages")
    before = {name: rows(table) for name, table in tables.items()}
    storing.store_messages(spark, base, root, "messages")
    assert {name: rows(table) for name, table in tables.items()} == before
    used = [r[0] for r in before["journal"]]
    assert len(set(used)) == len(used) > 2 * len(first)
    assert min(used) == settlement.journal_restart_point(spark, base).first()["next_sequence"]
    assert max(used) - min(used) + 1 == len(used)
    assert {r[-1] for r in before["message_quarantine"]} <= {"PARSE_ERROR", "MISSING_SENDER", "MISSING_RECEIVER", "BAD_AMOUNT"}
    assert len(before["commands"]) + len(before["message_quarantine"]) == spark.read.parquet(f"{base}/payment_messages.parquet").count()
