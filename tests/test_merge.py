"""Upsert of report tables on hand-made rows."""

from __future__ import annotations

from remitflow.operators.merge import upsert


def test_incoming_rows_replace_stored_rows_of_the_same_key(spark):
    stored = spark.createDataFrame(
        [("EOS", 0, 5), ("ALO", 0, 3), ("EOS", 10, 1)], "mode string, window_start_ms long, requests long"
    )
    incoming = spark.createDataFrame([("EOS", 0, 9), ("EOS", 20, 2)], "mode string, window_start_ms long, requests long")
    got = {tuple(r) for r in upsert(stored, incoming, ["mode", "window_start_ms"]).collect()}
    assert got == {
        ("EOS", 0, 9, "incoming"),
        ("EOS", 20, 2, "incoming"),
        ("ALO", 0, 3, "stored"),
        ("EOS", 10, 1, "stored"),
    }
