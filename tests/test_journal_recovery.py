"""Journal recovery, number faults and unreadable message fields, on small rows worked out by hand."""

from __future__ import annotations
from remitflow.operators import journal, ledger


def test_gaps_and_repeats(spark):
    entries = spark.createDataFrame(
        [(1, 10), (1, 10), (2, 11), (3, 14), (4, 14), (5, 30)], "entry_id bigint, sequence_number bigint"
    )
    for size in (1, 4, 1 << 20):
        got = sorted(tuple(r) for r in journal.number_faults(entries, size).collect())
        assert got == [("GAP", 12, 13, 2), ("GAP", 15, 29, 15), ("REPEAT", 14, 14, 2)]
    assert journal.number_faults(entries.limit(0)).count() == 0


def test_long_sequence_numbers_keep_their_own_transaction_id(spark):
    seqs = spark.createDataFrame([(7,), (1234567890123,), (1234567890124,)], "seq bigint")
    got = [r[0] for r in seqs.select(ledger.transaction_id()).collect()]
    assert got == ["TXN-000000000007", "TXN-1234567890123", "TXN-1234567890124"]
