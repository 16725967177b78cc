"""Loading the service tables and sharing a settlement run between reports.

A settlement run is the expensive part of most reports. Within one Spark
session the result of a run over the same tables and options is kept (its
tables are checkpointed, so reuse reads them back rather than recomputing),
the way a data team would write the settled tables once and point every
report at them. Once one of the tables is written anew, the next report
settles again.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, SparkSession

from remitflow.operators.settlement import Settlement, SettleOptions, settle
from remitflow.sources.tables import read_requests, read_table, table_version

SETTLED_TABLES = ("payment_requests", "accounts", "processing_nodes", "node_toggles", "dedup_claims")
_RUNS: "weakref.WeakKeyDictionary[SparkSession, dict]" = weakref.WeakKeyDictionary()


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def requests(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requests of the stream (one row per ``seq``)."""
    return read_requests(spark, base)


def remembered(spark: SparkSession, base: str, tables: tuple[str, ...], name, run):
    """What ``run()`` gave for ``name``, computed once for each state of ``tables`` at ``base``."""
    runs = _RUNS.setdefault(spark, {})
    version = tuple(table_version(spark, base, t) for t in tables)
    known, result = runs.get((base, name), (None, None))
    if known != version:
        result = run()
        runs[base, name] = version, result
    return result


def settled(spark: SparkSession, base: str, opts: SettleOptions = SettleOptions()) -> Settlement:
    """The settlement of the stream at ``base`` under ``opts``, computed once for each state of the tables."""

    def run():
        others = (table(spark, base, name) for name in SETTLED_TABLES[1:])
        return settle(requests(spark, base), *others, opts)

    return remembered(spark, base, SETTLED_TABLES, opts, run)


def forget(spark: SparkSession) -> None:
    """Drop the remembered settlement runs of a session."""
    _RUNS.pop(spark, None)


STREAM = SettleOptions()
ALO_ONLY = SettleOptions(mode="ALO", use_claims=False)
# both benchmark modes settled in one run, one row per (mode, seq); no benchmark report tells requests apart by other ids
_UNUSED = ("request_id", "requested_node", "retry_count")
BENCH_BOTH = SettleOptions(modes=("ALO", "EOS"), use_claims=False, leave_out=_UNUSED)
# the same for every day of arrivals, each a run of its own
BENCH_DAYS = SettleOptions(modes=("ALO", "EOS"), use_claims=False, run_ms=86_400_000, leave_out=_UNUSED)
PER_NODE = SettleOptions(per_node=True)
