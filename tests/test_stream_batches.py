"""What batches of the streaming jobs leave behind, on made-up requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from remitflow.plans.context import requests, table
from remitflow.sources.tables import SCHEMAS, table_version


def _requests(spark, seqs):
    rows = spark.createDataFrame([(s, s * 1000) for s in seqs], "seq long, processing_time_ms long")
    given = {"idempotency_key": F.concat(F.lit("k"), F.col("seq").cast("string")), "event_time_ms": F.col("processing_time_ms")}
    return rows.select(
        *(
            F.col(f.name) if f.name in rows.columns else given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS["payment_requests"].fields
        )
    )


def test_rewritten_tables_have_another_version(spark, tmp_path):
    path = f"{tmp_path}/accounts.parquet"
    spark.range(3).write.parquet(path)
    before = table_version(spark, str(tmp_path), "accounts")
    assert table_version(spark, str(tmp_path), "accounts") == before
    spark.range(4).write.mode("overwrite").parquet(path)
    assert table_version(spark, str(tmp_path), "accounts") != before


def _split(spark, base, *ends):
    """The requests of ``base`` in consecutive batches, cut at shares of their number."""
    rows = requests(spark, base)
    cuts = [None, *rows.approxQuantile("seq", list(ends), 0.0), None]
    for low, high in zip(cuts, cuts[1:]):
        yield rows.where(F.lit(low is None) | (F.col("seq") > F.lit(low))).where(F.lit(high is None) | (F.col("seq") <= F.lit(high)))
