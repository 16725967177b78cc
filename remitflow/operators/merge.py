"""Upserts of report tables: incoming rows replace stored rows with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Every incoming row plus the stored rows whose key is not incoming.

    Plain Parquet has no MERGE; an anti join of the stored table against the
    incoming keys followed by a union gives the merged table, which is then
    written as the next version. An ``origin`` column tells where each row
    came from.
    """
    kept = stored.join(incoming.select(*keys), keys, "left_anti").withColumn("origin", F.lit("stored"))
    return incoming.withColumn("origin", F.lit("incoming")).unionByName(kept)
