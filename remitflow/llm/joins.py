"""Joins that shuffle only those rows of a wide table that have a partner.

A join by id sends every text of a corpus through a shuffle, though often only
some documents have a partner. A bitmap of hashed ids tells most others apart
before that, and the join itself stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Size of the bitmap that goes to every task: 8 MB, whatever the size of the tables.
FILTER_BITS = 1 << 26
_BITMAP_BITS = 1 << 15


def left_join(rows: DataFrame, facts: DataFrame, on: str) -> DataFrame:
    """``rows`` with the other columns of ``facts``, null for a row without a partner.

    ``on`` is unique in ``facts``. ``rows`` is read twice: once for the rows that may have a
    partner, once for those that surely have none and skip the shuffle. With more ids than
    the bitmap can tell apart, more rows are shuffled.
    """
    place = F.pmod(F.xxhash64(on), F.lit(FILTER_BITS))
    part, bit = F.floor(place / _BITMAP_BITS), place % _BITMAP_BITS
    maps = facts.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_part", part).join(F.broadcast(maps), "_part", "left")
    likely = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    met = marked.where(likely).select(*columns).join(facts, on, "left")
    alone = marked.where(~likely).select(*columns)
    return met.unionByName(alone, allowMissingColumns=True)


def _flagged(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    return left_join(rows, ids.select(on).distinct().withColumn("_known", F.lit(True)), on)


def with_ids(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """The ``rows`` whose ``on`` is in ``ids``."""
    # a semi join would do the same, but Spark moves it ahead of the bitmap
    return _flagged(rows, ids, on).where("_known").drop("_known")


def without_ids(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """The ``rows`` whose ``on`` is not in ``ids``, or null."""
    return _flagged(rows, ids, on).where("_known is null").drop("_known")
