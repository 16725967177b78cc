"""Running aggregates in arrival order that stay parallel under skew.

``Window.partitionBy(p).orderBy(seq)`` sends a whole partition value to one
task, and a window without ``partitionBy`` sends the whole table there. Both
break when one account, key or node carries a large share of the stream, and
the stream-wide scans (watermark, positions) would always run in a single
task. The two-level scan used here bounds every task:

1. rows get a bucket ``floor(order / width)`` and a window per
   ``(partition, bucket)`` gives the running value inside the bucket;
2. one summary row per ``(partition, bucket)`` carries the bucket total, and
   an exclusive running total over the summary (at most ``span / width`` rows
   per partition value) gives what precedes each bucket;
3. the two are joined on ``(partition, bucket)`` and combined.

With ``width`` about the square root of the order span, both windows see at
most that many rows per task whatever the key distribution.

Where most partition values have few rows, buckets only cost extra shuffles.
:func:`busy_values` finds the values that need them, and with these
:func:`running` scans all others in one window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.session import reliable_checkpoint

ORDER = "__pfx_order"
BUCKET = "__pfx_bucket"

# Rows of one partition value that a single window may scan.
BUSY_ROWS = 50_000

KINDS = ("sum", "count", "max", "min", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column, kind and value expression."""

    name: str
    kind: str
    value: Column

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def width_for_span(lo: int | None, hi: int | None, minimum: int = 64, rows: int | None = None) -> int:
    """Bucket width for an order span ``[lo, hi]``.

    Without a row count it is the square root of the span. With ``rows`` it
    is ``span / sqrt(rows)``, so that a sparse order key (gaps between
    values) still gives about ``sqrt(rows)`` buckets of ``sqrt(rows)`` rows.
    """
    if lo is None or hi is None:
        return minimum
    span = int(hi) - int(lo) + 1
    if rows:
        return max(minimum, span // max(1, math.isqrt(int(rows))) + 1)
    return max(minimum, math.isqrt(span) + 1)


def _level1(kind: str, v: Column, w) -> Column:
    if kind == "sum":
        return F.sum(v).over(w)
    if kind == "count":
        return F.count(v).over(w)
    if kind == "max":
        return F.max(v).over(w)
    if kind == "min":
        return F.min(v).over(w)
    return F.last(v, ignorenulls=True).over(w)


def _total(kind: str, v: Column, name: str) -> Column:
    if kind == "sum":
        return F.sum(v).alias(name)
    if kind == "count":
        return F.count(v).alias(name)
    if kind == "max":
        return F.max(v).alias(name)
    if kind == "min":
        return F.min(v).alias(name)
    return F.max(F.when(v.isNotNull(), F.struct(F.col(ORDER).alias("o"), v.alias("v"))))[
        "v"
    ].alias(name)


def _before(kind: str, c: Column, w) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _combine(kind: str, inner: Column, before: Column) -> Column:
    if kind in ("sum", "count"):
        zero = F.lit(0)
        return F.coalesce(inner, zero) + F.coalesce(before, zero)
    if kind == "max":
        return F.greatest(inner, before)
    if kind == "min":
        return F.least(inner, before)
    return F.coalesce(inner, before)


def busy_values(df: DataFrame, partition_by: list[str], rows: int = BUSY_ROWS) -> DataFrame:
    """The partition values with more than ``rows`` rows; there are at most ``count / rows`` of them."""
    return reliable_checkpoint(df.groupBy(*partition_by).count().where(F.col("count") > F.lit(rows)).drop("count"))


def running(
    df: DataFrame,
    partition_by: list[str],
    order: str | Column,
    aggs: list[Running],
    width: int,
    inclusive: bool = True,
    null_safe: bool = True,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over rows of the same partition in ``order``.

    ``order`` must be a long that is unique within a partition value (the
    frame is row based). With ``inclusive`` the current row counts, else only
    the rows before it. Sums and counts of no rows are 0; max, min and last of
    no rows are null. ``last`` is the last non-null value. Pass
    ``null_safe=False`` when the partition columns are never null: the
    join back then reuses the partitioning of the first window. ``busy`` holds
    the partition values to cut into buckets, by default all.
    """
    o = F.col(order) if isinstance(order, str) else order
    bucket = F.floor(F.col(ORDER) / F.lit(width)).cast("long")
    d = df.withColumn(ORDER, o.cast("long"))
    if busy is not None:
        names = [f"__pfx_b_{i}" for i in range(len(partition_by))]
        flagged = busy.select(*(F.col(p).alias(n) for p, n in zip(partition_by, names)), F.lit(True).alias("__pfx_busy"))
        same = reduce(and_, (F.col(p).eqNullSafe(F.col(n)) for p, n in zip(partition_by, names)))
        d = d.join(F.broadcast(flagged), same, "left").drop(*names)
        bucket = F.when(F.col("__pfx_busy"), bucket)
    d = d.withColumn(BUCKET, bucket)
    vals = {a.name: f"__pfx_v_{i}" for i, a in enumerate(aggs)}
    for a in aggs:
        d = d.withColumn(vals[a.name], a.value)

    hi = 0 if inclusive else -1
    w1 = (
        Window.partitionBy(*partition_by, BUCKET)
        .orderBy(ORDER)
        .rowsBetween(Window.unboundedPreceding, hi)
    )
    inner = {a.name: f"__pfx_in_{i}" for i, a in enumerate(aggs)}
    for a in aggs:
        d = d.withColumn(inner[a.name], _level1(a.kind, F.col(vals[a.name]), w1))

    tot = {a.name: f"__pfx_t_{i}" for i, a in enumerate(aggs)}
    totals = d.where(F.col(BUCKET).isNotNull()).groupBy(*partition_by, BUCKET).agg(
        *[_total(a.kind, F.col(vals[a.name]), tot[a.name]) for a in aggs]
    )
    w2 = (
        Window.partitionBy(*partition_by)
        .orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed = {p: f"__pfx_k_{i}" for i, p in enumerate(partition_by)}
    prior = totals.select(
        *[F.col(p).alias(keyed[p]) for p in partition_by],
        F.col(BUCKET).alias("__pfx_kb"),
        *[_before(a.kind, F.col(tot[a.name]), w2).alias(tot[a.name]) for a in aggs],
    )
    cond = F.col(BUCKET) == F.col("__pfx_kb")
    for p in partition_by:
        same = F.col(p).eqNullSafe(F.col(keyed[p])) if null_safe else F.col(p) == F.col(keyed[p])
        cond = cond & same
    joined = d.join(prior, cond, "left")
    out = joined
    for a in aggs:
        out = out.withColumn(a.name, _combine(a.kind, F.col(inner[a.name]), F.col(tot[a.name])))
    helpers = (
        [ORDER, BUCKET, "__pfx_kb", "__pfx_busy"]
        + list(vals.values())
        + list(inner.values())
        + list(tot.values())
        + list(keyed.values())
    )
    return out.drop(*helpers)


def positions(
    df: DataFrame,
    partition_by: list[str],
    order: str | Column,
    width: int,
    name: str = "position",
) -> DataFrame:
    """0-based position of each row in ``order`` within its partition."""
    return running(df, partition_by, order, [Running(name, "count", F.lit(1))], width, inclusive=False)


def numbered(df: DataFrame, within: list[str], order: list[str], name: str, size: str | None = None) -> DataFrame:
    """0-based, gap-free position of each row in its ``within`` group, ordered by any columns.

    :func:`positions` needs a single long to order by; this takes several columns
    of any type, nulls first. The rows are dealt to ranges of the order, sorted
    there and written once. One summary row per range and group then tells how
    many rows of the group come before a range, so no task holds more than a
    range, whatever the size of a group. Rows that are equal in ``order`` are
    numbered in an open order. ``size`` names a column for the rows of the group.
    The written table is read again by everything built on the result, so pass
    only the columns that are needed.
    """
    row_id, part, first, rows = "__num_id", "__num_part", "__num_first", "__num_rows"
    tie = F.monotonically_increasing_id().alias("__num_tie")
    keys = [*within, *order, "__num_tie"]
    spread = df.select("*", tie).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("__num_tie")
    placed = reliable_checkpoint(spread.withColumn(row_id, F.monotonically_increasing_id()))
    # the upper bits of the row id are the partition that wrote the row
    placed = placed.withColumn(part, F.shiftrightunsigned(row_id, 33))
    ranges = placed.groupBy(*within, part).agg(F.min(row_id).alias(first), F.count(F.lit(1)).alias(rows))
    group = Window.partitionBy(*within)
    before = F.sum(rows).over(group.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(
        *(F.col(c).alias(f"__num_k{i}") for i, c in enumerate(within)),
        F.col(part).alias("__num_p"),
        (F.coalesce(before, F.lit(0)) - F.col(first)).alias("__num_shift"),
        F.sum(rows).over(group).alias("__num_size"),
    )
    same = F.col(part) == F.col("__num_p")
    for i, c in enumerate(within):
        same = same & F.col(c).eqNullSafe(F.col(f"__num_k{i}"))
    extra = [F.col("__num_size").alias(size)] if size else []
    return placed.join(ranges, same).select(
        *df.columns, (F.col(row_id) + F.col("__num_shift")).alias(name), *extra
    )
