"""First later row whose value exceeds a threshold (claim expiry positions).

A deduplication claim made by the request at position ``j`` with event time
``et_j`` is deleted by the first later purging request whose event time
exceeds ``et_j + window``. Finding that row for every claim is an as-of lookup
"first ``m > pos`` with ``value_m > threshold``". It runs in three bounded
steps over buckets of ``width`` consecutive positions:

1. a per-bucket summary of at most ``span / width`` maxima, searched with a
   sparse max table, tells for each query whether its own bucket has a row above
   the threshold at all, and which later bucket is the first that has one;
2. queries whose own bucket has such a row look for it there (a co-grouped pandas
   step, at most ``width`` series rows and ``width`` queries per group);
3. all others, and those that found none behind them, look in the later bucket for
   the first row above the threshold. Queries aimed at one bucket are split into
   salted groups of at most ``width`` queries, each with its own copy of the
   bucket, so a hot bucket never lands in one task.

Every query takes one way through these steps, so no join brings the answers back
to the queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.session import reliable_checkpoint

# Upper bound of the bucket summary that is collected and broadcast.
MAX_SUMMARY_BUCKETS = 8_000_000


def _sparse_max(values: np.ndarray) -> list[np.ndarray]:
    levels = [values]
    k = 1
    while (1 << k) <= len(values):
        prev = levels[-1]
        half = 1 << (k - 1)
        levels.append(np.maximum(prev[:-half], prev[half:]))
        k += 1
    return levels


def _first_above(levels: list[np.ndarray], start: np.ndarray, thr: np.ndarray) -> np.ndarray:
    """Index of the first value at or after ``start`` that is > ``thr``; n when none."""
    n = len(levels[0])
    pos = start.astype(np.int64).copy()
    for k in range(len(levels) - 1, -1, -1):
        lv = levels[k]
        size = 1 << k
        fits = pos + size <= n
        idx = np.where(fits, pos, 0)
        skip = fits & (lv[np.minimum(idx, len(lv) - 1)] <= thr)
        pos = np.where(skip, pos + size, pos)
    return np.minimum(pos, n)


def _where_found(idx: np.ndarray, values: np.ndarray):
    """``values`` at ``idx``, null where ``idx`` is past the end."""
    found = idx < len(values)
    out = pd.array(np.where(found, values[np.minimum(idx, len(values) - 1)], 0), dtype="Int64")
    out[~found] = pd.NA
    return out


def _own_bucket(series: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    out = queries[["qid", "q_thr", "tb"]].assign(hit=pd.array([None] * len(queries), dtype="Int64"))
    if len(queries) == 0 or len(series) == 0:
        return out
    s = series.sort_values("s_pos")
    spos = s["s_pos"].to_numpy(np.int64)
    sval = s["s_val"].to_numpy(np.int64)
    start = np.searchsorted(spos, queries["q_pos"].to_numpy(np.int64), side="right")
    idx = _first_above(_sparse_max(sval), start, queries["q_thr"].to_numpy(np.int64))
    return out.assign(hit=_where_found(idx, spos))


def _in_target(series: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({"qid": queries["qid"].to_numpy(), "hit": pd.array([None] * len(queries), dtype="Int64")})
    if len(queries) == 0 or len(series) == 0:
        return out
    s = series.sort_values("s_pos")
    spos = s["s_pos"].to_numpy(np.int64)
    pmax = np.maximum.accumulate(s["s_val"].to_numpy(np.int64))
    idx = np.searchsorted(pmax, queries["q_thr"].to_numpy(np.int64), side="right")
    return out.assign(hit=_where_found(idx, spos))


def first_exceeding_after(
    series: DataFrame,
    queries: DataFrame,
    width: int,
    qid_type: str = "long",
) -> DataFrame:
    """For each query the first series row after it whose value exceeds its threshold.

    ``series``: columns ``s_pos`` (long, unique) and ``s_val`` (long).
    ``queries``: ``qid`` (unique), ``q_pos`` (long; null means before every
    series row) and ``q_thr`` (long). Returns ``qid`` and ``hit``, the
    ``s_pos`` of the first series row with ``s_pos > q_pos`` and
    ``s_val > q_thr``, null when there is none.
    """
    spark = series.sparkSession
    s = series.select("s_pos", "s_val").withColumn("b", F.floor(F.col("s_pos") / width).cast("long"))
    q = queries.select("qid", "q_pos", "q_thr").withColumn(
        "b", F.floor(F.col("q_pos") / width).cast("long")
    )
    schema = f"qid {qid_type}, hit long"

    # 1. which buckets have a row above the threshold
    summary = sorted(s.groupBy("b").agg(F.max("s_val").alias("m")).collect())
    if len(summary) > MAX_SUMMARY_BUCKETS:
        raise ValueError("bucket summary too large; raise the bucket width")
    bids = np.array([r["b"] for r in summary], dtype=np.int64)
    maxes = np.array([r["m"] for r in summary], dtype=np.int64)
    bc = spark.sparkContext.broadcast((bids, maxes))

    def buckets(batches):
        b_ids, b_max = bc.value
        levels = _sparse_max(b_max) if len(b_max) else None
        for pdf in batches:
            none = pd.array([None] * len(pdf), dtype="Int64")
            if levels is None or len(pdf) == 0:
                yield pdf[["qid", "q_pos", "q_thr"]].assign(ob=none, tb=none)
                continue
            placed = pdf["b"].notna().to_numpy()
            own = pdf["b"].fillna(0).to_numpy(np.int64)
            thr = pdf["q_thr"].to_numpy(np.int64)
            at = np.minimum(np.searchsorted(b_ids, own), len(b_ids) - 1)
            near = placed & (b_ids[at] == own) & (b_max[at] > thr)
            start = np.where(placed, np.searchsorted(b_ids, own, side="right"), 0)
            later = _where_found(_first_above(levels, start, thr), b_ids)
            yield pdf[["qid", "q_pos", "q_thr"]].assign(ob=_where_found(np.where(near, at, len(b_ids)), b_ids), tb=later)

    aimed = reliable_checkpoint(q.mapInPandas(buckets, f"qid {qid_type}, q_pos long, q_thr long, ob long, tb long"))

    # 2. inside the query's own bucket
    near = aimed.where(F.col("ob").isNotNull())
    own = reliable_checkpoint(
        s.join(near.select(F.col("ob").alias("b")).distinct(), "b")
        .groupBy("b")
        .cogroup(near.groupBy("ob"))
        .applyInPandas(lambda a, b: _own_bucket(a, b), f"qid {qid_type}, q_thr long, tb long, hit long")
    )
    missed = own.where(F.col("hit").isNull()).drop("hit")
    far = aimed.where(F.col("ob").isNull()).select("qid", "q_thr", "tb").unionByName(missed)
    aimed = far.where(F.col("tb").isNotNull())

    # 3. inside the target bucket, salted so that no group exceeds `width` queries
    load = aimed.groupBy("tb").agg(F.count(F.lit(1)).alias("nq")).withColumn(
        "salts", F.greatest(F.lit(1), F.ceil(F.col("nq") / F.lit(width))).cast("int")
    )
    aimed_salted = aimed.join(load.select("tb", "salts"), "tb").withColumn(
        "salt", F.pmod(F.xxhash64("qid"), F.col("salts")).cast("int")
    )
    copies = s.join(load.select(F.col("tb").alias("b"), "salts"), "b").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    inside = (
        copies.select(F.col("b").alias("tb"), "salt", "s_pos", "s_val")
        .groupBy("tb", "salt")
        .cogroup(aimed_salted.select("tb", "salt", "qid", "q_thr").groupBy("tb", "salt"))
        .applyInPandas(lambda a, b: _in_target(a, b), schema)
    )

    nowhere = far.where(F.col("tb").isNull()).select("qid", F.lit(None).cast("long").alias("hit"))
    return own.where(F.col("hit").isNotNull()).select("qid", "hit").unionByName(inside).unionByName(nowhere)
