"""Event-time metrics of a request stream: watermark, lateness, windows, runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow import config
from remitflow.functions.columns import (
    avg_or_zero,
    event_lag,
    has_text,
    percentile_or_zero,
    round2,
    window_start,
)
from remitflow.operators import prefix
from remitflow.operators.percentiles import exact_percentiles
from remitflow.operators.quantiles import with_running_percentile
from remitflow.operators.settlement import DUPLICATE_REJECTED, ERROR, REJECTED, SUCCESS


def _one_if(c):
    return F.when(c, F.lit(1))


def is_delayed(position, max_in_flight: int = config.MAX_IN_FLIGHT):
    """Whether the request at a 0-based position meets the bound of requests in flight."""
    return F.pmod(position, F.lit(max_in_flight + 1)) == F.lit(max_in_flight)


def stream_flags(
    df: DataFrame,
    width: int,
    lateness_ms: int = config.ALLOWED_LATENESS_MS,
    max_in_flight: int = config.MAX_IN_FLIGHT,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Per-row arrival facts in ``seq`` order (column ``et`` required).

    Adds ``position`` (0-based), ``max_et`` (running maximum including the
    row), ``watermark_ms``, ``prev_et`` (event time of the previous row),
    ``late``, ``out_of_order`` and ``delayed`` (back-pressure). All come from
    one two-level running scan, so no task sees the whole stream.
    """
    parts = partition_by or []
    with_max = prefix.running(
        df, parts, "seq", [prefix.Running("max_et", "max", F.col("et"))], width, inclusive=True, null_safe=False
    )
    flagged = prefix.running(
        with_max,
        parts,
        "seq",
        [prefix.Running("prev_et", "last", F.col("et")), prefix.Running("position", "count", F.lit(1))],
        width,
        inclusive=False,
        null_safe=False,
    )
    return (
        flagged.withColumn("watermark_ms", F.col("max_et") - F.lit(lateness_ms))
        .withColumn("late", F.col("et") < F.col("watermark_ms"))
        .withColumn("out_of_order", F.coalesce(F.col("et") < F.col("prev_et"), F.lit(False)))
        .withColumn("delayed", is_delayed("position", max_in_flight))
    )


def with_window(df: DataFrame, width_ms: int = config.WINDOW_MS) -> DataFrame:
    return df.withColumn("window_start_ms", window_start("et", width_ms)).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(width_ms)
    )


def _outcome_aggs():
    is_error = F.col("status").isin(ERROR, REJECTED)
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_distinct(F.when(has_text("idempotency_key"), F.col("idempotency_key"))).alias("unique_keys"),
        F.count_if(F.col("status") == SUCCESS).alias("success"),
        F.count_if(F.col("status") == DUPLICATE_REJECTED).alias("duplicates"),
        F.count_if(is_error).alias("errors"),
        F.count_if(F.col("late")).alias("late"),
    ]


def window_metrics(runs: DataFrame, width_ms: int = config.WINDOW_MS, by: tuple[str, ...] = ("mode",)) -> DataFrame:
    """Per run and window: volumes, outcomes, lateness, latency and throughput.

    ``runs``: decided rows with stream flags; ``by`` names the columns that tell
    the runs apart. Exact
    percentiles keep a value-to-count map per group, which is merged after a
    map-side partial aggregation.
    """
    w = with_window(runs, width_ms)
    return w.groupBy(*by, "window_start_ms", "window_end_ms").agg(
        *_outcome_aggs(),
        round2(avg_or_zero("elapsed_ms")).alias("avg_latency_ms"),
        round2(percentile_or_zero("elapsed_ms", 0.50)).alias("p50_latency_ms"),
        round2(percentile_or_zero("elapsed_ms", 0.95)).alias("p95_latency_ms"),
        round2(percentile_or_zero("elapsed_ms", 0.99)).alias("p99_latency_ms"),
        round2(avg_or_zero(event_lag("processing_time_ms", "et"))).alias("avg_lag_ms"),
        round2(F.count(F.lit(1)) / F.lit(width_ms / 1000.0)).alias("tps"),
        F.count_if((F.col("status") == SUCCESS) & (F.col("mode") == config.EOS)).alias("wal_rows"),
    )


def run_summary(runs: DataFrame, by: tuple[str, ...] = ("mode",)) -> DataFrame:
    """Per run (``by``): counts, latency statistics, ordering and lateness."""
    g = runs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(has_text("idempotency_key"), F.col("idempotency_key"))).alias("unique_keys"),
        F.count_if(F.col("status") == SUCCESS).alias("success"),
        F.count_if(F.col("status") == DUPLICATE_REJECTED).alias("blocked"),
        F.count_if(F.col("status").isin(ERROR, REJECTED)).alias("errors"),
        round2(avg_or_zero("elapsed_ms")).alias("avg_latency_ms"),
        F.count_if(F.col("out_of_order")).alias("out_of_order"),
        F.count_if(F.col("late")).alias("late"),
        F.count_if((F.col("status") == SUCCESS) & (F.col("mode") == config.EOS)).alias("wal_rows"),
        F.coalesce(F.sum("elapsed_ms"), F.lit(0.0)).alias("duration_raw"),
        F.coalesce(F.avg(F.when(F.col("status") == DUPLICATE_REJECTED, F.col("elapsed_ms"))), F.lit(0.0)).alias("avg_dup_raw"),
        F.coalesce(F.avg(F.when(F.col("status") == SUCCESS, F.col("elapsed_ms"))), F.lit(0.0)).alias("avg_ok_raw"),
        avg_or_zero(event_lag("processing_time_ms", "et")).alias("avg_lag_raw"),
        F.count_if(F.col("delayed")).alias("backpressure"),
        F.coalesce(
            F.avg(F.when((F.col("status") == SUCCESS) & (F.col("mode") == config.EOS), F.col("wal_write_ms"))),
            F.lit(0.0),
        ).alias("avg_wal_raw"),
        F.max("et").alias("max_et"),
    )
    return (
        g.withColumn("duplicate_events", F.col("events") - F.col("unique_keys"))
        .withColumn("duplicate_charges", F.greatest(F.lit(0), F.col("success") - F.col("unique_keys")))
        .withColumn("duration_ms", round2("duration_raw"))
        .withColumn("tps", round2(F.col("events") / F.greatest(F.col("duration_raw") / 1000.0, F.lit(0.001))))
        .withColumn("avg_duplicate_latency_ms", round2("avg_dup_raw"))
        .withColumn("avg_success_latency_ms", round2("avg_ok_raw"))
        .withColumn("avg_lag_ms", round2("avg_lag_raw"))
        .withColumn("avg_wal_write_ms", round2("avg_wal_raw"))
        .withColumn("wal_overhead_pct", round2(F.col("wal_rows") / F.greatest(F.col("success"), F.lit(1)) * 100))
        .withColumn("watermark_ms", F.col("max_et") - F.lit(config.ALLOWED_LATENESS_MS))
    )


def latency_percentiles(runs: DataFrame, by: tuple[str, ...] = ("mode",)) -> DataFrame:
    """Exact latency percentiles per run, unrounded. ``runs`` needs only ``by`` and the latencies."""
    shares = {"p50_latency_ms": 0.50, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
    return exact_percentiles(runs, list(by), "elapsed_ms", shares)


def with_percentiles(summary: DataFrame, percentiles: DataFrame, by: tuple[str, ...] = ("mode",)) -> DataFrame:
    """The run summary with rounded percentiles, 0 for a run without latencies."""
    names = [c for c in percentiles.columns if c not in by]
    return summary.join(percentiles, list(by), "left").withColumns({c: round2(F.coalesce(c, F.lit(0.0))) for c in names})


def progress(runs: DataFrame, width: int) -> DataFrame:
    """After each row of each mode: cumulative outcome and flag counts."""
    i = _one_if
    counted = prefix.running(
        runs,
        ["mode"],
        "seq",
        [
            prefix.Running("index", "count", F.lit(1)),
            prefix.Running("success", "count", i(F.col("status") == SUCCESS)),
            prefix.Running("duplicates", "count", i(F.col("status") == DUPLICATE_REJECTED)),
            prefix.Running("errors", "count", i(F.col("status").isin(ERROR, REJECTED))),
            prefix.Running("out_of_order", "count", i(F.col("out_of_order"))),
            prefix.Running("late", "count", i(F.col("late"))),
            prefix.Running("backpressure", "count", i(F.col("delayed"))),
        ],
        width,
        inclusive=True,
        null_safe=False,
    )
    totals = runs.groupBy("mode").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(totals, "mode").withColumn("percent", round2(F.col("index") * 100 / F.col("n")))


def window_progress(runs: DataFrame, width: int, width_ms: int = config.WINDOW_MS) -> DataFrame:
    """After each row, the running figures of the window it falls in.

    No task holds more than a part of a window: the counts and sums come from a
    two-level running scan with buckets of ``width``, the p95 from
    :func:`with_running_percentile`. A key counts where it comes first.
    """
    window = ["mode", "window_start_ms"]
    w = with_window(runs, width_ms)
    first = w.where(has_text("idempotency_key")).groupBy(*window, "idempotency_key").agg(F.min("seq").alias("seq"))
    p95 = with_running_percentile(w, window, "seq", "elapsed_ms", 0.95, "p95_raw")
    rows = (
        w.select(*window, "seq", "status", "late", "elapsed_ms")
        .join(first.select(*window, "seq", F.lit(True).alias("new_key")), [*window, "seq"], "left")
        .join(p95, [*window, "seq"], "left")
    )
    counted = prefix.running(
        rows,
        window,
        "seq",
        [
            prefix.Running("total", "count", F.lit(1)),
            prefix.Running("unique_keys", "count", F.col("new_key")),
            prefix.Running("success", "count", _one_if(F.col("status") == SUCCESS)),
            prefix.Running("duplicates", "count", _one_if(F.col("status") == DUPLICATE_REJECTED)),
            prefix.Running("late_rows", "count", _one_if(F.col("late"))),
            prefix.Running("latency_sum", "sum", F.col("elapsed_ms")),
            prefix.Running("latencies", "count", F.col("elapsed_ms")),
            prefix.Running("p95_last", "last", F.col("p95_raw")),
        ],
        width,
        inclusive=True,
        null_safe=False,
    )
    return counted.select(
        "mode", "seq", "window_start_ms", "total", "unique_keys", "success", "duplicates", F.col("late_rows").alias("late"),
        round2(F.col("latency_sum") / F.greatest("latencies", F.lit(1))).alias("avg_latency_ms"),
        round2(F.coalesce("p95_last", F.lit(0.0))).alias("p95_latency_ms"),
    )
