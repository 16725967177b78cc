"""Per-request reports that need no settlement: validation, defaults, routing,
event time, lateness and key statistics. Each function takes the Spark
session and the folder holding the tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow import config
from remitflow.functions.columns import (
    event_lag as lag_expr,
    event_time,
    has_text,
    normalize_mode as mode_expr,
    round2,
    text_or,
    window_start,
)
from remitflow.operators import dedup, metrics, nodes, prefix
from remitflow.operators.percentiles import exact_percentiles
from remitflow.plans.context import requests, table
from remitflow.session import reliable_checkpoint

REASON_SENDER = "MISSING_SENDER"
REASON_RECEIVER = "MISSING_RECEIVER"
REASON_AMOUNT = "BAD_AMOUNT"


def _seq_width(r: DataFrame) -> int:
    lo, hi, n = r.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first()
    return prefix.width_for_span(lo, hi, rows=n)


def first_fault():
    """The first check of a request's own fields that fails, null for a valid one."""
    return (
        F.when(~has_text("sender_account"), F.lit(REASON_SENDER))
        .when(~has_text("receiver_account"), F.lit(REASON_RECEIVER))
        .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit(REASON_AMOUNT))
    )


def validation(r: DataFrame) -> DataFrame:
    return r.withColumn("reason", first_fault()).withColumn("valid", F.col("reason").isNull())


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Valid requests and a quarantine reason for the others."""
    return validation(requests(spark, base)).select("seq", "valid", "reason")


def normalize_mode(spark: SparkSession, base: str) -> DataFrame:
    """Requested mode mapped to ALO (ALO in any letter case) or EOS."""
    return requests(spark, base).select("seq", "mode", mode_expr("mode").alias("mode_norm"))


def _generated_key(salt: int):
    """``AUTO-<seq>-<16 hex>``: unique among generated keys because ``seq`` is,
    and the same on every run because it is derived from the row."""
    digest = F.sha2(
        F.concat_ws("|", F.col("seq").cast("string"), F.coalesce(F.col("request_id"), F.lit("")), F.lit(str(salt))), 256
    )
    return F.concat(F.lit("AUTO-"), F.col("seq").cast("string"), F.lit("-"), F.substring(digest, 1, 16))


def fill_request_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Usable event time, retry count, node and key for every request.

    A missing key is generated from the request, so reruns give the same key.
    Generated keys that happen to equal a key of the data (checked with a
    semi join, normally none) are derived again with the next salt until none
    does, so every generated key differs from every other key.
    """
    r = requests(spark, base)
    keyed = has_text("idempotency_key")
    given = r.where(keyed).select(F.col("idempotency_key").alias("gen_key")).distinct()
    missing = r.where(~keyed).select("seq", "request_id")
    salt = 0
    fixed = None
    todo = missing
    while True:
        cand = todo.withColumn("gen_key", _generated_key(salt))
        clash = cand.join(given, "gen_key", "left_semi").select("seq")
        if clash.limit(1).count() == 0:
            done = cand.select("seq", "gen_key")
            fixed = done if fixed is None else fixed.unionByName(done)
            break
        done = cand.join(clash, "seq", "left_anti").select("seq", "gen_key")
        fixed = done if fixed is None else fixed.unionByName(done)
        todo = todo.join(clash, "seq", "left_semi")
        salt += 1
    return r.join(fixed, "seq", "left").select(
        "seq",
        event_time().alias("event_time_ms"),
        F.coalesce(F.col("retry_count"), F.lit(0)).alias("retry_count"),
        text_or("node_id", config.DEFAULT_NODE).alias("node_id"),
        F.when(keyed, F.col("idempotency_key")).otherwise(F.col("gen_key")).alias("idempotency_key"),
    )


def stale_requests(spark: SparkSession, base: str) -> DataFrame:
    """Exactly-once requests older than the maximum event age on arrival."""
    r = requests(spark, base).withColumn("age_ms", F.col("processing_time_ms") - event_time())
    return r.where((mode_expr("mode") == config.EOS) & (F.col("age_ms") > config.MAX_EVENT_AGE_MS)).select("seq", "age_ms")


def event_lag(spark: SparkSession, base: str) -> DataFrame:
    """Arrival lag behind event time, never negative."""
    return requests(spark, base).select("seq", lag_expr("processing_time_ms", event_time()).alias("lag_ms"))


def assign_tumbling_window(spark: SparkSession, base: str) -> DataFrame:
    """Epoch-aligned 10-second event-time window of each request."""
    r = requests(spark, base).withColumn("et", event_time())
    return metrics.with_window(r).select("seq", "window_start_ms", "window_end_ms")


def node_affinity(spark: SparkSession, base: str, configured: str | None = None) -> DataFrame:
    """Requests checked against a node that serves only its own id."""
    return nodes.affinity(requests(spark, base), configured)


def gateway_route(spark: SparkSession, base: str) -> DataFrame:
    """Target node of each request as the gateway routes it."""
    r = requests(spark, base).select("seq", "node_id", "idempotency_key")
    return nodes.route(r, _seq_width(r)).select("seq", "target_node")


def expand_retries(spark: SparkSession, base: str, attempts: int | None = None) -> DataFrame:
    """Each first attempt fanned out into retry attempts that share its key."""
    return dedup.expand_retries(requests(spark, base), attempts)


def _flags(spark: SparkSession, base: str) -> DataFrame:
    r = requests(spark, base).withColumn("et", event_time())
    return metrics.stream_flags(r, _seq_width(r))


def backpressure_flags(spark: SparkSession, base: str) -> DataFrame:
    """Position in arrival order and whether the in-flight bound delayed the request."""
    return _flags(spark, base).select("seq", "position", "delayed")


def running_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Running maximum event time and the watermark after each request."""
    return _flags(spark, base).select("seq", "max_et", "watermark_ms")


def late_events(spark: SparkSession, base: str) -> DataFrame:
    """Requests behind the watermark: counted, never dropped."""
    return _flags(spark, base).where(F.col("late")).select(
        "seq", F.col("et").alias("event_time_ms"), (F.col("watermark_ms") - F.col("et")).alias("behind_ms")
    )


def out_of_order_events(spark: SparkSession, base: str) -> DataFrame:
    """Requests with an earlier event time than the request just before them."""
    return _flags(spark, base).where(F.col("out_of_order")).select("seq", (F.col("prev_et") - F.col("et")).alias("gap_ms"))


def late_rate_by_node(spark: SparkSession, base: str) -> DataFrame:
    """Share of late requests per requested node."""
    return _flags(spark, base).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("late")).alias("late")
    ).withColumn("late_pct", round2(F.col("late") * 100 / F.col("requests")))


def latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact latency percentiles per requested node (linear interpolation)."""
    r = reliable_checkpoint(requests(spark, base).select("node_id", "elapsed_ms"))
    totals = r.groupBy("node_id").agg(F.count(F.lit(1)).alias("n"), round2(F.avg("elapsed_ms")).alias("avg_ms"))
    found = exact_percentiles(r, ["node_id"], "elapsed_ms", {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99})
    found = found.withColumnRenamed("node_id", "node")
    return totals.join(found, F.col("node_id").eqNullSafe(F.col("node")), "left").select(
        "node_id", "n", "avg_ms", *(round2(c).alias(c) for c in ("p50_ms", "p95_ms", "p99_ms"))
    )


def distinct_keys_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Requests and distinct keys (exact text) per 10-second window."""
    r = requests(spark, base).withColumn("window_start_ms", window_start(event_time()))
    return r.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("idempotency_key").alias("distinct_keys")
    )


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Events, unique payments, duplicates and redelivered copies of the stream."""
    raw = table(spark, base, "payment_requests").agg(F.count(F.lit(1)).alias("rows"))
    d = requests(spark, base).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct(F.when(has_text("idempotency_key"), F.col("idempotency_key"))).alias("unique_payments"),
    )
    rows = raw.first()["rows"]
    return d.select(
        "event_count",
        "unique_payments",
        (F.col("event_count") - F.col("unique_payments")).alias("duplicate_events"),
        F.round((F.col("event_count") - F.col("unique_payments")) / F.col("event_count"), 4).alias("duplicate_rate"),
        (F.lit(rows) - F.col("event_count")).cast("long").alias("redelivered_rows"),
    )


def retry_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per key with retries: attempts, nodes used, first seq and time span."""
    r = requests(spark, base).where(has_text("idempotency_key"))
    return (
        r.groupBy("idempotency_key")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("node_id").alias("distinct_nodes"),
            F.min("seq").alias("first_seq"),
            (F.max("processing_time_ms") - F.min("processing_time_ms")).alias("span_ms"),
            F.max("retry_count").alias("max_retry_count"),
        )
        .where(F.col("attempts") >= 2)
    )


def window_axis(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct window starts: the x axis of the window charts."""
    return requests(spark, base).select(window_start(event_time()).alias("window_start_ms")).distinct().orderBy("window_start_ms")


def approx_distinct_keys(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Hourly request counts (exact) and distinct keys (HyperLogLog++ estimate)."""
    r = requests(spark, base).withColumn("hour_start_ms", window_start(event_time(), 3_600_000))
    return r.groupBy("hour_start_ms").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("idempotency_key", rsd).cast("double").alias("estimated_keys"),
    )


def approx_latency_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per window, latency percentiles from a bounded-memory quantile sketch.

    The sketch's rank error is at most n/accuracy, well inside 1 % of the
    window's requests, and every returned value is a latency of the window.
    """
    r = requests(spark, base).withColumn("window_start_ms", window_start(event_time()))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return r.groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "window_start_ms", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")
    )


def claimed_key_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose key is already in the carried-over deduplication store."""
    claims = table(spark, base, "dedup_claims").select(
        "idempotency_key", "result_status", F.col("event_time_ms").alias("claim_event_time_ms")
    )
    return requests(spark, base).select("seq", "idempotency_key").join(claims, "idempotency_key").select(
        "seq", "idempotency_key", "result_status", "claim_event_time_ms"
    )


def unknown_account_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests with both accounts given whose sender or receiver is unknown."""
    acc = table(spark, base, "accounts").select("account_id")
    r = requests(spark, base).where(has_text("sender_account") & has_text("receiver_account"))
    ks = acc.select(F.col("account_id").alias("sender_account"), F.lit(True).alias("s_ok"))
    kr = acc.select(F.col("account_id").alias("receiver_account"), F.lit(True).alias("r_ok"))
    j = r.select("seq", "sender_account", "receiver_account").join(ks, "sender_account", "left").join(kr, "receiver_account", "left")
    s_bad = F.col("s_ok").isNull()
    r_bad = F.col("r_ok").isNull()
    return j.where(s_bad | r_bad).select(
        "seq",
        F.when(s_bad & r_bad, F.lit("BOTH")).when(s_bad, F.lit("SENDER")).otherwise(F.lit("RECEIVER")).alias("missing"),
    )


def node_status_asof(spark: SparkSession, base: str) -> DataFrame:
    """Status of each request's node at its arrival time."""
    r = requests(spark, base).select("seq", nodes.resolved_node("node_id").alias("node"), "processing_time_ms")
    s = nodes.status_at(r, table(spark, base, "processing_nodes"), table(spark, base, "node_toggles"), node_col="node")
    return s.select("seq", "node", "node_status")


def node_failure_impact(spark: SparkSession, base: str) -> DataFrame:
    """Valid requests refused because their node was failed at arrival, per node."""
    r = validation(requests(spark, base)).where(F.col("valid")).select(
        "seq", nodes.resolved_node("node_id").alias("node_id"), "processing_time_ms", "amount"
    )
    s = nodes.status_at(r, table(spark, base, "processing_nodes"), table(spark, base, "node_toggles"), node_col="node_id")
    return s.where(F.col("node_status") == nodes.FAILED).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("refused"), F.sum("amount").cast("decimal(18,2)").alias("refused_amount")
    )


def first_arrival_dedup(spark: SparkSession, base: str) -> DataFrame:
    """First arrival of each key wins, across all nodes."""
    return dedup.first_arrival(requests(spark, base))


def dedup_event_time_ttl(spark: SparkSession, base: str) -> DataFrame:
    """Exactly-once deduplication with claims expiring in event time."""
    return dedup.event_time_ttl(requests(spark, base))


def dedup_window_sizing(spark: SparkSession, base: str, hours: tuple[int, ...] = (1, 6, 12, 24, 48, 72)) -> DataFrame:
    """Deduplication windows of several lengths: what each lets through against the claims it has to hold."""
    r = reliable_checkpoint(requests(spark, base).select("seq", "idempotency_key", "event_time_ms", "processing_time_ms", "amount"))
    found = None
    for length in hours:
        row = dedup.window_sizing(r, length * 3_600_000).select(F.lit(length).alias("window_hours"), "*")
        found = row if found is None else found.unionByName(row)
    return found


def window_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Windows that late requests changed after they were published: first figures, final ones, last correction.

    A window is published once the watermark has passed its end; what comes for it
    after that is a correction.
    """
    r = metrics.with_window(_flags(spark, base))
    correction = F.col("watermark_ms") >= F.col("window_end_ms")
    key = F.when(has_text("idempotency_key"), F.col("idempotency_key"))
    return r.groupBy("window_start_ms").agg(
        F.count_if(~correction).alias("published_requests"),
        F.count(F.lit(1)).alias("final_requests"),
        F.count_distinct(F.when(~correction, key)).alias("published_keys"),
        F.count_distinct(key).alias("final_keys"),
        F.max(F.when(correction, F.col("seq"))).alias("last_correction_seq"),
    ).where("last_correction_seq is not null")


def clamp_run_settings(spark: SparkSession, base: str) -> DataFrame:
    """Effective benchmark settings: defaulted and clamped into range."""
    from remitflow.functions.columns import clamp

    s = config.RUN_SETTINGS
    rs = table(spark, base, "run_settings")
    return rs.select(
        "run_id",
        clamp("events", int(s["events"].default), int(s["events"].low), int(s["events"].high)).cast("int").alias("events"),
        clamp("duplicate_rate", s["duplicate_rate"].default, s["duplicate_rate"].low, s["duplicate_rate"].high).cast("double").alias("duplicate_rate"),
        clamp("window_seconds", int(s["window_seconds"].default), int(s["window_seconds"].low), int(s["window_seconds"].high)).cast("int").alias("window_seconds"),
        clamp("delay_ms", int(s["delay_ms"].default), int(s["delay_ms"].low), int(s["delay_ms"].high)).cast("int").alias("delay_ms"),
        F.coalesce(F.col("seed"), F.lit(config.DEFAULT_SEED)).cast("long").alias("seed"),
    )
