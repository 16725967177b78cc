"""Processing nodes: status over time, routing and roster views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow import config
from remitflow.functions.columns import has_text, java_string_hash, text_or
from remitflow.operators import prefix
from remitflow.sources.tables import distinct_toggles

ACTIVE = "ACTIVE"
FAILED = "FAILED"
_MAX_TIME = 2**62


def flip(status: Column, flips: Column) -> Column:
    """Roster status flipped ``flips`` times between ACTIVE and FAILED."""
    odd = F.pmod(F.coalesce(flips, F.lit(0)), F.lit(2)) == 1
    other = F.when(status == F.lit(ACTIVE), F.lit(FAILED)).otherwise(F.lit(ACTIVE))
    return F.when(odd, other).otherwise(status)


def roster_toggles(nodes: DataFrame, toggles: DataFrame) -> DataFrame:
    """Distinct toggles of roster nodes (exact node id); others affect nothing."""
    return distinct_toggles(toggles).join(nodes.select("node_id"), "node_id", "left_semi")


def final_status(nodes: DataFrame, toggles: DataFrame) -> DataFrame:
    """Roster with the status after every toggle of the log (end of the span)."""
    counts = roster_toggles(nodes, toggles).groupBy("node_id").agg(F.count(F.lit(1)).alias("flips"))
    return nodes.join(counts, "node_id", "left").withColumn(
        "status", flip(F.col("status"), F.col("flips"))
    ).drop("flips")


def _time_bucket(time: Column, first: Column, last: Column, toggles: Column) -> Column:
    """Bucket of ``time`` when a node's toggle span is cut into about as many buckets as it has toggles.

    Times outside the span fall into the first or the last bucket.
    """
    width = F.floor((last - first) / toggles) + 1
    inside = F.greatest(first, F.least(time, last))
    return F.floor((inside - first) / width)


def status_at(
    df: DataFrame,
    nodes: DataFrame,
    toggles: DataFrame,
    node_col: str = "node",
    time_col: str = "processing_time_ms",
    out_col: str = "node_status",
) -> DataFrame:
    """Add the status of ``node_col`` at ``time_col``; null for a node not in the roster.

    A node starts at its roster status and flips once for each distinct toggle
    with ``toggled_at_ms <= time``. The stretches between two toggles are listed
    under every time bucket that they touch, so a row meets only the few
    stretches of its node and bucket, however long the log is. Spark broadcasts
    the stretches when they are small enough.
    """
    t = roster_toggles(nodes, toggles).select("node_id", "toggle_id", "toggled_at_ms")
    roster = (
        nodes.select("node_id", "status", F.lit(None).cast("long").alias("toggled_at_ms"))
        .unionByName(t.drop("toggle_id").withColumn("status", F.lit(None).cast("string")))
        .groupBy(F.col("node_id").alias("__st_node"))
        .agg(
            F.max("status").alias("__st_roster"),
            F.min("toggled_at_ms").alias("__st_first"),
            F.max("toggled_at_ms").alias("__st_last"),
            F.count("toggled_at_ms").alias("__st_toggles"),
        )
    )
    whole = Window.partitionBy("node_id")
    in_order = whole.orderBy("toggled_at_ms", "toggle_id")
    span = [F.col("first"), F.col("last"), F.col("n")]
    stretches = (
        t.select(
            "node_id",
            F.col("toggled_at_ms").alias("start"),
            F.coalesce(F.lead("toggled_at_ms").over(in_order), F.lit(_MAX_TIME)).alias("end"),
            F.row_number().over(in_order).alias("flips"),
            F.min("toggled_at_ms").over(whole).alias("first"),
            F.max("toggled_at_ms").over(whole).alias("last"),
            F.count(F.lit(1)).over(whole).alias("n"),
        )
        .where(F.col("start") < F.col("end"))
        .select(
            F.col("node_id").alias("__iv_node"),
            F.explode(
                F.sequence(_time_bucket(F.col("start"), *span), _time_bucket(F.col("end") - 1, *span))
            ).alias("__iv_bucket"),
            F.col("start").alias("__iv_start"),
            F.col("end").alias("__iv_end"),
            F.col("flips").alias("__iv_flips"),
        )
    )
    rows = df.join(roster, F.col(node_col) == F.col("__st_node"), "left")
    bucket = _time_bucket(F.col(time_col), F.col("__st_first"), F.col("__st_last"), F.col("__st_toggles"))
    met = (
        (F.col("__st_node") == F.col("__iv_node"))
        & (bucket == F.col("__iv_bucket"))
        & (F.col(time_col) >= F.col("__iv_start"))
        & (F.col(time_col) < F.col("__iv_end"))
    )
    known = F.col("__st_roster").isNotNull()
    return (
        rows.join(stretches, met, "left")
        .withColumn(out_col, F.when(known, flip(F.col("__st_roster"), F.col("__iv_flips"))))
        .drop("__st_node", "__st_roster", "__st_first", "__st_last", "__st_toggles")
        .drop("__iv_node", "__iv_bucket", "__iv_start", "__iv_end", "__iv_flips")
    )


def resolved_node(c: str | Column = "node_id") -> Column:
    """The request's node: as given when it has text, else the default node."""
    return text_or(c, config.DEFAULT_NODE)


def node_at_index(idx: Column) -> Column:
    nodes = F.array(*[F.lit(n) for n in config.GATEWAY_NODES])
    return F.element_at(nodes, (idx + 1).cast("int"))


def route(requests: DataFrame, width: int) -> DataFrame:
    """Gateway routing: explicit node, else key hash mod 3, else round robin.

    Requests without node and key take the nodes in turn in ``seq`` order; only
    these few are ranked, by the skew-safe running count.
    """
    explicit = has_text("node_id")
    keyed = has_text("idempotency_key")
    by_hash = node_at_index(F.pmod(java_string_hash("idempotency_key"), F.lit(3)))
    known = requests.where(explicit | keyed).withColumn("target_node", F.when(explicit, F.col("node_id")).otherwise(by_hash))
    in_turn = prefix.positions(requests.where(~explicit & ~keyed), [], "seq", width, "__rank")
    turn = node_at_index(F.pmod(F.col("__rank"), F.lit(len(config.GATEWAY_NODES))))
    return known.unionByName(in_turn.withColumn("target_node", turn).drop("__rank"))


def affinity(requests: DataFrame, configured: str | None = None) -> DataFrame:
    """Check requests against a node that serves only its own id."""
    x = configured if configured is not None and configured.strip() else config.DEFAULT_NODE
    eff = text_or("node_id", F.lit(x))
    ok = eff == F.lit(x)
    return requests.select(
        "seq",
        eff.alias("effective_node"),
        ok.alias("accepted"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.concat(F.lit("cannot process "), eff)).alias("reason"),
    )


def gateway_roster(final: DataFrame) -> DataFrame:
    """The gateway's configured nodes; a missing node shows as FAILED with zero counts."""
    spark = final.sparkSession
    wanted = spark.createDataFrame([(n, i) for i, n in enumerate(config.GATEWAY_NODES)], "node_id string, ord int")
    return (
        wanted.join(final, "node_id", "left")
        .select(
            "node_id",
            F.coalesce(F.col("node_name"), F.col("node_id")).alias("node_name"),
            F.coalesce(F.col("status"), F.lit(FAILED)).alias("status"),
            F.coalesce(F.col("processed_count"), F.lit(0)).cast("long").alias("processed_count"),
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )
