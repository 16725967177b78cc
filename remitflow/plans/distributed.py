"""Reports over the deployment in which every node keeps its own copy of the accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow import config
from remitflow.operators import ledger, prefix
from remitflow.operators import settlement as S
from remitflow.plans import context
from remitflow.plans.context import SETTLED_TABLES, remembered, requests, table
from remitflow.plans.requests import gateway_route


def _gateway_run(spark: SparkSession, base: str) -> S.Settlement:
    """Every request settled by the node that the gateway sends it to; only the gateway's own nodes exist."""

    def run():
        routed = requests(spark, base).drop("node_id").join(gateway_route(spark, base).withColumnRenamed("target_node", "node_id"), "seq")
        roster = table(spark, base, "processing_nodes").where(F.col("node_id").isin(*config.GATEWAY_NODES))
        accounts, toggles, claims = (table(spark, base, name) for name in ("accounts", "node_toggles", "dedup_claims"))
        return S.settle(routed, accounts, roster, toggles, claims, context.PER_NODE)

    return remembered(spark, base, SETTLED_TABLES, "gateway", run)


def gateway_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Node, outcome and gateway response of every request.

    The gateway reports whatever a node turns down with an error code as unreachable.
    """
    bad = F.col("reason").isin(S.INVALID, S.UNKNOWN_NODE)
    down = F.col("reason").isin(S.NODE_FAILED, S.STALE, S.UNKNOWN_ACCOUNT)
    code = F.when(bad, F.lit(400)).when(down, F.lit(503)).otherwise(F.lit(200))
    return _gateway_run(spark, base).decisions.select("seq", F.col("requested_node").alias("target_node"), "status", "reason", code.alias("code"))


def node_overdrafts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that spent more than they own over all nodes together, because each node saw only its copy."""
    run = _gateway_run(spark, base)
    moves = ledger.postings(run.decisions.where("sender_account <> receiver_account"))
    summed = prefix.running(moves, ["account_id"], "seq", [prefix.Running("net", "sum", F.col("delta"))], run.width, null_safe=False)
    merged = summed.join(table(spark, base, "accounts").select("account_id", "opening_balance"), "account_id")
    balance = F.col("opening_balance") + F.col("net")
    below = balance < F.least(F.lit(0), F.col("opening_balance"))
    money = "decimal(18,2)"
    return (
        merged.groupBy("account_id")
        .agg(
            F.min(F.when(below, F.col("seq"))).alias("first_seq"),
            F.min(balance).cast(money).alias("lowest_balance"),
            F.max_by(balance, F.col("seq")).cast(money).alias("closing_balance"),
        )
        .where("first_seq is not null")
    )
