"""Exact percentiles of groups of any size.

Spark's own ``percentile`` keeps every different value of a group in one task, which
is fine for many small groups but not for a few that hold the whole stream. Here a
sketch of each group first tells between which two values a percentile must lie. Then
the values below are counted, and only those in between are put in order, by ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators.prefix import numbered
from remitflow.session import reliable_checkpoint

#: Size of the sketches, and how far from a percentile their answers are looked for.
#: A sketch of this size errs by less in all but about one case in a hundred.
SKETCH, MARGIN = 1000, 0.005


def exact_percentiles(rows: DataFrame, by: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """One row per group with a column for each of ``shares``, such as ``{"p95": 0.95}``.

    Percentiles are interpolated at rank ``(n - 1) * share``, as Spark's ``percentile``
    does. Null values don't count; a group that has no others is left out.
    """
    # as a struct, the key is never null itself
    values = rows.select(F.struct(*by).alias("key"), F.col(value).cast("double").alias("v")).where("v is not null")
    margin, missed = MARGIN, True
    while missed:
        found = reliable_checkpoint(_next_to(values, list(shares.values()), margin))
        missed = found.where("low is null or high is null").take(1)
        margin *= 20  # a sketch was off: look further from the percentile
    weight = F.col("position") - F.floor("position")
    at = F.when(weight == 0, F.col("low")).otherwise(
        (F.ceil("position") - F.col("position")) * F.col("low") + weight * F.col("high")
    )
    columns = (F.max(F.when(F.col("i") == i, at)).alias(name) for i, name in enumerate(shares))
    return found.groupBy("key").agg(*columns).select("key.*", *shares)


def _next_to(values: DataFrame, shares: list[float], margin: float) -> DataFrame:
    """Per key and share (``i``) the wanted position and the values at the ranks next to it.

    A value is null if it lies outside of the marks that the sketch gave.
    """
    sketches = values.groupBy("key").agg(F.count("v").alias("n"), F.kll_sketch_agg_double("v", F.lit(SKETCH)).alias("sketch"))

    def quantile(share: float):
        return F.kll_sketch_get_quantile_double("sketch", F.lit(min(max(share, 0.0), 1.0)))

    marks = F.array(
        *(
            F.struct(
                F.lit(i).alias("i"), ((F.col("n") - 1) * share).alias("position"),
                quantile(share - margin).alias("from"), quantile(share + margin).alias("to"),
            )
            for i, share in enumerate(shares)
        )
    )
    marked = values.join(reliable_checkpoint(sketches.select("key", F.explode(marks).alias("m")).select("key", "m.*")), "key")
    below = marked.groupBy("key", "i", "position").agg(F.count_if(F.col("v") < F.col("from")).alias("below"))
    inside = marked.where(F.col("v").between(F.col("from"), F.col("to"))).select("key", "i", "v")
    ranked = numbered(inside, ["key", "i"], ["v"], "place").join(below, ["key", "i"])
    rank = F.col("place") + F.col("below")
    ends = {"low": F.floor("position"), "high": F.ceil("position")}
    near = ranked.where(rank.isin(*ends.values())).groupBy("key", "i").agg(*(F.max(F.when(rank == end, F.col("v"))).alias(c) for c, end in ends.items()))
    return below.join(near, ["key", "i"], "left").select("key", "i", "position", "low", "high")
