"""Connected components of a graph given as pairs of vertex ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from remitflow.session import reliable_checkpoint


def component_of(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of ``edges`` (columns a and b).

    A component is named by its smallest vertex. Each round moves every vertex
    to its smallest neighbour and keeps only the edges between different
    vertices that are left, so the graph shrinks until no edge remains; a vertex
    then follows its moves. A group of any size takes part only through
    aggregates and equi joins, and each round is written to the checkpoint
    folder.
    """
    edges = reliable_checkpoint(edges.where("a <> b").select("a", "b").distinct())
    moved = None
    while True:
        both = edges.select(F.col("a").alias("id"), F.col("b").alias("to")).union(edges.select("b", "a"))
        step = reliable_checkpoint(both.groupBy("id").agg(F.least("id", F.min("to")).alias("to")))
        if moved is None:
            moved = step.withColumnRenamed("to", "component")
        else:
            later = step.select(F.col("id").alias("component"), "to")
            moved = moved.join(later, "component", "left").select(
                "id", F.coalesce("to", "component").alias("component")
            )
        edges = reliable_checkpoint(
            edges.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            return moved
