"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of the other tables) and returns the
documents that the next one works on, with the same columns; the last returns
the places of their pieces in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from remitflow.llm import decontaminate, near_duplicates, packing, quality_rules, repeated_passages
from remitflow.llm.joins import without_ids
from remitflow.llm.queries import table, tokenizer_file
from remitflow.session import reliable_checkpoint


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text, row): an id of its own for every row, and all its columns in ``row``.

    Where documents have no id or share one, these get new ones above all others, and
    the rows are written once, so that the new ids are the same wherever they are read.
    """
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 or doc_id is null")
    unclear = reliable_checkpoint(unclear.select("doc_id", F.lit(True).alias("unclear")))
    if unclear.isEmpty():
        return rows
    own = F.when(F.col("unclear").isNull(), F.col("doc_id"))
    new = F.monotonically_increasing_id() + F.lit(2**62)
    return reliable_checkpoint(rows.join(unclear, "doc_id", "left").select(F.coalesce(own, new).alias("doc_id"), "text", "row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate class; of repeated rows, one."""
    rows = _with_row_ids(docs)
    classes = near_duplicates.near_duplicate_classes(rows)
    return without_ids(rows, classes.where("doc_id <> class_id"), "doc_id").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut every passage of 50 or more words that an earlier document has."""
    rows = _with_row_ids(docs)
    changed = repeated_passages.without_passages(rows, repeated_passages.repeated_passages(rows))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    columns = (new.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema)
    return changed.select(*columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    rows = _with_row_ids(docs)
    # read twice by the join, but searched for once
    leaks = reliable_checkpoint(decontaminate.find_leaks(rows, table(spark, folder, "benchmark")))
    return without_ids(rows, leaks, "doc_id").select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the pieces of all documents in training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, folder))
    return docs
