"""Reports of the text preparation over the tables of one folder.

Each function takes (spark, folder) and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from remitflow.llm import (
    decontaminate,
    extract,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    secrets,
    token_blocks,
    toxicity,
    url_filter,
)
from remitflow.llm.textstats import stats_of
from remitflow.session import checkpoint_dir, reliable_checkpoint


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Prefix rules for urls: a host with its subdomains, and how the path starts.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Words in the labels of host names that put a host on the block list.
BLOCKED_HOST_WORDS = "ads adult bets casino pills spam"


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed: by the longest prefix rule, else by the list of blocked hosts."""
    words = F.array(*(F.lit(w) for w in BLOCKED_HOST_WORDS.split()))
    listed = F.arrays_overlap(F.split("host", r"[.\-]"), words)
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES, listed)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    text = table(spark, folder, "pages").select("page_id", "url", extract.extracted_text("html").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form counts of every document, whether it fails the base limits, and whether the rules keep it."""
    docs = table(spark, folder, "documents")
    stats = reliable_checkpoint(docs.select("doc_id", stats_of("text").alias("stats")))
    model = quality_rules.fit_rules(stats, "stats")
    good, kept = quality_rules.judged(stats, model, "stats")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return stats.select(
        "doc_id", *(F.col("stats")[c].alias(c) for c in counts), quality_rules.base_failed("stats").alias("base_failed"),
        kept.alias("kept"), good.alias("good_probability"),
    )


def _fold(parts: int):
    """The part of the labelled rows that a doc_id belongs to; -1 for a row without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(-1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the good ones among two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    trusted = table(spark, folder, "labels").where("quality = 1").where(_fold(3) != 1)
    score = quality_model.quality_score(quality_model.fit_quality(docs, trusted))
    return _scored(docs.select("doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from voters whose accuracy four fifths of the labels help to estimate."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(_fold(5) != 0)
    docs = reliable_checkpoint(toxicity.counted(docs, toxicity.learned_lexicon(docs, labels)))
    score = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels))
    return _scored(docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score")))


def _scored(rows: DataFrame) -> DataFrame:
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compact files and report what they hold, read back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    token_blocks.write_token_files(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return token_blocks.read_token_files(spark, path)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of 50 or more words that documents repeat."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or reworded."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, and all places as ``kind:start:end``."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    strong = [kind.name for kind in secrets.STRONG]

    def places(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform("spans", lambda x: x["kind"])
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in strong)
    base = places(F.filter("spans", lambda x: x["kind"].isin(*strong)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
