"""Passages that occur more than once in a corpus, by the hashes of their 50-word runs.

Positions are selected by content: where the hash of the next 26 words is the
smallest among 25 neighbours. Two copies of any 50 words select a common
position, so only runs of 50 words around 26 selected words that recur can
recur themselves. These runs are counted exactly, and each learns of the first
place that has the same words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from remitflow.llm.joins import left_join
from remitflow.llm.textarrays import Texts, slices
from remitflow.session import intermediate_tables, reliable_checkpoint

MIN_WORDS = 50
GRAM = 26
WINDOW = MIN_WORDS - GRAM + 1
SPANS = "doc_id bigint, start_word int, end_word int, other_doc_id bigint, later boolean"
RUNS = "doc_id bigint, start_word int, run bigint"


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values, by doubling."""
    done, width = values, 1
    while width < size:
        step = min(width, size - width)
        done = pick(done[:-step], done[step:])
        width += step
    return done


def selected(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word number in the text and hash of the next GRAM words, for all selected positions."""
    words = texts.split()
    at, grams = words.windows(GRAM)
    if len(grams) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rows = np.searchsorted(words.first, at, "right") - 1
    least = _sliding(grams, WINDOW, np.minimum)
    least[rows[: len(least)] != rows[WINDOW - 1 :]] = 0  # runs that leave the text
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least, np.zeros(WINDOW - 1, np.uint64)])
    chosen = _sliding(padded, WINDOW, np.maximum) == grams
    # in a run of one repeated word every position ties; one in WINDOW and both ends are enough there
    same = np.concatenate([[False], (grams[1:] == grams[:-1]) & (rows[1:] == rows[:-1])])
    run = np.arange(len(grams)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(grams))))
    chosen &= (run % WINDOW == 0) | ~np.append(same[1:], False)
    return rows[chosen], (at - words.first[rows])[chosen], grams[chosen]


def _positions(batches):
    for batch in batches:
        ids = np.array(batch.column(0).to_pylist(), object)
        for texts in slices(batch.column(1)):
            rows, at, grams = selected(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[texts.first_row + rows], pa.int64()), pa.array(at, pa.int32()), pa.array(grams.view(np.int64))],
                ["doc_id", "at", "gram"],
            )


def _runs(batches):
    """From (doc_id, text, places) the runs of MIN_WORDS words that hold the GRAM words at one of these places."""
    for batch in batches:
        ids, places = np.array(batch.column(0).to_pylist(), object), batch.column(2)
        for texts in slices(batch.column(1)):
            words = texts.split()
            first, runs = words.windows(MIN_WORDS)
            own = places[texts.first_row : texts.first_row + len(texts)]
            at, rows = own.flatten().to_numpy(), np.repeat(np.arange(len(texts)), own.value_lengths().to_numpy())
            inside = at < words.counts[rows]  # a repeated id may have another text
            marks = np.zeros(len(words) + 1, np.int64)
            marks[words.first[rows[inside]] + at[inside] + 1] = 1
            before = np.cumsum(marks)
            use = before[first + WINDOW] > before[first]
            first, runs = first[use], runs[use]
            rows = np.searchsorted(words.first, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[texts.first_row + rows], pa.int64()),
                    pa.array((first - words.first[rows]).astype(np.int32)), pa.array(runs.view(np.int64)),
                ],
                ["doc_id", "start_word", "run"],
            )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every stretch of 50 or more words of ``docs`` (doc_id, text) that also occurs elsewhere.

    One row for each stretch: doc_id, start_word, end_word (exclusive),
    other_doc_id (a document with a copy of part of it) and ``later``: whether
    an earlier copy exists, by doc_id and place. Stretches with and without an
    earlier copy are told apart, so they may touch or overlap. Copies within one document count too. Null and short texts and rows without an id have no stretches;
    repeated rows count once.
    """
    rows = docs.where("doc_id is not null").select("doc_id", "text")
    with intermediate_tables(docs.sparkSession):
        return reliable_checkpoint(_spans(_recurring_runs(rows)), keep=True)


def _recurring_runs(rows: DataFrame) -> DataFrame:
    """Every run of words around the places that several texts or parts of texts share."""
    with intermediate_tables(rows.sparkSession):
        with intermediate_tables(rows.sparkSession):
            places = reliable_checkpoint(rows.mapInArrow(_positions, "doc_id bigint, at int, gram bigint"))
            grams = places.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
            by_doc = places.join(grams, "gram").groupBy("doc_id").agg(F.collect_set("at").alias("places"))
            by_doc = reliable_checkpoint(by_doc, keep=True)
        placed = left_join(rows, by_doc, "doc_id").where("places is not null")
        runs = placed.select("doc_id", "text", "places").mapInArrow(_runs, RUNS)
        return reliable_checkpoint(runs, keep=True)


def _spans(runs: DataFrame) -> DataFrame:
    """The stretches that repeated ``runs`` cover in each document."""
    here = F.struct("doc_id", "start_word")
    copies = runs.groupBy("run").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first <> last")
    copies = reliable_checkpoint(copies)  # its shuffle is gone before the runs are shuffled again
    later = here != F.col("first")
    spans = runs.join(copies, "run").select(
        "doc_id", "start_word", (F.col("start_word") + MIN_WORDS).alias("end_word"),
        F.when(later, F.col("first.doc_id")).otherwise(F.col("last.doc_id")).alias("other_doc_id"), later.alias("later"),
    )
    return spans.groupBy("doc_id", "later").applyInArrow(_merge, SPANS)


def _merge(table: pa.Table) -> pa.Table:
    """Join stretches of one document that overlap or touch."""
    table = table.sort_by([("start_word", "ascending"), ("end_word", "ascending")])
    start, end = table["start_word"].to_numpy(), table["end_word"].to_numpy()
    reached = np.maximum.accumulate(end)
    new = np.flatnonzero(np.concatenate([[True], start[1:] > reached[:-1]]))
    last = np.append(new[1:], len(start)) - 1
    merged = table.take(pa.array(new)).combine_chunks()
    return merged.set_column(2, "end_word", pa.array(reached[last], pa.int32()))


def without_passages(docs: DataFrame, passages: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the passages that have an earlier copy; all rows and columns stay."""
    spans = passages.where("later").groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("_cuts"))

    def cut(column: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for texts in slices(column):
            words = texts.split()
            for i in range(len(texts)):
                a, b = int(texts.offsets[i]), int(texts.offsets[i + 1])
                data, kept, here = texts.data[a:b].tobytes(), [], 0
                first = words.start[words.first[i] : words.first[i + 1]] - a
                for span in sorted((s["start_word"], s["end_word"]) for s in cuts[texts.first_row + i].as_py() or ()):
                    if span[0] < len(first):
                        kept.append(data[here : first[span[0]]])
                        here = first[span[1]] if span[1] < len(first) else len(data)
                out.append(b"".join([*kept, data[here:]]).decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    joined = left_join(docs, spans, "doc_id")
    changed = F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(F.arrow_udf(cut, "string")(text, "_cuts"))
    return joined.withColumn(text, changed).select(*(F.col(f"`{c}`") for c in docs.columns))
