"""Hard negatives: rows of another label that an anchor's vector scores almost as high as its positives.

Scores are exact inner products of whole-number vectors by the method of the Four
Russians. The dimensions go in groups of eight. For each group, a table holds the sum
of every subset of an anchor's eight components. A row's vector is cut into bit
planes, whose packed bytes are the places in these tables; the sums of the planes are
then shifted and added. One lookup replaces eight multiplications.

The anchors are searched in blocks of ``ANCHORS``, each against all rows. Only one
block, its positives and the best rows so far are held at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from remitflow.operators.prefix import numbered
from remitflow.session import reliable_checkpoint

#: Anchors that one pass over the rows serves.
ANCHORS = 4096
#: Anchors whose tables are used at a time, and rows scored at a time.
TABLES, ROWS = 256, 4096
#: Components of this size or more are left out: their scores might not fit in 64 bits.
LARGEST = 2**24
#: The bits of every byte, lowest first.
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows, filled up with zeros to a common length in whole bytes."""
    sizes = np.asarray(pa.compute.list_value_length(vectors), np.int64)
    wide = np.zeros((len(sizes), -(-int(sizes.max(initial=1)) // 8) * 8), np.int64)
    wide[np.arange(wide.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten(), np.int64)
    return wide


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Packed bits of (rows, dimensions), as (planes, rows, bytes); the last plane holds the signs."""
    planes = int(np.abs(rows).max(initial=1)).bit_length() + 1
    return np.stack([np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(planes)])


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For each eight dimensions and each byte, the sum of the chosen components of every anchor."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0).astype(float)  # exact for such small sums
    return (BITS @ groups).astype(kind)


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products (rows, anchors), from the sign plane down."""
    total = np.zeros((planes.shape[1], tables.shape[2]), tables.dtype)
    looked = np.empty_like(total)
    for b in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, places in zip(tables, planes[b].T):
            np.take(table, places, axis=0, out=looked, mode="clip")
            total += looked
        if b == len(planes) - 1:
            np.negative(total, out=total)
    return total


def _common(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with as many dimensions as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


class Best:
    """The ``count`` best rows of each slot: highest score first, then smallest id."""

    def __init__(self, slots: int, count: int):
        self.count = count
        self.slot, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(slots, np.iinfo(np.int64).min)  # a lower score can't be among the best

    def add(self, slot: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        slot, score, row_id = (np.concatenate(pair) for pair in ((self.slot, slot), (self.score, score), (self.id, row_id)))
        order = np.lexsort((row_id, -score, slot))
        slot, score, row_id = slot[order], score[order], row_id[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = rank < self.count
        self.slot, self.score, self.id = slot[keep], score[keep], row_id[keep]
        last = rank == self.count - 1
        self.least[slot[last]] = score[last]


def _search(anchors: dict, slots: list[tuple], count: int, other_label: bool):
    """A task that finds the best rows of each slot.

    A slot is (anchor, low, high): scores s with low <= 100 * s <= high count, among the
    rows of another label or else the other rows of its own.
    """
    at, low, high = (np.array(x, np.int64) for x in zip(*slots))
    firsts = range(0, len(anchors["id"]), TABLES)
    groups = [np.flatnonzero((at >= first) & (at < first + TABLES)) for first in firsts]

    def task(batches):
        bests = [Best(len(group), count) for group in groups]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                row_id, label = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                rows, wanted = _common(matrix(part.column("vector")), anchors["vectors"])
                planes = bit_planes(rows)
                largest = rows.shape[1] * int(np.abs(rows).max(initial=1)) * int(np.abs(wanted).max(initial=1))
                kind = np.int32 if largest < 2**30 else np.int64
                for first, group, best in zip(firsts, groups, bests):
                    some = slice(first, first + TABLES)
                    found = scores(planes, subset_sums(wanted[some], kind)).T.astype(np.int64)
                    same = anchors["label"][some, None] == label
                    allowed = ~same if other_label else same & (anchors["id"][some, None] != row_id)
                    score, own = found[at[group] - first], group[:, None]
                    hit = allowed[at[group] - first] & (100 * score >= low[own]) & (100 * score <= high[own])
                    slot, column = np.nonzero(hit & (score >= best.least[:, None]))
                    best.add(slot, score[slot, column], row_id[column])
        for group, best in zip(groups, bests):
            yield pa.RecordBatch.from_arrays([pa.array(group[best.slot]), pa.array(best.score), pa.array(best.id)], ["slot", "score", "id"])

    return task


def _best_rows(rows: DataFrame, anchors: dict, slots: list[tuple], count: int, other_label: bool) -> DataFrame:
    """slot, rank (from 1), id and score of the best rows over all tasks."""
    found = rows.mapInArrow(_search(anchors, slots, count, other_label), "slot long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def whole_vectors(vector: Column, scale: int = 256) -> Column:
    """The largest whole numbers up to ``scale`` times each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Per anchor and positive, the best-scoring rows of another label within a share of the positive's score.

    ``rows``: id (long), label and vector (numbers); ``is_anchor`` is a condition on
    them. The positives of an anchor are its best other rows of its label; a negative
    scores between ``low`` and ``high`` per cent of the positive. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; ties go to the
    smaller id.

    Rows with a null id, label, vector or component, or one that isn't finite or has
    ``LARGEST`` or more after scaling, take no part. Shorter vectors count as filled up with
    zeros. Of rows with one id, the one with the smallest label and vector counts. An
    anchor without positives, or a positive without negatives, has no row.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double") * 256) < LARGEST))
    one = F.min(F.struct("label", "vector")).alias("row")
    rows = rows.select("id", "label", "vector").where("id is not null and label is not null").where(usable)
    rows = reliable_checkpoint(
        rows.groupBy("id").agg(one).select("id", "row.label", whole_vectors(F.col("row.vector")).alias("vector"), is_anchor.alias("is_anchor"))
    )
    asked = numbered(rows.where("is_anchor").drop("is_anchor"), [], ["id"], "place")
    blocks = (asked.agg(F.max("place")).first()[0] or 0) // ANCHORS + 1
    found = None
    for block in range(blocks):
        part = _block(rows.drop("is_anchor"), asked.where(F.floor(F.col("place") / ANCHORS) == block), positives, negatives, low, high)
        found = part if found is None else found.unionByName(part)
    return found


def _block(rows: DataFrame, asked: DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Hard negatives of at most ``ANCHORS`` anchors."""
    table = asked.orderBy("id").toArrow().combine_chunks()
    names = table.column("id").to_numpy()
    anchors = {"id": names, "label": table.column("label").to_numpy(), "vectors": matrix(table.column("vector").combine_chunks())}
    widest = np.iinfo(np.int64)
    slots = [(i, widest.min, widest.max) for i in range(len(names))]
    kin = _best_rows(rows, anchors, slots, positives, other_label=False).collect() if slots else []
    pairs = rows.sparkSession.createDataFrame(
        [(n, int(names[x["slot"]]), x["id"], x["score"]) for n, x in enumerate(kin)],
        "slot long, anchor_id long, positive_id long, positive_score long",
    )
    slots = [(x["slot"], low * x["score"], high * x["score"]) for x in kin] or [(0, 1, 0)]
    far = reliable_checkpoint(_best_rows(rows, anchors, slots, negatives, other_label=True))
    return far.join(pairs, "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
