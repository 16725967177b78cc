"""Packing of tokenised documents into as few training sequences of one length as possible.

Only the number of pieces of each length matters for the plan. Combinations of
two, three and four pieces that fill a sequence exactly come first, found by
looking up the complement of a length among single, pair and triple sums. The
rest goes where it leaves the least room. The plan is as small as the number of
different lengths, however many documents there are; pieces then find their
place by their rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from remitflow.llm.tokenize import encoded
from remitflow.session import reliable_checkpoint

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint"


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of consecutive documents with ``end_id`` after each, and where each document starts."""
    return np.insert(ids, np.cumsum(counts), end_id), np.concatenate([[0], np.cumsum(counts + 1)])


def pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text), each with its length and the checksum of its ids.

    ``part`` and ``place`` number the pieces of each length within a task.
    """

    def cut(batches):
        part, used = TaskContext.get().partitionId(), np.zeros(most + 1, np.int64)
        for batch in batches:
            doc_ids, done = np.array(batch.column(0).to_pylist(), object), 0
            for ids, counts in encoded(batch.column(1), tokenizer):
                ids, first = with_end(ids.astype("<u4"), counts, end_id)
                number = -(-np.diff(first) // most)
                row = np.repeat(np.arange(len(counts)), number)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * most
                length = np.minimum(np.diff(first)[row] - start, most)
                at = first[row] + start
                data = memoryview(ids.tobytes())
                crc = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                place = np.empty(len(row), np.int64)
                place[order] = np.arange(len(row)) - np.searchsorted(ordered, ordered) + used[ordered]
                used += np.bincount(length, minlength=most + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids[done + row], pa.int64()), pa.array(piece, pa.int32()), pa.array(start),
                        pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(row), part, np.int32)),
                        pa.array(place),
                    ],
                    [c.split()[0] for c in PIECE_COLUMNS.split(", ")],
                )
                done += len(counts)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_COLUMNS)


def plan_sequences(counts: np.ndarray, size: int) -> dict[tuple[int, ...], int]:
    """How many sequences hold each combination of lengths; ``counts[n]`` pieces have length n.

    Where long pieces abound, exact combinations of many short ones use up what
    the long ones need. So plans with combinations of up to two, three and four
    pieces are made, and the one with the fewest sequences is used.
    """
    return min((exact_then_best_fit(counts, size, most) for most in (4, 3, 2)), key=lambda plan: sum(plan.values()))


def exact_then_best_fit(counts: np.ndarray, size: int, most: int) -> dict[tuple[int, ...], int]:
    """The plan whose exact combinations have at most ``most`` pieces."""
    left = counts.copy()
    plan: dict[tuple[int, ...], int] = defaultdict(int)

    def take(*lengths: int) -> None:
        need = defaultdict(int)
        for n in lengths:
            need[n] += 1
        times = int(min(left[n] // k for n, k in need.items()))
        if times:
            for n, k in need.items():
                left[n] -= times * k
            plan[lengths] += times

    def pairs(total: int, longest: int) -> np.ndarray:
        """The larger lengths, at most ``longest``, of the pairs at hand that add up to ``total``."""
        larger = np.arange(min(total - 1, longest), (total - 1) // 2, -1)
        return larger[(left[larger] > 0) & (left[total - larger] > 0)] if len(larger) else larger

    take(size)
    for longest in range(size - 1, 0, -1):
        gap = size - longest
        if left[longest] and gap <= longest:
            take(longest, gap)
        if left[longest] and most >= 3:
            for a in pairs(gap, longest).tolist():
                take(longest, a, gap - a)
                if not left[longest]:
                    break
        for a in range(min(gap - 2, longest), 0, -1) if left[longest] and most >= 4 else ():
            if left[a] and 3 * a >= gap:
                for b in pairs(gap - a, a).tolist():
                    take(longest, a, b, gap - a - b)
                if not left[longest]:
                    break
    best_fit(left, size, plan)
    return dict(plan)


def best_fit(left: np.ndarray, size: int, plan: dict[tuple[int, ...], int]) -> None:
    """Add the pieces in ``left`` to ``plan``, longest first, each where it leaves the least room."""
    open_by_room: list[dict[tuple[int, ...], int]] = [defaultdict(int) for _ in range(size + 1)]
    for length in range(size, 0, -1):
        todo, room = int(left[length]), length
        while todo:
            while room <= size and not open_by_room[room]:
                room += 1
            if room > size:  # no open sequence has room: as many new ones as needed
                each = size // length
                full, rest = divmod(todo, each)
                for k, times in ((each, full), (rest, 1)):
                    if k and times:
                        open_by_room[size - k * length][(length,) * k] += times
                break
            held, times = open_by_room[room].popitem()
            used = min(times, todo)
            if times > used:
                open_by_room[room][held] += times - used
            open_by_room[room - length][(*held, length)] += used
            todo -= used
            room = length
    for at_room in open_by_room:
        for held, times in at_room.items():
            plan[held] = plan.get(held, 0) + times


def places(plan: dict[tuple[int, ...], int]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of a length go by rank."""
    used: dict[int, int] = defaultdict(int)
    out, sequence = [], 0
    for lengths, times in sorted(plan.items(), reverse=True):
        offset = 0
        for n in lengths:
            out.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return np.array(sorted(out), np.int64).reshape(-1, 4)


def pack(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Place every piece of ``docs`` (doc_id, text) in a sequence of at most ``size`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    A document is its token ids and ``end_id``; only one that is longer than a
    sequence is cut. A null or empty text is one piece with the end id alone.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    cut = reliable_checkpoint(pieces(docs, tokenizer, size, end_id))
    by_part = cut.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    counts = np.zeros(size + 1, np.int64)
    for row in cut.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = places(plan_sequences(counts, size))
    keys = (table[:, 0] << 48) + table[:, 1]

    def locate(length: pa.Array, rank: pa.Array) -> pa.Array:
        rank = rank.to_numpy()
        slot = np.searchsorted(keys, (length.to_numpy() << 48) + rank, "right") - 1
        found = table[slot]
        return pa.StructArray.from_arrays(
            [pa.array(found[:, 2] + rank - found[:, 1]), pa.array(np.ascontiguousarray(found[:, 3]))], ["sequence_id", "offset"]
        )

    where = F.arrow_udf(locate, "struct<sequence_id:bigint,offset:bigint>")
    return (
        cut.join(before, ["length", "part"])
        .withColumn("at", where("length", F.col("place") + F.col("before")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
    )
