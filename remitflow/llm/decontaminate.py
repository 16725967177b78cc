"""Benchmark items that leaked into training documents, also reworded.

The longest common subsequence of words with an item, and the item's answer,
decide. It can't be longer than the number of words that a stretch of a document
shares with the item, so only stretches that share enough words are compared,
and no leak is lost. An item's most common words count as shared everywhere;
the others tell most stretches apart.
"""

from __future__ import annotations

import functools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from remitflow.llm.textarrays import slices
from remitflow.llm.toxicity import letter_words

BLOCK_WORDS = 16
#: Blocks by which a stretch is longer than the item, for added words and any place between two blocks.
MORE_BLOCKS = 3
SUBSEQUENCE = 0.6
ANSWER = 0.5
ANSWER_WORDS = 5
#: Share of an item's words that count as shared everywhere; below SUBSEQUENCE.
COMMON_WORDS = 0.4
#: About how many items are read and sent to the tasks at a time.
ITEMS = 500
LEAKS = "doc_id bigint, item_id bigint, cosine double, common double, answer double"


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, with the rows of the table as bits of one integer."""
    where: dict[int, int] = {}
    for i, x in enumerate(left.tolist()):
        where[x] = where.get(x, 0) | (1 << i)
    row, full = (1 << len(left)) - 1, (1 << len(left)) - 1
    for x in right.tolist():
        match = row & where.get(x, 0)
        row = ((row + match) | (row - match)) & full
    return len(left) - row.bit_count()


def telling_words(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted words of all ``items``, which of them count for which item, and how many an item needs.

    The table has one more row, for all other words.
    """
    words, spread = np.unique(np.concatenate([np.unique(x) for x in items]), return_counts=True)
    table = np.zeros((len(words) + 1, len(items)), np.uint8)
    need = np.zeros(len(items), np.int64)
    for i, item in enumerate(items):
        own, times = np.unique(np.searchsorted(words, item), return_counts=True)
        order = np.argsort(-spread[own], kind="stable")
        own, times = own[order], times[order]
        counts = np.cumsum(times) > COMMON_WORDS * len(item)
        table[own[counts], i] = 1
        need[i] = math.ceil(SUBSEQUENCE * len(item) - 1e-9) - times[~counts].sum()
    return words, table, need


def _cosine(left: np.ndarray, right: np.ndarray) -> float:
    a, b = Counter(left.tolist()), Counter(right.tolist())
    size = lambda c: math.sqrt(sum(n * n for n in c.values()))
    return sum(n * b[x] for x, n in a.items()) / (size(a) * size(b))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) that they contain, one row each.

    ``common`` is the share of the item's words that a stretch of the document
    has in the same order, ``answer`` that share for the item's last words, where
    the answer stands, and ``cosine`` the similarity of the word counts of the
    item and the stretch. A leak has at least 0.6 of the item and half of its
    answer, or nearly all of the item. Items without words, null texts and rows
    without an id match nothing; repeated rows give repeated rows. The benchmark
    is searched for in blocks of items, so its size doesn't matter to a task.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text").dropDuplicates(["item_id"])
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    blocks = max(1, -(-items.count() // ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return functools.reduce(DataFrame.union, [_search(docs, items.where(block == i)) for i in range(blocks)])


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The leaks of ``items``, which are sent to every task."""
    read, ids, wanted = items.toArrow(), [], []
    for part in slices(read["text"]) if len(read) else ():
        own = letter_words(part)
        hashes = own.hashes()
        for i in np.flatnonzero(own.counts).tolist():
            ids.append(read["item_id"][part.first_row + i].as_py())
            wanted.append(hashes[own.first[i] : own.first[i + 1]])
    if not ids:
        return docs.sparkSession.createDataFrame([], LEAKS)
    words, table, need = telling_words(wanted)
    kinds = [frozenset(w.tolist()) for w in wanted]
    span = np.array([-(-len(w) // BLOCK_WORDS) + MORE_BLOCKS for w in wanted])

    def candidates(own, hashes: np.ndarray):
        """Text, first and last word of stretches, each with an item of which it may hold enough."""
        at = np.searchsorted(words[:-1], hashes)
        at = np.where(words[at] == hashes, at, len(words))
        number = -(-own.counts // BLOCK_WORDS)
        rows = np.repeat(np.arange(len(number)), number)
        end = np.cumsum(number)[rows]
        block = np.arange(len(rows))
        starts = own.first[rows] + BLOCK_WORDS * (block - end + number[rows])
        shared = np.zeros((len(rows) + 1, len(wanted)), np.int32)
        np.cumsum(np.add.reduceat(table[at], starts, axis=0, dtype=np.uint8), axis=0, out=shared[1:])
        for size in np.unique(span):
            some = np.flatnonzero(span == size)
            counts = shared[:, some]
            found, item = np.nonzero(counts[np.minimum(block + size, end)] - counts[:-1] >= need[some])
            last = np.minimum(starts[found] + size * BLOCK_WORDS, own.first[rows[found] + 1])
            yield from zip(rows[found].tolist(), starts[found].tolist(), last.tolist(), some[item].tolist())

    def search(batches):
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for part in slices(batch.column(1)):
                own = letter_words(part)
                if not len(own):
                    continue
                hashes = own.hashes()
                plain = hashes.tolist()
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for row, first, last, i in candidates(own, hashes):
                    item = wanted[i]
                    # each word that is missing shortens the common subsequence by one at least
                    if len(kinds[i].difference(plain[first:last])) > (1 - SUBSEQUENCE) * len(item) + 1e-9:
                        continue
                    passage = hashes[first:last]
                    common = common_subsequence(item, passage) / len(item)
                    end = item[-ANSWER_WORDS:]
                    answer = common_subsequence(end, passage) / len(end)
                    if common >= 0.9 or common >= SUBSEQUENCE and answer >= ANSWER:
                        found = (common, answer, _cosine(item, passage))
                        best[row, i] = max(best.get((row, i), found), found)
                if best:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([doc_ids[part.first_row + r] for r, _ in best], pa.int64()),
                            pa.array([ids[i] for _, i in best], pa.int64()),
                            *(pa.array([v[k] for v in best.values()], pa.float64()) for k in (2, 0, 1)),
                        ],
                        [c.split()[0] for c in LEAKS.split(", ")],
                    )

    return docs.mapInArrow(search, LEAKS)
