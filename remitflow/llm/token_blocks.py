"""Token ids of a corpus in compact files that can be read from any document on.

Ids are stored in blocks of 256 as differences from the smallest id of the
block. A block uses as many bits as most of its differences need; the high bits
of the few larger ones stand in an exception list. A segment holds the ids of
consecutive documents with an index of block starts; a Parquet table of segments
makes up the file set, so Spark commits it as a whole and any store can hold it.
"""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from remitflow.llm.packing import with_end
from remitflow.llm.tokenize import encoded

BLOCK = 256
PACKED_PERCENT = 95
SEGMENT_COLUMNS = (
    "part int, tokens_before bigint, doc_ids array<bigint>, doc_tokens array<bigint>, bases binary, widths binary, "
    "block_starts binary, payload binary, exception_places binary, exception_values binary"
)


def _bits(values: np.ndarray) -> np.ndarray:
    """Number of bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1]


def encode_blocks(ids: np.ndarray) -> dict[str, bytes]:
    """Patched frame-of-reference blocks of ``ids`` (below 2^32)."""
    whole = np.zeros(-(-len(ids) // BLOCK) * BLOCK, np.uint32)
    whole[: len(ids)] = ids
    whole[len(ids) :] = ids[-1] if len(ids) else 0
    blocks = whole.reshape(-1, BLOCK)
    bases = blocks.min(axis=1) if len(blocks) else np.zeros(0, np.uint32)
    rest = blocks - bases[:, None]
    usual = np.partition(rest, BLOCK * PACKED_PERCENT // 100, axis=1)[:, BLOCK * PACKED_PERCENT // 100]
    widths = _bits(usual).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(widths * (BLOCK // 8))])
    payload = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[at].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
        packed = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")
        payload[starts[at][:, None] + np.arange(packed.shape[1])] = packed
    high = rest >> widths.astype(np.uint32)[:, None] if len(rest) else rest
    places = np.flatnonzero(high.ravel())
    return {
        "bases": bases.astype("<u4").tobytes(), "widths": widths.astype(np.uint8).tobytes(),
        "block_starts": starts.astype("<i8").tobytes(), "payload": payload.tobytes(),
        "exception_places": places.astype("<u4").tobytes(),
        "exception_values": high.ravel()[places].astype("<u4").tobytes(),
    }


def decode_blocks(segment: dict[str, bytes], first: int, last: int) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` - 1 of a segment."""
    read = lambda name, kind: np.frombuffer(segment[name], kind)
    bases, widths = read("bases", "<u4")[first:last], read("widths", np.uint8)[first:last]
    starts, payload = read("block_starts", "<i8")[first:last], read("payload", np.uint8)
    out = np.zeros((len(bases), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        packed = payload[starts[at][:, None] + np.arange(width * BLOCK // 8)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, width)
        out[at] = np.pad(np.packbits(bits, axis=1, bitorder="little"), ((0, 0), (0, 4 - -(-width // 8)))).view("<u4").reshape(-1, BLOCK)
    places = read("exception_places", "<u4").astype(np.int64)
    own = slice(*np.searchsorted(places, (first * BLOCK, last * BLOCK)))
    at = places[own] - first * BLOCK
    out.ravel()[at] |= read("exception_values", "<u4")[own] << widths[at // BLOCK].astype(np.uint32)
    return (out + bases[:, None]).ravel()


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``path`` in ascending doc_id order, each followed by ``end_id``.

    A null text counts as empty; rows without a doc_id come first. Repeated rows
    are written as often as they occur.
    """

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, done = batch.column(0).to_pylist(), 0
            for ids, counts in encoded(batch.column(1), tokenizer):
                ids, first = with_end(ids, counts, end_id)
                row = {
                    "part": part, "tokens_before": before, "doc_ids": doc_ids[done : done + len(counts)],
                    "doc_tokens": np.diff(first).tolist(), **encode_blocks(ids),
                }
                yield pa.RecordBatch.from_pylist([row], schema=_segment_schema())
                before += len(ids)
                done += len(counts)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT_COLUMNS).write.parquet(path)


def _segment_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64()), "binary": pa.binary()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in SEGMENT_COLUMNS.split(", ")])


def read_token_files(spark, path: str) -> DataFrame:
    """One row for each document in ``path``: doc_id, start, n_tokens and the checksum of its ids.

    ``start`` counts the ids of all documents before it. The driver sees one
    number for each task that wrote a part.
    """
    segments = spark.read.parquet(path)
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    totals = sorted((r["part"], r["n"]) for r in sizes.collect())
    part_start = dict(zip((p for p, _ in totals), accumulate((n for _, n in totals), initial=0)))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(decode_blocks(row, 0, len(row["widths"])).astype("<u4").tobytes())
                first = list(accumulate(row["doc_tokens"], initial=0))
                begin = part_start[row["part"]] + row["tokens_before"]
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array([begin + a for a in first[:-1]], pa.int64()),
                        pa.array(row["doc_tokens"], pa.int64()), pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return segments.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
