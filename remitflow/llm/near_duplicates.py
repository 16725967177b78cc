"""Classes of near-duplicate documents by ProbMinHash, banding and verification.

A document is the set of its five-word windows; how often one occurs does not
matter. ProbMinHash gives signatures whose parts agree with a probability equal
to the Jaccard similarity of two such sets. Documents that agree in a band of
parts are candidates, and the windows of both texts decide. Each is compared
with the pivot of its band first, which joins most copies. Bands that still hold
several classes often hold edited copies of one text, just under the limit. Their
members are described by what differs from the windows that most of them have:
small differences make two texts near duplicates without a comparison, and large
ones only if they share enough of them, which an equi join finds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from remitflow.llm.components import component_of
from remitflow.llm.joins import with_ids
from remitflow.llm.textarrays import Texts, mix, slices
from remitflow.session import intermediate_tables, reliable_checkpoint

WINDOW_WORDS = 5
SIMILARITY = 0.8
BANDS = 30
BAND_PARTS = 5
#: Texts of a group that decide which windows are usual in it. Any choice gives the same links.
CENTRE_TEXTS = 15
_ROUNDING = 1e-6
_HASH_BITS = np.uint64(44)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def distinct_windows(texts: Texts, size: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct window of ``size`` words.

    A text of fewer words has one window, which holds all of them; a text
    without words has none.
    """
    words = texts.split()
    hashes = words.hashes()
    at, windows = words.windows(size, hashes)
    rows = np.searchsorted(words.first, at, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = texts.ranges.hash(words.start[words.first[short]], words.end[words.first[short + 1] - 1])
        rows, windows = np.concatenate([rows, short]), np.concatenate([windows, whole])
    keys = np.sort((rows.astype(np.uint64) << _HASH_BITS) | (windows >> np.uint64(20)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    return (keys >> _HASH_BITS).astype(np.int64), keys & np.uint64((1 << 44) - 1)


def prob_minhash(rows: np.ndarray, items: np.ndarray, n: int, parts: int) -> np.ndarray:
    """Signatures (``n`` x ``parts``) of ``n`` sets.

    Every item sends arrivals at the same rate, each to a random
    part; a part keeps the item that arrives first. An item stops once its next
    arrival would be later than the latest part of its set, so large sets cost
    little more than one arrival for each item.
    """
    first = np.full(n * parts, np.inf)
    owner = np.zeros(n * parts, np.uint64)
    clock = np.zeros(len(rows))
    sent, burst = 0, 1
    while len(rows):
        tick = (np.arange(sent, sent + burst, dtype=np.uint64) + np.uint64(1)) * _STEP
        noise = mix(items[:, None] + tick)
        wait = -np.log(((noise >> np.uint64(24)).astype(np.float64) + 0.5) / (1 << 40))
        arrival = clock[:, None] + np.cumsum(wait, axis=1)
        part = rows[:, None] * parts + (noise & np.uint64((1 << 24) - 1)).astype(np.int64) % parts
        np.minimum.at(first, part.ravel(), arrival.ravel())
        won = first[part] == arrival
        owner[part[won]] = np.broadcast_to(items[:, None], part.shape)[won]
        latest = first.reshape(n, parts).max(axis=1)
        clock = arrival[:, -1]
        on = clock < latest[rows]
        rows, items, clock = rows[on], items[on], clock[on]
        sent += burst
        burst = int(min(64, max(1, 100_000 // max(len(rows), 1))))
    return owner.reshape(n, parts)


def _band_keys(column: pa.Array) -> pa.Array:
    out = []
    for texts in slices(column):
        rows, items = distinct_windows(texts)
        parts = prob_minhash(rows, items, len(texts), BANDS * BAND_PARTS)
        parts = parts.reshape(len(texts), BANDS, BAND_PARTS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, parts.shape[:2])
        for i in range(BAND_PARTS):
            keys = mix(keys + parts[:, :, i])
        filled = np.zeros(len(texts), bool)
        filled[rows] = True
        offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
        out.append(pa.ListArray.from_arrays(offsets, keys[filled].ravel().view(np.int64)))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def _similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of the sets of word windows of two texts, row by row."""
    out = np.zeros(len(left))
    most = 500
    for start in range(0, len(left), most):
        both = []
        for column in (left[start : start + most], right[start : start + most]):
            keys = []
            for texts in slices(column):
                rows, items = distinct_windows(texts)
                keys.append(((rows + texts.first_row).astype(np.uint64) << _HASH_BITS) | items)
            both.append(np.concatenate(keys))
        keys = np.sort(np.concatenate(both))
        count = lambda k: np.bincount((k >> _HASH_BITS).astype(np.int64), minlength=min(most, len(left) - start))
        shared, total = count(keys[1:][keys[1:] == keys[:-1]]), count(keys)
        out[start : start + most] = shared / np.maximum(total - shared, 1)
    return pa.array(out)


def _windows(column: pa.Array) -> pa.Array:
    """The distinct windows of every text, in order of their hashes."""
    out = []
    for texts in slices(column):
        rows, items = distinct_windows(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        out.append(pa.ListArray.from_arrays(offsets, items.view(np.int64)))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def _differences(column: pa.Array, usual: pa.Array) -> pa.Array:
    """Per text, its number of windows, and those that only it or only ``usual`` has; its own come first."""
    sizes, lengths, found = [], [], [np.zeros(0, np.int64)]
    for own, centre in zip(_windows(column), usual):
        own, centre = own.values.to_numpy(), np.sort(centre.values.to_numpy())
        added = np.setdiff1d(own, centre, assume_unique=True)
        missing = np.setdiff1d(centre, own, assume_unique=True)
        sizes.append(len(own))
        lengths.append(len(added) + len(missing))
        found += [added, missing]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    rest = pa.ListArray.from_arrays(offsets, np.concatenate(found))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), rest], ["size", "rest"])


def _usual_windows(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """(pivot, usual): the windows that more than half of up to CENTRE_TEXTS texts of a group have."""
    order = Window.partitionBy("pivot").orderBy(F.xxhash64("id"), "id")
    some = groups.select("pivot", "id", F.row_number().over(order).alias("n")).where(F.col("n") <= CENTRE_TEXTS)
    windows = some.join(texts, "id").select("pivot", F.explode(F.arrow_udf(_windows, "array<bigint>")("text")).alias("window"))
    times = windows.groupBy("pivot", "window").agg(F.count("*").alias("times"))
    usual = times.join(some.groupBy("pivot").agg(F.max("n").alias("n")), "pivot").where("2 * times > n")
    return usual.groupBy("pivot").agg(F.collect_list("window").alias("usual"))


def _links_by_difference(groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all near duplicates of different classes in ``groups`` (pivot, id, class).

    Two sets are similar enough if at most a share ``allowed`` of both sizes
    differs. What differs between two texts is what differs between each and the
    usual windows, less twice what these differences share. The ``room`` of a text
    is its allowed share less its own differences. Two texts whose rooms add up to
    0 or more are near duplicates; others must share half of what is lacking. The
    text with the most room joins all that have a partner of the first kind.
    """
    allowed = (1 - similarity) / (1 + similarity)
    differences = F.arrow_udf(_differences, "struct<size:int,rest:array<bigint>>")
    usual = F.coalesce("usual", F.array().cast("array<bigint>"))
    described = reliable_checkpoint(
        groups.join(texts, "id")
        .join(_usual_windows(groups, texts), "pivot", "left")
        .select("pivot", "id", "class", differences("text", usual).alias("d"))
        .select("pivot", "id", "class", "d.rest", (F.col("d.size") * allowed - F.size("d.rest")).alias("room"))
    )
    most = described.groupBy("pivot").agg(F.max(F.struct("room", "id")).alias("most"))
    far = F.col("room") + F.col("most.room") < -_ROUNDING
    placed = described.join(most, "pivot").withColumn("far", far)
    near = placed.where("not far and id <> most.id").select(F.col("id").alias("a"), F.col("most.id").alias("b"))

    # a pair shares a difference early enough in both lists for the rest to hold all that it must share
    far_most = placed.where("far").groupBy("pivot").agg(F.max("room").alias("far_room"))
    lacking = -(F.col("room") + F.when(F.col("far"), F.col("most.room")).otherwise(F.col("far_room")))
    early = F.floor(F.size("rest") - lacking / 2 + _ROUNDING).cast("int") + 1
    keys = (
        placed.join(far_most, "pivot")
        .select("pivot", "id", "class", "far", "room", F.size("rest").alias("n"), F.slice("rest", 1, F.greatest(early, F.lit(0))).alias("early"))
        .select("pivot", "id", "class", "far", "room", "n", F.posexplode("early").alias("at", "window"))
        .select("pivot", "window", "id", "class", "far", "room", (F.col("n") - F.col("at")).alias("left"))
    )
    shared = keys.groupBy("pivot", "window").agg(F.count("*").alias("n"), F.max("far").alias("any_far")).where("n > 1 and any_far")
    keys = reliable_checkpoint(keys.join(shared.select("pivot", "window"), ["pivot", "window"]))
    other = keys.select("pivot", "window", *(F.col(c).alias(f"to_{c}") for c in ("id", "class", "far", "room", "left")))
    pairs = (
        keys.where("far")
        .join(other, ["pivot", "window"])
        .where("class <> to_class and (not to_far or id < to_id)")
        .where(2 * F.least("left", "to_left") + F.col("room") + F.col("to_room") >= -_ROUNDING)
        .select("pivot", "id", "to_id")
        .distinct()
    )
    one = described.select("pivot", "id", "rest", "room")
    two = described.select("pivot", F.col("id").alias("to_id"), F.col("rest").alias("to_rest"), F.col("room").alias("to_room"))
    linked = 2 * F.size(F.array_intersect("rest", "to_rest")) + F.col("room") + F.col("to_room") >= -_ROUNDING
    compared = reliable_checkpoint(pairs).join(one, ["pivot", "id"]).join(two, ["pivot", "to_id"]).where(linked)
    return near.union(compared.select("id", "to_id"))


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """(id, class_id) for every row of ``docs``: documents linked by near-duplicate pairs share a class.

    ``class_id`` is the smallest id of the class; a document without near
    duplicates is a class of its own. Two documents are near duplicates if the
    Jaccard similarity of their sets of five-word windows is at least
    ``similarity``. Exact copies always are, however many there are; they go on
    as one representative. A null text counts as empty, and all empty texts are
    copies of each other. Repeated rows give repeated rows. A row without an id
    gets the class of its text, or null if no row with an id has that text.
    """
    with intermediate_tables(docs.sparkSession):
        return reliable_checkpoint(_classes(docs, id_column, text_column, similarity), keep=True)


def _classes(docs: DataFrame, id_column: str, text_column: str, similarity: float) -> DataFrame:
    band_keys = F.arrow_udf(_band_keys, "array<bigint>")
    same = F.arrow_udf(_similarities, "double")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    signed = reliable_checkpoint(rows.select("id", F.unhex(F.md5("text")).alias("copy"), band_keys("text").alias("keys")))
    first = reliable_checkpoint(
        signed.groupBy("copy").agg(F.min("id").alias("first"), F.min_by("keys", "id").alias("keys"))
    )
    bands = first.where("first is not null").select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where("n > 1")
    members = reliable_checkpoint(bands.join(shared.drop("n"), "key").where("id <> pivot"))
    pairs = reliable_checkpoint(members.select("id", "pivot").distinct())
    texts = reliable_checkpoint(with_ids(rows, pairs.select("id").union(pairs.select("pivot")), "id"))
    links = reliable_checkpoint(
        pairs.join(texts, "id")
        .join(texts.select(F.col("id").alias("pivot"), F.col("text").alias("other")), "pivot")
        .where(same("text", "other") >= similarity)
        .select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    )
    classes = component_of(links)
    known = members.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
    mixed = known.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a <> b").select("key")
    groups = reliable_checkpoint(known.join(mixed, "key").select("pivot", "id", "class").distinct())
    if not groups.isEmpty():
        classes = component_of(links.union(_links_by_difference(groups, texts, similarity)))
    named = first.join(classes, first["first"] == classes["id"], "left").select(
        "copy", F.coalesce("component", "first").alias("class_id")
    )
    return signed.join(named, "copy").select(F.col("id").alias(id_column), "class_id")
