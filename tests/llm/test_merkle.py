"""The Merkle manifest against a tree that is built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from remitflow.llm import merkle

KIND = "doc_id bigint, source string, lang string, n_chars int, text string, proof int, tree string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of ``leaves``, and for each the other digests of its runs."""
    level, span, proofs = list(leaves), 1, [[] for _ in leaves]
    while len(level) > 1:
        for i, proof in enumerate(proofs):
            at = i // span
            run = range(at // 16 * 16, min(at // 16 * 16 + 16, len(level)))
            proof += [level[j] for j in run if j != at]
        level, span = [sha(*level[i : i + 16]) for i in range(0, len(level), 16)], span * 16
    return level[0], proofs


def brute_manifest(rows) -> list[tuple]:
    """(doc_id, leaf, subroot, root, digest of the proof) of every row."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha(*map(field, row[:5])), row[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [brute_tree([leaf for _, _, leaf, _ in sorted(sources[s], key=lambda x: x[:3])]) for s in names]
    root, above = brute_tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, proofs), last in zip(names, trees, above):
        for (_, _, leaf, i), proof in zip(sorted(sources[name], key=lambda x: x[:3]), proofs):
            out.append((i, leaf, subroot, root, sha(*proof, *last)))
    return out


def results(docs):
    rows = merkle.manifest(docs).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), merkle.folded_root(F.col("leaf"), F.col("proof"))
    )
    return [tuple(r) for r in rows.collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (str(r[0]), *r[1:]))


def test_manifest_equals_brute_force(spark):
    # lone leaves, whole runs, runs with one node left over, and more than 16 sources
    sizes = {None: 3, "": 1, "b": 17, "hot": 4400, "é": 257, "z": 256} | {f"s{i}": 1 for i in range(20)}
    r = random.Random(1)
    rows = [(s, r.choice([None, "en"]), r.choice([None, 3]), r.choice([None, "", "Été A\n", "abc"])) for s, n in sizes.items() for _ in range(n)]
    rows = [(i, *row, 1, "own") for i, row in enumerate(rows)]
    r.shuffle(rows)
    got = results(spark.createDataFrame(rows, KIND).repartition(7))
    assert in_order(row[:5] for row in got) == in_order(brute_manifest(rows))
    assert all(row[5] == row[3] for row in got)


def test_rows_without_id_and_repeated_rows_are_leaves(spark):
    rows = [(None, None, None, None, None, None, None)] * 2 + [(5, "a", "en", 1, "x", 1, "t")] * 19 + [(5, "a", "en", 1, "y", 1, "t")]
    got = results(spark.createDataFrame(rows, KIND))
    assert in_order(row[:5] for row in got) == in_order(brute_manifest(rows))


def test_empty_table_has_an_empty_manifest(spark):
    assert results(spark.createDataFrame([], KIND)) == []


def test_a_changed_copy_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, text, 1, "t") for i, text in enumerate(["Same", "lower", None] * 20)], KIND)
    rows = merkle.manifest(docs, received=merkle.leaf_digest(text=F.lower("text")))
    folded = merkle.folded_root(F.col("received"), F.col("proof"))
    wrong = {r["doc_id"] for r in rows.where(folded != F.col("root")).collect()}
    assert wrong == {i for i in range(60) if i % 3 == 0}
