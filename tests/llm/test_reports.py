"""The text reports over whole tables, against plain Python versions and held-out labels."""

from __future__ import annotations

import re
import struct
import zlib
from collections import defaultdict

import pytest
from conftest import data_dir
from tokenizers import Tokenizer

from remitflow.llm import queries

FOLDERS = ["sf0.001", "odd"]


def crc32(ids) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def rows_of(spark, name: str, table: str):
    return queries.table(spark, data_dir(name), table).collect()


@pytest.mark.parametrize("name", FOLDERS)
def test_urls_follow_the_longest_rule_else_the_host_list(spark, name):
    def judged(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.match(r"[^/?#]*", rest)[0]
            path = re.match(r"[^?#]*", rest[len(host) :])[0]
            host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fitting = []
        for rule, verdict in queries.URL_RULES.items():
            domain, start = rule.split("/", 1)
            if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
                fitting.append((len(rule), rule, verdict))
        listed = set(re.split(r"[.\-]", host)) & set(queries.BLOCKED_HOST_WORDS.split())
        return (host, path, *(max(fitting)[1:] if fitting else (None, "block" if listed else "allow")))

    got = [(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in queries.judged_urls(spark, data_dir(name)).collect()]
    want = [(r["page_id"], *judged(r["url"])) for r in rows_of(spark, name, "pages")]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("name", FOLDERS)
def test_packed_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark, name):
    encode = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json")).encode
    want, total = [], 0
    for row in rows_of(spark, name, "documents"):
        ids = [*encode(row["text"] or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            want.append((row["doc_id"], piece, at, len(part), crc32(part)))
    packed = queries.packed_sequences(spark, data_dir(name)).collect()
    got = [(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-total // 2048) * 1.05 + 1


@pytest.mark.parametrize("name", FOLDERS)
def test_token_files_hold_the_ids_of_all_documents_in_order(spark, name):
    encode = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")).encode
    got = queries.token_files(spark, data_dir(name)).collect()
    want = []
    for row in rows_of(spark, name, "documents"):
        ids = [*encode(row["text"] or "", add_special_tokens=False).ids, 2]
        want.append((row["doc_id"], len(ids), crc32(ids)))
    assert sorted(((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got), key=repr) == sorted(want, key=repr)
    end = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == end
        end += r["n_tokens"]
    known = [r["doc_id"] for r in sorted(got, key=lambda r: r["start"]) if r["doc_id"] is not None]
    assert known == sorted(known)


@pytest.mark.parametrize(
    "report, label, parts, held, ranked",
    # some texts that are labelled toxic have no abusive word, so their order is open
    [(queries.quality_scores, "quality", 3, 1, 0.97), (queries.toxicity_scores, "toxic", 5, 0, 0.95)],
)
def test_scores_agree_with_labels_that_were_held_out(spark, report, label, parts, held, ranked):
    got = report(spark, data_dir("sf0.1")).collect()
    assert len(got) == len(rows_of(spark, "sf0.1", "documents"))
    for r in got:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == held)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
    scores = {r["doc_id"]: r["score"] for r in got if r["held_out"]}
    labels = [(r[label], scores[r["doc_id"]]) for r in rows_of(spark, "sf0.1", "labels") if r["doc_id"] in scores]
    right = sum((score >= 0.5) == (value == 1) for value, score in labels)
    assert right >= 0.95 * len(labels)
    ones, zeros = ([s for v, s in labels if v == k] for k in (1, 0))
    above = sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros)
    assert above >= ranked * len(ones) * len(zeros)


@pytest.mark.parametrize("report", [queries.quality_scores, queries.toxicity_scores])
def test_every_document_gets_a_score_also_odd_ones(spark, report):
    got = report(spark, data_dir("odd")).collect()
    assert len(got) == len(rows_of(spark, "odd", "documents"))
    assert all(r["score"] is not None and 0 <= r["score"] <= 1 for r in got)
