"""Secrets and credentials in several parts. All keys and accounts here are made up for the tests."""

from __future__ import annotations

import random
import re

from remitflow.llm import secrets

STRONG = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
MIXED = "wJalrXUtnFEMI7K7MDENGbPxRfiCYzz1"


def spans(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, row int, matches string")
    found = secrets.find_secrets(docs).collect()
    assert len(found) == len(texts)
    return [[(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in sorted(found, key=lambda r: r["doc_id"])]


def brute(text):
    out = []
    for order, (kind, (pattern, group, least)) in enumerate(STRONG.items()):
        out += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(out)]


def test_strong_kinds_equal_brute_force(spark):
    r = random.Random(1)
    bits = ["token", "TOKEN", "api_key", "Secret", "=", ":", " ", "'", '"', "AKIA", "0123456789abcdef" * 2, "ABCDEFGH12345678", "é", "𝒳", "x", "\n", "abc", "passwd"]
    texts = [None, "", " ", "token:token:abcdefgh", "AKIAAKIA" + "B" * 16, "Kelvin toKen=abcdefgh"]
    texts += ["".join(r.choices(bits, k=r.randint(1, 60))) for _ in range(400)]
    strong = [[s for s in row if s[0] in STRONG] for row in spans(spark, texts)]
    assert strong == [brute(t) for t in texts]


def test_weak_parts_count_only_with_their_complements(spark):
    gap = " word" * 60
    texts = [
        f"user: bob42 and {MIXED}",
        f"user: bob42 {gap} {MIXED}",
        MIXED,
        "user: bob42 at https://db.example.com/x",
        f"https://db.example.com/x then {MIXED}",
        f"https://db.example.com/x, login=bob42, {MIXED}",
        "token = abcdef123 login=bob42",
    ]
    kinds = [[kind for kind, _, _ in row] for row in spans(spark, texts)]
    assert kinds == [["account", "mixed"], [], [], [], [], ["address", "account", "mixed"], ["assign", "account"]]


def test_long_text_with_many_credentials(spark):
    line = f"login=bob42 {MIXED}\n" + "word " * 80 + "\n"
    (row,) = spans(spark, [line * 3000])
    assert len(row) == 6000
    assert row[-1][2] == len(line) * 2999 + 12 + len(MIXED)


def test_empty_table(spark):
    assert spans(spark, []) == []
