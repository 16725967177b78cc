"""The text operators on small rows built here, against brute force, round trips and known answers."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from remitflow.llm import (
    decontaminate,
    extract,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    textstats,
    token_blocks,
    tokenize,
    url_filter,
)
from remitflow.llm.linear import fit_positive_unlabelled, positive_share, sigmoid

KIND = "doc_id bigint, text string, text_stats string, class_id int"
ODD = [None, "", " \n\t ", "one", "one two three", "a\n\na\n b", "x　y   z", "it's  été!"]


def prose(seed: int, words: int) -> str:
    """Made-up words in sentences, different for each seed."""
    r = random.Random(seed)
    return " ".join("the" if r.random() < 0.2 else "".join(r.choices("aeioustrnlm", k=r.randint(3, 8))) for _ in range(words)) + "."


def frame(spark, texts, start=0):
    """Documents with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(start + i, t, "own", 1) for i, t in enumerate(texts)], KIND)


def brute_counts(text: str):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_brute_force():
    texts = [*ODD, prose(1, 300), prose(2, 40) + " " + prose(2, 40), "a | b *** €\n" * 7]
    got = textstats._stats_column(pa.array(texts, pa.string())).to_pylist()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(row[n] for n in names) for row in got] == [brute_counts(t or "") for t in texts]


def test_quality_rules_keep_prose_and_reject_junk(spark):
    good = [prose(i, 80) for i in range(60)]
    junk = [" ".join(w.upper() + "!!***" for w in prose(100 + i, 60).split()) for i in range(15)]
    docs = frame(spark, good + junk + ODD)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(i, 120) for i in range(12)]
    edited = [" ".join("changed" if j == 50 else w for j, w in enumerate(t.split())) for t in base[:6]]
    texts = base + edited + [base[0], base[0], *ODD]
    sets = [{tuple((t or "").split()[i : i + 5]) for i in range(max(1, len((t or "").split()) - 4))} for t in texts]
    want = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            # texts without words are copies only if they are equal
            same = (texts[i] or "") == (texts[j] or "") if a == {()} else len(a & sets[j]) >= 0.8 * len(a | sets[j])
            if same:
                old, new = want[i], want[j]
                want = [new if w == old else w for w in want]
    docs = frame(spark, texts)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_a_line_repeated_often_does_not_hide_a_near_duplicate(spark):
    texts = []
    for i in range(20):
        start, line = prose(i, 90), prose(50 + i, 10)
        texts += [f"{start} {line}", f"{start} {' '.join([line] * 30)}"]
    got = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(40)}


def test_near_duplicates_are_found_among_many_texts_that_are_almost_alike(spark):
    """Texts from one template are 0.76 to 0.796 alike; each of two more is 0.81 alike to one of them only."""
    template = prose(1, 444).split()

    def changed(slots, marks):
        words = list(template)
        for column, (slot, mark) in enumerate(zip(slots, marks)):
            words[column * 70 + slot * 5 + 4] = mark
        return " ".join(words)

    # values of different polynomials of degree 2 agree in two places at most
    codes = [[(i % 13 + i // 13 % 13 * x + i // 169 * x * x) % 13 for x in range(6)] for i in range(400)]
    marks = [[f"own{i}x{x}" for x in range(6)] for i in range(402)]
    codes += [codes[200][:3] + [13] * 3, [13] * 3 + codes[300][3:]]
    texts = [changed(c, m) for c, m in zip(codes, marks)]
    got = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i for i in range(400)} | {400: 200, 401: 300}


def test_documents_without_an_id_stay_unless_a_named_one_has_their_text(spark):
    texts = [prose(i, 60) for i in range(4)]
    rows = [(0, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r["doc_id"] is None, r["text"]) for r in kept.collect())
    assert got == sorted([(False, texts[0]), (False, texts[1]), (True, texts[2]), (True, texts[3])])


def test_pipeline_stages_keep_different_texts_and_any_columns(spark, tmp_path):
    """Rows share an id or have none, and columns have names that stages might use themselves."""
    texts = [prose(i, 90) for i in range(4)]
    leaked = f"{prose(20, 40)} {texts[3]} {prose(21, 40)}"
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, leaked), (1, texts[0]), (None, None)]
    docs = spark.createDataFrame([(i, t, 3, "own", None, i) for i, t in rows], "doc_id bigint, text string, n_chars int, _copy string, _cuts int, `a.b` bigint")
    spark.createDataFrame([(1, texts[3])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted([*texts[:3], leaked, ""])
    cut = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns and cut.count() == 6
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert sorted(r["text"] or "" for r in clean.collect()) == sorted([*texts[:3], texts[0], ""])


def test_repeated_passages_are_found_and_cut_once(spark):
    shared = prose(7, 70)
    texts = [f"{prose(10 + i, 60)} {shared} {prose(40 + i, 60)}" for i in range(4)] + [prose(80, 200), *ODD]
    docs = frame(spark, texts)
    found = repeated_passages.repeated_passages(docs)
    assert {r["doc_id"] for r in found.collect()} == {0, 1, 2, 3}
    left = repeated_passages.without_passages(docs, found)
    assert left.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in left.collect()}
    assert shared in kept[0] and kept[4] == texts[4] and kept[5] is None
    middle = " ".join(shared.split()[24:46])
    assert [i for i in range(4) if middle in kept[i]] == [0]


def test_every_run_of_50_repeated_words_is_found_and_later_copies_go_whole(spark):
    r = random.Random(4)
    shared = [prose(i, 50 + 5 * i).split() for i in range(6)]
    texts = []
    for i in range(60):
        # copies of which some have a changed word, between words of their own
        copy = [w if r.random() > 0.008 else f"own{i}" for w in shared[i % 6]]
        texts.append(" ".join([*prose(100 + i, r.randint(0, 40)).split(), *copy, *prose(200 + i, r.randint(0, 40)).split()]))
    texts += ["so " * 90 + prose(300, 30), "so " * 61 + prose(300, 30)]
    seen, want = {}, {True: set(), False: set()}
    for i, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 49):
            seen.setdefault(tuple(words[at : at + 50]), []).append((i, at))
    for places in seen.values():
        for n, (i, at) in enumerate(places if len(places) > 1 else []):
            want[n > 0] |= {(i, at + k) for k in range(50)}
    got = {True: set(), False: set()}
    for row in repeated_passages.repeated_passages(frame(spark, texts)).collect():
        got[row["later"]] |= {(row["doc_id"], k) for k in range(row["start_word"], row["end_word"])}
    assert got == want


def test_leaks_are_searched_for_once(spark, tmp_path):
    """The join that drops documents reads the leaks twice, but must not read every text again for that."""
    leak = prose(500, 40)
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, prose(501, 60)), (2, leak)], "doc_id bigint, text string")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert "MapInArrow" not in clean._jdf.queryExecution().toString()
    assert [r["doc_id"] for r in clean.collect()] == [1]


def test_leaked_items_are_found_also_reworded(spark):
    items = [prose(i, 40) for i in range(8)]
    reworded = " ".join("so" if i % 9 == 4 else w for i, w in enumerate(items[3].split()))
    docs = [prose(50 + i, 150) for i in range(10)]
    docs[2] += " " + items[1] + " " + prose(90, 30)
    docs[5] = reworded + " " + docs[5]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id bigint, text string")
    got = decontaminate.find_leaks(frame(spark, docs + ODD), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(2, 1), (5, 3)}
    assert decontaminate.find_leaks(frame(spark, docs), benchmark.limit(0)).count() == 0


def test_reworded_items_of_all_lengths_are_found_at_every_offset(spark):
    r = random.Random(5)
    items = [prose(700 + n, n) for n in (15, 16, 24, 32, 45, 60)]
    docs, want = [], set()
    for i, item in enumerate(items):
        words = item.split()
        for offset in range(32):
            # 0.6 of the words stay, three of the last five among them
            changed = r.sample(range(len(words) - 5), len(words) * 2 // 5 - 2) + r.sample(range(len(words) - 5, len(words)), 2)
            reworded = ["other" if k in changed else w for k, w in enumerate(words)]
            want.add((len(docs), i))
            docs.append(" ".join([*prose(800 + offset, 64 + offset).split(), *reworded, prose(900 + offset, 70)]))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(frame(spark, docs), benchmark).collect()}
    assert (len(want - got), got - want) == (0, set())


def test_a_large_benchmark_is_searched_for_in_blocks(spark, monkeypatch):
    items = [prose(i, 30) for i in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    sizes, search = [], decontaminate._search
    monkeypatch.setattr(decontaminate, "ITEMS", 10)
    monkeypatch.setattr(decontaminate, "_search", lambda docs, some: sizes.append(some.count()) or search(docs, some))
    got = decontaminate.find_leaks(frame(spark, items), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(i, i) for i in range(40)}
    assert sum(sizes) == 40 and max(sizes) <= 20


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_direct_encoding(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    direct = Tokenizer.from_file(path)
    direct.encode_special_tokens = True
    texts = [*ODD, "don't  I'll\t\tgo", "<|endoftext|> hi", " lead, trail  ", "a\u0085 b\x1c c", prose(3, 50)]
    got = []
    for ids, counts in tokenize.encoded(pa.array(texts, pa.string()), path):
        got += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [direct.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 5000):
        ids = rng.integers(0, 50_000, n).astype(np.uint32)
        ids[rng.random(n) < 0.9] %= 500
        ids[: n // 9] = 2**32 - 1
        segment = token_blocks.encode_blocks(ids)
        last = len(segment["widths"])
        assert (token_blocks.decode_blocks(segment, 0, last)[:n] == ids).all()
        if last > 2:
            assert (token_blocks.decode_blocks(segment, 1, 2) == ids[256:512]).all()


def test_token_files_in_order(spark, tmp_path):
    texts = [prose(i, 30 + i) for i in range(30)] + ODD
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_blocks.write_token_files(frame(spark, texts[::-1]), path, str(tmp_path / "ids"), end_id=2)
    got = token_blocks.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, texts[::-1], strict=True):
        ids, _ = next(tokenize.encoded(pa.array([text], pa.string()), path))
        ids = np.append(ids, 2).astype("<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_plans_use_every_piece_and_fill_sequences():
    rng = np.random.default_rng(2)
    for size in (1, 7, 64):
        counts = rng.integers(0, 40, size + 1)
        counts[0] = 0
        plan = packing.plan_sequences(counts, size)
        used = np.zeros(size + 1, int)
        for lengths, times in plan.items():
            assert sum(lengths) <= size and times > 0
            for n in lengths:
                used[n] += times
        assert (used == counts).all()
        alone = {}
        packing.best_fit(counts.copy(), size, alone)
        assert sum(plan.values()) <= sum(alone.values())
    # mostly short documents, as in a corpus: hardly any room is left
    lengths = np.minimum(rng.lognormal(5.5, 1, 20_000).astype(int) + 1, 2048)
    plan = packing.plan_sequences(np.bincount(lengths, minlength=2049), 2048)
    assert sum(plan.values()) <= -(-int(lengths.sum()) // 2048) * 1.001 + 1


def test_cascade_is_exact_and_longest_rule_wins(spark):
    hosts = [f"h{i}.example.{'org' if i % 3 else 'com'}" for i in range(400)]
    urls = [f"http://{h.upper()}/en/{i}?q=/x" for i, h in enumerate(hosts)] + [None, "", "no scheme", "https://org"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id bigint, url string")
    listed = F.crc32(F.col("host").cast("binary")) % 5 == 0
    rules = {"org/": "allow", "example.org/en/1": "block"}
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, listed).collect()}
    for i, host in enumerate(hosts):
        block = zlib.crc32(host.encode()) % 5 == 0
        rule = None if host.endswith("com") else "example.org/en/1" if str(i)[0] == "1" else "org/"
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, f"/en/{i}", rule)
        assert got[i]["listed"] == block
        assert got[i]["verdict"] == (rules[rule] if rule else "block" if block else "allow")
    assert [(got[i]["host"], got[i]["path"]) for i in (400, 401, 402, 403)] == [("", "")] * 3 + [("org", "")]


def test_main_text_leaves_out_boilerplate():
    story = [prose(i, 40) for i in range(3)]
    page = (
        "<html><head><title>t</title><script>if (a < b) '</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        f"<div class='content'><h1>A &amp; B</h1><p>{story[0]}<p>{story[1]}<br>next   line<div class=\"share ad\">Buy</div><p>{story[2]}"
        "</div><section id='comments'><p>" + prose(9, 90) + "</p></section><footer>(c)</footer>"
    )
    assert extract.main_text(page) == "\n\n".join(["A & B", story[0], story[1] + " next line", story[2]])
    assert [extract.main_text(p) for p in (None, "", "<p>", "<!-- x")] == [""] * 4


def test_an_article_survives_the_class_names_around_it():
    body = "".join(f"<p>{prose(i, 40)}</p>" for i in range(4))
    want = "\n\n".join(prose(i, 40) for i in range(4))
    extra = f"<div class='comments'><p>{prose(8, 60)}</p></div><nav>Home, News</nav>"
    for wrapper in ("content has-sidebar", "post no-comments", "entry social-history", "layout with-footer"):
        assert extract.main_text(f"<body><div class='{wrapper}'><article>{body}{extra}</article></div></body>") == want
        assert extract.main_text(f"<body><div class='{wrapper}'>{body}{extra}</div><p>Impressum</p></body>") == want
    assert extract.main_text(f"<form><article>{body}</article><button>Send</button></form>") == want


def test_deeply_nested_pages_take_linear_time():
    for opened in ("<div>", "<span>", "<div>x</p></section>", "<div><header>y"):
        start = time.process_time()
        extract.main_text(opened * 40_000)
        assert time.process_time() - start < 3


def test_positive_unlabelled_learning_separates_the_classes():
    rng = np.random.default_rng(3)
    draw = lambda n, at: np.column_stack([rng.normal(at, 1, n), np.ones(n)])
    positive, unlabelled = draw(2000, 2.5), np.concatenate([draw(1400, 2.5), draw(600, -2.5)])
    prior = positive_share(positive[:, 0], unlabelled[:, 0])
    assert abs(prior - 0.7) < 0.06
    guess = sigmoid(unlabelled @ fit_positive_unlabelled(positive, unlabelled, prior)) >= 0.5
    assert (guess == (np.arange(2000) < 1400)).mean() > 0.95


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    leak = prose(500, 40)
    texts = [prose(i, 90) for i in range(40)]
    texts += [texts[0], prose(600, 60) + " " + leak + " " + prose(601, 60), "BUY!! NOW!! " * 40]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in got.collect()} == set(range(40))
