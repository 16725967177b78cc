"""Counts that describe the form of a text: words, symbols, repeated lines and words, letters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from remitflow.llm.textarrays import BLANK, Texts, slices

REPEAT_WINDOW = 5

#: The most frequent short words of English, German, French and Spanish prose.
FUNCTION_WORDS = """
the of and to in a is that it for was on with as be by this are from or at an
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch
de la le et les des en un du une que est pour qui dans par sur pas au plus avec
el que y los se del las por con no una su para es al lo como
""".split()

STATS = (
    "n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_function_words", "n_upper", "n_lower", "n_digits", "n_ends", "n_bars", "n_bangs",
    "longest_word",
)


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


_NEW_CHAR = (np.arange(256) & 0xC0) != 0x80
_SYMBOLS = _table("#*$%&|<>")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _table("abcdefghijklmnopqrstuvwxyz")
_DIGITS = _table("0123456789")
_ENDS = _table(".?")
_LINE_BREAK = _table("\n")


def _keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (rows.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20))


def _distinct(keys: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct keys of each of ``n`` rows."""
    keys = np.sort(keys)
    new = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return np.bincount((new >> np.uint64(44)).astype(np.int64), minlength=n)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_stats(texts: Texts, function_words: np.ndarray) -> np.ndarray:
    """One row for each text, one column for each name in STATS."""
    n, data = len(texts), texts.data
    words = texts.split()
    hashes, rows = words.hashes(), words.rows()
    at, windows = words.windows(REPEAT_WINDOW, hashes)
    repeated = at[_repeated(_keys(rows[at], windows))]
    cover = np.bincount(repeated, minlength=len(words) + 1) - np.bincount(
        repeated + REPEAT_WINDOW, minlength=len(words) + 1
    )
    covered = np.cumsum(cover[:-1]) > 0

    lines = texts.split(_LINE_BREAK)
    word_at = np.searchsorted(words.start, lines.start)
    filled = word_at < np.searchsorted(words.start, lines.end)
    line_rows = lines.rows()[filled]
    n_lines = np.bincount(line_rows, minlength=n)
    first_lines = _distinct(_keys(line_rows, texts.ranges.hash(lines.start[filled], lines.end[filled])), n)
    place = np.minimum(np.searchsorted(function_words, hashes), len(function_words) - 1)
    longest = np.zeros(n, np.int64)
    some = words.counts > 0
    if len(words):
        longest[some] = np.maximum.reduceat(words.end - words.start, words.first[:-1][some])
    by_row = lambda flags: np.bincount(rows[flags], minlength=n)
    blank = BLANK[data]
    return np.column_stack([
        texts.total(_NEW_CHAR[data]), words.counts, texts.total(_NEW_CHAR[data] & ~blank), texts.count(_SYMBOLS),
        n_lines, n_lines - first_lines, by_row(covered), _distinct(_keys(rows, hashes), n),
        by_row(function_words[place] == hashes), texts.count(_UPPER), texts.count(_LOWER), texts.count(_DIGITS),
        texts.count(_ENDS), texts.count(_table("|")), texts.count(_table("!")), longest,
    ]).astype(np.int64)


def word_hashes(words: list[str]) -> np.ndarray:
    """Sorted hashes of ``words``, as Words.hashes gives them."""
    found = [t.split().hashes() for t in slices(pa.array([" ".join(words)]))]
    return np.unique(np.concatenate(found))


def _stats_column(column: pa.Array) -> pa.Array:
    known = word_hashes(FUNCTION_WORDS)
    found = [text_stats(texts, known) for texts in slices(column)]
    table = np.concatenate(found) if found else np.zeros((0, len(STATS)), np.int64)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in table.T], list(STATS))


def stats_of(text: str):
    """Column with a struct of the counts in STATS for the text column ``text``; a null text counts as empty."""
    kind = "struct<" + ",".join(f"{name}:bigint" for name in STATS) + ">"
    return F.arrow_udf(_stats_column, kind)(F.col(text))
