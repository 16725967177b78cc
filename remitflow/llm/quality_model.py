"""A quality classifier learned from trusted good documents and unlabelled web text.

No example of a bad document is needed: positive-unlabelled learning estimates
which share of the unlabelled documents is good, and minimises the non-negative
unbiased risk under that share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from remitflow.llm.linear import (
    fit_logistic,
    fit_positive_unlabelled,
    positive_share,
    sample_by_hash,
    sigmoid,
)
from remitflow.llm.textstats import FUNCTION_WORDS, STATS, text_stats, word_hashes
from remitflow.llm.textarrays import slices

SAMPLE_ROWS = 20_000
BINS = 12


def measures(stats: np.ndarray) -> np.ndarray:
    """Ratios that describe the form of texts, from their counts (columns STATS)."""
    c = dict(zip(STATS, stats.T.astype(float)))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "n_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, c["n_distinct_words"] / words, c["n_function_words"] / words,
        c["n_upper"] / np.maximum(c["n_upper"] + c["n_lower"], 1), c["n_digits"] / chars, c["n_ends"] / words,
        c["n_bars"] / words, c["n_bangs"] / words, np.log1p(c["longest_word"]),
    ])


def column_stats(column: pa.Array) -> np.ndarray:
    known = word_hashes(FUNCTION_WORDS)
    found = [text_stats(texts, known) for texts in slices(column)]
    return np.concatenate(found) if found else np.zeros((0, len(STATS)), np.int64)


@dataclass
class QualityModel:
    """``cuts``: bounds of the bins of each measure; ``weights``: one for each bin, and a constant."""

    cuts: list[np.ndarray]
    weights: np.ndarray
    prior: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        return sigmoid(binned(measures(stats), self.cuts) @ self.weights)


def binned(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """One column for each bin of each measure, 1 where the value lies in it, and a last column of ones."""
    parts = [np.eye(len(c) + 1)[np.searchsorted(c, v, "right")] for v, c in zip(values.T, cuts)]
    return np.column_stack([*parts, np.ones(len(values))])


def bin_cuts(values: np.ndarray) -> np.ndarray:
    """Bounds of bins of equal width and of equal numbers of rows, together."""
    if not len(values):
        return np.zeros(1)
    inner = np.linspace(0, 1, BINS)[1:-1]
    low, high = values.min(), values.max()
    return np.unique(np.concatenate([np.quantile(values, inner), low + inner * (high - low)]))


def fit_quality(docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from the texts of ``docs`` (doc_id, text) whose doc_id is in ``trusted``, and from unlabelled ones.

    Of either kind about ``sample_rows`` rows are used, chosen by the hash of
    their id; their counts go to the Spark driver. Without any trusted row or
    document every score is 0.5.
    """
    chosen = sample_by_hash(trusted.select("doc_id").distinct(), "doc_id", sample_rows)
    good = docs.join(F.broadcast(chosen), "doc_id", "left_semi")
    stats = [_sampled(rows) for rows in (good, sample_by_hash(docs, "doc_id", sample_rows))]
    values = [measures(s) for s in stats]
    both = np.concatenate(values)
    cuts = [bin_cuts(v) for v in both.T]
    positive, unlabelled = (binned(v, cuts) for v in values)
    if not len(positive) or not len(unlabelled):
        return QualityModel(cuts, np.zeros(positive.shape[1]), 0.5)
    told = np.repeat([1.0, 0.0], [len(positive[::2]), len(unlabelled[::2])])
    first = fit_logistic(np.concatenate([positive[::2], unlabelled[::2]]), told, penalty=1e-3)
    rest = (positive[1::2], unlabelled[1::2]) if min(len(positive), len(unlabelled)) > 1 else (positive, unlabelled)
    prior = positive_share(*(x @ first for x in rest))
    return QualityModel(cuts, fit_positive_unlabelled(positive, unlabelled, prior), prior)


def _sampled(rows: DataFrame) -> np.ndarray:
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(column_stats(batch.column(0))), pa.list_(pa.int64()))], ["stats"])

    found = rows.select("text").mapInArrow(count, "stats array<bigint>").toArrow()["stats"].to_pylist()
    return np.array(found, np.int64).reshape(-1, len(STATS))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Probability that the text column is good, from the whole text; a null text counts as empty."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column_stats(column)))

    return F.arrow_udf(score, "double")(F.col(text))
