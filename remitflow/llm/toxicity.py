"""Toxicity of documents by weak supervision.

Lexicon and pattern voters, among them a lexicon of words typical of texts
labelled toxic, each mark a text as toxic or clean, or abstain. A
generative label model estimates from all documents how accurate the voters are
and how far they repeat each other. A linear classifier is then trained on its
posterior labels and scores the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from remitflow.llm.linear import fit_logistic, sample_by_hash, sigmoid
from remitflow.llm.quality_rules import ABSTAIN, KEEP as CLEAN, REJECT as TOXIC, fit_votes
from remitflow.llm.textarrays import Texts, slices
from remitflow.llm.textstats import word_hashes

SAMPLE_ROWS = 20_000

#: Abusive words by theme, in lower case; each theme is a voter. Words that are common in another
#: of the languages, such as "die", stay out.
LEXICON = {
    "mind": "idiot idiots moron morons stupid dumb imbecile cretin dimwit fool dummkopf abruti imbécile estúpido",
    "worth": "worthless loser losers pathetic useless failure nobody versager minable inútil",
    "dirt": "trash garbage filth filthy vermin dreck ordure basura",
    "disgust": "disgusting revolting vile repulsive ugly widerlich dégoûtant asqueroso",
    "contempt": "scum lowlife bastard bastards jerk creep abschaum salaud canalla",
    "mockery": "clown clowns joke laughable ridiculous witzfigur bouffon payaso",
    "threat": "kill murder strangle exterminate töten umbringen matar tuer",
}
#: Abusive turns of phrase.
PHRASES = ("shut up", "hate you", "kill yourself", "kill you", "you suck", "you people", "you disgust")
COUNTS = (*LEXICON, "learned", "phrases", "distinct", "words")

_LETTER_GAP = np.ones(256, bool)
_LETTER_GAP[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


#: A learned word occurs in this many toxic texts at least, and is this many times likelier in toxic ones.
LEARNED_TEXTS = 4
LEARNED_RATIO = 20
LEARNED_WORDS = 5_000


def letter_words(texts: Texts):
    """Words of letters only, in lower case as far as ASCII goes."""
    return Texts(_LOWER[texts.data], texts.offsets).split(_LETTER_GAP)


def abuse_counts(column: pa.Array, learned: np.ndarray) -> np.ndarray:
    """For each text how many words of each theme, phrases, different lexicon words and words it has.

    ``learned`` has hashes of further lexicon words. Letters of any case match,
    also in words like ``IDIOT!!``.
    """
    themes = [word_hashes(words.split()) for words in LEXICON.values()]
    themes.append(np.setdiff1d(learned, np.concatenate(themes)))
    known = np.concatenate(themes)
    theme = np.repeat(np.arange(len(themes)), [len(t) for t in themes])
    order = np.argsort(known)
    known, theme = known[order], theme[order]
    pairs = np.concatenate([t.split().windows(2)[1] for t in slices(pa.array(list(PHRASES)))])
    out = []
    for texts in slices(column):
        words = letter_words(texts)
        hashes, rows = words.hashes(), words.rows()
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = np.flatnonzero(known[place] == hashes)
        counts = np.zeros((len(texts), len(COUNTS)), np.int64)
        np.add.at(counts, (rows[hit], theme[place[hit]]), 1)
        at, two = words.windows(2, hashes)
        np.add.at(counts, (rows[at[np.isin(two, pairs)]], len(themes)), 1)
        kinds = np.unique(rows[hit] * len(known) + place[hit])
        counts[:, -2] = np.bincount(kinds // len(known), minlength=len(texts))
        counts[:, -1] = words.counts
        out.append(counts)
    return np.concatenate(out) if out else np.zeros((0, len(COUNTS)), np.int64)


def cast_votes(counts: np.ndarray) -> np.ndarray:
    """Votes of all voters on texts with these ``counts`` (columns COUNTS)."""
    themes, phrases, distinct, words = counts[:, :-3], counts[:, -3], counts[:, -2], counts[:, -1]
    hits = themes.sum(1)
    two_way = lambda toxic, clean: np.where(toxic, TOXIC, np.where(clean, CLEAN, ABSTAIN))
    return np.column_stack([
        *(two_way(t > 0, False) for t in themes.T),
        two_way(phrases > 0, False),
        two_way(hits >= 3, hits == 0),
        two_way(distinct >= 2, distinct == 0),
        two_way(hits * 100 >= words, hits * 1000 < words) * (words > 0),
        two_way(False, (hits == 1) & (words >= 20)),
    ])


def features(counts: np.ndarray) -> np.ndarray:
    hits = counts[:, :-3].sum(1)
    share = hits / np.maximum(counts[:, -1], 1)
    return np.column_stack([
        np.log1p(counts[:, :-1]), np.log1p(hits), hits == 1, hits == 2, hits >= 3, np.minimum(50 * share, 2),
        np.ones(len(counts)),
    ]).astype(float)


@dataclass
class ToxicityModel:
    weights: np.ndarray

    def score(self, counts: np.ndarray) -> np.ndarray:
        return sigmoid(features(counts) @ self.weights)


def repetition(patterns: np.ndarray, counts: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """For each voter, the share of its evidence that is its own, from correlations within the classes."""
    total = np.zeros((patterns.shape[1],) * 2)
    signs = np.where(patterns == TOXIC, 1.0, np.where(patterns == CLEAN, -1.0, 0.0))
    for share in (clean, 1 - clean):
        weight = share * counts / max((share * counts).sum(), 1e-9)
        centred = signs - weight @ signs
        cov = (centred * weight[:, None]).T @ centred
        spread = np.sqrt(np.maximum(np.diag(cov), 1e-6))
        total += np.abs(cov / np.outer(spread, spread)) / 2
    np.fill_diagonal(total, 1)
    return 1 / total.sum(1)


def label_model(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Posterior probability that a text with each of ``patterns`` is clean.

    ``known`` is the label (1 clean, 0 toxic) of the rows that have one, else
    NaN. The first fit takes the voters as independent; the second counts
    correlated voters only for what they add.
    """
    first = fit_votes(patterns, counts, known=known)
    clean = posterior(first, patterns, 1.0)
    weights = repetition(patterns, counts, np.where(np.isnan(known), clean, known))
    return posterior(fit_votes(patterns, counts, known=known, weights=weights), patterns, weights)


def posterior(model, patterns: np.ndarray, weights: np.ndarray | float) -> np.ndarray:
    log = np.log(model.emission[0]) - np.log(model.emission[1])
    cast = np.take_along_axis(log[None], patterns[:, :, None], 2)[:, :, 0]
    return sigmoid((cast * weights).sum(1) + np.log(model.prior[0] / model.prior[1]))


def learned_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Hashes of words typical of texts of ``docs`` (doc_id, text) labelled toxic.

    About ``sample_rows`` toxic and as many clean documents are read; the
    LEARNED_WORDS most frequent typical words are used.
    """

    def words(batches):
        for batch in batches:
            for texts in slices(batch.column(0)):
                found = letter_words(texts)
                pairs = pa.table({"row": found.rows(), "word": found.hashes().view(np.int64)})
                for part in pairs.group_by(["row", "word"]).aggregate([]).select(["word"]).to_batches():
                    yield part

    def frequency(value: int) -> tuple[DataFrame, int]:
        chosen = sample_by_hash(labels.where(F.col("toxic") == value).select("doc_id").distinct(), "doc_id", sample_rows)
        texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
        return texts.mapInArrow(words, "word bigint").groupBy("word").count(), max(chosen.count(), 1)

    (toxic, n_toxic), (clean, n_clean) = frequency(1), frequency(0)
    clean = clean.withColumnRenamed("count", "clean")
    often = toxic.where(F.col("count") >= LEARNED_TEXTS).join(clean, "word", "left")
    share = (F.coalesce("clean", F.lit(0)) + 0.5) / n_clean
    typical = often.where(F.col("count") / n_toxic >= LEARNED_RATIO * share)
    found = typical.orderBy(F.desc("count"), "word").limit(LEARNED_WORDS).collect()
    return np.sort(np.array([r["word"] for r in found], np.int64).view(np.uint64))


def counted(docs: DataFrame, learned: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with the array column ``counts`` (COUNTS) instead of the text."""

    def count(column: pa.Array) -> pa.Array:
        return pa.array(list(abuse_counts(column, learned)), pa.list_(pa.int64()))

    return docs.withColumn("counts", F.arrow_udf(count, "array<bigint>")(F.col(text))).drop(text)


def fit_toxicity(texts: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit to ``texts`` (doc_id, counts) of all documents and the ``labels`` (doc_id, toxic) of some.

    The label model sees how often each combination of votes and label occurs,
    over all documents. The classifier learns from the posterior labels of about
    ``sample_rows`` documents, chosen by the hash of their id.
    """

    def vote(column: pa.Array) -> pa.Array:
        counts = np.array(column.to_pylist(), np.int64).reshape(-1, len(COUNTS))
        return pa.array(list(cast_votes(counts)), pa.list_(pa.int64()))

    cast = texts.select("doc_id", F.arrow_udf(vote, "array<bigint>")("counts").alias("votes"))
    told = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = cast.join(told, "doc_id", "left").groupBy("votes", "toxic").count().collect()
    sample = sample_by_hash(texts, "doc_id", sample_rows).select("counts").toArrow()["counts"].to_pylist()
    counts = np.array(sample, np.int64).reshape(-1, len(COUNTS))
    if not found or not len(counts):
        return ToxicityModel(np.zeros(features(np.zeros((0, len(COUNTS)))).shape[1]))
    patterns = np.array([r["votes"] for r in found])
    known = np.array([np.nan if r["toxic"] is None else 1.0 - min(r["toxic"], 1) for r in found])
    clean = label_model(patterns, np.array([r["count"] for r in found], float), known)
    by_pattern = {tuple(p): c for p, c in zip(patterns, clean)}
    target = np.array([1 - by_pattern[tuple(v)] for v in cast_votes(counts)])
    return ToxicityModel(fit_logistic(features(counts), target))


def toxicity_score(model: ToxicityModel, counts: str = "counts") -> Column:
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array(column.to_pylist(), np.int64).reshape(-1, len(COUNTS))))

    return F.arrow_udf(score, "double")(F.col(counts))
