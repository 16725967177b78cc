"""Quality of documents from simple rules whose reliability is estimated from the documents themselves.

Each rule votes to keep or to reject a text, or abstains. A model with two
hidden classes, fitted by expectation-maximisation to how often each
combination of votes occurs, tells how far each rule can be trusted; the
posterior probability of the good class decides, so that one failed rule does
not reject a text that all others accept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from remitflow.llm.textstats import STATS, stats_of

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Rule: measure, range of values that vote to keep, range that votes to reject.
#: Other values abstain.
RULES = {
    "length": ("n_words", (10, None), (None, 10)),
    "word_length": ("word_chars / n_words", (3.5, 7), (8.5, None)),
    "symbols": ("n_symbols / n_words", (None, 0.02), (0.1, None)),
    "repeated_lines": ("n_dup_lines / n_lines", (None, 0.05), (0.3, None)),
    "repeated_words": ("n_repeat_words / n_words", (None, 0.05), (0.25, None)),
    "variety": ("n_distinct_words / n_words", (0.3, None), (None, 0.15)),
    "function_words": ("n_function_words / n_words", (0.1, None), (None, 0.03)),
    "capitals": ("n_upper / (n_upper + n_lower)", (None, 0.15), (0.5, None)),
    "separators": ("n_bars / n_words", (None, 0.01), (0.1, None)),
    "exclamations": ("n_bangs / n_words", (None, 0.05), (0.3, None)),
}
ABSTAIN, KEEP, REJECT = 0, 1, 2


def votes(stats: dict[str, Column]) -> Column:
    """The votes of all rules, as an array in the order of RULES. A measure that divides by zero abstains."""

    def within(value: Column, bounds) -> Column:
        low, high = bounds
        found = F.lit(True)
        if low is not None:
            found = found & (value >= low)
        if high is not None:
            found = found & (value < high)
        return found

    c = stats
    measures = {
        "n_words": c["n_words"],
        "word_chars / n_words": F.try_divide(c["word_chars"], c["n_words"]),
        "n_symbols / n_words": F.try_divide(c["n_symbols"], c["n_words"]),
        "n_dup_lines / n_lines": F.try_divide(c["n_dup_lines"], c["n_lines"]),
        "n_repeat_words / n_words": F.try_divide(c["n_repeat_words"], c["n_words"]),
        "n_distinct_words / n_words": F.try_divide(c["n_distinct_words"], c["n_words"]),
        "n_function_words / n_words": F.try_divide(c["n_function_words"], c["n_words"]),
        "n_upper / (n_upper + n_lower)": F.try_divide(c["n_upper"], c["n_upper"] + c["n_lower"]),
        "n_bars / n_words": F.try_divide(c["n_bars"], c["n_words"]),
        "n_bangs / n_words": F.try_divide(c["n_bangs"], c["n_words"]),
    }
    return F.array(*(
        F.when(within(measures[m], keep), KEEP).when(within(measures[m], reject), REJECT).otherwise(ABSTAIN)
        for m, keep, reject in RULES.values()
    ))


@dataclass
class VoteModel:
    """``emission[c, r, v]``: probability that rule r votes v on a text of class c (0 good, 1 bad).

    It is 1 for both classes if the rule abstains, which says nothing about the text.
    """

    prior: np.ndarray
    emission: np.ndarray

    def log_odds(self, cast: Column) -> Column:
        """Log odds of the good class, given the array of votes."""
        weight = np.log(self.emission[0]) - np.log(self.emission[1])
        table = F.array(*(F.array(*(F.lit(float(v)) for v in row)) for row in weight))
        odds = F.zip_with(table, cast, lambda row, vote: F.get(row, vote))
        return F.aggregate(odds, F.lit(float(np.log(self.prior[0] / self.prior[1]))), lambda a, b: a + b)


def fit_votes(
    patterns: np.ndarray,
    counts: np.ndarray,
    rounds: int = 100,
    known: np.ndarray | None = None,
    weights: np.ndarray | float = 1.0,
) -> VoteModel:
    """Fit the two classes to ``counts`` of vote ``patterns``, starting from the majority of votes.

    ``known`` fixes the share of the good class where it isn't NaN. ``weights``
    say how much of its evidence each rule counts, below 1 for rules that repeat
    what others say.
    """
    keep, reject = (patterns == KEEP).sum(1), (patterns == REJECT).sum(1)
    good = (keep + 1) / (keep + 4 * reject + 2)
    known = np.full(len(patterns), np.nan) if known is None else known
    good = np.where(np.isnan(known), good, known)
    marks = np.eye(3)[patterns]
    for _ in range(rounds):
        share = np.stack([good, 1 - good]) * counts
        prior = (share.sum(1) + 1) / (share.sum() + 2)
        emission = np.einsum("cp,prv->crv", share, marks) + 0.5
        emission /= emission.sum(2, keepdims=True)
        emission[:, :, ABSTAIN] = 1
        score = np.log(prior)[:, None] + np.einsum(
            "crv,prv->cp", np.log(emission) * np.reshape(weights, (-1, 1)), marks
        )
        good = 1 / (1 + np.exp(np.clip(score[1] - score[0], -500, 500)))
        good = np.where(np.isnan(known), good, known)
    return VoteModel(prior, emission)


def _fields(name: str) -> dict[str, Column]:
    return {stat: F.col(name)[stat] for stat in STATS}


def fit_rules(stats: DataFrame, name: str) -> VoteModel:
    """Fit the rules to the struct column ``name`` of text statistics of all documents.

    Only the distinct combinations of votes reach the Spark driver: at most
    3^10, whatever the number of documents. An empty table gives equal odds.
    """
    found = stats.groupBy(votes(_fields(name)).alias("votes")).count().collect()
    if not found:
        return VoteModel(np.full(2, 0.5), np.ones((2, len(RULES), 3)))
    return fit_votes(np.array([r["votes"] for r in found]), np.array([r["count"] for r in found], float))


def base_failed(name: str) -> Column:
    """Whether a text has too few words, or too many in passages that it repeats."""
    words, repeated = F.col(name)["n_words"], F.col(name)["n_repeat_words"]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def judged(stats: DataFrame, model: VoteModel, name: str) -> tuple[Column, Column]:
    """Columns for ``stats``: probability that the text is good, and whether to keep it."""
    good = 1 / (1 + F.exp(-model.log_odds(votes(_fields(name)))))
    return good, ~base_failed(name) & (good >= 0.5)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Null and empty texts have no words and go. The texts are read twice, to fit
    the rules and to apply them, instead of being shuffled.
    """
    name = free_name(docs, "text_stats")
    model = fit_rules(docs.select(stats_of(text_column).alias(name)), name)
    stats = docs.withColumn(name, stats_of(text_column))
    return stats.where(judged(stats, model, name)[1]).select(*(F.col(f"`{c}`") for c in docs.columns))
