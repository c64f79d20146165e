"""Text quality by weak supervision.

Simple rules look at each text's statistics and vote "good" or "bad", or abstain.  Nobody has to
say how far each rule can be trusted: expectation-maximisation estimates each rule's accuracy from
how the rules agree over the whole corpus, and the posterior probability of good quality replaces
the usual demand that a text pass every rule.

Votes depend on the text alone, and a corpus has at most 3^rules different vote patterns.  Spark
counts the patterns over all documents; the estimation then runs on that bounded table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tripweave.llm.frames import ASCII_SPACE_BYTES, free_name
from tripweave.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_stops")



@dataclass(frozen=True)
class Rule:
    """Votes good where the measured share is at most ``good``, bad from ``bad`` on, else abstains."""

    name: str
    share: Callable[[F.Column], F.Column]
    good: float
    bad: float


def _ratio(part: str, whole: str) -> Callable[[F.Column], F.Column]:
    return lambda stats: F.try_divide(stats[part], stats[whole])


#: The limits are strict, so that a single bad vote is common and means little.  Junk breaks several rules.
RULES = (
    Rule("symbols by words", _ratio("n_symbols", "n_words"), 0.10, 0.30),
    Rule("symbols by characters", _ratio("n_symbols", "word_chars"), 0.01, 0.04),
    Rule("repeated words", _ratio("n_repeat_words", "n_words"), 0.10, 0.25),
    Rule("repeated lines", _ratio("n_dup_lines", "n_lines"), 0.10, 0.30),
    Rule("capitals", _ratio("n_upper", "word_chars"), 0.05, 0.10),
    Rule("long words", _ratio("word_chars", "n_words"), 5.8, 6.5),
    Rule("words per sentence", _ratio("n_words", "n_stops"), 20.0, 30.0),
)


def text_stats(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATS`` for one whole text; all zero for null or empty text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    packed = data.translate(None, ASCII_SPACE_BYTES)
    lines = [line for line in data.split(b"\n") if line.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(seen := Counter(triples)) < len(triples):
        covered = 0  # words before this position are counted already
        for i, triple in enumerate(triples):
            if seen[triple] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    upper = len(packed) - len(packed.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    stops = sum(data.count(mark) for mark in (b". ", b".\n", b"! ", b"? ")) + data.endswith((b".", b"!", b"?"))
    return (len(words), len(text) - (len(data) - len(packed)),
            len(packed) - len(packed.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), upper, stops)


def _stats(text: F.Column) -> F.Column:
    """Struct column with the statistics of a whole text."""

    @F.pandas_udf(", ".join(f"{name} long" for name in STATS))
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_stats(t) for t in texts], columns=list(STATS), dtype="int64")

    return stats(text)


def _votes(stats: F.Column) -> F.Column:
    """The votes of all rules as one base-3 number: 0 abstains, 1 says bad, 2 says good."""
    total = F.lit(0)
    for place, rule in enumerate(RULES):
        share = rule.share(stats)
        total = total + F.when(share <= rule.good, 2).when(share >= rule.bad, 1).otherwise(0) * 3**place
    return total


def estimate_posteriors(counts: dict[int, int], rounds: int = 200, false_alarms: float = 0.1) -> dict[int, float]:
    """Probability of good quality for each vote pattern, from how often each pattern occurs.

    Each rule has an unknown rate of bad votes among good texts and another among bad ones;
    votes are independent given the quality, and abstaining says nothing.  Rules that vote
    against the same texts are trusted; one that stands alone is overruled.  What tells the classes
    apart is that no rule votes against more than ``false_alarms`` of the good texts.
    """
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], float)
    digits = np.array([[p // 3**r % 3 for r in range(len(RULES))] for p in patterns]).reshape(-1, len(RULES))
    says_good, says_bad = (digits == 2).astype(float), (digits == 1).astype(float)
    good = np.where(says_bad.any(axis=1), 0.1, 0.9)
    for _ in range(rounds if patterns else 0):
        before, logits = good, 0.0
        for sign, member, bounds in ((1, good, (1e-4, false_alarms)), (-1, 1 - good, (0.05, 0.95))):
            mass = weight * member
            rate = ((mass @ says_bad + 0.05) / (mass @ (says_bad + says_good) + 1)).clip(*bounds)
            logits = logits + sign * (np.log(mass.sum() + 1) + says_bad @ np.log(rate) + says_good @ np.log(1 - rate))
        good = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
        if np.abs(good - before).max() < 1e-9:
            break
    return dict(zip(patterns, good.tolist()))


def _base_failed(stats: F.Column) -> F.Column:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def _posterior(votes: F.Column, posteriors: dict[int, float]) -> F.Column:
    table = F.create_map(*(F.lit(x) for pair in posteriors.items() for x in pair)) if posteriors else None
    return F.lit(None).cast("double") if table is None else F.element_at(table, votes)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_quality: float = 0.5) -> DataFrame:
    """Per document: its statistics, ``base_failed``, ``quality`` (posterior) and ``kept``.

    ``base_failed`` marks texts under 50 words and texts that mostly repeat themselves; they
    are never kept.  The others are kept if their posterior quality is at least
    ``min_quality``.  Null and empty texts have zero counts and fail; ids that repeat give a
    row each; an empty table gives an empty result.
    """
    stats = cut_lineage(docs.select(F.col(id_col).alias("row_id"), _stats(F.col(text_col)).alias("stats"))
                        .withColumn("votes", _votes(F.col("stats"))))
    counts = {r["votes"]: r["count"] for r in stats.groupBy("votes").count().collect()}  # at most 3^rules rows
    quality = _posterior(F.col("votes"), estimate_posteriors(counts))
    failed = _base_failed(F.col("stats"))
    return stats.select(F.col("row_id").alias(id_col), "stats.*", failed.alias("base_failed"),
                        quality.alias("quality"), (~failed & (quality >= min_quality)).alias("kept"))


def drop_low_quality(docs: DataFrame, text_col: str = "text", min_quality: float = 0.5) -> DataFrame:
    """The documents that :func:`quality_verdicts` keeps; columns unchanged, no shuffle of texts."""
    stats = F.col(name := free_name(docs, "text_stats"))
    measured = docs.withColumn(name, _stats(F.col(text_col)))
    counts = {r["votes"]: r["count"]
              for r in measured.select(_votes(stats).alias("votes")).groupBy("votes").count().collect()}
    quality = _posterior(_votes(stats), estimate_posteriors(counts))
    return measured.filter(~_base_failed(stats) & (quality >= min_quality)).drop(name)
