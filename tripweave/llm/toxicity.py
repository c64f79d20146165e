"""Toxicity by compression distance.

Two zstandard dictionaries stand for toxic and for ordinary text.  A window of text that
compresses to fewer bytes with the toxic dictionary shares passages with toxic text.  The toxic
dictionary is the ordinary one with the stretches of toxic texts in front that are much rarer in
ordinary texts, so a window without such a passage has the same length under both.  Ordinary texts
may hold these passages now and then; the number and share of such windows decide.

A short header that both dictionaries hold comes before every window.  It spares a window's
first match the cost of starting a compressed block, which would hide single words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

from tripweave.llm.frames import keep_where

WINDOW_BYTES = 64
OVERLAP_BYTES = 8
MIN_MATCH = 6
TABLE_BITS = 24
HEADER = bytes(range(1, 33))
DECISION = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the calibrated window threshold and the weights of the final score."""

    toxic: bytes
    ordinary: bytes
    min_gain: int = 2
    weights: tuple[float, ...] = (-3.0, 0.0, 0.0)

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.toxic + self.ordinary), _compressor(self.ordinary)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def gains(self, text: str | None) -> np.ndarray:
        """Per window, the bytes that the toxic dictionary saves over the ordinary one."""
        toxic, ordinary = self._compressors
        data = _plain(text)
        windows = (HEADER + data[max(0, i - OVERLAP_BYTES):i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES))
        return np.fromiter((len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows), np.int64)

    def features(self, gains: np.ndarray) -> tuple[float, float]:
        """The number of windows that reach the threshold, as a logarithm, and their percentage."""
        hits = int((gains >= self.min_gain).sum())
        return float(np.log1p(hits)), 100 * hits / (2 + len(gains))

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        bias, *slopes = self.weights
        return float(1 / (1 + np.exp(-(bias + np.dot(slopes, self.features(self.gains(text)))))))


def _plain(text: str | None) -> bytes:
    return b" " + b" ".join((text or "").encode().lower().split()) + b" "


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=MIN_MATCH,
        strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    words = zstandard.ZstdCompressionDict(content + HEADER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


def _table_places(data: bytes) -> np.ndarray:
    """For each passage of ``MIN_MATCH`` bytes, in order, its place in a table of counts."""
    raw = np.frombuffer(data, np.uint8).astype(np.uint64)
    key = np.zeros(max(0, len(raw) - MIN_MATCH + 1), np.uint64)
    for i in range(MIN_MATCH):
        key = (key << np.uint64(8)) | raw[i:i + len(key)]
    return (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _occurrences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How often each passage occurs, counted at most four times in a text, and in how many texts."""
    small = np.min_scalar_type(4 * len(texts) + 1)  # these tables are the most that training holds at once
    times, holders = np.zeros(1 << TABLE_BITS, small), np.zeros(1 << TABLE_BITS, small)
    for text in texts:
        places, counts = np.unique(_table_places(text), return_counts=True)
        times[places] += np.minimum(counts, 4).astype(small)
        holders[places] += 1
    return times, holders


def _telling_stretches(toxic: list[bytes], ordinary: list[bytes], lift: float, evidence: float = 25.0) -> list[bytes]:
    """Stretches of passages that occur ``lift`` times as often in toxic texts, commonest last.

    Rates are per byte of text, so a passage that ordinary texts hold now and then can be telling.
    ``evidence`` is the least log-likelihood ratio against equal rates; it keeps chance finds out.
    """
    times, holders = _occurrences(toxic)
    seen = np.flatnonzero(holders >= 3)
    found = times[seen].astype(float)
    del times, holders
    expected = (_occurrences(ordinary)[0][seen] + 1.0) * (sum(map(len, toxic)) / max(1, sum(map(len, ordinary))))
    telling = np.zeros(1 << TABLE_BITS, np.int8)
    telling[seen[(found >= lift * expected) & (found * np.log(found / expected) - found + expected >= evidence)]] = 1
    stretches: Counter = Counter()
    for text in toxic:
        edges = np.flatnonzero(np.diff(telling[_table_places(text)], prepend=0, append=0))
        stretches.update(text[i:j + MIN_MATCH - 1] for i, j in zip(edges[::2], edges[1::2]))
    return [stretch for stretch, n in reversed(stretches.most_common()) if n > 1]


def _trained_content(samples: list[bytes], size: int) -> bytes:
    """The passages zstandard's trainer picks; the plain end of the texts if there are too few."""
    try:
        return zstandard.train_dictionary(size, samples, k=24, d=6).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def _dictionaries(texts: list[bytes], labels: np.ndarray, toxic_bytes: int, ordinary_bytes: int,
                  lift: float) -> tuple[bytes, bytes]:
    """Dictionaries of toxic and of ordinary text; copies of a text count once."""
    toxic, ordinary = (sorted({t for t, y in zip(texts, labels) if y == label}) for label in (1, 0))
    stretches = b"\n".join(_telling_stretches(toxic, ordinary, lift))
    return stretches[-toxic_bytes:] + b"\n", _trained_content(ordinary, ordinary_bytes)


def _logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 50, shrink: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, lightly shrunk so they stay finite."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink * np.eye(len(w)),
                               x.T @ (labels - p) - shrink * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(texts: list[str | None], labels: list[int], toxic_bytes: int = 8_000,
                 ordinary_bytes: int = 4_000, lift: float = 5.0, folds: int = 8) -> ToxicityModel:
    """Train dictionaries, threshold and score on labelled texts held in memory.

    Threshold and score are fitted on gains that each text has under dictionaries trained without
    it, as a text shares more with dictionaries that were trained on it than new texts do.

    With no toxic or no ordinary examples, the model gives every text the share of toxic
    labels (smoothed) as its score.
    """
    truth = np.array([int(bool(y)) for y in labels])
    rate = (truth.sum() + 0.5) / (len(truth) + 10)
    if not 0 < truth.sum() < len(truth):
        return ToxicityModel(b"", b"", weights=(float(np.log(rate / (1 - rate))), 0.0, 0.0))
    plain = [_plain(t) for t in texts]
    fold = np.array([zlib.crc32(t) % folds for t in plain])
    gains: list = [None] * len(texts)
    for part in range(folds):
        others = np.flatnonzero(fold != part)
        trial = ToxicityModel(*_dictionaries([plain[i] for i in others], truth[others], toxic_bytes, ordinary_bytes, lift))
        for i in np.flatnonzero(fold == part):
            gains[i] = trial.gains(texts[i])
    content = _dictionaries(plain, truth, toxic_bytes, ordinary_bytes, lift)
    best = None
    for least in (1, 2, 3, 4):
        trial = ToxicityModel(*content, least)
        features = np.array([trial.features(g) for g in gains])
        weights = _logistic(features, truth)
        fitted = 1 / (1 + np.exp(-np.clip(np.column_stack([np.ones(len(features)), features]) @ weights, -30, 30)))
        loss = -np.log(np.where(truth == 1, fitted, 1 - fitted)).mean()
        if best is None or loss < best[0]:
            best = loss, ToxicityModel(*content, least, tuple(weights.tolist()))
    return best[1]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", texts_per_label: int = 1_500,
                   longest_text: int = 50_000) -> ToxicityModel:
    """Fit on a bounded sample: per label, the ``texts_per_label`` first rows in hash order.

    Texts over ``longest_text`` characters are not learned from (they are still scored whole).
    Rows with a null label are ignored.
    """
    marked = labels.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("marked_id"), (F.col(label_col) != 0).cast("int").alias("toxic"))
    order = F.xxhash64(F.col("marked_id").cast("string"))
    picked = marked.filter("toxic = 1").orderBy(order, "marked_id").limit(texts_per_label).unionByName(
        marked.filter("toxic = 0").orderBy(order, "marked_id").limit(texts_per_label))
    rows = docs.select(F.col(id_col).alias("marked_id"), F.col(text_col).alias("text")).filter(
        F.length(F.coalesce("text", F.lit(""))) <= longest_text).join(
        F.broadcast(picked), "marked_id").select("marked_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["marked_id"], r["text"] or ""))
    shares = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    model = fit_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows])
    return _with_base_rate(model, rows, shares)


def _with_base_rate(model: ToxicityModel, rows: list, shares: dict[int, int]) -> ToxicityModel:
    """Move the score from the sample's balance of labels to the balance among all labelled rows."""
    seen = Counter(r["toxic"] for r in rows)
    if not (seen[0] and seen[1]):
        return model
    shift = np.log(shares[1] / shares[0]) - np.log(seen[1] / seen[0])
    return ToxicityModel(model.toxic, model.ordinary, model.min_gain,
                         (model.weights[0] + float(shift), *model.weights[1:]))


def toxicity_score(text: F.Column, model: ToxicityModel) -> F.Column:
    """Column with the toxicity of a whole text, 0 to 1; null and empty texts get the base score."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scores(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", decision: float = DECISION) -> DataFrame:
    """The documents scored under ``decision``; columns unchanged, empty tables stay empty."""
    return keep_where(docs, toxicity_score(F.col(text_col), model) < decision)
