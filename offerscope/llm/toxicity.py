"""Toxic passages as maximum-scoring segments.

Every word has a log-odds score: how much likelier the word, or a beginning of
it, is in toxic than in clean text, with a Dirichlet prior shaped by the whole
corpus and shrunk by its standard error.  A linear scan finds all maximal segments of positive
score.  A segment's score means little by itself, since long texts reach high
scores by chance, so it is set against the extreme-value distribution that the
best segments of clean documents follow.  That evidence gives a document its
probability of being toxic.

Words and their beginnings are kept in a fixed number of hashed buckets: the
model has the same size for every corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memo import Memo

BUCKETS = 1 << 20
BEGINNINGS = range(3, 8)
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>-_"
DRIFT = 0.25
NO_SEGMENT_WORDS = 10_000
COUNTED_AT_ONCE = 200_000
EULER_GAMMA = 0.5772156649015329
SCORES = "score double, passages array<struct<first_word: int, last_word: int, evidence: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """weights: score by bucket; scale, log_k: of the extreme-value law; slope, offset: evidence to log-odds."""

    weights: np.ndarray
    scale: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, segment_score, n_words):
        """How far a segment beats what clean text of this length reaches by chance.

        A text without any segment, however short, counts like a long one.
        """
        length = np.where(np.asarray(segment_score) > 0, np.maximum(n_words, 1), NO_SEGMENT_WORDS)
        return self.scale * segment_score - self.log_k - np.log(length)


def buckets(word: str) -> list[int]:
    """The buckets of a word and of its beginnings."""
    word = word.strip(PUNCTUATION)
    return [zlib.crc32(part.encode()) % BUCKETS for part in {word, *(word[:n] for n in BEGINNINGS)}]


def split(text: str | None) -> list[str]:
    return (text or "").lower().split()


def scorer(weights: np.ndarray):
    """A function from a text to the score of each of its words: the weight furthest from zero, less a drift."""
    memo = Memo(lambda word: max(weights[buckets(word)].tolist(), key=abs) - DRIFT, limit=96 << 20)

    def scores(text: str | None) -> np.ndarray:
        words = split(text)
        return np.fromiter(map(memo.__getitem__, words), np.float64, len(words))

    return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score), in one pass.

    A maximal segment has no positive neighbour worth joining and no part
    that scores more by itself.  ``below[k]`` names the nearest earlier
    segment that starts from a lower running total than segment k.
    """
    positive = scores > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], positive, [False]]).astype(np.int8)))
    if not len(edges):
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []
    below: list[int] = []
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        low, high = float(total[first]), float(total[end])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = below[j]
            if j < 0 or found[j][3] >= high:
                break
            first, low = found[j][0], found[j][2]
            del found[j:], below[j:]
        found.append((first, end, low, high))
        below.append(j)
    return [(first, end - 1, high - low) for first, end, low, high in found]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((3, BUCKETS), np.int64)

    def add(seen: Counter, toxic: int | None) -> None:
        of_word = [buckets(word) for word in seen]
        at = np.fromiter((b for bs in of_word for b in bs), np.int64)
        times = np.repeat(np.fromiter(seen.values(), np.int64, len(seen)), [len(bs) for bs in of_word])
        added = np.bincount(at, times, BUCKETS).astype(np.int64)
        counts[0] += added
        if toxic is not None:
            counts[2 - toxic] += added
        seen.clear()

    words = {None: Counter(), 1: Counter(), 0: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            seen = words[toxic]
            seen.update(split(text.as_py()))
            if len(seen) > COUNTED_AT_ONCE:
                add(seen, toxic)
    for toxic, seen in words.items():
        add(seen, toxic)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), *(pa.array(c[used]) for c in counts)], names=["bucket", "everywhere", "toxic", "clean"]
    )


def word_scores(everywhere: np.ndarray, toxic: np.ndarray, clean: np.ndarray, prior: float = 1000.0) -> np.ndarray:
    """Log-odds by bucket, moved towards zero by twice their standard error.

    The Dirichlet prior gives every bucket one word and spreads ``prior`` more
    as in the whole corpus, in both classes in proportion to their size: a
    word nobody has labelled scores zero.
    """
    pseudo = 1 + prior * everywhere / everywhere.sum()
    total = toxic.sum() + clean.sum()
    counts = [c + pseudo * c.sum() / total for c in (toxic, clean)]
    log_odds = [np.log(c / (c.sum() - c)) for c in counts]
    difference, error = log_odds[0] - log_odds[1], np.sqrt(1 / counts[0] + 1 / counts[1])
    return (np.sign(difference) * np.maximum(np.abs(difference) - 2 * error, 0)).astype(np.float32)


def extreme_value_law(best: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """scale and log K so that scale * best - log(K * n_words) follows a standard Gumbel law.

    Matched at the median and the ninth decile, which a few wrong labels do not move.
    """
    middle, high = -np.log(np.log(2)), -np.log(-np.log(0.9))
    spread = np.quantile(best, 0.9) - np.median(best)
    scale = min((high - middle) / max(spread, 1e-6), 1.0)
    return float(scale), float(np.median(scale * best - np.log(np.maximum(n_words, 1))) - middle)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (kept positive) and offset by Newton steps with a small ridge."""
    features, coefficients = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30)))
        gradient = features.T @ (y - p) - 1e-2 * coefficients
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        coefficients = coefficients + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return max(float(coefficients[0]), 1e-3), float(coefficients[1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicityModel:
    """Learn from documents with a label; ``docs`` all of them, ``labels`` those to learn from.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id: three quarters give the words their weights, the rest the extreme-value
    law and the calibration.  The prior counts every word of every document.  Null and contradictory
    labels are left out.  Without both kinds of label nothing is toxic.
    """
    chosen = F.broadcast(
        labels.groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
        .where("toxic = other and doc_id is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    calibrating = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
    docs = docs.select("doc_id", "text")
    counts = (
        docs.join(chosen.where(~calibrating), "doc_id", "left")
        .select("text", "toxic")
        .mapInArrow(_count_buckets, "bucket long, everywhere long, toxic long, clean long")
        .groupBy("bucket")
        .agg(F.sum("everywhere"), F.sum("toxic"), F.sum("clean"))
        .toArrow()
    )
    table = np.zeros((3, BUCKETS))
    for row, column in enumerate(counts.columns[1:]):
        table[row, counts["bucket"].to_numpy()] = column.to_numpy()
    everywhere, toxic, clean = table
    if not toxic.sum() or not clean.sum():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), offset=-5.0)
    weights = word_scores(everywhere, toxic, clean)

    @F.pandas_udf("best double, n_words long")
    def best(texts: pd.Series) -> pd.DataFrame:
        scores = [word_scores_of(text) for text in texts]
        found = [max((s for _, _, s in maximal_segments(x)), default=0.0) for x in scores]
        return pd.DataFrame({"best": found, "n_words": [len(x) for x in scores]})

    word_scores_of = scorer(weights)
    seen = docs.join(chosen.where(calibrating), "doc_id").select("toxic", best("text").alias("b"))
    seen = seen.select("toxic", "b.*").toPandas()
    of_clean = seen[seen.toxic == 0]
    if not len(of_clean):
        return ToxicityModel(weights)
    scale, log_k = extreme_value_law(of_clean.best.to_numpy(), of_clean.n_words.to_numpy())
    model = ToxicityModel(weights, scale, log_k)
    evidence = model.evidence(seen.best.to_numpy(), seen.n_words.to_numpy())
    slope, offset = _fit_logistic(evidence, seen.toxic.to_numpy(float))
    return replace(model, slope=slope, offset=offset)


def score_words(scores: np.ndarray, model: ToxicityModel, chance: float = 0.01) -> tuple[float, list[dict]]:
    """The probability that a text is toxic, and its passages that clean text reaches with less than ``chance``."""
    found = [(a, b, float(model.evidence(s, len(scores)))) for a, b, s in maximal_segments(scores)]
    best = max((e for _, _, e in found), default=float(model.evidence(0.0, len(scores))))
    log_odds = model.slope * best + model.offset
    passages = [{"first_word": a, "last_word": b, "evidence": e} for a, b, e in found if e > -np.log(chance)]
    return float(1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))), passages


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with toxicity: its score (0 to 1) and significant passages; null texts count as empty."""
    scores = scorer(model.weights)

    @F.pandas_udf(SCORES)
    def scored(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score_words(scores(t), model) for t in text], columns=["score", "passages"])

    return docs.withColumn("toxicity", scored("text"))
