"""Document quality from preference pairs (Bradley-Terry).

A text's strength is a weighted sum of its features.  The weights are learned
from pairs of a better and a worse text: the logistic loss of the difference of
their features.  A quantile of the learned strengths then parts texts to keep
from texts to drop.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import measure_texts

LETTERS = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile(r"[A-Z\xc0-\xde]")
DIGITS = re.compile(r"\d")
MARKS = re.compile(r"[^\w\s.,;:'\"()-]")
STOPS = re.compile(r"[.!?](?=\s|$)")


def entropy(counts) -> float:
    total = sum(counts)
    return -sum(c / total * math.log2(c / total) for c in counts) if total else 0.0


def text_features(text: str | None) -> list[float]:
    """Language-independent measures of a whole text; an empty one has zeros throughout."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * 15
    n, chars = len(words), len(text)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    letters = sum(map(len, LETTERS.findall(text)))
    marks = len(MARKS.findall(text))
    capitals = len(CAPITALS.findall(text))
    follow = sum(a == b for a, b in zip(words, words[1:], strict=False))
    varied = entropy(counts.values())
    return [
        1.0, math.log(n), math.log(chars / n), letters / chars, math.sqrt(marks / chars), marks / n, math.sqrt(capitals / chars),
        capitals / max(letters, 1), math.sqrt(len(DIGITS.findall(text)) / chars), follow / n, len(counts) / n,
        varied / math.log2(n + 1), max(counts.values()) / n, 1 - len(set(lines)) / len(lines), len(STOPS.findall(text)) / n,
    ]


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the strength from which texts are kept."""

    weights: np.ndarray
    threshold: float


def preference_pairs(better: np.ndarray, worse: np.ndarray, pairs: int) -> np.ndarray:
    """Feature differences of ``pairs`` pairs at least, every text used about equally often."""
    turns = math.ceil(max(pairs, len(better), len(worse)) / len(better))
    order = np.random.default_rng(0)
    left = np.tile(np.arange(len(better)), turns)
    right = np.concatenate([order.permutation(len(worse)) for _ in range(math.ceil(len(left) / len(worse)))])[: len(left)]
    return better[left] - worse[right]


def fit_ranking(features: np.ndarray, good: np.ndarray, pairs: int = 100_000, ridge: float = 1e-3, steps: int = 30) -> Ranking | None:
    """The weights by Newton steps on the pairs' logistic loss; None unless both kinds of text are there.

    The threshold is the quantile of the strengths that puts the fewest
    labelled texts on the wrong side.
    """
    if good.all() or not good.any():
        return None
    scale = features.std(axis=0) + 1e-9
    differences = preference_pairs(features[good] / scale, features[~good] / scale, pairs)
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        gradient = ridge * weights - differences.T @ wrong / len(differences)
        curve = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / len(differences)
        step = np.linalg.solve(curve + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    weights = weights / scale
    strength = features @ weights
    order = np.argsort(strength, kind="stable")
    errors = np.concatenate([[0], np.cumsum(np.where(good[order], 1, -1))])  # by how many texts lie below the threshold
    best = int(errors.argmin())
    ordered = strength[order]
    threshold = ordered[0] - 1 if not best else (ordered[best - 1] + ordered[min(best, len(ordered) - 1)]) / 2
    return Ranking(weights, float(threshold))


def measure_features(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    return measure_texts(docs, lambda text: (text_features(text),), "features array<double>", keep=keep)


def learn_ranking(labelled: DataFrame, most_labelled: int = 50_000) -> Ranking | None:
    """Learns from rows with features and quality (1 better, 0 worse).

    At most ``most_labelled`` rows are used, those with the smallest hash of
    their id.  Rows without a label are passed over.
    """
    rows = (labelled.where("quality IS NOT NULL").select("doc_id", "features", "quality")
            .orderBy(F.xxhash64(F.lit("rank"), "doc_id"), "doc_id", "quality").limit(most_labelled).toPandas())
    if rows.empty:
        return None
    return fit_ranking(np.array(rows["features"].tolist()), rows["quality"].to_numpy() == 1)


def score_documents(measured: DataFrame, ranking: Ranking | None, kept_from: float = 0.7) -> DataFrame:
    """Adds score, 0 to 1, and predicted, 1 from ``kept_from`` on, which is the score at the ranking's threshold.

    Without a ranking (labels of one kind only) every text scores 0.5.
    """
    if ranking is None:
        score = F.lit(0.5)
    else:
        products = [F.col("features")[i] * float(w) for i, w in enumerate(ranking.weights)]
        above = sum(products[1:], products[0]) - ranking.threshold
        score = 1 / (1 + F.exp(-(above + math.log(kept_from / (1 - kept_from)))))
    return (measured.withColumn("score", score).withColumn("predicted", (F.col("score") >= kept_from).cast("int"))
            .drop("features"))
