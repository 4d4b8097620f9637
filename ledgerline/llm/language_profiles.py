"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams.  A text
gets such a list of its own, and the language whose list puts the n-grams in
the most similar order, by the sum of how far each is out of place, is its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import in_parts, measure_texts

SPACE = 32
BITS = 21  # a code point


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str, longest: int = 3) -> np.ndarray:
    """Codes of all n-grams of 1 to ``longest`` lower-case letters; other characters are one space between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
    is_letter = letter_table()[codes]
    if not is_letter.any():
        return np.empty(0, dtype=np.int64)
    codes = np.where(is_letter, codes, SPACE)
    codes = np.concatenate([[SPACE], codes[is_letter | np.append(is_letter[1:], False)], [SPACE]])
    grams, parts = codes, [codes[codes != SPACE]]
    for n in range(2, longest + 1):
        grams = (grams[:-1] << BITS) | codes[n - 1:]
        parts.append(grams)
    return np.concatenate(parts)


def most_frequent(grams: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent codes, ties by code."""
    codes, counts = np.unique(grams, return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:length]]


@dataclass(frozen=True)
class Profiles:
    """Every language's places of all profiled n-grams; an n-gram it lacks stands at ``length``."""

    languages: list[str]
    codes: np.ndarray
    places: np.ndarray
    length: int

    @classmethod
    def build(cls, ranked: dict[str, list[int]], length: int) -> Profiles:
        languages = sorted(ranked)
        codes = np.unique(np.concatenate([np.array(ranked[x], dtype=np.int64) for x in languages] or [np.empty(0, np.int64)]))
        places = np.full((len(codes) + 1, len(languages)), -1, dtype=np.int64)
        for i, language in enumerate(languages):
            places[np.searchsorted(codes, ranked[language]), i] = np.arange(len(ranked[language]))
        return cls(languages, codes, places, length)

    def distances(self, text: str) -> np.ndarray | None:
        """Mean out-of-place distance to each language, 0 to 1; None without letters."""
        top = most_frequent(ngrams(text), self.length)
        if not len(top) or not self.languages:
            return None
        at = np.minimum(np.searchsorted(self.codes, top), len(self.codes) - 1)
        places = self.places[np.where(self.codes[at] == top, at, -1)]
        off = np.where(places < 0, self.length, np.abs(places - np.arange(len(top))[:, None]))
        return off.mean(axis=0) / self.length


def add_counts(known: tuple[np.ndarray, np.ndarray] | None, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes with their counts, ``grams`` added to those known so far."""
    codes, counts = np.unique(grams, return_counts=True)
    if known is None:
        return codes, counts
    joined, place = np.unique(np.concatenate([known[0], codes]), return_inverse=True)
    return joined, np.bincount(place, weights=np.concatenate([known[1], counts])).astype(np.int64)


def learn_profiles(labelled: DataFrame, length: int = 400, most_codes: int = 1_000_000) -> Profiles:
    """Profiles of all languages in column lang, from every n-gram of every text.

    Rows without text or language are passed over.  A task sums its counts and
    sends them on at the end, or sooner if it holds ``most_codes`` n-grams; the
    driver receives ``length`` n-grams for each language.
    """
    def counted(known: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for language, (codes, counts) in known.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes, pa.int64()),
                                              pa.array(counts, pa.int64())], names=["lang", "code", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in in_parts(batches, 100):
            by_language: dict[str, list[np.ndarray]] = {}
            for language, text in zip(batch.column(0), batch.column(1), strict=True):
                by_language.setdefault(language.as_py(), []).append(ngrams(text.as_py()))
            for language, grams in by_language.items():
                known[language] = add_counts(known.get(language), np.concatenate(grams))
            if sum(len(codes) for codes, _ in known.values()) > most_codes:
                yield from counted(known)
                known = {}
        yield from counted(known)

    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = counts.withColumn("place", place).where(F.col("place") <= length).select("lang", "code", "place").toPandas()
    ranked = {language: rows.sort_values("place")["code"].tolist() for language, rows in top.groupby("lang")}
    return Profiles.build(ranked, length)


def identify_languages(docs: DataFrame, profiles: Profiles, sharpness: float = 60.0, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """lang_pred, score and distance of every whole text.

    ``score`` is the share of the nearest language when closeness counts by
    exp(-``sharpness`` x distance): near 1 if no other comes close.  Null
    texts and texts without a letter are "und" with score 0 and distance 1.
    """
    def measure(text: str | None) -> tuple:
        distances = profiles.distances(text) if text else None
        if distances is None:
            return "und", 0.0, 1.0
        best = int(distances.argmin())
        share = 1 / np.exp(-sharpness * (distances - distances[best])).sum()
        return profiles.languages[best], float(share), float(distances[best])

    return measure_texts(docs, measure, "lang_pred string, score double, distance double", keep=keep)
