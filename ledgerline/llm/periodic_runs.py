"""Periodic runs: places where a text repeats the same few words again and again.

A run is a stretch of words that repeats itself every ``period`` words at least
``repeats`` times.  Its words agree with those one period further on, so the
two copies overlap in a known number of words.  Runs of that many words
(k-grams) are indexed, and an occurrence followed by another one at a fitting
distance is the seed of a run, which is then extended as far as it goes.

Periods are searched in classes, each with k-grams nearly as long as the
overlap that its shortest period guarantees.  So long k-grams cannot occur twice
within one period, and only neighbouring occurrences have to be paired: the
work grows with the length of a text, not with the square of its repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.texts import measure_texts, words

RUNS = "array<struct<start:long,length:long,period:long>>"


def period_classes(most_words: int, least_words: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """(shortest period, longest period, words of a k-gram) until no run of the next class fits in the text.

    The k-gram is what two copies of any run of the class have in common at
    least, and twice as long as the longest period, less one.
    """
    def overlap(period: int) -> int:
        return max(least_words, repeats * period) - period

    low = 1
    while max(least_words, repeats * low) <= most_words:
        high, gram = low, overlap(low)
        while 2 * (high + 1) - 1 <= min(gram, overlap(high + 1)):
            high += 1
            gram = min(gram, overlap(high))
        yield low, high, gram
        low = high + 1


class Grams:
    """Numbers that are equal for equal runs of words, for runs of any length."""

    def __init__(self, codes: np.ndarray):
        self.by_size = {1: codes}

    def of(self, size: int) -> np.ndarray:
        """One number for each run of ``size`` words; runs are put together from two of half that length or more."""
        half = 1 << (size.bit_length() - 1)
        if half == size:
            if size not in self.by_size:
                self.by_size[size] = np.unique(self.pairs(size // 2, size), return_inverse=True)[1]
            return self.by_size[size]
        return self.pairs(half, size)

    def pairs(self, part: int, size: int) -> np.ndarray:
        codes = self.of(part)
        left, right = codes[:len(codes) - (size - part)], codes[size - part:]
        return left.astype(np.int64) * (int(codes.max(initial=0)) + 1) + right


def seeds(grams: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """(place, distance to the next occurrence of the same k-gram) where the distance is a period of the class."""
    order = np.argsort(grams, kind="stable")
    lag = np.diff(order)
    near = np.flatnonzero((grams[order[1:]] == grams[order[:-1]]) & (lag >= low) & (lag <= high))
    return sorted(zip(order[near].tolist(), lag[near].tolist(), strict=True))


def find_runs(text_words: list[bytes], least_words: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run by start and period, in words.

    A run has at least ``least_words`` words and ``repeats`` periods (3 or
    more).  No neighbouring word continues it, and its period is its smallest.
    """
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(w, len(numbers)) for w in text_words]
    grams, found = Grams(np.array(codes, np.int64)), []
    for turn, (low, high, size) in enumerate(period_classes(len(codes), least_words, repeats)):
        coded = grams.of(size)
        if turn == 0 and len(np.unique(coded)) == len(coded):
            break  # every run repeats a k-gram of the first, shortest length
        covered: dict[int, int] = {}  # by distance, how far the text has been compared with itself
        for place, lag in seeds(coded, low, high):
            if place < covered.get(lag, 0):
                continue
            start, end = place, place + size
            while start > 0 and codes[start - 1] == codes[start - 1 + lag]:
                start -= 1
            while end + lag < len(codes) and codes[end] == codes[end + lag]:
                end += 1
            covered[lag] = end
            length = end + lag - start
            if length >= max(least_words, repeats * lag):
                found.append((start, length, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(text_words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words with only the first period of every run, joined by one space."""
    gone = np.zeros(len(text_words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return b" ".join(w for w, inside in zip(text_words, np.cumsum(gone).tolist(), strict=False) if not inside)


def periodic_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), least_words: int = 6, repeats: int = 4) -> DataFrame:
    """The ``keep`` columns with the ``runs`` of every text and the text ``collapsed`` to one period of each.

    Words are separated by space and the control characters 9 to 13; in the
    collapsed text by one space.  Null and empty texts have no runs and collapse
    to an empty text.  Repeated rows are measured each.
    """
    def measure(text: str | None) -> tuple:
        found = words(text)
        runs = find_runs(found, least_words, repeats)
        return [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], collapse(found, runs).decode()

    return measure_texts(docs, measure, f"runs {RUNS}, collapsed string", keep=keep)
