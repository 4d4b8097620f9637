"""Secret scans: fixed patterns, and values in a credential's place that are hard to guess.

How hard is worked out as an attacker would try: the value is cut into words,
dates, repeats, keyboard walks and single characters in the way that needs the
fewest guesses.  "password is required" is one common word; "password is
x9K!fQ2m" has to be tried character by character.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import DataFrame

from ledgerline.llm.texts import measure_texts

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Wider contexts, whose values count only if they are hard to guess; the keyword may stand anywhere in a name.
CONTEXT = re.compile(r"""(?<![A-Za-z0-9_-])((?>[A-Za-z0-9_-]*?((?ai:pass(?:word|wd|phrase|code)?|pwd|secret|token|credential|api[_ -]?key)))"""
                     r"""[A-Za-z0-9_-]*+)(?=["']?(?:\s*[:=]\s*|(\s+(?i:is|was)\s+)|\s*->\s*)["'`]?([^\s"'`,;<>]{6,}))""")
# By how much (log10) a word in a sentence must be harder to guess: rare names and words also look random.
RARE_WORD = 5.0
KINDS = ("assign", "access", "hex", "guess")

KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEYS = {key: (x, y) for y, row in enumerate(KEYBOARD) for x, key in enumerate(row)}
LOOKALIKES = str.maketrans("4@310$57", "aaeiosst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./_]?(?:0[1-9]|1[0-2])[-./_]?(?:[0-2]\d|3[01]))?|(?:[0-2]\d|3[01])[-./_]?(?:0[1-9]|1[0-2])[-./_]?(?:19|20)?\d\d")
LONGEST_WORD = 20
NEXT_PART = math.log10(2)  # an attacker also has to guess where a part ends


@lru_cache(maxsize=2)
def word_ranks(vocabulary: str) -> dict[str, float]:
    """log10 of the rank of each whole word in a public tokeniser's vocabulary, most frequent first."""
    with open(vocabulary, encoding="utf-8") as f:
        ids = json.load(f)["model"]["vocab"]
    found = sorted((i, w[:-4]) for w, i in ids.items() if w.endswith("</w>") and len(w) > 6 and w[:-4].isalpha())
    return {w: math.log10(rank + 1) for rank, (_, w) in enumerate(found, 1)}


def character_cost(c: str) -> float:
    """log10 of the size of the class a character is from."""
    return math.log10(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000)


def run_ends(length: int, lag: int, goes_on: Callable[[int], bool]) -> list[int]:
    """For each place, where the run ends in which every character fits the one ``lag`` further on; from right to left."""
    ends = [min(i + lag, length) for i in range(length + 1)]
    for i in range(length - lag - 1, -1, -1):
        if goes_on(i):
            ends[i] = ends[i + 1]
    return ends


def guess_cost(value: str, ranks: dict[str, float]) -> float:
    """log10 of the guesses the cheapest segmentation of ``value`` needs."""
    n, low = len(value), value.lower()
    plain = low.translate(LOOKALIKES) if len(low) == n else low
    cost = [0.0] + [math.inf] * n
    steps = [bool((a := KEYS.get(x)) and (b := KEYS.get(y)) and abs(a[0] - b[0]) <= 1 >= abs(a[1] - b[1])) for x, y in zip(low, low[1:], strict=False)]
    walk_end = run_ends(n, 1, steps.__getitem__)
    turns = [0, *accumulate(a in KEYS and b in KEYS and KEYS[a][1] != KEYS[b][1] for a, b in zip(low, low[1:], strict=False))]
    repeat_ends = [run_ends(n, period, lambda i, period=period: value[i] == value[i + period]) for period in range(1, 5)]

    def reach(end: int, total: float) -> None:
        cost[end] = min(cost[end], total)

    for i in range(n):
        here = cost[i]
        reach(i + 1, here + character_cost(value[i]))
        start = here + NEXT_PART
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            if (rank := ranks.get(plain[i:end])) is not None:
                changed = sum(a != b for a, b in zip(value[i:end], plain[i:end], strict=True))
                reach(end, start + rank + changed * math.log10(2))
        if value[i].isdigit() and (date := DATE.match(value, i)):
            reach(date.end(), start + math.log10(120 if date.end() - i == 4 else 120 * 365))
        for period, ends in enumerate(repeat_ends, 1):  # a unit of 1 to 4 characters, repeated
            end = ends[i]
            if end - i >= max(3, 2 * period):
                reach(end, start + sum(map(character_cost, value[i:i + period])) + math.log10(end - i))
                break
        end = walk_end[i]
        if end - i >= 4:
            reach(end, start + math.log10(len(KEYS) * (end - i)) + (turns[end - 1] - turns[i]) * math.log10(6))
    return cost[n]


def find_secrets(text: str, ranks: dict[str, float], least_guesses: float) -> tuple[list[tuple[int, int, int]], list[float]]:
    """(start, kind, end) of every secret in order, and the guess costs (log10) of all credential values."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken: list[list[int]] = []  # the spans so far, overlapping ones joined
    for start, _, end in sorted(spans):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], end)
        else:
            taken.append([start, end])
    costs, guessed = [], 0
    for m in CONTEXT.finditer(text):
        name, keyword, value = m[1].lower(), m[2].lower(), m[4].rstrip(".!?):")
        if name in ranks and name not in (keyword, keyword + "s"):
            continue  # a common word like "compass" or "secretary"
        costs.append(guess_cost(value, ranks))
        start, end = m.start(4), m.start(4) + len(value)
        word = m[3] and value.isalpha() and value in (value.lower(), value.upper(), value.capitalize())
        hard = costs[-1] >= least_guesses + (RARE_WORD if word else 0) and any(map(str.isalnum, value))
        after = bisect_right(taken, start, key=itemgetter(1))
        if hard and start >= guessed and not (after < len(taken) and taken[after][0] < end):
            spans.append((start, 3, end))
            guessed = end
    return sorted(spans), costs


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, vocabulary: str | None = None, least_guesses: float = 10.0) -> DataFrame:
    """The secrets of every document: counts by pattern, and all spans as kind:start:end in code points.

    Values in a credential's place that no pattern covers are added as kind
    "guess" if they need at least 10 ^ ``least_guesses`` tries, or 10 ^
    ``RARE_WORD`` times as many if they may be a word of the sentence ("the
    password is ...", in letters of one case).  ``hardest_value`` is the highest such exponent of a text's
    credential values, null without any.  Null texts are empty.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def measure(text: str | None) -> tuple:
        spans, costs = find_secrets(text or "", word_ranks(vocabulary), least_guesses)
        base = [s for s in spans if s[1] < 3]
        counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
        return (*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans), max(costs, default=None))

    return measure_texts(docs, measure, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                         "hardest_value double")
