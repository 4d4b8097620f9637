"""License scans: short notices found even with typing errors.

A notice with up to k edits still holds one of k + 1 pieces of itself
unchanged.  Those pieces are looked up as plain strings; only the text around a
hit is matched with bounded errors, which confirms the notice and counts its
edits.  Case, punctuation and line breaks between words do not matter.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from ledgerline.llm.texts import LOWER_ASCII, measure_texts

# Notices that are also counted where they stand word for word, with their labels.
EXACT_NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Notices that are only searched for with errors allowed.
MORE_NOTICES = {
    "bsd license": "bsd", "mozilla public license": "mpl", "eclipse public license": "epl",
    "licensed under cc by": "cc", "creative commons attribution": "cc", "all rights reserved": "reserved",
}
SHORT_WORD = 3
# ASCII but letters and digits becomes a space, A-Z lower case; other characters belong to words.
TO_WORDS = bytes(b if chr(b) in string.ascii_letters + string.digits or b > 127 else 32 for b in range(256))
WORD_BYTES = TO_WORDS.translate(LOWER_ASCII)


@lru_cache(maxsize=1000)
def fuzzy(phrase: str, edits: int) -> tuple[list[tuple[int, str]], regex.Pattern]:
    """The edits + 1 pieces of a phrase with their offsets, and its pattern with bounded errors between word limits."""
    cuts = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
    pieces = [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return pieces, regex.compile(rf"(?b)(?<= )(?:{regex.escape(phrase, literal_spaces=True)}){{e<={edits}}}(?= )")


def places(text: str, part: str) -> list[int]:
    found, at = [], text.find(part)
    while at >= 0:
        found.append(at)
        at = text.find(part, at + 1)
    return found


def word_numbers(line: str) -> Callable[[int], int]:
    """The number of the word after a space of a line of single-spaced words; the spaces are counted once, when first asked."""
    spaces: list[int] = []

    def number(space: int) -> int:
        if not spaces:
            spaces.extend(m.start() for m in re.finditer(" ", line))
        return bisect_left(spaces, space)

    return number


def find_notices(text: str, notices: dict[str, str], letters_per_edit: int, number: Callable[[int], int]) -> list[tuple[int, int, str, int, str]]:
    """(first word, words, label, edits, matched words) of every notice in a text of single-spaced words.

    Short words must stand as they are: one letter away from "MIT" is "IT" or
    "bit", and from "BSD" the name of another license.
    """
    spans = {}
    for phrase, label in notices.items():
        edits = len(phrase) // letters_per_edit
        pieces, pattern = fuzzy(phrase, edits)
        short = {w for w in phrase.split() if len(w) <= SHORT_WORD}
        for offset, piece in pieces:
            for at in places(text, piece):
                low = max(0, at - offset - edits - 1)
                match = pattern.search(text, low, at - offset + len(phrase) + edits + 1)
                if match and short <= set(match[0].split()):
                    words = match[0].strip()
                    spans[match.start(), label] = (number(match.start() - 1), len(words.split()), label,
                                                   sum(match.fuzzy_counts), words)
    return sorted(spans.values())


def scan_text(text: str | None, exact: dict[str, str], notices: dict[str, str], letters_per_edit: int) -> tuple:
    """The values of ``scan_licenses`` for one text."""
    found = (text or "").encode().translate(WORD_BYTES).split()
    line = f" {b' '.join(found).decode()} "
    number = word_numbers(line)
    starts = [(number(at), label) for phrase, label in exact.items() for at in places(line, f" {phrase} ")]
    spans = find_notices(line, notices, letters_per_edit, number)
    base = {label for _, label in starts}
    score = max([1.0 if starts else 0.0, *(1 - edits / len(words) for *_, edits, words in spans)])
    return (len(found), len(starts), min(starts)[0] if starts else None, max(starts)[0] if starts else None,
            ",".join(sorted(base)), ",".join(sorted(base | {s[2] for s in spans})), score,
            [dict(zip(("first_word", "words", "label", "edits", "matched"), s, strict=True)) for s in spans])


def scan_licenses(docs: DataFrame, exact: dict[str, str] = EXACT_NOTICES, more: dict[str, str] = MORE_NOTICES,
                  letters_per_edit: int = 7) -> DataFrame:
    """The license notices of every document.

    ``spans`` lists the notices found with up to one edit per
    ``letters_per_edit`` letters; n_base, first_word and last_word describe
    the ``exact`` ones that stand word for word.  ``score`` is 1 for a text with
    an unedited notice, less by the share of edited letters, and 0 without any.
    Null texts are empty.  Words count from 0.
    """
    notices = exact | more
    return measure_texts(docs, lambda text: scan_text(text, exact, notices, letters_per_edit),
                         "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
                         "spans array<struct<first_word:long,words:int,label:string,edits:int,matched:string>>")
