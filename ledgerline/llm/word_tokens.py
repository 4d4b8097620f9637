"""Token ids of a word-level BPE vocabulary file (lower case, white space dropped).

The file belongs to the ``tokenizers`` library.  Nearly all texts take a faster
way to the same ids: since every token lies within one word, the words are
marked at their end and merged by ``tiktoken`` with the file's own ranks.  Texts
with characters that the two libraries may split differently go to
``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
MARK = "\0"
# Words as the file splits them, for texts without the characters of UNUSUAL.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
# Anything but white space, printable ASCII and common Latin letters and marks; and the names of special tokens.
UNUSUAL = re.compile(r"[^\t\n\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-įĲ-ɏ–-…]|<\|")


def printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes: printable ones stand for themselves,
    the others follow from code point 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load(path: str) -> tuple[Tokenizer, tiktoken.Encoding]:
    """Both readers of the vocabulary; loaded once per worker."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)
    special = {t["content"] for t in vocabulary["added_tokens"]}
    to_byte = printable_bytes()
    ranks = {}
    for token, number in vocabulary["model"]["vocab"].items():
        if token not in special:
            ends = token.endswith(WORD_END)
            body = bytes(to_byte[c] for c in (token[: -len(WORD_END)] if ends else token))
            ranks[body + MARK.encode() * ends] = number
    by_ranks = tiktoken.Encoding("words", pat_str=f"[^{MARK}]+{MARK}", mergeable_ranks=ranks, special_tokens={})
    return Tokenizer.from_file(path), by_ranks


def token_ids(text: str, path: str) -> list[int]:
    """The ids ``tokenizers`` gives for the whole text without added special tokens."""
    exact, by_ranks = load(path)
    if UNUSUAL.search(text):
        return exact.encode(text, add_special_tokens=False).ids
    found = WORD.findall(text.lower())
    return by_ranks.encode_ordinary(MARK.join(found) + MARK) if found else []
