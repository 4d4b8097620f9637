"""Text standardisation rules used by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters of Unicode as Python's str.strip() sees them
# (tab, line breaks, U+001C..U+001F, U+0085, the space separators, ...).
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_ws(x) -> Column:
    """Remove surrounding white space, tabs and Unicode spaces included
    (Spark's ``trim`` only removes the space character); a character-set trim,
    no regular expression."""
    return F.btrim(_c(x), F.lit(WHITESPACE))


def normalize_event_type(x) -> Column:
    """Trim, lower-case, delete every '_', '-' and space, then fix the two
    known typos in order: 'serach' -> 'search', then 'clik' -> 'click'."""
    s = F.translate(F.lower(strip_ws(x)), "_- ", "")
    s = F.replace(s, F.lit("serach"), F.lit("search"))
    return F.replace(s, F.lit("clik"), F.lit("click"))


def capitalize_first(x) -> Column:
    """Strip, then upper-case the first character and lower-case the rest
    ('new york' -> 'New york')."""
    s = strip_ws(x)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def clean_email(x, drop_digits: bool = True) -> Column:
    """Strip, lower-case and (by default) delete the digits 0-9 everywhere,
    domain included."""
    s = F.lower(strip_ws(x))
    return F.translate(s, "0123456789", "") if drop_digits else s


def title_letter_runs(x) -> Column:
    """Strip, then in every maximal run of letters upper-case the first and
    lower-case the rest; everything else, inner spaces included, is kept.

    The text is split in front of each letter run, each piece is capitalised
    with its first character, and the pieces are joined back.
    """
    s = strip_ws(x)
    # Zero-width split before a letter that does not follow a letter.
    pieces = F.split(s, r"(?<!\p{L})(?=\p{L})")
    cap = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(s.isNotNull(), F.array_join(cap, ""))
