"""Quality rules from tokeniser fertility: how well public vocabularies fit a text.

Running prose splits into few, varied tokens.  Tables of symbols, shouted or
repeated words and broken encodings need more tokens per character, fall back
to single bytes or use few different tokens.  How many is normal differs by
language and length, so the bands are fitted: each language's documents of
similar length give the middle half of a measure, and a text that lies several
times that spread on the wrong side of the median is rejected.  Where too few
documents are alike, the band comes from a wider circle, so every text is judged.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import driver_table, measure_texts, words
from ledgerline.session import checkpoint_dir

# Measures with the side on which a text fails: -1 below the band, 1 above it, 0 on either side.
MEASURES = {"chars_per_token": 0, "byte_share": 1, "token_entropy": -1}
SYMBOLS = re.compile(r"[#*$%&|<>]")


@lru_cache(maxsize=2)
def load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The tokeniser and which of its ids are single bytes; loaded once per worker."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return pieces, np.array([pieces.IsByte(i) for i in range(pieces.GetPieceSize())])


def repeated_words(ids: np.ndarray, window: int = 5) -> int:
    """Words inside windows of ``window`` words that occur more than once in the text."""
    if len(ids) <= window:
        return 0
    joined, n = ids, len(ids)
    for width in range(1, window):  # joined[i] names the run of ``width`` words from i; add one word
        pairs = joined[: n - width] * (int(ids.max()) + 1) + ids[width:]
        joined = np.unique(pairs, return_inverse=True)[1]
    again = np.bincount(joined)[joined] > 1
    inside = np.zeros(n + 1, dtype=np.int64)
    starts = np.flatnonzero(again)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + window, -1)
    return int(np.count_nonzero(inside.cumsum()[:n]))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def fertility(text: str, model: str) -> tuple[int, float, float, float]:
    """Number of tokens, characters per token, share of byte tokens, and bits of entropy of the tokens."""
    pieces, is_byte = load_pieces(model)
    ids = np.array(pieces.encode(text, num_threads=1), dtype=np.int64)
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    return len(ids), len(text) / len(ids), float(is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


@lru_cache(maxsize=None)
def letter_script(letter: str) -> str:
    """The script of a letter: the first word of its Unicode name."""
    return unicodedata.name(letter, "").split(" ")[0]


def main_script(text: str) -> str:
    """The script of most letters of a text; empty without letters."""
    if text.isascii():
        return "LATIN" if any(map(str.isalpha, text)) else ""
    counts: Counter[str] = Counter()
    for c, n in Counter(text).items():
        if c.isalpha():
            counts[letter_script(c)] += n
    return max(counts, key=lambda script: (counts[script], script), default="")


def measure_documents(docs: DataFrame, model: str, language: str) -> DataFrame:
    """Counts and fertility of every text, with its language, script and length class (the power of two of its tokens)."""
    def measure(text: str | None) -> tuple:
        text = text or ""
        found = words(text)
        numbers: dict[bytes, int] = {}
        ids = np.array([numbers.setdefault(w, len(numbers)) for w in found], dtype=np.int64)
        tokens, *measured = fertility(text, model)
        return (len(found), len(b"".join(found).decode()), len(SYMBOLS.findall(text)), repeated_lines(text),
                repeated_words(ids), tokens, *measured, tokens.bit_length(), main_script(text))

    return measure_texts(docs, measure, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                         "n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, "
                         "token_entropy double, length_class int, script string", keep=("doc_id", language))


def class_span(rows: dict[int, int], around: int, least_rows: int) -> tuple[int, int]:
    """The narrowest span of length classes around one that holds ``least_rows`` documents; all classes if none does."""
    farthest = max(abs(c - around) for c in rows)
    reach = next((r for r in range(farthest) if sum(n for c, n in rows.items() if abs(c - around) <= r) >= least_rows), farthest)
    return around - reach, around + reach


def choose_pools(rows: dict[tuple[str, str, int], int], least_rows: int) -> tuple[dict[tuple[str, str, int], list[str]], dict[str, dict[int, int]]]:
    """The pools of documents each (language, script, length class) is compared with, and every pool's rows by length class.

    A language with ``least_rows`` documents is a pool of its own.  Others are
    compared with all such languages of their script, as any of them may be the
    most alike, or else with all documents of their script.  Texts without
    letters count to every script.
    """
    pools: dict[str, dict[int, int]] = defaultdict(Counter)
    scripts: dict[str, Counter[str]] = defaultdict(Counter)
    for (language, script, length_class), n in rows.items():
        if n:
            for pool in (language, f"script:{script}", "all"):
                pools[pool][length_class] += n
            scripts[language][script] += n
    known = {x: max(found, key=lambda s: (found[s], s)) for x, found in scripts.items() if found.total() >= least_rows}

    def compared(language: str, script: str) -> list[str]:
        if language in known:
            return [language]
        alike = sorted(x for x, main in known.items() if script in ("", main))
        return alike or [f"script:{script}" if script and f"script:{script}" in pools else "all"]

    return {group: compared(*group[:2]) for group in rows} if pools else {}, pools


def fit_bands(measured: DataFrame, widths: dict[str, float], least_rows: int) -> DataFrame:
    """The accepted range of each measure for every language, script and length class, from all rows that pass the base rules.

    Length classes with fewer than ``least_rows`` documents take in their
    neighbours.  Half a text has at most one bit of entropy less than the whole,
    so longer neighbours count with one bit less for each class between.
    """
    group = ["language_pool", "script", "length_class"]
    rows = {tuple(r[c] for c in group): r.n for r in measured.groupBy(*group).agg(F.count_if(~F.col("base_failed")).alias("n")).collect()}
    compared, pools = choose_pools(rows, least_rows)
    wanted = sorted({(pool, g[2]) for g, found in compared.items() for pool in found})
    spans = driver_table(measured.sparkSession, [(pool, c, *class_span(pools[pool], c, least_rows)) for pool, c in wanted],
                         "pool string, wanted_class int, first_class int, last_class int")
    names = {"script:": F.concat(F.lit("script:"), "script"), "all": F.lit("all"), "language": F.col("language_pool")}
    used = [column for start, column in names.items() if any(pool.startswith(start) for pool, _ in wanted)]
    members = measured.where(~F.col("base_failed")).select("length_class", *MEASURES, F.explode(F.array(*used or names.values())).alias("pool"))
    shorter = F.greatest(F.col("length_class") - F.col("wanted_class"), F.lit(0))
    quartiles = [F.percentile_approx(F.col(m) - shorter if m == "token_entropy" else F.col(m), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias(m)
                 for m in MEASURES]
    found = (members.join(spans, "pool").where(F.col("length_class").between(F.col("first_class"), F.col("last_class")))
             .groupBy("pool", "wanted_class").agg(*quartiles).collect())
    ranges = {(r.pool, r.wanted_class): [(r[m][1] - widths[m] * (r[m][2] - r[m][0]), r[m][1] + widths[m] * (r[m][2] - r[m][0])) for m in MEASURES]
              for r in found}
    bands = []
    for g, found_pools in compared.items():
        alike = zip(*[ranges[pool, g[2]] for pool in found_pools], strict=True)
        bands.append((*g, *[end for m in alike for end in (min(low for low, _ in m), max(high for _, high in m))]))
    return driver_table(measured.sparkSession, bands, "language_pool string, script string, length_class int, "
                        + ", ".join(f"{m}_low double, {m}_high double" for m in MEASURES))


WIDTHS = {"chars_per_token": 4.0, "byte_share": 8.0, "token_entropy": 3.0}


def token_quality(docs: DataFrame, model: str | None = None, language: str = "lang", widths: dict[str, float] = WIDTHS,
                  least_rows: int = 50, min_words: int = 10, max_repeated_percent: int = 20) -> DataFrame:
    """Word, symbol and repetition counts, the fertility measures and the verdict for each document.

    ``model`` is a sentencepiece vocabulary with byte fallback.  ``widths``
    says how many times the spread of the middle half a measure may lie from
    its median.  ``base_failed`` is true for texts under ``min_words`` words or
    with more than ``max_repeated_percent`` of them in repeated five-word runs;
    null and empty texts fail so, and failed texts do not shape the bands.
    ``failed_band`` names the first measure outside its band, if any.  Rows
    without a language form a language of their own.  Bands are fitted on
    ``least_rows`` documents or more wherever the table has as many alike.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    pool = F.concat_ws(":", F.lit("language"), F.col(language).cast("string"))
    measured = measure_documents(docs, model, language).withColumns({"base_failed": failed, "language_pool": pool}).checkpoint()
    bands = fit_bands(measured, widths, least_rows)
    outside = [F.when(((F.col(m) < F.col(f"{m}_low")) if side < 1 else F.lit(False))
                      | ((F.col(m) > F.col(f"{m}_high")) if side > -1 else F.lit(False)), F.lit(m))
               for m, side in MEASURES.items()]
    group = ["language_pool", "script", "length_class"]
    return (measured.join(bands, group, "left").withColumn("failed_band", F.coalesce(*outside))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_band").isNull())
            .drop(language, *group, *[f"{m}_{end}" for m in MEASURES for end in ("low", "high")]))
