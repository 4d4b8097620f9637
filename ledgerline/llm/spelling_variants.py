"""Spelling variants: words one letter apart, and the form each most likely stands for.

One inserted, deleted or replaced letter changes a word's letters (as a set in
which each may stand several times) in at most two places.  So the alphabet is
cut into parts, and each word gets one signature for every choice of parts that
may have changed, made of its letters in all other parts.  Two words that near
share a signature, which a plain join finds.  Signatures also hold one half of
the word as it stands, since one edit leaves the first or the last half alone;
that keeps words apart that are merely made of the same letters.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

PARTS = 3


def signatures(word: Column, length: Column, changed_parts: int) -> list[Column]:
    """Hashes that two words share if they differ in one half only and in the letters of ``changed_parts`` parts at most.

    ``length`` is that of the shorter of the two words.
    """
    letters = F.array_sort(F.split(word, ""))
    part = lambda p: F.array_join(F.filter(letters, lambda c: F.pmod(F.ascii(c), F.lit(PARTS)) == p), "")
    half = F.floor(length / 2).cast("int")
    halves = F.substring(word, F.lit(1), half), F.substring(word, F.char_length(word) - half + 1, half)
    return [F.xxhash64(F.lit(f"{changed_parts} {side} {kept}"), length, text, *map(part, kept))
            for kept in combinations(range(PARTS), PARTS - changed_parts) for side, text in enumerate(halves)]


def near_words(counts: DataFrame) -> DataFrame:
    """a, n_a, b and n_b for all pairs of words (columns word, n) that are one edit apart, once each."""
    length = F.char_length("word")
    word = F.col("word")
    side = lambda name, keys: counts.select(F.explode(F.array(*keys)).alias("signature"), word.alias(name), F.col("n").alias(f"n_{name}"))
    one_edit = F.levenshtein("a", "b", 1) == 1
    replaced = signatures(word, length, 2)
    same_length = side("a", replaced).join(side("b", replaced), "signature").where((F.col("a") < F.col("b")) & one_edit)
    # A longer word is looked up as if it had lost a letter.
    one_longer = side("a", signatures(word, length, 1)).join(side("b", signatures(word, length - 1, 1)), "signature").where(one_edit)
    return same_length.union(one_longer).select("a", "n_a", "b", "n_b").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root, where following ``form`` from each word ends; every round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, times_commoner: int = 2) -> DataFrame:
    """Every frequent word with its near words and the form it is a variant of.

    ``words`` has the columns word and n (how often it occurs); rows of one word
    add up, and null words are left out.  Columns: word, n, n_near (how many
    words are one inserted, deleted or replaced character away), form (the
    commonest of them, the first in code-point order of several, if it is at
    least ``times_commoner`` times as common), form_n, and root, the last form
    reached from the word by going from form to form.  A word without a form is
    its own root.
    """
    checkpoint_dir(words.sparkSession)
    frequent = F.char_length("word") >= least_letters
    counts = words.where(frequent).groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= least_count).checkpoint()
    both_ways = F.inline(F.array(*[F.struct(F.col(x).alias("word"), F.col(f"n_{y}").alias("near_n"), F.col(y).alias("near")) for x, y in ("ab", "ba")]))
    near = (near_words(counts).select(both_ways).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    commoner = -F.col("best.rank") >= times_commoner * F.col("n")
    named = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(commoner, F.col("best.near")).alias("form"),
        F.when(commoner, -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = follow_forms(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
