"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and
works on all documents the step before it kept; all but the last return the
columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_duplicates import drop_exact_duplicates
from ledgerline.llm.language_profiles import identify_languages, learn_profiles
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.sequence_packing import pack_sequences
from ledgerline.llm.source_mix import mix_sources, repeat_documents
from ledgerline.llm.texts import read_documents
from ledgerline.session import workspace

# A text farther than this from every language's profile (0 to 1) is in none of them.
FARTHEST = 0.85


def quoted(docs: DataFrame) -> list[str]:
    """The column names, safe to select whatever characters they hold."""
    return [f"`{c}`" for c in docs.columns]


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts without letters or in no known language, and fills in missing languages.

    A corpus without any labelled text has no known languages; then every text
    with a letter stays.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The row travels in one column, whatever its own columns are called.
    found = identify_languages(docs.select("text", F.struct(*quoted(docs)).alias("document")), profiles, keep=("document",))
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return (found.where((F.col("lang_pred") != "und") & (F.col("distance") <= FARTHEST))
            .select(*[lang if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns]))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents so often, or so rarely, that each source has its target share."""
    rows = docs.select("doc_id", "text", "source", F.struct(*quoted(docs)).alias("document"))
    return repeat_documents(mix_sources(rows)).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their sequence and offset."""
    return pack_sequences(docs)


STAGES = [
    ("language", known_languages),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table.

    Each stage's rows are written below the session's workspace and read again,
    so a lost executor never costs more than the current stage.  The folders
    stay there for inspection; remove them when they are no longer needed.
    """
    folder = workspace(spark, "corpus", uuid.uuid4().hex)
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
