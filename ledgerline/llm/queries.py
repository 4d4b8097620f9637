"""The corpus operators applied to the ``documents`` table, each as a function of (spark, tables_dir).

Models are learned from three quarters of the rows, chosen by a hash of the
id; ``held_out`` marks the others, on which the results can be judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    exact_duplicates,
    language_profiles,
    license_notices,
    near_duplicates,
    periodic_runs,
    preference_quality,
    range_shards,
    repeated_passages,
    secret_scan,
    sequence_packing,
    source_mix,
    token_quality,
)
from ledgerline.llm.texts import read_documents, sample_share, word_count
from ledgerline.session import checkpoint_dir

HELD_OUT = 2


def with_held_out(docs: DataFrame) -> DataFrame:
    return docs.withColumn("held_out", sample_share() == HELD_OUT)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted quality of every document, learned from the labels of the others."""
    checkpoint_dir(spark)
    measured = preference_quality.measure_features(with_held_out(read_documents(spark, tables_dir)), ("doc_id", "held_out")).checkpoint()
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    ranking = preference_quality.learn_ranking(measured.where("NOT held_out").join(labels, "doc_id"))
    return preference_quality.score_documents(measured, ranking)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score and distance of every document."""
    docs = with_held_out(read_documents(spark, tables_dir))
    profiles = language_profiles.learn_profiles(docs.where("NOT held_out"))
    return language_profiles.identify_languages(docs, profiles, keep=("doc_id", "held_out"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document."""
    return near_duplicates.near_duplicates(read_documents(spark, tables_dir))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-for-word and misspelt license notices of every document."""
    return license_notices.scan_licenses(read_documents(spark, tables_dir))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, keep_id (the newest document with the same text), group_size, kept and text_sha256."""
    return exact_duplicates.exact_duplicates(read_documents(spark, tables_dir), keep="largest")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2, 3 in turn takes, and its source's target."""
    size = word_count("text")
    mixed = source_mix.mix_sources(read_documents(spark, tables_dir))
    return mixed.select("doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    return secret_scan.scan_secrets(read_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token piece of every document lies in training sequences of 4096 tokens."""
    return sequence_packing.pack_sequences(read_documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes; copies of a text lie next to each other."""
    text = F.coalesce("text", F.lit(""))
    records = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        range_shards.content_key().alias("key"))
    return range_shards.range_shards(records, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, repetition, tokeniser fertility and the verdict for every document."""
    return token_quality.token_quality(read_documents(spark, tables_dir))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that also start earlier."""
    return repeated_passages.remove_repeats(read_documents(spark, tables_dir))


def document_runs(docs: DataFrame) -> DataFrame:
    """n_runs, the longest run (the first of several), and digests of all runs and of the collapsed text, for each of ``docs``."""
    order = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    return (periodic_runs.periodic_runs(docs).withColumn("longest", order["run"])
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
