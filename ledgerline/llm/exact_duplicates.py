"""Exact duplicates: group texts by a 128-bit content hash, compare the texts
inside each group byte for byte, and keep one row of each text.

Only built-in Spark functions run here.  Grouping by (hash, text) compares the
bytes and collapses the copies a task holds before anything is shuffled, so a
text with very many copies sends one row per task.  The way back from texts to
documents joins on two hashes only; adaptive execution splits the partition of
a text that a large share of the documents holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP = {"smallest": F.min, "largest": F.max}


def distinct_texts(docs: DataFrame, keep: str = "smallest", content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per distinct text: content, text, group_size and keep_id, the ``keep`` doc_id ("smallest", "largest").

    Null texts count as empty ones.  Null ids lose against any other id.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy(content_hash(F.col("text")).alias("content"), "text")
            .agg(F.count("*").alias("group_size"), KEEP[keep]("doc_id").alias("keep_id")))


def exact_duplicates(docs: DataFrame, keep: str = "smallest",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every document with the row that stays for its text.

    Columns: doc_id, keep_id, group_size, kept (doc_id is keep_id), text_sha256.
    Rows that repeat a kept id and its text are all marked kept; a text whose
    ids are all null keeps them all.  Documents find their text by content
    hash and SHA-256 together; that this pair names one text only is checked
    against the compared texts, and the query fails rather than merge two.
    """
    sha = F.sha2("text", 256).alias("text_sha256")
    one_text = F.assert_true(F.count("*") == 1, F.lit("two different texts share both hashes"))
    groups = (distinct_texts(docs, keep, content_hash).select("content", sha, "group_size", "keep_id")
              .groupBy("content", "text_sha256")
              .agg(F.first("group_size").alias("group_size"), F.first("keep_id").alias("keep_id"),
                   one_text.alias("checked"))
              .where(F.col("checked").isNull()).drop("checked"))
    members = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .select("doc_id", content_hash(F.col("text")).alias("content"), sha))
    return (members.join(groups, ["content", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents with exactly one whole row for each distinct text, all columns kept as they are.

    Of rows that share text and id, one stays.  Null and empty texts are one text.
    """
    text = F.coalesce("text", F.lit(""))
    order = F.struct(F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull(), F.col("doc_id"))
    pick = F.max_by if keep == "largest" else F.min_by
    others = F.struct(F.col("text").isNull().alias("no_text"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(F.md5(text).alias("content_of_row"), text.alias("text_of_row"), others.alias("row"),
                       order.alias("order_of_row"))
    kept = rows.groupBy("content_of_row", "text_of_row").agg(pick("row", "order_of_row").alias("row"))
    back = {"text": F.when(~F.col("row.no_text"), F.col("text_of_row"))}
    return kept.select(*[back.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
