"""Helpers the corpus operators share: the documents table, the byte-level
word split, and per-text measurements over Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

LOWER_ASCII = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

# Words are runs of anything but space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``WORD_PATTERN`` (bytes split on exactly these six characters); none for null."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """``words`` with A-Z in lower case."""
    return text.encode().translate(LOWER_ASCII).split() if text else []


def word_count(text) -> F.Column:
    """Number of ``WORD_PATTERN`` words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def sample_share(id_column="doc_id", parts: int = 4) -> F.Column:
    """A stable number from 0 to ``parts`` - 1 for each row: CRC-32 of the id as text; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % parts


def driver_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of rows the driver holds, as a local relation: Spark knows its size and broadcasts it only if small."""
    fields = to_arrow_schema(T.StructType.fromDDL(schema))
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return spark.createDataFrame(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)], schema=fields))


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def measure_texts(rows: DataFrame, measure: Callable[[str | None], tuple], schema: str, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus the columns of the DDL ``schema`` that ``measure`` returns for each text.

    Rows stay where they are (no shuffle) and are handled a few hundred at a
    time, so little more than an Arrow batch is ever in memory.  ``keep``
    columns pass through unchanged, nulls and repeated rows included.
    """
    added = T.StructType.fromDDL(schema)
    arrow_types = list(to_arrow_schema(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            kept = batch.columns[:-1]
            measured = [measure(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            columns = zip(*measured, strict=True) if measured else [[] for _ in arrow_types]
            made = [pa.array(c, type=f.type) for c, f in zip(columns, arrow_types, strict=True)]
            yield pa.RecordBatch.from_arrays([*kept, *made], names=[*keep, *added.names])

    chosen = rows.select(*keep, F.col(text).alias("measured_text"))
    return chosen.mapInArrow(run, T.StructType([*(chosen.schema[c] for c in keep), *added.fields]))
