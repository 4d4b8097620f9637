"""File scans and sinks, the string-typed staging copy, and footprints.

Scans take an explicit schema where the layout is known; header-based CSV
binds columns by name and a missing column comes back as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.records import CSV_LINES, read_records

# A CSV field that holds text keeps line breaks, quotes (doubled) and backslashes. An empty field is NULL and a quoted
# empty one is empty text; the reader's mark for NULL is a control character that no text file holds.
CSV_TEXT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}
CSV_NULL = "\x01"
CSV_FIELDS = {k: str(v).lower() if isinstance(v, bool) else v for k, v in CSV_TEXT.items() if k != "header"} | {
    "nullValue": CSV_NULL, "maxCharsPerColumn": "-1"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """CSV with a header.  With a schema, columns are matched by header name
    (an absent column is NULL), ``null_tokens`` become NULL and values are
    converted with ``try_cast`` (junk -> NULL); a large file is read by many
    tasks, line breaks in fields or not.  Without a schema, types are inferred,
    which suits exploration only."""
    if schema is None:
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    header = spark.read.options(**CSV_TEXT, multiLine=True, nullValue=CSV_NULL).csv(path).schema
    fields = F.from_csv("record", header.toDDL(), CSV_FIELDS)
    raw = read_records(spark, path, CSV_LINES).where("record != ''").select(fields.alias("r")).select("r.*")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in raw.columns else F.lit(None).cast("string")
        if null_tokens:
            c = F.when(~c.isin(*null_tokens), c)
        cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      multiline: bool = False) -> DataFrame:
    """JSON records: JSON Lines by default, or files each holding one array."""
    r = spark.read.option("multiLine", multiline)
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, overwriting.  Values keep their surrounding white
    space (Spark's writer trims it unless told not to); NULL is an empty field
    and the empty string a quoted one, so both survive a read."""
    df.write.mode("overwrite").options(**CSV_TEXT).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row, NULL fields written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def without_exponent(s: Column) -> Column:
    """``d.dddE±n`` written out in full, digit for digit."""
    sign = F.when(s.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.split_part(s, F.lit("E"), F.lit(1)), r"\.0$", ""), r"[-.]", "")
    shift = F.split_part(s, F.lit("E"), F.lit(2)).cast("int")
    whole = F.greatest(shift + 1, F.length(digits))
    large = F.concat(F.substring(F.rpad(digits, whole, "0"), F.lit(1), shift + 1), F.lit("."),
                     F.coalesce(F.nullif(F.substring(digits, shift + 2, F.length(digits)), F.lit("")), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    return F.concat(sign, F.when(shift >= 0, large).otherwise(small))


def as_plain_text(df: DataFrame) -> DataFrame:
    """Every column as text: integers as digits, doubles in plain decimal
    form with all their digits (no exponent), NULL kept."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        if dtype in ("double", "float"):
            s = c.cast("string")
            cols.append(F.when(s.contains("E"), without_exponent(s)).otherwise(s).alias(name))
        else:
            cols.append(c.cast("string").alias(name))
    return df.select(*cols)


def data_file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Total size of the data files under ``path`` (names not starting with
    '_' or '.'), read as binary-file metadata by the executors."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "length"))
    name = F.element_at(F.split("path", "/"), -1)
    return (files.where(~name.startswith("_") & ~name.startswith("."))
            .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes")))
