"""Exports with read-back verification and storage footprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.sources.files import data_file_bytes, read_csv, read_json_records, write_csv, write_json


def csv_json_export(table: DataFrame, folder: str) -> DataFrame:
    """Write ``table`` as CSV with a header and as JSON Lines (nulls kept),
    both overwriting, and read each back with the table's schema.  Returns
    the rows each writer was given and the rows read, per format."""
    spark = table.sparkSession
    schema = table.schema
    out = []
    for fmt in ("csv", "json"):
        path = f"{folder}/{fmt}"
        written = Observation()
        counted = table.observe(written, F.count(F.lit(1)).alias("rows"))
        if fmt == "csv":
            write_csv(counted, path)
            back = read_csv(spark, path, schema)
        else:
            write_json(counted, path)
            back = read_json_records(spark, path, schema)
        out.append(back.agg(F.count(F.lit(1)).cast("long").alias("rows_read")).select(
            F.lit(fmt).alias("format"), F.lit(written.get["rows"]).cast("long").alias("rows_written"), "rows_read"))
    return out[0].unionByName(out[1])


def format_footprint(table: DataFrame, folder: str) -> DataFrame:
    """Write ``table`` as CSV (header) and as Parquet, read both back, and
    report the rows read and the bytes of each format's data files."""
    spark = table.sparkSession
    parts = []
    for fmt in ("csv", "parquet"):
        path = f"{folder}/{fmt}"
        if fmt == "csv":
            write_csv(table, path)
            back = read_csv(spark, path, table.schema)
        else:
            table.write.mode("overwrite").parquet(path)
            back = spark.read.parquet(path)
        rows = back.agg(F.count(F.lit(1)).cast("long").alias("rows"))
        parts.append(rows.crossJoin(data_file_bytes(spark, path)).select(F.lit(fmt).alias("format"), "rows",
                                                                         "bytes"))
    return parts[0].unionByName(parts[1])
