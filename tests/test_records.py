"""Large CSV and JSON files read by many tasks, against Spark's own readers, which give each file to one task."""

import json
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import files
from ledgerline.sources.records import CSV_LINES, read_json_array, read_records


@pytest.fixture(params=[64, 2000])
def small_blocks(spark, request):
    """Made-up files are short, so they are cut into blocks of a few bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], request.param)
    spark.conf.set(names[1], "0")
    yield request.param
    for n, value in before.items():
        spark.conf.set(n, value)


def _rows(n=300):
    """Made-up records with line breaks, quotes, braces, backslashes, empty and missing texts."""
    rng = random.Random(8)
    parts = ["a", "é", "\n", "\n\n", '"', '""', ",", "\\", '\\"', "{", "}", "},{", "[", " ", "\r\n", "null", "long text " * 9]
    text = lambda: rng.choice([None, "", *["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(6)]])
    return [(i, text(), text(), rng.choice([None, 1.5, -2e9])) for i in range(n)]


SCHEMA = "id long, `first text` string, b string, v double"


def test_csv_with_line_breaks_equals_the_reader_of_whole_files(spark, small_blocks):
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    df = spark.createDataFrame(_rows(), SCHEMA)
    files.write_csv(df.coalesce(1), path)
    got = files.read_csv(spark, path, df.schema)
    assert Counter(map(tuple, got.collect())) == Counter(_rows())
    whole = spark.read.options(**files.CSV_TEXT, multiLine=True, nullValue=files.CSV_NULL).csv(path)
    assert Counter(map(tuple, got.select([F.col(f"`{c}`").cast("string") for c in got.columns]).collect())) == Counter(
        map(tuple, whole.withColumn("v", F.col("v").cast("double").cast("string")).collect()))
    tasks = read_records(spark, path, CSV_LINES).where("record != ''").select(F.spark_partition_id()).distinct().count()
    assert tasks > 3


def test_csv_files_with_a_header_over_two_lines(spark, small_blocks):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name in "ab":
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write('"a long made-up name\nthat goes on for more than sixty-four characters\nin the header",n\n' + f'"x\ny{name}",1\n\nplain,2\n')
    column = "a long made-up name\nthat goes on for more than sixty-four characters\nin the header"
    schema = spark.createDataFrame([], "n int").schema.add(column, "string")
    assert sorted(map(tuple, files.read_csv(spark, folder, schema).collect())) == [(1, "x\nya"), (1, "x\nyb"), (2, "plain"), (2, "plain")]


@pytest.mark.parametrize("layout", [{}, {"indent": 2}, {"ensure_ascii": False, "separators": (",", ":")}])
def test_json_arrays_in_any_layout(spark, small_blocks, layout):
    folder = tempfile.mkdtemp(prefix="json-")
    records = [{"id": i, "a": a, "b": {"c": b, "d": [{"e": v}, {}]}} for i, a, b, v in _rows(120)]
    for n, part in enumerate((records[:100], records[100:], [])):
        with open(os.path.join(folder, f"{n}.json"), "w", encoding="utf-8") as f:
            json.dump(part, f, **layout)
    schema = "id long, a string, b struct<c:string,d:array<struct<e:double>>>, absent int"
    got = [(r.id, r.a, r.b.c, r.b.d[0].e, r.absent) for r in read_json_array(spark, folder, schema).collect()]
    assert Counter(got) == Counter((*r, None) for r in _rows(120))
