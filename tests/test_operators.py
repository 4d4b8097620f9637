"""Operators against straightforward (single-partition or driver-side)
versions of the same computation on small made-up data with ties, NULLs and
a dominant key."""

import os
import random
import tempfile

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.changes import delete_where, latest_version, publish_version, update_where
from ledgerline.operators.prefix import sliced_running_sum
from ledgerline.operators.profile import exact_quantiles, table_profile
from ledgerline.operators.ranking import global_ntile, global_positions, global_rank
from ledgerline.plans.arrays import embedding_array_stats
from ledgerline.plans.exports import csv_json_export
from ledgerline.plans.staff_report import staff_report
from ledgerline.sources import files


def _values(spark, n=2000, seed=7):
    rnd = random.Random(seed)
    rows = [(i, float(rnd.choice([0, 5, 5, 10, 20, 20, 20, 33.5])) if rnd.random() > 0.02 else None)
            for i in range(n)]
    return spark.createDataFrame(rows, "k long, v double").repartition(7)


def test_global_positions_are_a_permutation(spark):
    df = _values(spark)
    pos = global_positions(df, [F.col("v").desc_nulls_last(), F.col("k").asc()])
    got = [r.k for r in pos.orderBy("position").collect()]
    want = [r.k for r in df.orderBy(F.col("v").desc_nulls_last(), "k").collect()]
    assert got == want
    assert pos.agg(F.min("position"), F.max("position")).first() == (1, 2000)


def test_global_rank_matches_window_rank(spark):
    df = _values(spark)
    got = {r.k: r["rank"] for r in global_rank(df, "v", "k").collect()}
    w = Window.orderBy(F.col("v").desc_nulls_last())
    want = {r.k: r.r for r in df.select("k", F.rank().over(w).alias("r")).collect()}
    assert got == want


def test_global_ntile_matches_window_ntile(spark):
    for n_rows in (2000, 7, 3, 1):
        df = _values(spark, n_rows)
        order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
        got = {r.k: r.tile for r in global_ntile(df, order, 3).collect()}
        want = {r.k: r.t for r in df.select("k", F.ntile(3).over(Window.orderBy(*order)).alias("t")).collect()}
        assert got == want


def test_sliced_running_sum_matches_plain_window(spark):
    rnd = random.Random(3)
    # One dominant key, NULL amounts, several rows per second.
    rows = [(1 if rnd.random() < 0.6 else rnd.randint(2, 5), i, f"2024-01-{rnd.randint(1, 9):02d} 10:00:0{rnd.randint(0, 3)}",
             None if rnd.random() < 0.1 else round(rnd.uniform(-50, 100), 2)) for i in range(800)]
    df = (spark.createDataFrame(rows, "key long, id long, t string, amount double")
          .withColumn("t", F.to_timestamp("t")))
    got = sliced_running_sum(df, ["key"], ["t", "id"], "amount", F.to_date("t"), "run")
    w = Window.partitionBy("key").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("want", F.sum(F.col("amount").cast("decimal(38,10)")).over(w).cast("double"))
    joined = got.join(want.select("id", "want"), "id").collect()
    assert len(joined) == 800
    assert all((r.run is None and r.want is None) or abs(r.run - r.want) < 1e-9 for r in joined)


def test_table_profile_matches_numpy(spark):
    rnd = random.Random(5)
    vals = [None if rnd.random() < 0.1 else rnd.uniform(0, 100) for _ in range(501)]
    df = spark.createDataFrame([(v, 1) for v in vals], "x double, c int")
    r = {x.column_name: x for x in table_profile(df, ["x", "c"]).collect()}
    xs = np.array([v for v in vals if v is not None])
    assert r["x"].rows == 501 and r["x"].non_null == len(xs)
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert abs(r["x"][col] - np.quantile(xs, q)) < 1e-9
    assert abs(r["x"].stddev - xs.std(ddof=1)) < 1e-9 and r["c"].p50 == 1.0


def test_update_and_delete_keep_rows_on_null_predicate(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id long, v long")
    up = {r.id: r.v for r in update_where(df, F.col("v") > 15, {"v": F.lit(0).cast("long")}).collect()}
    assert up == {1: 10, 2: None, 3: 0}
    assert sorted(r.id for r in delete_where(df, F.col("v") > 15).collect()) == [1, 2]


def test_publish_version_keeps_old_readers(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    v1 = publish_version(spark.createDataFrame([(1,)], "id long"), "things", root)
    v2 = publish_version(spark.createDataFrame([(1,), (2,)], "id long"), "things", root)
    assert v1.count() == 1 and v2.count() == 2 and spark.table("things").count() == 2


def test_csv_by_header_and_json_array(spark):
    d = tempfile.mkdtemp(prefix="files-")
    # Made-up CSV with reordered columns, one missing and a junk number.
    with open(os.path.join(d, "orders.csv"), "w") as fh:
        fh.write("quantity,order_id\n2,1\nx,2\n")
    schema = "order_id long, quantity long, unit_price double"
    from pyspark.sql.types import _parse_datatype_string
    got = files.read_csv(spark, os.path.join(d, "orders.csv"), _parse_datatype_string(schema)).orderBy("order_id")
    assert [tuple(r) for r in got.collect()] == [(1, 2, None), (2, None, None)]
    # Made-up file holding one JSON array of records.
    with open(os.path.join(d, "products.json"), "w") as fh:
        fh.write('[{"product_id": "P1", "category": "Tools"}, {"product_id": "P2", "category": null}]')
    js = files.read_json_records(spark, os.path.join(d, "products.json"), multiline=True)
    assert sorted(r.product_id for r in js.collect()) == ["P1", "P2"]


def test_plain_text_staging(spark):
    df = spark.createDataFrame([(1, 28.99, None), (2, 1e7, 3)], "a long, b double, c long")
    got = [tuple(r) for r in files.as_plain_text(df).orderBy("a").collect()]
    assert got == [("1", "28.99", None), ("2", "10000000.0", "3")]


def test_plain_text_keeps_every_digit(spark):
    values = [1e25, 1e-20, -1.234e-7, 1.23456789012e9, 12345678.9, 0.1, -3e8]
    rows = files.as_plain_text(spark.createDataFrame([(v,) for v in values], "v double")).collect()
    assert all("E" not in r.v for r in rows) and [float(r.v) for r in rows] == values
    assert rows[0].v == "1" + "0" * 25 + ".0" and rows[1].v == "0." + "0" * 19 + "1"


def test_csv_round_trip_keeps_any_text(spark):
    # Made-up texts with everything that CSV treats specially.
    texts = ["two\nlines", 'a "quote", and comma', "back\\slash", "", None, "  padded ", "tab\t", "\\N", "NULL"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    files.write_csv(df, path)
    assert [r.t for r in files.read_csv(spark, path, df.schema).orderBy("id").collect()] == texts


def test_export_counts_what_was_written(spark):
    df = spark.createDataFrame([(1, "a\nb"), (2, ""), (3, None)], "id long, t string")
    got = {r.format: (r.rows_written, r.rows_read) for r in csv_json_export(df, tempfile.mkdtemp(prefix="export-")).collect()}
    assert got == {"csv": (3, 3), "json": (3, 3)}


def test_latest_version_needs_no_session_view(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    for n in (1, 2, 3):
        publish_version(spark.range(n), "numbers", root)
    other = spark.newSession()
    assert latest_version(other, "numbers", root).count() == 3


def test_profile_counts_a_common_value_once(spark):
    df = spark.createDataFrame([(5.0,)] * 97 + [(1.0,), (9.0,), (None,)], "x double")
    r = table_profile(df, ["x"]).first()
    assert (r.rows, r.non_null, r.min, r.p25, r.p50, r.p75, r.max) == (100, 99, 1.0, 5.0, 5.0, 5.0, 9.0)


def test_quantiles_of_uneven_values(spark):
    rnd = random.Random(6)
    columns = {
        "tail": [rnd.paretovariate(0.3) for _ in range(700)], "far": [1e300, -1e300, *[rnd.gauss(0, 1e-3) for _ in range(400)]],
        "widest": [-1.7e308, 1.7e308, 1.0, 2.0], "tiny": [0.0, 5e-324, 1e-323, -0.0], "one": [7.0], "cents": [rnd.randrange(900) / 100 for _ in range(999)],
        "open": [float("nan"), float("inf"), float("-inf"), 1.0, 2.0, 3.0, 4.0], "empty": [None, None]}
    melted = spark.createDataFrame([(name, v) for name, values in columns.items() for v in values], "column_name string, v double")
    got = {r.column_name: r for r in exact_quantiles(melted, (0.0, 0.1, 0.5, 0.75), parts=10).collect()}
    assert set(got) == set(columns) - {"empty"}
    for name, row in got.items():
        ordered = sorted(columns[name], key=lambda v: (v != v, v))
        for q, found in zip((0.0, 0.1, 0.5, 0.75), row[1:], strict=True):
            place = q * (len(ordered) - 1)
            low, high = ordered[int(place)], ordered[min(int(place) + 1, len(ordered) - 1)]
            want = low + (place - int(place)) * (high - low)
            assert found == want or (found != found and want != want), (name, q)
    assert exact_quantiles(melted.limit(0)).count() == 0


def test_embedding_stats_of_odd_arrays(spark):
    df = spark.createDataFrame([(1, [1.0, -2.0, None, 1.0, 5.0]), (2, []), (3, None)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in embedding_array_stats(df).collect()}
    assert got[1].top_slice == [-2.0, None, 1.0] and got[1].distinct_values == 3 and got[1].total == 5.0
    assert got[2].dims == 0 and got[2].positive_count == 0 and got[2].top_slice is None and got[2].total is None
    assert got[3].dims is None and got[3].top_slice is None


def test_staff_report(spark):
    staff = spark.createDataFrame([(1, 1, "Ghent", 25, 100), (2, 1, "Bruges", 31, 300), (3, 9, "Ghent", None, None)],
                                  "employee_id long, department_id int, city string, age int, salary long")
    got = {(r.grouping, r.value): r for r in staff_report(staff, spark.createDataFrame([(1, "Sales")], "department_id int, department_name string")).collect()}
    assert got["company", None].headcount == 3 and got["company", None].average_salary == 200
    assert got["department", "Sales"].highest_salary == 300 and got["department", None].headcount == 1
    assert got["city", "Ghent"].lowest_salary == 100 and got["age_band", "30-39"].headcount == 1
    assert len(got) == 1 + 2 + 2 + 3
