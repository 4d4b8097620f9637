"""Changes between versions, bucketed tables, archives, windows over whole tables and totals that take in deliveries,
on small made-up tables."""

import datetime as dt
import random
import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.archive import search_archive, write_archive
from ledgerline.operators.changes import changed_rows, publish_bucketed
from ledgerline.operators.ranking import windows_over_table
from ledgerline.plans.customer_totals import add_delivery, customer_totals
from ledgerline.plans.franchise import customer_analytics

STAFF = "id long, name string, city string"


def test_changes_turn_the_old_version_into_the_new_one(spark):
    old = [(i, f"n{i}", None if i % 5 else "Ghent") for i in range(300)]
    new = [(i, n + " " * (i % 50 == 0), "" if i == 7 else c) for i, n, c in old if i % 90] + [(900, None, None)]
    frames = [spark.createDataFrame(rows, STAFF) for rows in (old, new)]
    changes = {r.id: r for r in changed_rows(*frames, "id").collect()}
    assert {i: (r.change, r.changed_columns) for i, r in changes.items()} == {
        **{i: ("removed", None) for i in (0, 90, 180, 270)}, **{i: ("changed", ["name"]) for i in (50, 100, 150, 200, 250)},
        7: ("changed", ["city"]), 900: ("added", None)}
    applied = {i: (i, n, c) for i, n, c in old} | {i: (i, r.name, r.city) for i, r in changes.items()}
    assert sorted(v for i, v in applied.items() if i not in changes or changes[i].change != "removed") == sorted(new)
    assert changed_rows(frames[1], frames[1], "id").count() == 0


def test_bucketed_tables_join_without_a_shuffle(spark):
    root, limit = tempfile.mkdtemp(prefix="buckets-"), "spark.sql.autoBroadcastJoinThreshold"
    people = spark.range(500).select(F.col("id").alias("customer_id"), F.concat(F.lit("n"), "id").alias("name"))
    orders = spark.range(300).select((F.col("id") * 3).alias("customer_id"), (F.col("id") % 7).alias("orders"))
    a, b = (publish_bucketed(df, name, "customer_id", 4, root) for df, name in ((people, "people_by_id"), (orders, "orders_by_id")))
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    joined = a.join(b, "customer_id", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    got = Counter(map(tuple, joined.collect()))
    spark.conf.set(limit, before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert got == Counter((i, f"n{i}", i // 3 % 7 if i % 3 == 0 and i < 900 else None) for i in range(500))
    assert publish_bucketed(people.limit(3), "people_by_id", "customer_id", 4, root).count() == 3


def test_searches_read_a_small_part_of_an_archive(spark):
    rng, start = random.Random(6), dt.datetime(2025, 1, 1)
    rows = [(rng.choice([1, 1, 1, *range(2, 60), None]), start + dt.timedelta(minutes=rng.randrange(500_000)), i) for i in range(20_000)] + [(5, None, -1)] * 3
    path = tempfile.mkdtemp(prefix="archive-") + "/t"
    write_archive(spark.createDataFrame(rows, "zone int, at timestamp, n long"), path, ("zone", "at"))
    assert Counter(map(tuple, spark.read.parquet(f"{path}/rows").collect())) == Counter(rows)
    blocks = spark.read.parquet(f"{path}/blocks").count()
    week = (start + dt.timedelta(days=70), start + dt.timedelta(days=77))
    for ranges, most in (({"zone": (40, 41)}, 0.35), ({"at": week}, 0.35), ({"zone": (40, 41), "at": week}, 0.1)):
        found, read = search_archive(spark, path, ranges)
        zone, at = ranges.get("zone", (0, 99)), ranges.get("at", (start, dt.datetime(2030, 1, 1)))
        want = [r for r in rows if (r[0] is not None or "zone" not in ranges) and zone[0] <= (r[0] or 0) < zone[1] and r[1] and at[0] <= r[1] < at[1]]
        want = want if "at" in ranges else want + [r for r in rows if r[1] is None and zone[0] <= r[0] < zone[1]]
        assert Counter(map(tuple, found.collect())) == Counter(want) and 0 < read <= most * blocks
    nothing, read = search_archive(spark, path, {"zone": (900, 901)})
    assert nothing.count() == read == 0


def test_windows_over_a_whole_table(spark):
    rng = random.Random(9)
    df = spark.createDataFrame([(i, rng.choice([None, 1.0, 2.5, 7.0])) for i in range(1000)], "k long, v double").repartition(5)
    order = [F.col("v").asc_nulls_last(), F.col("k")]
    columns = {"before": lambda w: F.lag("v", 3).over(w), "mean": lambda w: F.round(F.avg("v").over(w.rowsBetween(-3, 0)), 6),
               "rows": lambda w: F.count(F.lit(1)).over(w.rowsBetween(-3, 0))}
    want = df.withColumns({n: c(Window.orderBy(*order)) for n, c in columns.items()})
    for slice_rows in (3, 10, 5000):
        got = windows_over_table(df, order, columns, rows_before=3, slice_rows=slice_rows)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()), key=lambda r: r[0])


def test_totals_with_deliveries_added_equal_a_full_build(spark):
    rng, root = random.Random(1), tempfile.mkdtemp(prefix="totals-")
    amounts = [None, float("nan"), 0.1, 0.2, -5.55, 19.99]
    rows = [(rng.choice([None, *range(9)]), rng.choice(amounts), dt.datetime(2024, rng.randint(1, 12), 5) if rng.random() > 0.1 else None) for _ in range(400)]
    table = spark.createDataFrame(rows + [(99, None, None)], "customer_id long, total_price double, date_time timestamp")
    parts = {"a": table.where("month(date_time) < 5"), "b": table.where("month(date_time) >= 5"), "c": table.where("date_time IS NULL")}
    assert [add_delivery(df, name, root) for name, df in (*parts.items(), *parts.items())] == [True] * 3 + [False] * 3
    got = {r.customer_id: r for r in customer_totals(spark, root).collect()}
    want = customer_analytics(table).collect()
    assert len(want) == len(got)
    for r in want:
        g = got[r.customer_id]
        assert (g.total_sales, g.total_orders) == (r.total_sales, r.total_orders)
        assert g.mean_sales == r.mean_sales or abs(g.mean_sales - r.mean_sales) < 1e-9
        months = [d for c, _, d in rows if c == r.customer_id and d]
        assert g.last_month == (max(months).date().replace(day=1) if months else None)
