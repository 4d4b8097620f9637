"""Streams over landing files: results equal the batch queries, a restart
after some files neither loses nor repeats rows, and late events count."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from ledgerline.jobs import clickstream as batch_jobs
from ledgerline.plans.clickstream import clickstream_session_kpis, top_pages
from ledgerline.sources.tables import SOURCE_FILE, with_position
from ledgerline.streaming import clickstream as st
from ledgerline.streaming.batches import add_changes, read_totals


def _land(spark, rows, landing):
    # Made-up raw events, delivered as one landing file per call.
    df = spark.createDataFrame(rows, "event_id string, customer_id string, event_type string, page_url string, "
                                     "event_timestamp string, device_type string")
    df.coalesce(1).write.mode("append").parquet(landing)


BATCH_1 = [("1", "7", "Page View", "/home", "2024-03-01T10:00:00Z", "Mobile"),
           ("2", "7", "clik", "/cart", "2024-03-01 10:20:00", None),
           ("3", None, "search", "/", "2024-03-01T10:21:00Z", "desktop"),
           ("4", "8", "purchase", None, "2024-03-01T11:00:00Z", "tablet"),
           ("5", "8", "purchase", "/p/1", "31/02/2024 10:00", "tablet")]
BATCH_2 = [("6", "7", "checkout", "/checkout", "2024-03-04T09:00:00Z", "mobile"),
           ("7", "9", "click", "", "04/03/2024 09:10", " mobile"),
           ("6", "7", "checkout", "/checkout", "2024-03-04T09:00:00Z", "mobile")]
# Two and a half days late: bridges the two sessions of customer 7 on 1 March.
LATE = [("8", "7", "click", "/x", "2024-03-01T10:40:00Z", "mobile"),
        ("9", "7", "click", "/y", "2024-03-01T10:50:00Z", "mobile")]


def test_event_keys_stay_the_same_where_the_landing_folder_moves(spark):
    keys = []
    root = tempfile.mkdtemp(prefix="stream-")
    first, second = os.path.join(root, "landing"), os.path.join(root, "deeper", "copy of it")
    _land(spark, BATCH_1, first)
    _land(spark, BATCH_1, first)
    shutil.copytree(first, second)
    for landing in (first, second):
        layout = st.StreamLayout(landing + "-out")
        st.run_to_end(st.start_ingest(spark, landing, layout))
        keys.append({r.event_key for r in st.ingested_clean(spark, layout).collect()})
    assert keys[0] == keys[1] and len(keys[0]) == 6


def test_the_place_of_a_row_is_found_without_patterns(spark, tmp_path):
    table = f"{tmp_path}/a table"
    for part in ("x", "z/day=1/y"):
        spark.range(3).coalesce(1).write.parquet(f"{table}/{part}")
    for folder in (table, f"{table}/", table.replace("/a table", "//a table"), f"file:{table}", f"file://{table}"):
        for part, steps in (("x", 2), ("z/day=1/y", 4)):
            placed = with_position(spark.read.parquet(f"{table}/{part}"), folder)
            found = {r.source_file for r in placed.collect()}
            assert len(found) == 1 and all(f.startswith(f"{part}/part-") and len(f.split("/")) == steps for f in found)
            plan = placed._jdf.queryExecution().toString()
            assert SOURCE_FILE in plan and "regexp_replace" not in plan and "split(" not in plan
    file, = glob.glob(f"{table}/x/*.parquet")
    assert {r.source_file for r in with_position(spark.read.parquet(file), file).collect()} == {""}


def test_totals_stay_right_while_old_changes_are_replaced(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="stream-"), "totals")
    changes = [[("a", 1), ("b", 2)], [("a", 10)], [], [("c", 5), (None, 1)], [("a", -3)], [("b", 4)], [("a", 100)]]
    want = {}
    for batch_id, rows in enumerate(changes):
        for _ in range(2):  # each batch is repeated once, as after a failure
            add_changes(spark.createDataFrame(rows, "page string, views long"), path, "page", batch_id, every=2)
        for page, views in rows:
            want[page] = want.get(page, 0) + views
        assert {r.page: r.views for r in read_totals(spark, path, "page").collect()} == want
    assert len([d for d in os.listdir(f"{path}/changes") if "=" in d]) <= 4


def test_stream_over_table_files_equals_batch(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, layout = os.path.join(root, "landing"), st.StreamLayout(os.path.join(root, "out"))
    raw = spark.read.parquet(f"{small_dir}/clickstream.parquet")
    idx = raw.select("*", F.col("_metadata.row_index").alias("_i"))
    n = raw.count()
    for k in range(3):
        idx.where((F.col("_i") >= k * n // 3) & (F.col("_i") < (k + 1) * n // 3)).drop("_i") \
            .coalesce(1).write.mode("append").parquet(landing)
    st.run_to_end(st.start_session_kpis(spark, landing, layout, max_files_per_trigger=1))
    want = batch_jobs.session_kpis(spark, small_dir).first().asDict()
    assert st.streamed_session_kpis(spark, layout).first().asDict() == want


# Made-up events far behind the newest event time: they bridge two sessions of
# customer 7 that closed long before, and start a new session for customer 8.
VERY_LATE = [("20", "7", "click", "/a", "2024-01-10T10:00:00Z", "mobile"),
             ("21", "7", "click", "/b", "2024-01-10T10:25:00Z", "mobile"),
             ("22", "7", "click", "/c", "2024-01-10T10:50:00Z", "mobile"),
             ("23", "8", "click", "/d", "2023-12-01T08:00:00Z", "mobile")]
EARLY = [("30", "7", "click", "/a", "2024-01-10T10:00:00Z", "mobile"),
         ("31", "7", "click", "/c", "2024-01-10T10:50:00Z", "mobile"),
         ("32", "7", "click", "/x", "2024-03-20T10:00:00Z", "mobile")]


def test_a_very_late_batch_is_worked_out_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, layout = os.path.join(root, "landing"), st.StreamLayout(os.path.join(root, "out"))
    for rows in (EARLY, BATCH_1, VERY_LATE):
        _land(spark, rows, landing)
        query = st.start_session_kpis(spark, landing, layout, lateness_seconds=86400)
        st.run_to_end(query)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    ran = [s for s in map(tracker.getStageInfo, stages) if s and s.numCompletedTasks]
    assert 0 < len(ran) <= 30
