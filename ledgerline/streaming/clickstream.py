"""Clickstream files as a stream: cleaning/quarantine, page views and
session KPIs.

All three use the file source (each new file is taken exactly once; the
source log in the checkpoint remembers which) and ``foreachBatch`` sinks that
write one partition per micro-batch id with dynamic partition overwrite.  A
batch that is replayed after a failure rewrites exactly its own partition,
so a restart neither loses nor repeats rows.

Session KPIs are kept exactly, also for events up to ``lateness`` late:

* each batch is cut into session fragments with the skew-safe batch
  ``sessionize``;
* fragments are merged with the *open* sessions of the same customers (those
  that a not-too-late event could still extend), stored in a state table of
  two versions: a batch reads the one before it and replaces the older one;
* the change in (sessions, one-event sessions, events) per customer is
  appended as a delta; the KPIs are the sums of all deltas;
* sessions that ended more than ``lateness + gap`` before the newest event
  time leave the open state for an append-only closed table, so the state
  read by every batch is bounded by the lateness horizon, not by history;
* an event older than that horizon is still counted exactly: only then are
  the closed sessions of its customer near its time looked up, merged, and
  marked with a tombstone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from ledgerline.functions.numeric import ratio_half_up
from ledgerline.operators.sessions import sessionize
from ledgerline.plans.shop_cleaning import (
    CLEAN_CLICKSTREAM_COLUMNS, REJECTED_CLICKSTREAM_COLUMNS, classify_clickstream, clean_clickstream,
)
from ledgerline.sources.tables import CLICKSTREAM_SCHEMA, with_position
from ledgerline.streaming.batches import add_changes, overwrite_batch, read_totals

MICROS = 1_000_000
DAY = 86400


@dataclass
class StreamLayout:
    """Output and checkpoint folders of the clickstream streams."""
    root: str

    @property
    def classified(self) -> str:
        return f"{self.root}/clickstream_classified"

    @property
    def page_view_counts(self) -> str:
        return f"{self.root}/page_view_counts"

    @property
    def open_sessions(self) -> str:
        return f"{self.root}/open_sessions"

    @property
    def session_deltas(self) -> str:
        return f"{self.root}/session_deltas"

    @property
    def closed_sessions(self) -> str:
        return f"{self.root}/closed_sessions"

    @property
    def closed_tombstones(self) -> str:
        return f"{self.root}/closed_tombstones"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_landing(spark: SparkSession, landing: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw events, with the declared text
    schema and each row's file position (for the event key)."""
    r = spark.readStream.schema(CLICKSTREAM_SCHEMA).format(fmt)
    if fmt == "csv":
        r = r.option("header", True)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_position(r.load(landing), landing)


def start_batches(stream: DataFrame, fn, checkpoint: str, available_now: bool,
                  interval: str = "1 minute") -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


# -- cleaning and quarantine ------------------------------------------------

def start_ingest(spark: SparkSession, landing: str, layout: StreamLayout, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Clean each new file once; append clean and rejected rows (one dataset
    partitioned by outcome and batch)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        c = classify_clickstream(batch)
        c = c.withColumn("outcome", F.when(F.col("reject_reason").isNull(), "clean").otherwise("rejected"))
        overwrite_batch(c.withColumn("batch_id", F.lit(batch_id)), layout.classified, ["outcome", "batch_id"])

    return start_batches(read_landing(spark, landing, fmt, max_files_per_trigger), write_batch,
                         layout.checkpoint("ingest"), available_now)


def ingested_clean(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    df = spark.read.parquet(layout.classified)
    return df.where(F.col("outcome") == "clean").select(*CLEAN_CLICKSTREAM_COLUMNS)


def ingested_rejected(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    df = spark.read.parquet(layout.classified)
    return df.where(F.col("outcome") == "rejected").select(*REJECTED_CLICKSTREAM_COLUMNS)


# -- page views -------------------------------------------------------------

def start_page_views(spark: SparkSession, landing: str, layout: StreamLayout, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch view counts per page (pre-aggregated, no stream
    state); the current totals are their sum."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("page_url").agg(F.count(F.lit(1)).alias("views"))
        add_changes(counts, layout.page_view_counts, "page_url", batch_id)

    # Cleaned before the batches are cut, so that only the columns in use are read.
    pages = clean_clickstream(read_landing(spark, landing, fmt, max_files_per_trigger)).select("page_url")
    return start_batches(pages, write_batch, layout.checkpoint("page_views"), available_now)


def page_views(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_totals(spark, layout.page_view_counts, "page_url")


# -- session KPIs -----------------------------------------------------------

_STATE_COLS = ["customer_id", "_start", "_end", "events"]


def merge_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge per-customer intervals (start, end in micros, events) whose gap
    is at most ``gap_micros``, and tell how each merged session changes the
    totals, in which those that are ``counted`` already stand.  The window runs
    over one customer's open sessions and new fragments, both bounded by the
    lateness horizon."""
    w = Window.partitionBy("customer_id").orderBy("_start", "_end")
    prev_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    s = sessions.withColumn("_new", F.when(prev_end.isNull() | (F.col("_start") - prev_end > gap_micros), 1)
                            .otherwise(0))
    s = s.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    bounced = (F.sum("events") == 1).cast("long")
    return s.groupBy("customer_id", "_grp").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("events").alias("events"),
        (1 - F.count_if("counted")).alias("d_sessions"),
        (bounced - F.count_if(F.col("counted") & (F.col("events") == 1))).alias("d_bounced"),
        F.sum(F.when(F.col("counted"), 0).otherwise(F.col("events"))).alias("d_events")).drop("_grp")


def _days(first, last):
    """One row per day that the time from ``first`` to ``last`` (micros) touches."""
    day = F.lit(DAY * MICROS)
    return F.explode(F.sequence(F.floor(first / day), F.floor(last / day)))


def start_session_kpis(spark: SparkSession, landing: str, layout: StreamLayout, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       gap_seconds: int = 1800, lateness_seconds: int = 4 * DAY) -> StreamingQuery:
    """Exact session KPIs over the stream, whatever the lateness.

    Sessions within ``lateness_seconds`` (plus the gap) of the newest event
    time stay in the open state; older ones move to the closed table.  A
    batch whose events are all recent only touches the open state; a batch
    with older events also looks up the closed sessions of those customers,
    and closed sessions absorbed by a merge get a tombstone.
    """
    gap = gap_seconds * MICROS
    horizon = (lateness_seconds + gap_seconds) * MICROS

    def versions_before(path: str, batch_id: int):
        """Rows written by earlier batches, or None while nothing was written."""
        if batch_id == 0:
            return None
        try:
            written = spark.read.parquet(path)
        except AnalysisException:
            return None
        return written.where(F.col("batch_id") < batch_id)

    def closed_near(late: DataFrame, batch_id: int) -> DataFrame | None:
        """The closed sessions that ``late`` fragments join, or None while no session was closed."""
        closed = versions_before(layout.closed_sessions, batch_id)
        if closed is None:
            return None
        lf = late.select(F.col("customer_id").alias("_c"), F.col("_start").alias("_fs"), F.col("_end").alias("_fe"),
                         _days(F.col("_start") - gap, F.col("_end") + gap).alias("_fday"))
        closed = closed.select(*_STATE_COLS, _days(F.col("_start"), F.col("_end")).alias("_day"))
        near = (closed.join(lf, (closed["customer_id"] == lf["_c"]) & (closed["_day"] == lf["_fday"])
                            & (closed["_end"] >= lf["_fs"] - gap) & (closed["_start"] <= lf["_fe"] + gap))
                .select(*_STATE_COLS).distinct())
        tombs = versions_before(layout.closed_tombstones, batch_id)
        return near if tombs is None else near.join(tombs.select(*_STATE_COLS), _STATE_COLS, "left_anti")

    def write_batch(events: DataFrame, batch_id: int) -> None:
        # Checkpoints, since Spark computes a persisted result anew once a table that it was read from is written to.
        frags = sessionize(events).select(
            "customer_id", F.unix_micros("session_start").alias("_start"),
            F.unix_micros("session_end").alias("_end"), "events").localCheckpoint()
        first, newest = frags.agg(F.min("_start"), F.max("_end")).first()
        sessions = frags.withColumn("counted", F.lit(False))
        if batch_id > 0:
            prev = spark.read.parquet(layout.open_sessions).where(F.col("version") == (batch_id - 1) % 2)
            known = prev.where(F.col("customer_id").isNotNull()).select(*_STATE_COLS)
            limit = prev.where(F.col("customer_id").isNull()).first()["_max"]
            # Fragments reaching back beyond the open state's horizon may join closed sessions.
            if None not in (limit, first) and first - gap < limit - horizon:
                reopened = closed_near(frags.where(F.col("_start") - gap < limit - horizon), batch_id)
                if reopened is not None:
                    reopened = reopened.localCheckpoint()
                    overwrite_batch(reopened.withColumn("batch_id", F.lit(batch_id)), layout.closed_tombstones,
                                    ["batch_id"])
                    known = known.unionByName(reopened)
            sessions = sessions.unionByName(known.withColumn("counted", F.lit(True)))
            newest = max((t for t in (limit, newest) if t is not None), default=None)
        merged = merge_sessions(sessions, gap).localCheckpoint()
        changes = ["d_sessions", "d_bounced", "d_events"]
        delta = merged.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in changes]).where("d_events != 0")
        add_changes(delta, layout.session_deltas, "customer_id", batch_id)

        recent = F.lit(True) if newest is None else F.col("_end") >= newest - horizon
        overwrite_batch(merged.where(~recent).select(*_STATE_COLS, F.lit(batch_id).alias("batch_id")),
                        layout.closed_sessions, ["batch_id"])
        marker = spark.createDataFrame([(None, None, None, None, newest)], "customer_id long, _start long, _end long, events long, _max long")
        state = merged.where(recent).select(*_STATE_COLS, F.lit(None).cast("long").alias("_max")).unionByName(marker)
        overwrite_batch(state.withColumn("version", F.lit(batch_id % 2)), layout.open_sessions, ["version"])

    # Cleaned before the batches are cut, so that only the two columns in use are read.
    events = (clean_clickstream(read_landing(spark, landing, fmt, max_files_per_trigger))
              .where(F.col("customer_id").isNotNull()).select("customer_id", "event_timestamp"))
    return start_batches(events, write_batch, layout.checkpoint("session_kpis"), available_now)


def streamed_session_kpis(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Current KPIs: the sums of all per-batch deltas."""
    per = read_totals(spark, layout.session_deltas, "customer_id").select(
        F.col("d_sessions").alias("s"), F.col("d_bounced").alias("b"), F.col("d_events").alias("e"))
    one = per.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("sessions"),
                  F.count_if(F.col("s") > 0).cast("long").alias("customers"),
                  F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bounced"),
                  F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("_events"))
    return one.select("sessions", "customers", "bounced", ratio_half_up("bounced", "sessions").alias("bounce_rate_pct"),
                      ratio_half_up("_events", "sessions", factor=1).alias("avg_events_per_session"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
