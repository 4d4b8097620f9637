"""Clickstream analytics over the clean events: page, device and event-type
shares, events per customer, sessions and their KPIs, the dashboard row and
approximate daily visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import ratio_half_up
from ledgerline.operators.sessions import session_fragments, session_kpis, sessionize
from ledgerline.operators.shares import share_of_total
from ledgerline.plans.shop_cleaning import CLEAN_CLICKSTREAM_ROWS_SQL, QUARANTINE_CLICKSTREAM_SQL

SESSION_GAP_SECONDS = 30 * 60
FUNNEL_STEPS = ("pageview", "addtocart", "checkout", "purchase")


def top_pages(clean: DataFrame) -> DataFrame:
    """Views per exact page text and percent of all clean events; no limit."""
    return share_of_total(clean, ["page_url"], "views", "pct")


def device_split(clean: DataFrame) -> DataFrame:
    """Events per device value ('unknown' included) and percent of all."""
    return share_of_total(clean, ["device_type"], "events", "pct")


def event_mix(clean: DataFrame) -> DataFrame:
    """Events per normalised event type (NULL is a group) and percent of all."""
    return share_of_total(clean, ["event_type"], "events", "pct")


def events_per_customer(clean: DataFrame) -> DataFrame:
    """Clean events with an id, per known customer; anonymous events left out."""
    return (clean.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count("event_id").cast("long").alias("event_count")))


def conversion_funnel(clean: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS,
                      gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How many sessions reach each step, in order, and percent of the step before.

    A step counts at or after the time of the one before it; other events in
    between don't matter.  Each hour of a session is first reduced to where it
    leads from every step, so a long session never gathers its events in one
    task.  Clean events carry whole seconds, which bounds an hour's moments.
    """
    names = F.array(*[F.lit(s) for s in steps])
    step = F.when(F.col("event_type").isin(*steps), F.array_position(names, F.col("event_type")).cast("int") - 1)

    def advance(entered):
        return F.aggregate("_marks", entered, lambda at, m: F.when(m["_mark"] == at, at + 1).otherwise(at))

    hours = session_fragments(clean, gap_seconds=gap_seconds, mark=step).select(
        "_k", "session_no",
        F.struct("_start", F.transform(F.array(*[F.lit(i) for i in range(len(steps))]), advance).alias("leads_to")).alias("hour"))
    reached = F.aggregate(F.array_sort(F.collect_list("hour")), F.lit(0),
                          lambda at, h: F.when(at < len(steps), h["leads_to"][at]).otherwise(at))
    counts = hours.groupBy("_k", "session_no").agg(reached.alias("reached")).agg(
        *[F.count_if(F.col("reached") > i).alias(f"s{i}") for i in range(len(steps))])
    rows = [F.struct(F.lit(i + 1).cast("long").alias("step_no"), F.lit(s).alias("step"), F.col(f"s{i}").alias("sessions"),
                     (F.col(f"s{i - 1}") if i else F.lit(None).cast("long")).alias("before"))
            for i, s in enumerate(steps)]
    return (counts.select(F.inline(F.array(*rows)))
            .select("step_no", "step", "sessions",
                    F.when(F.col("before") > 0, 100 * F.col("sessions") / F.col("before")).alias("pct_of_previous")))


def page_transitions(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often each page leads to each next one within a session, or out of it (``to_page`` NULL).

    Pages count without their query string, and views of one page in a row as
    one.  Moves inside an hour of a session are counted where its events lie;
    only the first and last page of each hour are lined up per session, so a
    visitor who never rests does not fill one task.
    """
    page = F.when(F.col("event_type") == "pageview", F.substring_index("page_url", "?", 1))
    hours = (session_fragments(clean, gap_seconds=gap_seconds, mark=page).where(F.size("_marks") > 0)
             .select("_k", "session_no", "_start", F.transform("_marks", lambda m: m["_mark"]).alias("_pages")))
    pairs = F.transform("_pages", lambda p, i: F.struct(p.alias("from_page"), F.get("_pages", i + 1).alias("to_page")))
    inside = hours.select(F.inline(pairs)).where("from_page != to_page")
    ends = hours.select("_k", "session_no", "_start", F.get("_pages", F.lit(0)).alias("_first"), F.element_at("_pages", -1).alias("from_page"))
    following = F.lead("_first").over(Window.partitionBy("_k", "session_no").orderBy("_start"))
    across = ends.select("from_page", following.alias("to_page")).where("to_page IS NULL OR from_page != to_page")
    moves = inside.unionByName(across).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share_pct", 100 * F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def customer_sessions(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                      slice_seconds: int = 3600) -> DataFrame:
    """Sessions of known customers (anonymous events skipped)."""
    return sessionize(clean.select("customer_id", "event_timestamp"), "customer_id",
                      "event_timestamp", gap_seconds, slice_seconds)


def clickstream_session_kpis(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    return session_kpis(customer_sessions(clean, gap_seconds))


def gold_kpis(classified: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The dashboard's one-row summary from the classified events (clean and
    quarantined rows with their ``reject_reason``).

    Event, device and quarantine counts come from one pass; the session
    figures are a one-row aggregate of the sessions, joined as a single row.
    """
    ok = F.col("reject_reason").isNull()
    counts = classified.agg(
        F.count_if(ok).alias("total_events"),
        F.count_if(ok & (F.col("device_type") == "mobile")).alias("_mobile"),
        F.count_if(ok & (F.col("device_type") == "desktop")).alias("_desktop"),
        F.count_if(~ok).alias("rows_quarantined"))
    kpis = clickstream_session_kpis(classified.where(ok), gap_seconds).select("sessions", "bounce_rate_pct")
    return (counts.crossJoin(kpis)
            .select(F.col("total_events").cast("long"), "sessions", "bounce_rate_pct",
                    F.coalesce(ratio_half_up("_mobile", "total_events"), F.lit(0.0)).alias("mobile_pct"),
                    F.coalesce(ratio_half_up("_desktop", "total_events"), F.lit(0.0)).alias("desktop_pct"),
                    F.col("rows_quarantined").cast("long")))


def approx_daily_visitors(clean: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct known visitors per UTC day from a theta sketch.

    The sketch keeps every hash exactly until ``2^lg_nom_entries`` distinct
    values (so small days are exact) and has about 0.8% relative error beyond;
    sketches merge map-side, so the shuffle carries one sketch per day and
    partition instead of every (day, customer) pair.
    """
    known = clean.where(F.col("customer_id").isNotNull()).select(
        F.to_date("event_timestamp").alias("day"), "customer_id")
    return (known.groupBy("day")
            .agg(F.theta_sketch_agg("customer_id", lg_nom_entries).alias("_sk"),
                 F.count(F.lit(1)).alias("exact_events"))
            .select("day", F.theta_sketch_estimate("_sk").cast("double").alias("approx_visitors"),
                    F.col("exact_events").cast("long")))


# DuckDB statements of the same queries, used to check the Spark results.
_CLEAN = f"({CLEAN_CLICKSTREAM_ROWS_SQL})"


def _share_sql(col: str, count_name: str) -> str:
    return f"""
SELECT {col}, CAST(count(*) AS BIGINT) AS {count_name},
       CAST(floor((20000.0 * count(*) + sum(count(*)) OVER ()) / (2.0 * sum(count(*)) OVER ())) / 100.0 AS DOUBLE)
         AS pct
FROM {_CLEAN} c GROUP BY {col}
"""


TOP_PAGES_SQL = _share_sql("page_url", "views")
DEVICE_SPLIT_SQL = _share_sql("device_type", "events")

PAGE_VIEWS_SQL = f"""
SELECT page_url, CAST(count(*) AS BIGINT) AS views FROM {_CLEAN} c GROUP BY page_url
"""

EVENTS_PER_CUSTOMER_SQL = f"""
SELECT customer_id, CAST(count(event_id) AS BIGINT) AS event_count
FROM {_CLEAN} c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SESSIONS_SQL = f"""
WITH k AS (SELECT customer_id, event_timestamp AS t FROM {_CLEAN} c WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, t,
             CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY t)),
n AS (SELECT customer_id, t,
             sum(s) OVER (PARTITION BY customer_id ORDER BY t, s DESC ROWS UNBOUNDED PRECEDING) AS session_no
      FROM f)
SELECT customer_id, CAST(session_no AS BIGINT) AS session_no, min(t) AS session_start, max(t) AS session_end,
       CAST(count(*) AS BIGINT) AS events
FROM n GROUP BY customer_id, session_no
"""

SESSION_KPIS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE events = 1) AS BIGINT) AS bounced,
       CAST(CASE WHEN count(*) > 0 THEN floor((20000.0 * count(*) FILTER (WHERE events = 1) + count(*))
            / (2.0 * count(*))) / 100.0 END AS DOUBLE) AS bounce_rate_pct,
       CAST(CASE WHEN count(*) > 0 THEN floor((200.0 * sum(events) + count(*)) / (2.0 * count(*))) / 100.0 END
            AS DOUBLE) AS avg_events_per_session
FROM ({SESSIONS_SQL}) s
"""

GOLD_KPIS_SQL = f"""
WITH d AS ({DEVICE_SPLIT_SQL}), k AS ({SESSION_KPIS_SQL})
SELECT (SELECT CAST(count(*) AS BIGINT) FROM {_CLEAN} c) AS total_events,
       k.sessions, k.bounce_rate_pct,
       coalesce((SELECT pct FROM d WHERE device_type = 'mobile'), 0.0) AS mobile_pct,
       coalesce((SELECT pct FROM d WHERE device_type = 'desktop'), 0.0) AS desktop_pct,
       (SELECT CAST(count(*) AS BIGINT) FROM ({QUARANTINE_CLICKSTREAM_SQL}) q) AS rows_quarantined
FROM k
"""


# Session length bands: (lowest events in the band, label), shortest first.
SESSION_LENGTH_BANDS = [(1, "1"), (2, "2-3"), (4, "4-10"), (11, "11+")]


def session_length_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions per start day and length band, with the band's percent of
    that day's sessions.  Both aggregates are per day, so the join is between
    two small tables."""
    band = None
    for low, label in reversed(SESSION_LENGTH_BANDS):
        cond = F.col("events") >= low
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    per = (sessions.groupBy(F.to_date("session_start").alias("day"), band.alias("length_band"))
           .agg(F.count(F.lit(1)).cast("long").alias("sessions")))
    days = per.groupBy("day").agg(F.sum("sessions").alias("_day_total"))
    return per.join(days, "day").select("day", "length_band", "sessions",
                                        ratio_half_up("sessions", "_day_total").alias("pct"))


SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
b AS (SELECT CAST(session_start AS DATE) AS day,
             CASE WHEN events >= 11 THEN '11+' WHEN events >= 4 THEN '4-10' WHEN events >= 2 THEN '2-3' ELSE '1' END
               AS length_band FROM s),
per AS (SELECT day, length_band, CAST(count(*) AS BIGINT) AS sessions FROM b GROUP BY 1, 2)
SELECT day, length_band, sessions,
       CAST(floor((20000.0 * sessions + sum(sessions) OVER (PARTITION BY day))
                  / (2.0 * sum(sessions) OVER (PARTITION BY day))) / 100.0 AS DOUBLE) AS pct
FROM per
"""
