"""Daily deliveries as a stream: worked results, restarts, and deliveries that arrive twice."""

import datetime as dt
import os
import tempfile

from ledgerline.streaming import deliveries
from ledgerline.streaming.clickstream import run_to_end


def _day(n, hour=12, second=0):
    return dt.datetime(2025, 10, n, hour, 0, second)


# Made-up events: (event_id, customer_id, time) by delivery.
FIRST = [(1, 7, _day(1)), (2, 7, _day(1)), (3, None, _day(1)), (1, 7, _day(1)), (4, 8, None)]
SECOND = [(5, 8, _day(2)), (2, 7, _day(1)), (6, 9, _day(1, 11, 59))]
THIRD = [(7, 7, _day(1)), (8, 7, _day(1, 11)), (5, 8, _day(2)), (None, 5, _day(3))]
EMPTY = [(9, 9, None)]


def _land(spark, rows, landing, date):
    (spark.createDataFrame([(*r[:2], "click", r[2]) for r in rows],
                           "event_id long, customer_id long, event_type string, event_time timestamp")
     .repartition(2).write.mode("append").parquet(os.path.join(landing, f"delivery_date=2025-10-{date:02}")))


def _run(spark, start, steps):
    root = tempfile.mkdtemp(prefix="deliveries-")
    landing = os.path.join(root, "landing")
    for step in steps:
        for date, rows in step:
            _land(spark, rows, landing, date)
        run_to_end(start(spark, landing, root))
    return root


def test_lateness_counts_from_the_newest_event_of_earlier_deliveries(spark):
    want = [(dt.date(2025, 10, 1), 4, None, 0, 0, 0), (dt.date(2025, 10, 2), 3, _day(1), 0, 0, 0),
            (dt.date(2025, 10, 3), 4, _day(2), 1, 0, 0), (dt.date(2025, 10, 4), 0, _day(3), 0, 0, 0)]
    days = [(1, FIRST), (2, SECOND), (3, THIRD), (4, EMPTY)]
    for steps in ([days], [days[:1], days[1:3], days[3:], []]):
        root = _run(spark, deliveries.start_lateness, steps)
        assert [tuple(r) for r in deliveries.lateness_report(spark, root).orderBy("delivery_date").collect()] == want


def test_daily_activity_takes_late_events_and_ignores_repeated_ones(spark):
    want = [(dt.date(2025, 10, 1), 6, 2, dt.date(2025, 10, 3)), (dt.date(2025, 10, 2), 1, 1, dt.date(2025, 10, 2)),
            (dt.date(2025, 10, 3), 0, 1, None)]
    days = [(1, FIRST), (2, SECOND), (3, THIRD)]
    for steps in ([days], [days[:1], days[1:2], days[2:], days[:2], [(4, EMPTY)]]):
        root = _run(spark, deliveries.start_daily_activity, steps)
        assert [tuple(r) for r in deliveries.daily_activity(spark, root).orderBy("day").collect()] == want
