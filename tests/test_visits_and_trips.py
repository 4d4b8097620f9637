"""Reach, silent periods, carts, profiles, erasure and trips under way, against plain Python versions of the rules."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

from ledgerline.jobs import clickstream, shop, trips
from ledgerline.operators.changes import latest_version
from ledgerline.plans.customers import erase_customers
from ledgerline.plans.trips import fleet_peak
from ledgerline.plans.visitors import abandoned_carts, active_visitors, tracking_gaps
from ledgerline.sources.tables import Tables

EVENT = "customer_id long, event_timestamp timestamp, event_type string, page_url string"
START = dt.datetime(2025, 1, 1)


def _events(n=1500):
    """Made-up events of a few visitors over a year, with a silent month, repeated rows and anonymous ones."""
    rng, kinds = random.Random(12), ["pageview", "addtocart", "addtocart", "purchase"]
    pages = ["/product/1", "/product/2?x=1", "/product/01", "/product/3", "/", ""]
    rows = []
    for _ in range(n):
        day = rng.choice([d for d in range(365) if not 100 < d < 131])
        rows.append((rng.choice([None, *range(40)]), START + dt.timedelta(days=day, hours=rng.randrange(24)), rng.choice(kinds), rng.choice(pages)))
    return rows + rows[:50]


def test_visitors_of_days_weeks_and_months(spark):
    rows, seen = _events(), defaultdict(set)
    for customer, at, *_ in rows:
        if customer is not None:
            seen[at.date()].add(customer)
    within = lambda day, days: len(set().union(*[seen.get(day - dt.timedelta(days=n), set()) for n in range(days)]))
    got = active_visitors(spark.createDataFrame(rows, EVENT)).orderBy("day").collect()
    assert [tuple(r)[:4] for r in got] == [(d, len(seen[d]), within(d, 7), within(d, 30)) for d in sorted(seen)]
    assert all(r.stickiness_pct == 100 * r.visitors / r.visitors_30d for r in got)


def test_longest_gaps(spark):
    events = _events(300)
    times = sorted({r[1] for r in events})
    gaps = sorted(((-(b - a).total_seconds(), a, b) for a, b in zip(times, times[1:], strict=False)))
    got = tracking_gaps(spark.createDataFrame(events, EVENT), 9).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(n, a, b, -s) for n, (s, a, b) in enumerate(gaps[:9], 1)]
    assert tracking_gaps(spark.createDataFrame(events[:1] * 2, EVENT)).count() == 0


def test_carts_left_behind(spark):
    rows, as_of = _events(), START + dt.timedelta(days=300)
    emails = [(c, e) for c in range(35) for e in (f" b{c}@Example.test\t", f"c{c}@example.test")] + [(36, "  "), (37, None)]
    want = {}
    for c in range(35):
        mine = [r for r in rows if r[0] == c and r[1] < as_of]
        last = max((r[1] for r in mine if r[2] == "purchase"), default=dt.datetime.min)
        cart = [r for r in mine if r[2] == "addtocart" and r[1] > last and r[1] >= as_of - dt.timedelta(days=30)]
        if cart:
            found = {1 if r[3] == "/product/1" else 2 for r in cart if r[3] in ("/product/1", "/product/2?x=1")}
            want[c] = (c, f"b{c}@Example.test", min(r[1] for r in cart), max(r[1] for r in cart), sorted(found))
    got = abandoned_carts(spark.createDataFrame(rows, EVENT), spark.createDataFrame(emails, "customer_id long, email string"),
                          spark.createDataFrame([(1,), (2,)], "product_id long"), as_of.replace(tzinfo=dt.timezone.utc))
    assert {r.customer_id: tuple(r) for r in got.collect()} == want and len(want) > 5


def test_profiles_of_all_customers(spark, odd_dir):
    t = Tables(spark, odd_dir)
    orders = [r for r in shop.clean_orders(spark, odd_dir).collect() if (r.payment_status or "").lower() == "paid"]
    events = clickstream.clean_clickstream(spark, odd_dir).select("customer_id", "event_timestamp").collect()
    count, seen, paid, revenue = defaultdict(int), {}, defaultdict(int), defaultdict(float)
    for r in events:
        count[r.customer_id] += 1
        seen[r.customer_id] = max(seen.get(r.customer_id, r.event_timestamp), r.event_timestamp)
    for r in orders:
        paid[r.customer_id] += 1
        if r.quantity is not None and r.unit_price == r.unit_price and r.unit_price is not None:
            revenue[r.customer_id] += r.quantity * r.unit_price
    got = {r.customer_id: r for r in shop.customer_profile(spark, odd_dir).collect() if r.customer_id is not None}
    assert got.keys() == {r.customer_id for r in t.shop_customers.collect()} - {None}
    for c, r in got.items():
        assert (r.paid_orders, r.events, r.last_seen) == (paid[c], count[c], seen.get(c))
        assert abs(r.revenue - revenue[c]) < 1e-6


def test_erased_customers_leave_no_trace(spark):
    people = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "customer_id long, name string")
    visits = spark.createDataFrame([("1.0", 1), ("1", 2), ("x", 3), (None, 4), ("11", 5)], "customer_id string, n int")
    root = tempfile.mkdtemp(prefix="erase-")
    got = erase_customers({"people": people, "visits": visits}, [1, 7], master="people", root=root)
    assert sorted(map(tuple, got.collect())) == [("people", 4, 2, 0, 2), ("visits", 5, 0, 2, 5)]
    left = {name: latest_version(spark, name, root) for name in ("people", "visits")}
    assert [r.customer_id for r in left["visits"].orderBy("n").collect()] == [None, None, "x", None, "11"]
    again = erase_customers(left, [1, 7], master="people", root=root)
    assert sorted(map(tuple, again.collect())) == [("people", 2, 0, 0, 2), ("visits", 5, 0, 0, 5)]


def test_trips_under_way(spark):
    rng, rides = random.Random(3), []
    for _ in range(400):
        start = START + dt.timedelta(minutes=rng.choice([0, rng.randrange(6 * 1440)]), seconds=rng.choice([0, 30]))
        rides.append((start, start + dt.timedelta(minutes=rng.choice([-5, 0, 5, 60, 60, 3000]))))
    rides += [(START + dt.timedelta(days=20), None), (None, START)]
    real = [(a, b) for a, b in rides if a and b and b > a]
    want = []
    for day in sorted({a.date() for a, _ in real}):
        midnight = dt.datetime.combine(day, dt.time())
        moments = {midnight} | {a for a, _ in real if a.date() == day}
        most = max((sum(a <= m < b for a, b in real), midnight - m) for m in moments)
        want.append((day, most[0], midnight - most[1]))
    got = fleet_peak(spark.createDataFrame(rides, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp"))
    assert [tuple(r) for r in got.orderBy("day").collect()] == want


def test_every_lookup_in_the_trip_archive_finds_all_trips(spark, small_dir):
    at, zone = (dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 8)), 10001
    rows = [(r.pickup_zip == zone, at[0] <= r.tpep_pickup_datetime < at[1]) for r in Tables(spark, small_dir).trips.collect()]
    got = {r.lookup: r for r in trips.trip_archive(spark, small_dir).collect()}
    assert {k: r.trips for k, r in got.items()} == {"zone": sum(z for z, _ in rows), "period": sum(p for _, p in rows), "both": sum(z and p for z, p in rows)}
    assert all(r.blocks == 64 and r.blocks_read <= 16 for r in got.values())
