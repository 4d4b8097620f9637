"""The conversion funnel, moves between pages, products bought together and views that led to purchases, against worked and brute-force results."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from ledgerline.jobs import clickstream
from ledgerline.plans.clickstream import FUNNEL_STEPS, conversion_funnel, page_transitions

START = dt.datetime(2024, 3, 1, 9, 30)
EVENTS = "customer_id long, event_type string, event_timestamp timestamp"


def _funnel_by_hand(events):
    reached = []
    for customer in {c for c, _, _ in events if c is not None}:
        last, step, since = None, 0, None
        own = [(t, FUNNEL_STEPS.index(e) if e in FUNNEL_STEPS else 9) for c, e, t in events if c == customer]
        for t, e in sorted(own):
            if last is not None and t - last > dt.timedelta(minutes=30):
                reached.append(step)
                step = 0
            last = t
            step += e == step
        reached.append(step)
    return [sum(r > i for r in reached) for i in range(4)]


def test_funnel_equals_a_walk_over_each_session(spark):
    # Made-up events: some sessions cross many hours, and steps often share one second.
    rng = random.Random(5)
    kinds = [*FUNNEL_STEPS, "search", None]
    events = [(rng.choice([1, 1, 1, 2, 3, 4, 5, 6, None]), rng.choice(kinds), START + dt.timedelta(minutes=10 * rng.randrange(400)))
              for _ in range(1500)]
    rows = conversion_funnel(spark.createDataFrame(events + events[:50], EVENTS)).orderBy("step_no").collect()
    want = _funnel_by_hand(events)
    assert [r.sessions for r in rows] == want and 0 < want[3] < want[0]
    assert [r.step for r in rows] == list(FUNNEL_STEPS)
    assert [r.pct_of_previous for r in rows] == [None] + [100 * b / a for a, b in zip(want, want[1:])]


def test_funnel_without_events_has_four_empty_steps(spark):
    rows = conversion_funnel(spark.createDataFrame([], EVENTS)).collect()
    assert [(r.sessions, r.pct_of_previous) for r in rows] == [(0, None)] * 4


def _moves_by_hand(events):
    """Moves by a walk over each visitor's events (customer, type, time, page), and the number of sessions with a view."""
    moves, sessions = Counter(), 0
    own = defaultdict(lambda: defaultdict(set))
    for customer, kind, at, page in events:
        if customer is not None:
            own[customer][at] |= {page.split("?")[0]} if kind == "pageview" else set()
    for visits in own.values():
        last, here = None, None
        for t, seen in sorted(visits.items()):
            if last is not None and t - last > dt.timedelta(minutes=30) and here is not None:
                moves[here, None] += 1
                here = None
            last = t
            for page in sorted(seen):
                sessions += here is None
                if here is not None and page != here:
                    moves[here, page] += 1
                here = page
        if here is not None:
            moves[here, None] += 1
    return moves, sessions


def _check_moves(got, events):
    want, sessions = _moves_by_hand(events)
    rows = got.collect()
    assert {(r.from_page, r.to_page): r.moves for r in rows} == want and len(rows) == len(want) > 0
    assert sum(r.moves for r in rows if r.to_page is None) == sessions
    leaving = Counter()
    for (page, _), n in want.items():
        leaving[page] += n
    assert all(r.share_pct == 100 * r.moves / leaving[r.from_page] for r in rows)


def test_moves_between_pages(spark):
    # Made-up events: sessions of many hours, several pages in one second, empty pages and other events in between.
    rng = random.Random(8)
    pages = ["/", "/?a=1?b", "", "/cart", "/Cart", "/é", "/product/1?x", "/product/1"]
    events = [(rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(["pageview", "pageview", "addtocart", None]),
               START + dt.timedelta(minutes=10 * rng.randrange(400)), rng.choice(pages)) for _ in range(900)]
    schema = "customer_id long, event_type string, event_timestamp timestamp, page_url string"
    _check_moves(page_transitions(spark.createDataFrame(events + events[:50], schema)), events)
    assert page_transitions(spark.createDataFrame([], schema)).count() == 0
