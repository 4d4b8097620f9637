"""Revenue figures against results worked out by hand, on small made-up orders."""

import datetime as dt

from ledgerline.plans.shop_revenue import mom_growth

ORDERS = "order_date date, quantity long, unit_price double, payment_status string"


def _growth(spark, *sales):
    rows = [(dt.date(2024, month, 3), 1, amount, "Paid") for month, amount in sales]
    return [tuple(r) for r in mom_growth(spark.createDataFrame(rows, ORDERS)).orderBy("month").collect()]


def test_growth_is_exact_and_rounds_half_up(spark):
    assert _growth(spark, (1, 200.0), (2, 200.01), (4, 100.0), (5, 100.125), (6, 99.87)) == [
        ("2024-01", 200.0, None, None, None),
        ("2024-02", 200.01, 200.0, 0.01, 0.01),  # 0.005 per cent
        ("2024-04", 100.0, 200.01, -100.01, -50.0),
        ("2024-05", 100.125, 100.0, 0.125, 0.13),
        ("2024-06", 99.87, 100.125, -0.255, -0.25),
    ]


def test_growth_from_nothing_is_missing(spark):
    assert _growth(spark, (1, 0.0), (2, 5.0)) == [("2024-01", 0.0, None, None, None), ("2024-02", 5.0, 0.0, 5.0, None)]


def test_only_paid_orders_with_a_date_count(spark):
    date = dt.date(2024, 1, 1)
    rows = [(date, 2, 1.5, "PAID"), (date, 1, 9.0, " Paid"), (date, None, 9.0, "paid"), (None, 1, 9.0, "paid"), (date, 1, 9.0, None)]
    assert [tuple(r)[:2] for r in mom_growth(spark.createDataFrame(rows, ORDERS)).collect()] == [("2024-01", 3.0)]
