"""Worked examples of the business rules, on small rows the tests build."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import title_letter_runs
from ledgerline.jobs import shop
from ledgerline.plans import franchise as fr
from ledgerline.plans import hr, rules


def test_fill_mean_salary(spark):
    e = spark.createDataFrame([(1, 120), (2, 80), (3, None), (4, 200), (5, 50)], "employee_id long, salary long")
    got = {r.employee_id: (r.salary_filled, r.was_filled) for r in hr.fill_mean_salary(e).collect()}
    assert got[3] == (112.5, True) and got[1] == (120.0, False)


def test_invoice_and_discount(spark):
    o = spark.createDataFrame([(1, 3, 249.99), (2, None, 10.0)], "order_id long, quantity long, unit_price double")
    r = {x.order_id: x for x in rules.invoice_totals(o).collect()}
    assert r[1].grand_total == 787.47 and r[1].tax == 37.5 and r[2].subtotal is None
    p = spark.createDataFrame([(1, 4999.99), (2, None)], "product_id long, selling_price double")
    d = {x.product_id: x for x in rules.discount_pricing(p).collect()}
    assert (d[1].discount, d[1].final_price) == (624.99, 4374.99) and d[2].final_price is None


def _tx(spark, rows):
    # Made-up card transactions: (customer, id, time, amount).
    return (spark.createDataFrame(rows, "customer_id long, transaction_id long, date_time string, total_price double")
            .withColumn("date_time", F.to_timestamp("date_time")))


def test_process_until_breach(spark):
    t = _tx(spark, [(1, 1, "2024-01-01 10:00:00", 1500.0), (1, 2, "2024-01-02 10:00:00", -50.0),
                    (1, 3, "2024-01-03 10:00:00", 300.0), (1, 4, "2024-01-04 10:00:00", 12000.0),
                    (1, 5, "2024-01-05 10:00:00", 200.0), (2, 6, "2024-01-01 10:00:00", float("nan"))])
    got = [r.amount for r in rules.process_until_breach(t).orderBy("date_time").collect()]
    assert got == [1500.0, 300.0]


def test_balance_until_overdraft(spark):
    t = _tx(spark, [(1, 1, "2024-01-01 10:00:00", -100.0), (1, 2, "2024-01-02 10:00:00", 50.0),
                    (1, 3, "2024-01-02 11:00:00", 0.0), (1, 4, "2024-01-03 10:00:00", 600.0),
                    (1, 5, "2024-01-04 10:00:00", 10.0)])
    got = [r.balance for r in rules.balance_until_overdraft(t).orderBy("date_time").collect()]
    assert got == [600.0, 550.0, -50.0]


def test_balance_with_copies(spark):
    # Three exact copies of a 200 debit: the balance goes 300, 100, -100 and stops there.
    t = _tx(spark, [(1, 1, "2024-01-01 10:00:00", 200.0)] * 3 + [(1, 2, "2024-01-02 10:00:00", 1.0),
                                                              (2, 3, "2024-01-01 10:00:00", 700.0)] * 1)
    got = sorted((r.customer_id, r.balance) for r in rules.balance_until_overdraft(t).collect())
    assert got == [(1, -100.0), (1, 100.0), (1, 300.0), (2, -200.0)]


def test_balance_stops_at_the_last_copy(spark):
    # One debit a cent above the balance gives one row, not two.
    t = _tx(spark, [(1, 1, "2024-01-01 10:00:00", -29499.99), (1, 2, "2024-01-02 10:00:00", 30000.0)])
    assert [r.balance for r in rules.balance_until_overdraft(t).orderBy("date_time").collect()] == [29999.99, -0.01]


def test_mean_of_exactly_the_pass_mark_passes(spark):
    marks = spark.createDataFrame([(1, s, m, 100.0) for s, m in (("a", 39.9), ("b", 64.8), ("c", 0.3))],
                                  "student_id long, subject string, score double, max_score double")
    assert all(r.student_passed and r.student_mean == 35.0 for r in rules.score_grading(marks).collect())


def test_means_keep_their_digits(spark):
    t = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "total_price double")
    assert rules.clean_discount_summary(t).first()["mean"] == 4 / 3


def test_clean_discount_summary(spark):
    t = spark.createDataFrame([(120.0,), (150.0,), (float("nan"),), (-5.0,), (0.0,), (250.0,), (300.0,),
                               (400.0,), (None,)], "total_price double")
    r = rules.clean_discount_summary(t).first()
    assert r["count"] == 5 and r["total"] == 1125.0 and r["min"] == 120.0 and r["max"] == 360.0
    assert r["mean"] == pytest.approx(225.0)


def test_delivered_orders_summary(spark):
    o = spark.createDataFrame([(1, 10, 1001, 2, 100.0, "Paid"), (2, 11, 1003, 4, 100.0, "Paid"),
                               (3, 10, 1001, 2, 100.0, "Paid"), (4, 12, 1002, 1, 50.0, "Pending")],
                              "order_id long, customer_id long, product_id long, quantity long, unit_price double, "
                              "payment_status string")
    got = {r.customer_id: r for r in rules.delivered_orders_summary(o).collect()}
    assert got[10].total_amount == 400.0 and got[11].total_amount == 400.0
    assert got[10].delivered_products == [1001, 1003] and got[10].delivered_orders == 3


def test_score_grading(spark):
    s = spark.createDataFrame([(1, "math", 90.0, 100.0), (1, "art", 30.0, 50.0), (1, "bio", 120.0, 100.0),
                               (2, "math", None, 100.0), (3, "math", 40.0, 100.0)],
                              "student_id long, subject string, score double, max_score double")
    got = {(r.student_id, r.subject): r for r in rules.score_grading(s).collect()}
    assert got[(1, "math")].grade == "A" and got[(1, "art")].percent == 60.0 and got[(1, "art")].grade == "C"
    assert got[(1, "bio")].percent is None and got[(1, "bio")].grade is None
    assert got[(1, "math")].student_mean == 75.0 and got[(1, "math")].student_passed
    assert got[(2, "math")].student_passed is None
    assert got[(3, "math")].grade == "D" and got[(3, "math")].passed is False


def test_eligibility(spark):
    e = spark.createDataFrame([(1, 20, 1000), (2, 30, 0), (3, 30, None), (4, 30, 500), (5, None, 500)],
                              "employee_id long, age int, salary long")
    got = {r.employee_id: r.verdict for r in hr.eligibility_rules(e).collect()}
    assert got == {1: hr.UNDERAGE, 2: hr.NO_INCOME, 3: hr.NO_INCOME, 4: hr.ELIGIBLE, 5: None}


def test_title_letter_runs(spark):
    df = spark.createDataFrame([("o'neil smith-jones",), ("  MCKAY\t",), ("van  Rell",), (None,), ("élodie",)],
                               "n string")
    got = [r[0] for r in df.select(title_letter_runs("n")).collect()]
    assert got == ["O'Neil Smith-Jones", "Mckay", "Van  Rell", None, "Élodie"]


def test_customer_segments_thresholds(spark):
    a = spark.createDataFrame([(1, 300000.0), (2, 299999.99), (3, 150000.0), (4, None), (5, 1.0)],
                              "customer_id long, total_sales double")
    got = {r.customer_id: r.customer_segment for r in fr.customer_segments(a).collect()}
    assert got == {1: "high", 2: "medium", 3: "medium", 4: "low", 5: "low"}


def test_salary_raise_and_delete(spark):
    e = spark.createDataFrame([(1, 3, 50001), (2, 4, 50000), (3, None, 40000), (4, 3, None), (5, 3, 47000)],
                              "employee_id long, department_id int, salary long")
    e = e.select("employee_id", F.lit("a").alias("first_name"), F.lit("b").alias("last_name"),
                 F.lit("F").alias("gender"), F.lit(30).alias("age"), "department_id", F.lit("Oslo").alias("city"),
                 "salary")
    raised = {r.employee_id: r.salary for r in hr.salary_raise(e).collect()}
    assert raised == {1: 52501, 2: 50000, 3: 40000, 4: None, 5: 49350}
    kept = sorted(r.employee_id for r in hr.delete_low_paid(e).collect())
    assert kept == [1, 2, 4]


def _orders(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "order_id long, customer_id long, product_id long, "
                                 "day string, quantity long, unit_price double, payment_status string") \
        .withColumn("order_date", F.to_date("day"))


def test_clean_layer_summary(spark, small_dir):
    got = {r.table_name: r for r in shop.clean_layer_summary(spark, small_dir).collect()}
    raw = spark.read.parquet(f"{small_dir}/clickstream.parquet").count()
    assert got["clickstream_clean"].rows + got["clickstream_rejected"].rows == raw and got["orders_clean"].event_types is None
    assert got["clickstream_clean"].event_types == [None, "addtocart", "checkout", "click", "pageview", "purchase", "search"]
