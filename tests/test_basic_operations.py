"""Basic operations on small made-up tables, against results worked out by hand."""

import datetime as dt
import tempfile

import pytest

from ledgerline.jobs import franchise, operations, shop

DAY = dt.date(2025, 6, 30)
TABLES = {
    "employees": ("employee_id long, last_name string", [(i, n) for i, n in enumerate(["Núñez", "O'Dara", None, "Øster", "Zoë-Ann"] + ["x"] * 8)]),
    "daily_sales": ("order_id long, product string, quantity long, price double",
                    [(1, "tea", 3, 1234.5), (2, None, 1, 2.0), (3, "pie", None, 2.0), (4, "pie", 2, 0.005)]),
    "trips": ("fare_amount double, trip_distance double", [(-2.55, 0.0), (9.99, 3.0), (None, 1.5)]),
    "embeddings": ("vec_id long, embedding array<float>", [(1, [1.5, -2.0, 1.5, 4.0]), (2, []), (3, None)]),
    "shop_customers": ("customer_id long, customer_name string, city string", [(7, "Ann Lee", " NEW york\t"), (8, None, None), (7, "Bo", "Oslo")]),
    "shop_products": ("product_id long, product_name string", [(1, "a"), (None, "b"), (None, "c")]),
    "shop_orders": ("order_id long, customer_id long, order_date string, quantity long",
                    [(1, 7, "2025-06-30", 0), (1, 7, "2025-07-01", -3), (2, 7, "2026-01-02", None), (3, 7, "2025-02-30", 5), (4, 7, None, 1)]),
    "clickstream": ("event_id string, customer_id string, event_type string, page_url string, event_timestamp string, device_type string",
                    [("1", "7", " Page_View", "/a?x=1?y", "2025-01-01 10:00:00", "Mobile"), ("2", "7.0", "SERACH", "/b", "01/02/2025 10:00", "mobile"),
                     ("3", "7", "clik", "", "2025-01-01T10:00:00Z", None), ("4", None, None, "/", "2025-01-01 10:00:00", "tablet"),
                     ("4", "8", "purchase", None, "2025-01-01 10:00:00", "tablet")]),
    "franchise_transactions": ("customer_id long, product string, total_price double", [(1, "bun", 200000.0), (1, "pie", 150000.0), (2, "bun", -5.0), (None, "bun", None)]),
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="tables-")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_head_tail(spark, folder):
    got = [(r.part, r.employee_id) for r in operations.head_tail(spark, folder, n=2, row=3).collect()]
    assert sorted(got) == [("head", 0), ("head", 1), ("row", 3), ("tail", 11), ("tail", 12)]


def test_text_functions(spark, folder):
    assert rows(operations.str_format(spark, folder)) == [
        (1, "tea x 3 at 1234.50", "3,703.50"), (2, None, "2.00"), (3, None, None), (4, "pie x 2 at 0.01", "0.01")]
    assert rows(operations.str_substr_concat(spark, folder)) == [
        (7, " NEW york\t", "New york", "A.7"), (7, "Oslo", "Oslo", "B.7"), (8, None, None, None)]
    assert [tuple(r) for r in operations.str_replace(spark, folder).collect()] == [
        (" Page_View", "pageview", "/a"), ("SERACH", "search", "/b"), ("clik", "click", ""), (None, None, "/"), ("purchase", "purchase", None)]
    names = [r.search_name for r in operations.apply_scalar(spark, folder).orderBy("employee_id").limit(5).collect()]
    assert names == ["nunez", "o'dara", None, "ster", "zoe-ann"]


def test_numbers(spark, folder):
    got = [tuple(r)[2:] for r in operations.math_ops(spark, folder).collect()]
    assert got[0] == (-2.6, 2.55, -3, 0.0, None) and got[1] == (10.0, 9.99, 9, 9.0, 3.33) and got[2] == (None, None, None, 2.25, None)


def test_arrays(spark, folder):
    assert rows(operations.array_access(spark, folder)) == [
        (1, 1.5, 4.0, [-2.0, 1.5, 4.0], [0.0, -2.0, 1.5, 4.0]), (2, None, None, [], []), (3, None, None, None, None)]
    first, empty, missing = rows(operations.array_compute(spark, folder, rate=1.0))
    assert first == (1, [1.5, 1.5, 4.0], [3.0, -4.0, 3.0, 8.0], [1.5, -2.0, 4.0], 5.0, -2.0, 4.0)
    assert empty == (2, [], [], [], 0.0, None, None) and missing == (3, *[None] * 6)


def test_maps_structs_and_subqueries(spark, folder):
    assert rows(operations.map_struct_access(spark, folder)) == [(7, 2, "mobile", 2), (7, 2, "unknown", 1)]
    assert rows(operations.scalar_subquery(spark, folder)) == [("mobile", 2, 50), ("tablet", 1, 25), ("unknown", 1, 25)]


def test_input_checks(spark, folder):
    found = lambda df: {(r.target, r.severity, r.check): r.row_count for r in df.collect()}
    assert found(operations.check_duplicate_keys(spark, folder)) == {
        (target, "WARNING", "duplicate_key"): 1 for target in ("customers", "products", "orders", "clickstream")}
    assert found(operations.check_positive_quantity(spark, folder)) == {("orders", "ERROR", "quantity"): 2}
    assert found(operations.check_order_dates(spark, folder, DAY)) == {
        ("orders", "ERROR", "order_date_invalid"): 2, ("orders", "WARNING", "order_date_future"): 2}
    assert found(operations.check_timestamp_formats(spark, folder)) == {("clickstream", "WARNING", "slash_timestamps"): 1}


def test_published_models_and_footprints(spark, folder):
    assert dict(rows(franchise.sales_models_build(spark, folder))) == {"customer_analytics": 3, "customer_segments": 3, "product_analytics": 2}
    assert {r.customer_id: r.customer_segment for r in spark.table("customer_segments").collect()} == {1: "high", 2: "low", None: "low"}
    sizes = {r.format: r for r in shop.format_footprint(spark, folder).collect()}
    assert {f: r.rows for f, r in sizes.items()} == {"csv": 4, "parquet": 4} and all(r.bytes > 0 for r in sizes.values())
