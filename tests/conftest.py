import os
import tempfile

import duckdb
import pytest

from ledgerline.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = ["clickstream", "shop_customers", "shop_products", "shop_orders", "franchises", "franchise_customers",
          "franchise_transactions", "trips", "employees", "departments", "daily_sales", "exam_scores",
          "documents", "embeddings"]


def tables_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ledgerline-test-ckpt-")
    s = build_session("local[4]", "ledgerline-tests", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": ckpt})
    yield s
    s.stop()


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(small_dir):
    return duck_for(small_dir)


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_ROOT, "odd")
