"""The table folder: one ``<name>.parquet`` (file or folder) per table.

``Tables`` is what the jobs receive.  It reads lazily, so Catalyst prunes
columns and pushes filters into each scan.  ``with_position`` adds the row's
place in its source file (file path and row index within the file), a stable
identity for rows that are otherwise exact copies.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import use_utc

SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"

# The raw web-event layout as delivered: every column is text.
CLICKSTREAM_COLUMNS = ["event_id", "customer_id", "event_type", "page_url",
                       "event_timestamp", "device_type"]
CLICKSTREAM_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLICKSTREAM_COLUMNS])

# Required columns of the four raw shop inputs, in their delivered order.
SHOP_COLUMNS = {
    "customers": ["customer_id", "customer_name", "email", "city", "signup_date"],
    "products": ["product_id", "product_name", "category", "supplier_id", "cost_price",
                 "selling_price"],
    "orders": ["order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
               "payment_status"],
    "clickstream": CLICKSTREAM_COLUMNS,
}

# Table names of the four shop roles in the table folder.
SHOP_TABLES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "clickstream": "clickstream",
}


def with_position(df: DataFrame, folder: str) -> DataFrame:
    """Add ``source_file``, the file's path below ``folder`` (an absolute path
    or URI), and ``source_row``, so both stay the same where a folder moves."""
    depth = len(re.split("/+", re.sub("^[^:/]+:(//[^/]*)?", "", folder.rstrip("/"))))
    path = F.col("_metadata.file_path")
    # Runs for every row, so it only looks for slashes; a URI has two more in front of its host.
    above = F.when(path.contains("://"), F.substring_index(path, "/", depth + 2)).otherwise(F.substring_index(path, "/", depth))
    return df.select("*", F.substr(path, F.length(above) + 2).alias(SOURCE_FILE),
                     F.col("_metadata.row_index").alias(SOURCE_ROW))


class Tables:
    """Lazy access to the tables stored under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        use_utc(spark)
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str, positioned: bool = False) -> DataFrame:
        """The table; ``positioned`` adds each row's place in its file."""
        df = self.spark.read.parquet(self.path(name))
        return with_position(df, self.path(name)) if positioned else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def shop_raw(self, role: str, positioned: bool = False) -> DataFrame:
        """A raw shop input by role: customers, products, orders, clickstream."""
        return self.read(SHOP_TABLES[role], positioned=positioned)
