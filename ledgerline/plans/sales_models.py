"""The sales models published as tables and views.

``customer_analytics`` and ``product_analytics`` are written as tables (a new
folder per build, registered in the session catalogue); ``customer_segments``
is a view over the published customer table, so it always reads the latest
build.  Rebuilding replaces the earlier registration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changes import publish_table
from ledgerline.plans.franchise import customer_analytics, product_analytics


def build_sales_models(tx: DataFrame, root: str, high_from: float = 300000,
                       medium_from: float = 150000) -> DataFrame:
    spark = tx.sparkSession
    publish_table(customer_analytics(tx), "customer_analytics", root)
    publish_table(product_analytics(tx), "product_analytics", root)
    spark.catalog.dropTempView("customer_segments")
    spark.sql(f"""
        CREATE OR REPLACE VIEW customer_segments AS
        SELECT customer_id, total_sales, CASE WHEN total_sales >= {high_from:f} THEN 'high'
               WHEN total_sales >= {medium_from:f} THEN 'medium' ELSE 'low' END AS customer_segment
        FROM customer_analytics""")
    sizes = [spark.table(n).agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(n).alias("model"), "rows")
             for n in ("customer_analytics", "customer_segments", "product_analytics")]
    return reduce(DataFrame.unionByName, sizes)
