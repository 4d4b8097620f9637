"""Spark-native cleaning, quality checks and analytics for shop, clickstream,
bakery-franchise, taxi-trip, HR, daily-sales and exam data.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
SQL expressions.  ``ledgerline.jobs`` binds them to tables stored as Parquet
under one folder, one ``<table>.parquet`` per table.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
