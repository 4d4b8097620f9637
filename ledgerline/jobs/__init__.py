"""Ready-to-run queries over a table folder.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the result DataFrame (lazily;
jobs that must publish tables write them under the session workspace)."""
