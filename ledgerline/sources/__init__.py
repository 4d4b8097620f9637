"""Readers and writers: the table folder, raw shop files, CSV/JSON/Parquet/text
scans and sinks, staging and versioned publishing."""
