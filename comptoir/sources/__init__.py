"""Readers and writers: Parquet tables, CSV/TSV/text files, JDBC tables and exports."""
