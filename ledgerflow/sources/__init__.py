"""Readers and writers: Parquet tables, XML leg files, JSON map documents, XML instructions."""
