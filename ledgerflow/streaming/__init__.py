"""Structured Streaming versions of ingest, landing, pairing, positions and map upkeep.

Sources are folders that new Parquet files land in; each micro-batch's output is written
under its epoch id with overwrite, so a batch replayed after a restart replaces its own
output, and the checkpoint keeps source offsets and operator state across restarts.
"""
