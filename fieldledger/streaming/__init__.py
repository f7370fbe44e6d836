"""Structured Streaming jobs that consume the source tables.

Per-key state is kept in Spark's state store, and results are committed to the output directory together with
their batch ID. Rows may arrive days late and must not be dropped: a row that is too late to be handled from state
is reconciled against the stored history, reading only the affected daily partitions.
"""
