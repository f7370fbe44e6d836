"""Atomic writes of tables, logs and exports."""
