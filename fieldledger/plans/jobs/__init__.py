"""Pipelines for syncing, selecting and reporting on jobs."""
