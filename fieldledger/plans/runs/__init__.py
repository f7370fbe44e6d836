"""Pipelines that chain multiple syncs, and their run log."""
