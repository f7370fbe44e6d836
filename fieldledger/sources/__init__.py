"""Readers for data landed from the job-management service."""
