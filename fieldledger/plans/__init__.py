"""Batch jobs, grouped by domain.

Every job takes a SparkSession and the input directory, and returns a DataFrame. A job that writes also
takes `output_dir`; if omitted, it writes to a new scratch directory, which makes the call a dry run.
A `.sql` file next to a job is an independent reference implementation used by the tests.
"""
