"""Default settings shared across jobs."""

from datetime import UTC, datetime

# Time zone of the job-management service's timestamps that have no UTC offset.
SOURCE_TIMEZONE = "Pacific/Auckland"

# Results never depend on the system clock: jobs that need the current time take a run time. This fixed
# default keeps calls that omit it deterministic. The CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)
