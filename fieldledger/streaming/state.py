"""Stateful streaming operators that keep per-key state in Spark's state store."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from fieldledger.functions.values import any_of, alias_columns
from fieldledger.sources.feed import EVENT_ORDER


def running_max_per_key(
    df: DataFrame, key: str, values: Mapping[str, Column]
) -> DataFrame:
    """Return each key in the batch with the running maximum of each value. Requires update output mode.

    `is_news` is true if the current batch set a new maximum. Rows with a null key pass through and are not
    stored in state. Partial aggregation reduces a hot key to one row per task before it reaches the state store.
    """
    # Ties go to the earlier batch, so a duplicate row does not set `is_news`.
    batch_priority = -F.unix_micros(F.current_timestamp())
    candidates_df = df.select(
        key, *alias_columns(values), batch_priority.alias("batch")
    )
    tagged_values = {
        name: F.when(F.isnotnull(name), F.struct(F.col(name).alias("value"), "batch"))
        for name in values
    }
    max_df = (
        candidates_df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(*(F.max(tagged_values[name]).alias(name) for name in values))
    )
    has_new_max = any_of(F.col(name)["batch"] == batch_priority for name in values)
    keyed_df = max_df.select(
        key,
        *alias_columns({name: f"{name}.value" for name in values}),
        has_new_max.alias("is_news"),
    )
    return keyed_df.union(
        candidates_df.filter(F.isnull(key)).select(key, *values, F.lit(True))
    )


_OBSERVATION_SCHEMA = "event_time long, fetched_at long, row_id long, status string"


def _aggregate_first_and_last(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_table = pa.table(batch).sort_by(
            [(name, "ascending") for name in EVENT_ORDER]
        )
        aggregations = [
            (name, agg_func)
            for agg_func in ("first", "last")
            for name in (*EVENT_ORDER, "status")
        ]
        aggregated = sorted_table.group_by("job_id", use_threads=False).aggregate(
            aggregations
        )
        columns = [aggregated[f"{name}_{agg_func}"] for name, agg_func in aggregations]
        yield from pa.table(
            [aggregated["job_id"], *columns], ["job_id", *map("_".join, aggregations)]
        ).to_batches()


class LastObservationProcessor(StatefulProcessor):
    """Stores each job's last observation and first-seen time, and emits their values from before the current batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState(
            "known", f"first_seen long, {_OBSERVATION_SCHEMA}"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        first = last = None
        for _, *bounds in rows:
            first = min(bounds[:4], first or bounds[:4])
            last = max(bounds[4:], last or bounds[4:])
        first_seen, *previous_last = self.known.get() or (None,)
        if first_seen is None:
            self.known.update((first[0], *last))
            return
        self.known.update((min(first_seen, first[0]), *max(previous_last, last)))
        field_names = ["job_id", "late_since", "first_seen", *EVENT_ORDER, "status"]
        yield Row(*field_names)(
            key[0],
            first[0] if first < previous_last else None,
            first_seen,
            *previous_last,
        )

    def close(self) -> None:
        """Do nothing, as no resources are held outside the state store."""


def track_last_observations(observations: DataFrame) -> DataFrame:
    """Return the last observation before the current batch for each of its jobs that is already in state.

    The input is a stream of (job_id, event_time, fetched_at, row_id, status). The output adds `first_seen` and
    `late_since`, the event time of the job's earliest row in the batch if that row sorts before the stored observation.
    Only each job's first and last rows per Arrow batch are shuffled, which avoids skew from hot keys.
    """
    timestamp_columns = ["event_time", "fetched_at"]
    micros_df = observations.withColumns(
        {name: F.unix_micros(name) for name in timestamp_columns}
    )
    bounds_schema = ", ".join(
        field.replace(" ", f"_{suffix} ")
        for suffix in ("first", "last")
        for field in _OBSERVATION_SCHEMA.split(", ")
    )
    grouped_by_job = micros_df.mapInArrow(
        _aggregate_first_and_last, f"job_id long, {bounds_schema}"
    ).groupBy("job_id")
    output_schema = (
        f"job_id long, late_since long, first_seen long, {_OBSERVATION_SCHEMA}"
    )
    previous_state_df = grouped_by_job.transformWithState(
        LastObservationProcessor(), output_schema, outputMode="Append", timeMode="None"
    )
    return previous_state_df.withColumns(
        {
            name: F.timestamp_micros(name)
            for name in ("late_since", "first_seen", *timestamp_columns)
        }
    )
