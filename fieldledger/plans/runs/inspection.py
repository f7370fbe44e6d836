"""Query and compact the tables in an output directory."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldledger import files
from fieldledger.sinks.layouts import parse_partition_value
from fieldledger.sinks.run import Run


def select_records(
    spark: SparkSession,
    input_dir: str,
    table: str,
    output_dir: str | None = None,
    columns: Sequence[str] = ("*",),
    where: str = "true",
    order_by: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Return the current rows of a target, log, export or quarantine table. `where` is a SQL predicate."""
    df = Run(spark, input_dir, output_dir).table(table).filter(where)
    if order_by:
        df = df.orderBy(*order_by)
    return (df if limit is None else df.limit(limit)).select(*columns)


def compact_log(
    spark: SparkSession,
    input_dir: str,
    table: str,
    output_dir: str,
    small_megabytes: int = 64,
) -> DataFrame:
    """Compact the small directories left by appends to a log or archive table, and return the table.

    Partitioning is preserved. Other jobs can safely append while compaction runs.
    """
    run = Run(spark, input_dir, output_dir)
    with run.step(f"compact-{table}") as step:
        layout = run.store.layout(table)
        small_folders_by_partition = defaultdict(list)
        for folder in run.store.folders(table):
            if (
                folder.startswith(f"{run.store.root}/")
                and files.size(spark, folder) < small_megabytes * 2**20
            ):
                small_folders_by_partition[
                    layout and parse_partition_value(folder)
                ].append(folder)
        if folders_to_compact := [
            folder
            for folders in small_folders_by_partition.values()
            if len(folders) > 1
            for folder in folders
        ]:
            df = run.store.scan(table, folders_to_compact)
            step.append(
                table,
                df if layout else df.hint("rebalance"),
                instead_of=folders_to_compact,
            )
    return run.table(table)
