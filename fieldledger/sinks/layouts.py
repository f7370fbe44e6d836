"""Table layouts that use Spark's native `partitionBy` and `bucketBy` to prune partitions and avoid shuffles.

Each write goes to `<table>/_write=<id>/<column>=<value>`. Both levels are ordinary partition columns.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.functions.values import quote_identifier

WRITE_COLUMN = "_write"
BUCKET_COLUMN = "_bucket"
DAY_COLUMN = "_day"


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme. If `key` is set, the partition column is the key's bucket ID, added on write.

    Partition columns whose names start with an underscore are hidden from readers.
    """

    column: str
    key: str | None = None
    buckets: int | None = None

    def bucket(self) -> Column:
        """Return the bucket ID that Spark's `bucketBy` assigns to a row."""
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column, adding it first if bucketed. Large partitions are split across tasks."""
        return (df.withColumn(self.column, self.bucket()) if self.key else df).hint(
            "rebalance", self.column
        )

    def write(self, df: DataFrame, path: str) -> None:
        writer = df.write.format("parquet").partitionBy(self.column)
        if not self.key:
            writer.save(path)
            return
        # Spark only supports bucketed writes to catalog tables.
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(
                table_name, path=path
            )


DAILY_LAYOUT = PartitionLayout(DAY_COLUMN)


def parse_partition_value(partition_path: str) -> str:
    """Extract the partition value from a path ending in `<column>=<value>`."""
    return partition_path.rpartition("=")[2]


def read_partitions(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories of one table. Filters on the partition column trigger partition pruning."""
    read_options = (
        {"basePath": folders[0].rpartition(f"/{WRITE_COLUMN}=")[0]} if folders else {}
    )
    return spark.read.load(list(folders), "parquet", schema, **read_options).select(
        *map(quote_identifier, schema.names)
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit. Its data files are not deleted."""
    table_name = f"fieldledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def register_bucketed_table(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    layout: PartitionLayout,
) -> Iterator[DataFrame]:
    """Temporarily register bucket directories as a catalog table, so joins and aggregations on its key avoid a shuffle."""
    location = (
        folders[0]
        .rpartition(f"/{WRITE_COLUMN}=")[0]
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    partition_specs = " ".join(
        f"PARTITION ({WRITE_COLUMN} = '{parse_partition_value(folder.rpartition('/')[0])}', {layout.column} = {parse_partition_value(folder)})"
        for folder in folders
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({WRITE_COLUMN} string, {layout.column} int)"
            f" CLUSTERED BY ({quote_identifier(layout.key)}) INTO {layout.buckets} BUCKETS LOCATION '{location}'"
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {partition_specs}")
        yield spark.table(table_name).drop(WRITE_COLUMN, layout.column)
