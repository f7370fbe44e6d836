"""Spark session setup and shared scratch directory management."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fieldledger import files

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column slows down building a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark propagates local properties to a step's writer threads.
_SCRATCH_PROPERTY = "fieldledger.scratch"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. Any other classic session also works, in any time zone."""
    builder = SparkSession.builder.appName("fieldledger").config(
        map=_SPARK_CONFIG | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which outlives the loss of any executor."""
    sc = spark.sparkContext
    if parent_dir := sc.getLocalProperty(_SCRATCH_PROPERTY):
        return f"{parent_dir}/{uuid.uuid4().hex}"
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/fieldledger-{sc.applicationId}/{uuid.uuid4().hex}"


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch files to a new directory, and delete it on exit.

    A job's result may lazily read staged data, so it must be consumed inside the block.
    """
    sc = spark.sparkContext
    parent_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    scratch_dir = new_scratch_path(spark)
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, parent_dir)
        fs.delete(hadoop_path, True)
