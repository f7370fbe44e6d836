"""Helpers for reading and writing small files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_json_file(spark: SparkSession, path: str, document: dict) -> None:
    create(spark, path, json.dumps(document, indent=1, default=str).encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing and renaming a temporary file. Fails if the path already exists."""
    fs, target_path = get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise (FileExistsError if fs.exists(target_path) else OSError)(
            f"Cannot create {path}"
        )


def read_json_file(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_latest_json_file(spark: SparkSession, pattern: str) -> dict | None:
    """Read the JSON file whose name sorts last among the glob matches, or return None if nothing matches."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return (
        read_json_file(spark, matches[len(matches) - 1].getPath().toString())
        if matches
        else None
    )
