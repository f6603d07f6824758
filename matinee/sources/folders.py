"""Hadoop FileSystem operations missing from the DataFrame API, for any storage Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder. Only that subfolder is deleted on application exit."""
    location = f"{parent.rstrip('/')}/matinee-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, location)
    if file_system.exists(path) or not file_system.mkdirs(path):
        raise OSError(f"Cannot create a new folder at {location}.")
    file_system.deleteOnExit(path)
    return location


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named subfolder. Only that subfolder is deleted on context exit."""
    location = make_temporary_folder(spark, parent)
    try:
        yield location
    finally:
        file_system, path = _resolve(spark, location)
        file_system.delete(path, True)
