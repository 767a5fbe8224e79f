"""Utilities for Hadoop-compatible file systems: local disks, HDFS and object stores."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes this marker last, so a folder that has it is complete.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match ``pattern``."""
    file_system, path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a success marker."""
    file_system, marker = hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return file_system.exists(marker)


def complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the subfolders that contain a success marker, sorted by name."""
    return [
        marker.rpartition("/")[0]
        for marker in glob(spark, f"{folder}/*/{SUCCESS_MARKER}")
    ]


def literal(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", location)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Atomically create an empty file. Fails if it already exists."""
    file_system, path = hadoop_path(spark, location)
    file_system.create(path, False).close()
