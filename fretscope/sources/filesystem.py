"""Thin wrappers around the Hadoop FileSystem API, so that jobs work with any URI scheme the cluster supports."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def combine_globs(patterns: Iterable[str]) -> str:
    """Return a single glob that matches any of the patterns."""
    return "{" + ",".join(sorted(patterns)) + "}"


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob. Intended for commits, partitions and buckets, not image files."""
    fs, hadoop_path = resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve_filesystem(spark, source)
    if not fs.rename(hadoop_path, resolve_filesystem(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")
