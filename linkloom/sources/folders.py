"""Directory operations for any Hadoop-compatible file system (local, HDFS or an object store)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

# Write options that make Spark create a _SUCCESS marker once all output files are committed.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# By default, a file stream skips files whose modification time is over a week older than the newest file's.
ACCEPT_OLD_FILES = {"maxFileAge": "36500d"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme, as required by other libraries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if an output path already exists, so that it is never overwritten."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write with `SUCCESS_MARKER_OPTIONS` completed, based on its _SUCCESS marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, excluding marker and hidden files, or [] if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def partitions(
    spark: SparkSession, path: str, column: str, values: Iterable[int]
) -> list[str]:
    """Return a table's existing partition directories for the given values of `column`."""
    partition_names = {f"{column}={value}" for value in values}
    return [
        f"{path}/{name}" for name in list_names(spark, path) if name in partition_names
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest of the names, sizes and modification times of the data files at a path, without reading them."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def commit_staging_dir(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Rename a completed staging directory to its final path, which must not already exist."""
    require_absent(spark, path)
    fs, source_path = _get_fs_and_path(spark, staging_dir)
    if not fs.rename(source_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"could not rename {staging_dir} to {path}")


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a scratch directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a directory immediately, but only if this run registered it with `remove_at_exit`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, which determines its processing order in a file stream."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
