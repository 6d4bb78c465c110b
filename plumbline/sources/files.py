"""Hadoop FileSystem helpers that work with any storage Spark is configured for."""

import re

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def count_files(spark: SparkSession, directory: str) -> int:
    """Count the entries in a directory, excluding the hidden ones that Spark ignores."""
    fs, pattern = _resolve(spark, f"{directory}/[!_.]*")
    return len(fs.globStatus(pattern))


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of `parent` that have a `_SUCCESS` marker."""
    return sorted(
        re.findall(r"([^/]+)/_SUCCESS", _glob_listing(spark, f"{parent}/*/_SUCCESS"))
    )


def partition_values(spark: SparkSession, directory: str, column: str) -> list[str]:
    """Return the integer partition values of `column` under `directory`, as strings."""
    return re.findall(
        rf"/{column}=(-?\d+)[,}}]", _glob_listing(spark, f"{directory}/{column}=*")
    )


def _glob_listing(spark: SparkSession, pattern: str) -> str:
    """Return all matching paths as a single string to minimize JVM round trips."""
    fs, hadoop_path = _resolve(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the Spark application exits. Fail if it exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory created by `make_temporary_folder` now. No-op for any other path."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path. Fail if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return qualify_path(spark, path)
