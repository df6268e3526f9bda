"""File utilities that resolve the file system from the path.

Operations use the Hadoop FileSystem API, as Spark does. PyArrow is used only for large listings
and for files opened inside tasks.
"""

import re
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects that Spark uses to access `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` as Spark does, returning a URI that `pyarrow.fs` can open on any node."""
    hadoop_fs, jvm_path = hadoop_path(spark, path)
    return re.sub(
        r"^s3[an]:", "s3:", hadoop_fs.makeQualified(jvm_path).toUri().toASCIIString()
    )


def list_files(
    spark: SparkSession, path: str, recursive: bool = False
) -> list[fs.FileInfo]:
    """List the files in a folder, or the single file at `path`. Return [] if it is missing."""
    arrow_fs, fs_path = fs.FileSystem.from_uri(arrow_uri(spark, path))
    entries = [arrow_fs.get_file_info(fs_path)]
    if entries[0].type == fs.FileType.Directory:
        entries = arrow_fs.get_file_info(fs.FileSelector(fs_path, recursive=recursive))
    return sorted(
        (entry for entry in entries if entry.is_file), key=lambda entry: entry.path
    )


def list_child_names(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Yield child names matching a glob in descending order. A missing folder yields nothing."""
    hadoop_fs, jvm_path = hadoop_path(spark, f"{folder}/{pattern}")
    return (
        child.getPath().getName() for child in reversed(hadoop_fs.globStatus(jvm_path))
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    hadoop_fs, jvm_path = hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(jvm_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    hadoop_fs, jvm_path = hadoop_path(spark, path)
    return hadoop_fs.exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    hadoop_fs, jvm_path = hadoop_path(spark, path)
    hadoop_fs.mkdirs(jvm_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    hadoop_fs, target_path = hadoop_path(spark, target)
    if hadoop_fs.exists(target_path):
        raise FileExistsError(target)
    if not hadoop_fs.rename(hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    hadoop_fs, jvm_path = hadoop_path(spark, path)
    stream = hadoop_fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    hadoop_fs, jvm_path = hadoop_path(spark, path)
    stream = hadoop_fs.create(jvm_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)
