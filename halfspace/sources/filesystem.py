"""Filesystem operations that DataFrame writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified URI.

    Unlike the Hadoop filesystem, it can be used inside executor tasks.
    """
    uri_prefix, path = re.fullmatch(
        r"([^/]*:(?://[^/]*)?)(.*)", uri, re.DOTALL
    ).groups()
    if uri_prefix.startswith("file:"):
        return LocalFileSystem(), path
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri_prefix) + quote(path))


def list_files_recursive(
    spark: SparkSession, pattern: str
) -> Iterator[tuple[str, int]]:
    """Yield the qualified path and size of each file at or under paths matching a glob."""
    hadoop_fs, hadoop_path = _locate(spark, pattern)
    for match in hadoop_fs.globStatus(hadoop_path) or ():
        uri = match.getPath().toString()
        arrow_fs, path = get_arrow_filesystem(uri)
        selector = FileSelector(path, recursive=True) if match.isDirectory() else [path]
        file_infos = arrow_fs.get_file_info(selector)
        yield from (
            (uri + info.path[len(path) :], info.size)
            for info in file_infos
            if info.is_file
        )


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under paths matching a glob."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those Spark treats as hidden."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def detach_checksum(spark: SparkSession, path: str) -> str:
    """Rename a local file to detach it from its ``.crc`` file and return the resulting path.

    A stale checksum would otherwise make the file unreadable after an edit.
    """
    fs, hadoop_path = _locate(spark, path)
    if fs.getUri().getScheme() != "file":
        return path
    fs.getRawFileSystem().rename(hadoop_path, hadoop_path.suffix(".plain"))
    return f"{path}.plain"


def move(
    spark: SparkSession, source: str, target: str, *, replace_file: bool = False
) -> None:
    """Move a completed file or folder to its final path with a single rename."""
    fs, target_path = _locate(spark, target)
    source_path = _get_hadoop_class(spark, "Path")(source)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")
    elif replace_file and fs.isFile(target_path):
        rename_enum = _get_hadoop_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _get_hadoop_class(spark, "FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        context.rename(source_path, target_path, options)
    else:
        raise FileExistsError(target)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named hidden folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/_scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
