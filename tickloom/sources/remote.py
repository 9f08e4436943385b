"""Executor-side file listing and reading, using PyArrow file systems."""

import io
import os
import posixpath
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.tables import (
    create_small_dataframe,
    repartition_for_parallelism,
)

# The top levels of a directory tree are listed one at a time, repartitioning after each level.
_FAN_OUT_LEVELS = 2

_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and the path within it."""
    # PyArrow calls Hadoop's s3a scheme s3, and would read a percent sign in a URI as an escape.
    scheme = re.match(r"\w+:(?://[^/]*)?(?=/)", path)
    if scheme is None:
        return arrow_fs.LocalFileSystem(), os.path.abspath(path)
    uri = re.sub("^s3a:", "s3:", scheme[0]) + "/"
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = arrow_fs.FileSystem.from_uri(uri)
    fs, root = _filesystem_cache[uri]
    return fs, root.rstrip("/") + path[scheme.end() :]


def read_file_bytes(path: str) -> bytes | None:
    """Return a file's bytes, or None if the file does not exist."""
    fs, fs_path = resolve_filesystem(path)
    if not fs.get_file_info(fs_path).is_file:
        return None
    with fs.open_input_file(fs_path) as stream:
        return stream.read()


def first_line(path: str) -> str:
    """Read the first line of a possibly compressed file, or of a folder's first part with one."""
    fs, fs_path = resolve_filesystem(path)
    if not fs.get_file_info(fs_path).is_file:
        parts = sorted(part for part, _ in _list_entries(path, recursive=False))
        visible_parts = [
            part for part in parts if posixpath.basename(part)[0] not in "_."
        ]
        return next(filter(None, map(first_line, visible_parts)), "")
    with io.TextIOWrapper(fs.open_input_stream(fs_path), "utf-8", "replace") as reader:
        return reader.readline().removesuffix("\n")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every file under a folder. All listing runs on executors."""

    def expand_folders(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for entry in batch.to_pylist():
                if not entry["is_file"] and (
                    children := _list_entries(entry["path"], recursive)
                ):
                    yield pa.record_batch(
                        list(zip(*children, strict=True)), batch.schema
                    )

    schema = "path string, is_file boolean"
    entries_df = create_small_dataframe(spark, [(folder, False)], schema)
    for level in range(_FAN_OUT_LEVELS + 1):
        repartitioned_df = (
            repartition_for_parallelism(entries_df, "path") if level else entries_df
        )
        entries_df = repartitioned_df.mapInArrow(
            partial(expand_folders, level == _FAN_OUT_LEVELS), schema
        )
    return entries_df.filter("is_file").select("path")


def _list_entries(folder: str, recursive: bool) -> list[tuple[str, bool]]:
    fs, fs_path = resolve_filesystem(folder)
    entries = fs.get_file_info(arrow_fs.FileSelector(fs_path, True, recursive))
    return [
        (folder + entry.path.removeprefix(fs_path), entry.is_file) for entry in entries
    ]
