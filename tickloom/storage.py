"""Path operations, small-file I/O and scratch space on any file system configured for Spark."""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import default_setting, is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class FileSystem:
    """Wrapper around the Hadoop file system for a path. It only deletes folders it created."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths of the files and folders that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Fetch the paths from the JVM as one string to avoid several Py4J calls per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return sorted(
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        )

    def names(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted names of the entries in a folder that match a glob pattern."""
        return [
            posixpath.basename(path)
            for path in self.glob(f"{literal(folder)}/{pattern}")
        ]

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_scratch_folder(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = self._make_unique_folder(parent, "tickloom")
        self._fs.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named hidden folder that is deleted when the context exits."""
        path = self._make_unique_folder(parent, "_staging")
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target's parent must exist and the target must not."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"cannot move {source} to {target}")

    def first_line(self, path: str) -> str | None:
        """Read the first line of a possibly compressed file or a folder's first non-empty part."""
        hadoop_path = self._path(path)
        status = self._fs.getFileStatus(hadoop_path)
        if status.isDirectory():
            lines = map(self.first_line, self.glob(f"{literal(path)}/[!_.]*"))
            return next((line for line in lines if line is not None), None)
        if status.getLen() == 0:
            return None
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
        codec = codec_factory.getCodec(hadoop_path)
        java_io = self._jvm.java.io
        with closing(self._fs.open(hadoop_path)) as raw_stream:
            stream = codec.createInputStream(raw_stream) if codec else raw_stream
            return java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()

    def create(self, path: str, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def _make_unique_folder(self, parent: str, prefix: str) -> str:
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        return path


class CommitLog:
    """A folder of sequentially numbered JSON records. The latest holds the committed state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark, folder)
        self._folder = folder
        file_names = self._files.names(folder, "[0-9]*.json")
        self._next = int(file_names[-1].removesuffix(".json")) if file_names else 0
        self._latest = {}

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if there is none. Reads only new records."""
        while self._files.exists(self._next_path()):
            self._latest = json.loads(self._files.first_line(self._next_path()))
            self._next += 1
        return self._latest

    def add(self, record: dict) -> None:
        """Append after the record `latest` last returned. Fails if another writer did so first."""
        self._files.create(self._next_path(), json.dumps(record))

    def _next_path(self) -> str:
        return f"{self._folder}/{self._next:012d}.json"


def literal(path: str) -> str:
    """Escape glob metacharacters, for readers that treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint folder, valid until the application exits."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return f"{_get_scratch_root(spark, root)}/{label}-{uuid.uuid4().hex}"


@cache
def _get_scratch_root(spark: SparkSession, checkpoint_folder: str) -> str:
    return FileSystem(spark, checkpoint_folder).make_scratch_folder(checkpoint_folder)


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Compute a DataFrame once, into a shared scratch table that survives executor loss.

    This truncates the lineage like a checkpoint, but still allows column pruning and predicate
    pushdown in later scans.
    """
    path = make_scratch_path(df.sparkSession, label)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List folders with one task per core instead of one per folder, unless already configured."""
    num_cores = spark.sparkContext.defaultParallelism
    return default_setting(spark, _LISTING_PARALLELISM_SETTING, str(num_cores))
