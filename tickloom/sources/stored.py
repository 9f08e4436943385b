"""A Parquet table updated in numbered batches, with atomic and idempotent commits."""

import uuid
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.operators.skew import find_hot_keys
from tickloom.operators.tables import repartition_by_row_count, get_latest_by_key
from tickloom.session import default_setting, get_rows_per_task
from tickloom.sources.delimited import Schema, to_struct_type
from tickloom.storage import CommitLog, FileSystem

# Number of buckets for a new table. An existing table keeps its original bucket count.
BUCKETS_SETTING = "spark.tickloom.tableBuckets"
DEFAULT_BUCKETS = 8

_BATCH_COLUMN = "written_in_batch"
_BUCKET_COLUMN = "bucket"

# A task keeps up to this many files open before falling back to sorting its rows by bucket.
_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 16

# The output of one write to one bucket: its `folder` and its size in `bytes`.
_Layer = dict


class StoredTable:
    """A bucketed, merge-on-read Parquet table backed by a commit log.

    Each batch writes its own rows to a new folder, then commits a manifest of folders. Readers see
    only committed folders, so an interrupted write leaves the last committed state intact.
    With `keys`, rows are upserted; otherwise they are appended.

    Rows are bucketed by the hash of `bucket_by`, which defaults to the first key. Compaction is
    size-tiered: when a bucket has more than `max_layers` layers of similar size, only those are
    merged, so a row is rewritten only when its layer's data has at least doubled. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = (),
        bucket_by: str | None = None,
        max_layers: int = 8,
    ):
        if keys and bucket_by not in (None, *keys):
            raise ValueError("a table with keys is divided by one of them")
        self._spark = spark
        self._path = path
        self._schema = to_struct_type(schema)
        self._keys = list(keys)
        self._bucket_by = bucket_by or next(iter(keys), None)
        self._max_layers = max_layers
        self._buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        self._files = FileSystem(spark, path)
        self._commits = CommitLog(spark, f"{path}/_commits")

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._commits.latest().get("batch", -1)

    def notes(self) -> dict:
        """Return the metadata committed with the last batch."""
        return self._commits.latest().get("notes", {})

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the full or partial keys in `keys_df`.

        `keys_df` is evaluated twice: to prune the scan, as in `read_near`, and for the semi join.
        """
        bucket_layers = self._stacks()
        if keys_df is None or not bucket_layers:
            df = self._scan(chain(*bucket_layers.values()))
            total_bytes = sum(
                layer["bytes"] for layer in chain(*bucket_layers.values())
            )
            # Skip counting rows if the table's size in bytes is within the per-task row limit.
            if (
                self._keys
                and self._is_layered()
                and total_bytes > get_rows_per_task(self._spark)
            ):
                return self._newest_of_many(df)
            return self._current(df)
        return self._current(
            self._near(keys_df).join(keys_df, keys_df.columns, "left_semi")
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows in the buckets and date ranges covered by `keys_df`.

        All other buckets are pruned, so a small batch avoids a full scan of a large table.
        """
        return self._current(self._near(keys_df))

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        notes: dict | None = None,
        retain: Column | None = None,
        row_count: int = 0,
    ) -> None:
        """Commit a batch with at most one row per key. IDs up to `last_batch` are ignored.

        Rows that fail the `retain` predicate are obsolete and are dropped during compaction.
        If the estimated `row_count` exceeds the per-task limit, the write skips the shuffle.
        """
        if batch_id <= self.last_batch():
            return
        bucket_layers = self._stacks()
        layers_to_compact = []
        rebalance = row_count <= get_rows_per_task(self._spark)
        for bucket, layer in self._write_layers(
            df.to(self._schema), batch_id, rebalance
        ).items():
            layers = [*bucket_layers.get(bucket, []), layer]
            compact_from = self._settled_layers(layers)
            bucket_layers[bucket], layers_to_compact = (
                layers[:compact_from],
                layers_to_compact + layers[compact_from:],
            )
        if layers_to_compact:
            compacted_df = self._newest(self._scan(layers_to_compact)).filter(
                "true" if retain is None else retain
            )
            for bucket, layer in self._write_layers(compacted_df, batch_id).items():
                bucket_layers[bucket].append(layer)
        manifest = {"buckets": self._buckets, "stacks": bucket_layers}
        self._commits.add({"batch": batch_id, "notes": notes or {}} | manifest)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or interrupted batches, for the owner to clean up."""
        active_folders = {layer["folder"] for layer in chain(*self._stacks().values())}
        written_paths = self._files.glob(f"{self._path}/batch-*/{_BUCKET_COLUMN}=*")
        return [
            path
            for path in written_paths
            if "/".join(path.split("/")[-2:]) not in active_folders
        ]

    def _stacks(self) -> dict[str, list[_Layer]]:
        """Return each bucket's layers, oldest first, and load the committed bucket count."""
        commit = self._commits.latest()
        if commit and "stacks" not in commit:
            raise ValueError(
                f"{self._path} was written without buckets and has to be rebuilt"
            )
        self._buckets = commit.get("buckets", self._buckets)
        return dict(commit.get("stacks", {}))

    def _bucket(self) -> Column:
        if self._bucket_by is None:
            return F.lit(0)
        value = F.col(self._bucket_by).cast(self._schema[self._bucket_by].dataType)
        return F.pmod(F.xxhash64(value), F.lit(self._buckets))

    def _near(self, keys_df: DataFrame) -> DataFrame:
        bucket_layers = self._stacks()
        date_columns = [name for name, dtype in keys_df.dtypes if dtype == "date"]
        has_bucket_key = self._bucket_by in keys_df.columns
        buckets_expr = (
            F.collect_set(self._bucket().cast("string"))
            if has_bucket_key
            else F.lit(list(bucket_layers))
        )
        buckets, *date_ranges = keys_df.agg(
            buckets_expr, *[F.array(F.min(c), F.max(c)) for c in date_columns]
        ).first()
        df = self._scan(
            layer for bucket in buckets for layer in bucket_layers.get(bucket, [])
        )
        for name, date_range in zip(date_columns, date_ranges, strict=True):
            df = df.filter(F.col(name).between(*date_range))
        return df

    def _is_layered(self) -> bool:
        return any(len(layers) > 1 for layers in self._stacks().values())

    def _current(self, df: DataFrame) -> DataFrame:
        return self._newest(df) if self._is_layered() else df.select(self._schema.names)

    def _settled_layers(self, layers: list[_Layer]) -> int:
        """Return how many of the oldest layers to exclude from compaction.

        Compaction starts at the first layer that has at least `max_layers` newer layers and is no
        larger than their combined size.
        """
        sizes = [layer["bytes"] for layer in layers]
        candidates = range(len(layers) - self._max_layers)
        return next(
            (i for i in candidates if sizes[i] <= sum(sizes[i + 1 :])), len(layers)
        )

    def _write_layers(
        self, df: DataFrame, batch_id: int, rebalance: bool = True
    ) -> dict[str, _Layer]:
        batch_folder = f"batch-{batch_id:012d}-{uuid.uuid4().hex}"
        path = f"{self._path}/{batch_folder}"
        df = df.withColumns(
            {
                _BATCH_COLUMN: F.lit(batch_id).cast("bigint"),
                _BUCKET_COLUMN: self._bucket(),
            }
        )
        # Rebalancing writes a small bucket as one file, and still splits a large one across tasks.
        output_df = (
            df.hint("rebalance", _BUCKET_COLUMN)
            if rebalance and self._bucket_by
            else df
        )
        with default_setting(
            df.sparkSession,
            _MAX_CONCURRENT_WRITERS_SETTING,
            str(_MAX_CONCURRENT_WRITERS),
        ):
            output_df.write.parquet(
                path, partitionBy=_BUCKET_COLUMN, compression="zstd"
            )
        return {
            bucket_folder.partition("=")[2]: {
                "folder": f"{batch_folder}/{bucket_folder}",
                "bytes": self._files.size(f"{path}/{bucket_folder}"),
            }
            for bucket_folder in self._files.names(path, f"{_BUCKET_COLUMN}=*")
        }

    def _scan(self, layers: Iterable[_Layer]) -> DataFrame:
        schema = StructType([*self._schema, StructField(_BATCH_COLUMN, LongType())])
        folders = [f"{self._path}/{layer['folder']}" for layer in layers]
        return self._spark.read.schema(schema).parquet(*folders)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_df = (
            get_latest_by_key(df, self._keys, _BATCH_COLUMN) if self._keys else df
        )
        return latest_df.select(self._schema.names)

    def _newest_of_many(self, df: DataFrame) -> DataFrame:
        """Deduplicate like `_newest`, with bounded partition sizes and salting for hot keys.

        Partitioning by the bucket key keeps related rows together, so they compress well.
        """
        hot_keys = find_hot_keys(df, [self._bucket_by])
        salt = {"_salt": hot_keys.salt(self._keys)} if hot_keys else {}
        df = repartition_by_row_count(
            df.withColumns(salt), hot_keys.total_rows, self._bucket_by, *salt
        )
        return get_latest_by_key(df, [*self._keys, *salt], _BATCH_COLUMN).select(
            self._schema.names
        )
