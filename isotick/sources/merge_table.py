"""Upserts into plain Parquet directories, without ever overwriting a file.

A merge writes the affected partitions to a new folder, then publishes a numbered commit file that
maps each partition to its current folders. Readers use the latest commit, so an interrupted merge
is never visible and loses no data. Assumes a single writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotick.sources import storage
from isotick.sources.formats import empty_table
from isotick.sources.workspace import cached

# An append compacts a partition's most recent folders once this many are of similar size.
FOLDERS_PER_FOLD = 8


@dataclass(frozen=True)
class Commit:
    """Metadata for a table version: each partition's folders and the last committed batch ID."""

    number: int = 0
    batch_id: int = -1
    schema: str = ""
    folders: dict[str, list[str]] = field(default_factory=dict)
    newest_by: Sequence[str] = ()

    def paths(self, table: str, partitions: Collection[int] | None = None) -> list[str]:
        return [
            _partition_path(table, folder, part)
            for part, folders in self.folders.items()
            if partitions is None or int(part) in partitions
            for folder in folders
        ]


@dataclass(frozen=True, eq=False)
class MergeTable:
    """A versioned Parquet table at ``path`` that supports upserts.

    ``partition`` is a non-null, low-cardinality integer expression, such as the row's month. If
    omitted, all rows go to partition 0. Appended files are sorted by the ``sorted_by`` columns to
    enable data skipping. If ``newest_by`` is set, the remaining columns form the key and reads
    return only the row with the greatest ``newest_by`` values per key, so ``append`` is an upsert.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column | None = None
    sorted_by: Sequence[str] = ()
    newest_by: Sequence[str] = ()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``."""
        df = _read(self.spark, self._last().paths(self.path, partitions), self.schema)
        return _get_latest_records(df, self.newest_by)

    def partitions(self) -> list[int]:
        return sorted(map(int, self._last().folders))

    def partitions_of(self, df: DataFrame) -> list[int]:
        return df.agg(F.collect_set(self._part)).first()[0]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, so that a replay can be skipped."""
        return batch_id <= self._last().batch_id

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int = -1,
    ) -> None:
        """Upsert ``df`` by applying ``combine`` to the old and new rows of each affected partition.

        ``df`` must be pre-aggregated so that it has no skewed keys. ``combine`` groups by ``key``,
        whose first column must determine the partition. This lets a single range repartition on
        the key serve both the aggregation and the file layout. Other partitions are neither read
        nor written.
        """
        if not self.partitions():
            self.append(df, batch_id)
            return
        with cached(df) as incoming_df:
            if affected_partitions := self.partitions_of(incoming_df):
                union_df = self.read(affected_partitions).unionByName(incoming_df)
                replaced_paths = self._last().paths(self.path, affected_partitions)
                self._commit(
                    replaced_paths, combine(union_df.repartitionByRange(*key)), batch_id
                )

    def append(self, df: DataFrame, batch_id: int = -1) -> None:
        """Append ``df``, compacting small folders in the same commit and skipping large ones."""
        latest = self._last()
        paths_by_partition = (
            latest.paths(self.path, [int(part)]) for part in latest.folders
        )
        to_compact = [
            path
            for paths in paths_by_partition
            for path in _select_folders_to_compact(self.spark, paths)
        ]
        if to_compact:
            df = _get_latest_records(
                df.unionByName(_read(self.spark, to_compact, self.schema)),
                self.newest_by,
            )
        self._commit(to_compact, self._arranged(df), batch_id)

    def replace(
        self, partitions: Collection[int], df: DataFrame, batch_id: int = -1
    ) -> None:
        """Atomically truncate ``partitions`` and append ``df``."""
        self._commit(
            self._last().paths(self.path, partitions), self._arranged(df), batch_id
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.partition is None:
            return df
        return df.withColumn("part", self.partition).hint("rebalance", "part")

    @property
    def _part(self) -> Column:
        return F.lit(0) if self.partition is None else self.partition

    def _commit(
        self, replaced_paths: Collection[str], df: DataFrame, batch_id: int
    ) -> None:
        previous = self._last()
        folder = f"data-{previous.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        sorted_df = df.withColumn("part", self._part).sortWithinPartitions(
            "part", *self.sorted_by
        )
        sorted_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")

        folders, replaced_paths = {}, set(replaced_paths)
        for part, names in previous.folders.items():
            if retained := [
                name
                for name in names
                if _partition_path(self.path, name, part) not in replaced_paths
            ]:
                folders[part] = retained
        for name in storage.list_names(self.spark, f"{self.path}/{folder}", "part="):
            folders.setdefault(name.removeprefix("part="), []).append(folder)
        last_batch_id = max(batch_id, previous.batch_id)
        commit = Commit(
            previous.number + 1, last_batch_id, self.schema, folders, self.newest_by
        )
        commit_path = _commit_path(self.path, commit.number)
        storage.publish_note(self.spark, commit_path, json.dumps(asdict(commit)))

    def _last(self) -> Commit:
        return _find_latest_commit(self.spark, self.path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a ``MergeTable`` given only its path."""
    commit = _find_latest_commit(spark, path)
    if not commit.number:
        raise FileNotFoundError(f"there is no merged table at {path}")
    return _get_latest_records(
        _read(spark, commit.paths(path), commit.schema), commit.newest_by
    )


def list_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders not referenced by the latest commit, excluding those of an in-progress merge."""
    commit = _find_latest_commit(spark, path)
    written_paths = (
        f"{path}/{folder}/{part}"
        for folder in storage.list_names(spark, path, "data-")
        if int(folder.split("-")[1]) <= commit.number
        for part in storage.list_names(spark, f"{path}/{folder}", "part=")
    )
    return sorted(set(written_paths).difference(commit.paths(path)))


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def _get_latest_records(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    if not order_cols:
        return df
    key_cols = [name for name in df.columns if name not in order_cols]
    latest_df = df.groupBy(key_cols).agg(F.max(F.struct(*order_cols)).alias("newest"))
    return latest_df.select(*key_cols, "newest.*").select(df.columns)


def _select_folders_to_compact(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the longest suffix of ``paths`` whose first folder is no larger than the rest combined.

    The suffix must have at least ``FOLDERS_PER_FOLD`` folders. A folder is only compacted into one
    at least twice its size, which limits write amplification.
    """
    if len(paths) < FOLDERS_PER_FOLD:
        return []
    sizes = [storage.get_size_bytes(spark, path) for path in paths]
    start_indices = range(len(paths) - FOLDERS_PER_FOLD + 1)
    return next(
        (paths[i:] for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])), []
    )


def _partition_path(table: str, folder: str, part: str) -> str:
    return f"{table}/{folder}/part={part}"


def _commit_path(table: str, version: int) -> str:
    return f"{table}/_commits/{version:08d}.json"


def _find_latest_commit(spark: SparkSession, table: str) -> Commit:
    """Binary search for the latest commit, as long-running streams create too many to list."""

    def is_missing(version: int) -> bool:
        return not storage.exists(spark, _commit_path(table, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = bisect_left(
        range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
    )
    if latest_version == 0:
        return Commit()
    return Commit(
        **json.loads(
            storage.read_metadata_file(spark, _commit_path(table, latest_version))
        )
    )
