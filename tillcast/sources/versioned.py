"""Exactly-once appends and upserts on plain Parquet."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    month,
    pmod,
    row_number,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tillcast.operators.frames import repartition_by_period
from tillcast.sources import files
from tillcast.sources.scratch import materialized

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

MAX_FOLDERS_PER_SHARD = 32
_VERSION_COLUMN = "_version"


def shard_by_month(date_col: str = "date") -> Column:
    """Shard by calendar month, so that a load rewrites only the affected months."""
    return coalesce(year(date_col) * 100 + month(date_col), lit(0))


def shard_by_hash(keys: Sequence[str], num_shards: int = 16) -> Column:
    """Shard by a hash of ``keys``, for tables without a date column. A shard may contain any number of files."""
    return pmod(xxhash64(*keys), lit(num_shards))


@dataclass(frozen=True)
class _Commit:
    """Table snapshot as of commit ``number``: the schema and the data folders of each shard.

    ``applied`` stores all committed load IDs as inclusive ranges, with consecutive IDs collapsed into one range.
    """

    number: int
    load: int | None
    applied: list[list[int]]
    schema: dict
    shards: dict[str, list[str]]

    @property
    def folders(self) -> set[str]:
        return {folder for folders in self.shards.values() for folder in folders}

    def applied_with(self, load_id: int) -> list[list[int]]:
        if self.applied and self.applied[-1][1] == load_id - 1:
            return [*self.applied[:-1], [self.applied[-1][0], load_id]]
        return [*self.applied, [load_id, load_id]]


class VersionedTable:
    """A single-writer Parquet table that applies each load ID exactly once.

    Each load writes its changed shards to a new folder, then atomically publishes a small commit file listing the
    current folders of every shard. Readers see the previous snapshot until then, so a job can safely fail at any point.
    Committed loads are skipped, so retries are idempotent. Files are never overwritten. A folder is deleted only by the
    instance that wrote it, one load after it is superseded, which gives in-flight readers that long to finish.

    With ``repeats``, each load's rows are counted first so that even identical rows are spread across write tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str, shard: Column, repeats: bool = False
    ):
        self.spark = spark
        self.path = path
        self.shard = shard.cast("int")
        self.repeats = repeats
        self._known = _Commit(number=0, load=None, applied=[], schema={}, shards={})
        self._written: set[str] = set()

    def has_load(self, load_id: int) -> bool:
        return any(first <= load_id <= last for first, last in self._current().applied)

    def latest_load(self) -> int | None:
        """Return the most recently committed load ID, or ``None`` if there are no commits."""
        return self._current().load

    def load_count(self) -> int:
        return self._current().number

    def read(self) -> DataFrame:
        snapshot = self._current()
        if snapshot.load is None:
            raise FileNotFoundError(f"No load has been committed to {self.path}")
        return self._read(snapshot, snapshot.shards)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the shards that the rows of ``df`` map to.

        If the table has no commits, return an empty DataFrame with the schema of ``df``.
        """
        snapshot = self._current()
        return (
            self._read(snapshot, self._shards_of(df))
            if snapshot.number
            else df.limit(0)
        )

    def read_days(self, df: DataFrame) -> DataFrame:
        """Read a month-sharded table as in :meth:`read_near`, filtered to the dates present in ``df``."""
        snapshot = self._current()
        if not snapshot.number:
            return df.limit(0)
        date_to_shard = dict(
            df.select("date", self.shard.cast("string")).distinct().collect()
        )
        return self._read(snapshot, set(date_to_shard.values())).filter(
            col("date").isin(list(date_to_shard))
        )

    def append(
        self,
        load_id: int,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df``. Shards at the folder limit are compacted to one folder each, applying ``compact`` if given."""
        if self.has_load(load_id):
            return
        snapshot = self._current()
        to_compact = [
            shard
            for shard, folders in snapshot.shards.items()
            if len(folders) >= MAX_FOLDERS_PER_SHARD
        ]
        if to_compact:
            df = df.unionByName(self._read(snapshot, to_compact))
        self._commit(
            load_id, compact(df) if to_compact and compact else df, snapshot, to_compact
        )

    def merge(self, load_id: int, updates_df: DataFrame, combine_fn: CombineFn) -> None:
        """Replace the shards affected by ``updates_df`` with ``combine_fn(existing_df, updates_df)``."""
        if self.has_load(load_id):
            return
        snapshot = self._current()
        if not snapshot.shards:
            self._commit(
                load_id,
                combine_fn(updates_df.limit(0), updates_df),
                snapshot,
                replaced=(),
            )
            return
        with materialized(updates_df, "changes") as staged_df:
            target_shards = self._shards_of(staged_df)
            self._commit(
                load_id,
                combine_fn(self._read(snapshot, target_shards), staged_df),
                snapshot,
                target_shards,
            )

    def upsert(self, load_id: int, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""
        self.merge(
            load_id,
            df,
            lambda existing, new: existing.join(
                new, list(keys), "left_anti"
            ).unionByName(new),
        )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders. They are safe to delete while no job is using the table."""
        active_folders = self._current().folders
        all_folders = files.list_matching_paths(self.spark, self.path, "load=*/shard=*")
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _current(self) -> _Commit:
        """Return the latest commit. Commit numbers are contiguous, so an exponential search avoids listing the log."""
        version, step = self._known.number, 1
        while step:
            found = files.exists(self.spark, self._commit_path(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        if version > self._known.number:
            self._known = _Commit(
                **files.read_json(self.spark, self._commit_path(version))
            )
        return self._known

    def _shards_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct shard IDs of ``df``. The result has at most one entry per month or hash bucket."""
        return [str(shard) for (shard,) in df.select(self.shard).distinct().collect()]

    def _read(self, commit: _Commit, shards: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for shard in shards
            for folder in commit.shards.get(shard, ())
        ]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def _commit(
        self, load_id: int, df: DataFrame, previous: _Commit, replaced: Sequence[str]
    ) -> None:
        load_folder = f"load={load_id}-{uuid.uuid4().hex}"
        sharded_df = df.withColumn("shard", self.shard)
        balanced_df = (
            repartition_by_period(sharded_df, col("shard"))
            if self.repeats
            else sharded_df.hint("rebalance", "shard")
        )
        balanced_df.write.partitionBy("shard").parquet(f"{self.path}/{load_folder}")
        shards = {
            shard: folders
            for shard, folders in previous.shards.items()
            if shard not in replaced
        }
        for shard_folder in files.list_matching_paths(
            self.spark, f"{self.path}/{load_folder}", "shard=*"
        ):
            shard = shard_folder.removeprefix("shard=")
            shards[shard] = [*shards.get(shard, ()), f"{load_folder}/{shard_folder}"]
            self._written.add(f"{load_folder}/{shard_folder}")
        commit = _Commit(
            previous.number + 1,
            load_id,
            previous.applied_with(load_id),
            df.schema.jsonValue(),
            shards,
        )
        files.write_json_atomic(
            self.spark, self._commit_path(commit.number), asdict(commit)
        )
        self._remove_own(self._written - commit.folders - previous.folders)

    def _remove_own(self, folders: set[str]) -> None:
        """Delete the given shard folders written by this instance, and any load folder left without shards."""
        self._written -= folders
        retained_load_folders = {posixpath.dirname(folder) for folder in self._written}
        for folder in folders | (
            {posixpath.dirname(folder) for folder in folders} - retained_load_folders
        ):
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/{folder}"
            )
            fs.delete(hadoop_path, True)


class KeyedTable:
    """A merge-on-read table with one row per key, whose write cost scales with the number of keys in a load.

    Writes append only the changed rows, and reads deduplicate to the latest row per key. Superseded rows are dropped
    when a shard is compacted.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.changes = VersionedTable(spark, path, shard_by_hash(keys))

    def read(self) -> DataFrame:
        return self._latest(self.changes.read()).drop(_VERSION_COLUMN)

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Read the latest stored row for each key in ``df``.

        If the table has no commits, return an empty DataFrame with the schema of ``df``.
        """
        if not self.changes.load_count():
            return df.limit(0)
        matched_df = self.changes.read_near(df).join(
            df.select(*self.keys), self.keys, "left_semi"
        )
        return self._latest(matched_df).drop(_VERSION_COLUMN)

    def upsert(self, load_id: int, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys. ``df`` must be unique by key."""
        self.changes.append(
            load_id,
            df.withColumn(_VERSION_COLUMN, lit(self.changes.load_count())),
            compact=self._latest,
        )

    def merge(self, load_id: int, updates_df: DataFrame, combine_fn: CombineFn) -> None:
        """Read the existing rows for the keys in ``updates_df`` and upsert ``combine_fn(existing_df, updates_df)``."""
        if not self.changes.load_count():
            self.upsert(load_id, combine_fn(updates_df.limit(0), updates_df))
        elif not self.changes.has_load(load_id):
            with materialized(updates_df, "changes") as staged_df:
                self.upsert(load_id, combine_fn(self.read_keys(staged_df), staged_df))

    def _latest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(_VERSION_COLUMN))
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
