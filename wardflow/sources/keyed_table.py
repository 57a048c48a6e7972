"""Merge-on-read upserts on plain Parquet directories."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.sources import files

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-(?:snapshot|(changes)(?:-since-(\d+))?)")


class _Version(NamedTuple):
    """A directory covering writes `first` through `number`. It is a snapshot if `first` is 0."""

    number: int
    first: int

    @property
    def name(self) -> str:
        suffix = f"-since-{self.first}" if self.first < self.number else ""
        return f"{self.number:010d}-" + (
            f"changes{suffix}" if self.first else "snapshot"
        )


def _resolve_version_chain(
    versions: Sequence[_Version], before: int | None
) -> list[_Version]:
    """Return the snapshot and subsequent deltas that make up the table prior to `before`."""
    chain = []
    for version in reversed(versions):
        if before is None or version.number < before:
            chain.insert(0, version)
            before = version.first
    return chain


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as versioned directories: a snapshot plus deltas.

    An upsert writes only the changed rows. A version is committed once Spark writes its `_SUCCESS`
    marker, so an interrupted write is invisible and safe to retry. Beyond `max_changes` deltas,
    the most recent ones are compacted. A large version is rewritten only once the later deltas
    reach half its size, so small upserts do not rewrite the whole table.

    Versions upserted by this instance are deleted `max_changes` versions after being superseded,
    which gives readers time to finish. Nothing else is deleted; see `superseded`.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]
    sort_by: str | None = None
    max_changes: int = 16
    _upserted: set[_Version] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions())

    def next_version(self) -> int:
        """Return the default version number for the next write."""
        return max((version.number + 1 for version in self._versions()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`."""
        active_versions = _resolve_version_chain(self._versions(), before)
        if not active_versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._combined(active_versions)

    def superseded(self) -> list[str]:
        """List version directories the current table no longer needs, e.g. from earlier runs."""
        versions = self._versions()
        return sorted(
            map(
                self._folder,
                set(versions).difference(_resolve_version_chain(versions, None)),
            )
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents by writing a new snapshot."""
        self._write(df, _Version(self.next_version(), 0))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. `df` must not contain duplicate keys.

        Streaming callers pass the batch ID as the version, which makes replays idempotent.
        """
        version_number = self.next_version() if version is None else version
        active_versions = _resolve_version_chain(self._versions(), version_number)
        new_version = _Version(version_number, version_number if active_versions else 0)
        if len(active_versions) > self.max_changes:
            versions_to_compact = self._worth_merging(active_versions)
            df = self._overlay(self._combined(versions_to_compact), df)
            new_version = _Version(version_number, versions_to_compact[0].first)
        self._write(df, new_version)
        self._upserted.add(new_version)
        self._expire(version_number - self.max_changes)

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{version.name}"

    def _versions(self) -> list[_Version]:
        markers = files.glob_paths(self.spark, self.path, "[0-9]*-*/_SUCCESS")
        parsed_names = (
            _VERSION_FOLDER_PATTERN.fullmatch(marker.split("/")[-2]).groups()
            for marker in markers
        )
        return sorted(
            _Version(int(number), int(since or number) if changes else 0)
            for number, changes, since in parsed_names
        )

    def _worth_merging(self, active_versions: Sequence[_Version]) -> Sequence[_Version]:
        """Select the most recent versions for compaction.

        Start at the first version that is at most twice the total size of all later ones. If none
        qualifies, select only the latest version.
        """
        sizes = [
            files.size(self.spark, self._folder(version)) for version in active_versions
        ]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        )
        return active_versions[next(candidate_indices, -1) :]

    def _expire(self, before: int) -> None:
        """Delete versions upserted by this instance that were superseded prior to `before`."""
        retained = _resolve_version_chain(self._versions(), before)
        for version in [
            v for v in self._upserted if v.number < before and v not in retained
        ]:
            fs, hadoop_path = files.get_filesystem_and_path(
                self.spark, self._folder(version)
            )
            fs.delete(hadoop_path, True)
            self._upserted.remove(version)

    def _scan(self, version: _Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def _write(self, df: DataFrame, version: _Version) -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(self.sort_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(version), mode="overwrite")

    def _combined(self, versions: Sequence[_Version]) -> DataFrame:
        base_version, *deltas = versions
        if not deltas:
            return self._scan(base_version)
        return self._overlay(self._scan(base_version), self._newest_rows(deltas))

    def _newest_rows(self, deltas: Sequence[_Version]) -> DataFrame:
        if len(deltas) == 1:
            return self._scan(deltas[0])
        versioned_dfs = (
            self._scan(v).withColumn("_version", F.lit(v.number)) for v in deltas
        )
        dedup_window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        return (
            reduce(DataFrame.union, versioned_dfs)
            .withColumn("_age", F.row_number().over(dedup_window))
            .filter("_age = 1")
            .drop("_version", "_age")
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_conditions = [
            base_df[name].eqNullSafe(updates_df[name]) for name in self.key
        ]
        return base_df.join(updates_df, join_conditions, "left_anti").unionByName(
            updates_df
        )
