"""Versioned storage for job outputs.

Every write goes to a new numbered folder and is committed once Spark writes its ``_SUCCESS``
marker. An interrupted job therefore leaves the previous data readable, and a rerun supersedes it
without deleting anything. A write may have a tag, such as a batch or delivery id. Repeating a
write with the same tag is a no-op, so retries are idempotent. Concurrent writes to a table are
not supported.
"""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    isnull,
    lit,
    max_by,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from onsetflow.operators.changes import NEW_KEY
from onsetflow.operators.joins import lookup_join, bloom_prefilter
from onsetflow.sources.files import Location, content_digest, glob, size_in_bytes
from onsetflow.sources.scratch import materialize, get_scratch_dir

# A full version starts a new history. A compacted version merges the earlier ones and continues
# the history. A suffix, as in "compacted.17", means it merges only versions 17 and later.
_FULL = "full"
_COMPACTED = "compacted"
_CHANGES = "changes"
_TAG = r"[\w.-]+"
_VERSION_NAME = re.compile(
    rf"(\d{{10}})-({_FULL}|{_COMPACTED}(?:\.\d+)?|{_CHANGES})(?:-({_TAG}))?"
)
_MAX_LISTED_IDS = 5_000
_MAX_BROADCAST_IDS = 2_000_000
_MAX_BROADCAST_KEYS = 500_000
_ID_RANGES = 64
# Up to this size, shuffling the whole table is cheaper than finding its updated rows first.
_SMALL_TABLE_BYTES = 2 << 20
_BOOKKEEPING = (
    StructType().add("_version", "long").add("_deleted", "boolean").add("_day", "date")
)

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A single write to a :class:`VersionedFolder`."""

    number: int
    kind: str
    tag: str | None
    path: str

    @property
    def oldest(self) -> int:
        """The lowest version number that this version covers."""
        return (
            self.number
            if self.kind == _CHANGES
            else int(self.kind.partition(".")[2] or 0)
        )


class VersionedFolder:
    """A folder of numbered versions in any file format.

    With ``sole_writer``, the folder is listed only at initialization and later writes are tracked
    in memory. Versions covered by the second most recent compaction are evicted from that
    history, so the cost of a write does not grow over time.
    """

    def __init__(
        self, spark: SparkSession, path: str, sole_writer: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self._tracked: tuple[list[Version], int] | None = None
        if sole_writer:
            self._tracked = self.history(), self.next_number()

    def history(self) -> list[Version]:
        """Return the committed versions back to the latest full snapshot, newest first."""
        if self._tracked:
            return self._tracked[0]
        return _versions_since_snapshot(self._list("/_SUCCESS"))

    def find(self, tag: str | None) -> Version | None:
        """Return the version in :meth:`history` tagged ``tag``, or None."""
        if tag is None:
            return None
        if not re.fullmatch(_TAG, tag):
            raise ValueError(
                f"a tag may hold letters, digits, '.', '_' and '-', not {tag!r}"
            )
        return next((version for version in self.history() if version.tag == tag), None)

    def next_number(self) -> int:
        """Return the next version number, accounting for uncommitted writes."""
        if self._tracked:
            return self._tracked[1]
        return max((version.number for version in self._list("")), default=0) + 1

    def write(
        self, writer: DataFrameWriter, tag: str | None = None, kind: str = _FULL
    ) -> str:
        """Write a version unless ``tag`` is already committed, and return its path."""
        if existing := self.find(tag):
            return existing.path
        number = self.next_number()
        path = f"{self.path}/{number:010d}-{kind}" + (f"-{tag}" if tag else "")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            path
        )
        if self._tracked:
            older = (
                self.history()
                if kind == _CHANGES
                else _get_active_versions(self.history())
            )
            self._tracked = (
                _versions_since_snapshot([Version(number, kind, tag, path), *older]),
                number + 1,
            )
        return path

    def tag_for_copy(self, df: DataFrame) -> tuple[int, str]:
        """Return the row count of ``df`` and the content digest used to tag copies of it.

        A copy's tag is the digest, optionally followed by a dot and a suffix. Raises ValueError
        if the folder holds a copy of different data, since its consumers would mix the two inputs.
        """
        n_rows, tag = df.agg(F.count("*"), content_digest(df.columns)).first()
        if any(
            (version.tag or "").partition(".")[0] != tag for version in self.history()
        ):
            raise ValueError(
                f"the input copied to {self.path} has changed; choose a new output"
            )
        return n_rows, tag

    def _list(self, suffix: str) -> list[Version]:
        """List the versions for which ``<version folder><suffix>`` exists, newest first."""
        paths = glob(self.spark, self.path, f"*{suffix}")
        names = sorted(path.removesuffix(suffix).rpartition("/")[2] for path in paths)
        return [
            Version(int(match[1]), match[2], match[3], f"{self.path}/{name}")
            for name in reversed(names)
            if (match := _VERSION_NAME.fullmatch(name))
        ]


def _versions_since_snapshot(versions: Sequence[Version]) -> list[Version]:
    end_indices = (
        index + 1 for index, version in enumerate(versions) if version.kind == _FULL
    )
    return list(versions[: next(end_indices, len(versions))])


def _get_active_versions(versions: Sequence[Version]) -> list[Version]:
    """Filter ``versions``, ordered newest first, to those not covered by a newer version."""
    active: list[Version] = []
    for version in versions:
        if not active or version.number < active[-1].oldest:
            active.append(version)
    return active


class Table:
    """A Parquet table that supports overwrites, appends or, if it has keys, upserts.

    Upserts are merge-on-read: only changed rows are written, and reads select the latest record
    for each key. Keys must not be null. The key column names are stored with the changes, so
    readers do not need to specify them.

    ``time`` names a timestamp column used to filter reads. If the table has keys, it must be one
    of them. Compaction partitions the table by that column's date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        time: str | None = None,
        sole_writer: bool = False,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.time = time
        self.folder = VersionedFolder(spark, path, sole_writer)
        self._schema: StructType | None = None
        # Versions are immutable, so cache the scan to avoid listing their partitions again.
        self._scan_once = lru_cache(self._scan)
        self._size_of = lru_cache(1024)(partial(size_in_bytes, spark))

    def exists(self, before: str | None = None) -> bool:
        """Return whether any version exists, optionally before the write tagged ``before``."""
        return bool(self._current_versions(before))

    def latest_tag(self) -> str | None:
        return next(
            (version.tag for version in self.folder.history() if version.tag), None
        )

    def written(self, tag: str) -> DataFrame | None:
        """Return the rows written under ``tag``, or None if there is no such write."""
        version = self.folder.find(tag)
        return (
            None
            if version is None
            else _drop_tombstones_and_metadata(self._load([version.path]))
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        A table written with ``partition_by`` has one folder per partition value and supports
        only further overwrites.
        """
        return self._write(df, None, _FULL, partition_by)

    def replace_once(self, tag: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`replace`, but skip calling ``build_df`` if ``tag`` is already committed."""
        existing_df = self.written(tag)
        return (
            self._write(build_df(), tag, _FULL) if existing_df is None else existing_df
        )

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` to a table without keys and return the stored rows."""
        if self.keys:
            raise ValueError(f"{self.folder.path} has keys; upsert into it")
        return self._write(df, tag, _CHANGES)

    def upsert(
        self, df: DataFrame, tag: str | None = None, delete: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the stored rows.

        Rows where ``delete`` is true delete their key instead. The optional :data:`NEW_KEY`
        column flags keys that have never been written, which makes reads cheaper.
        """
        if not self.keys:
            raise ValueError(f"{self.folder.path} has no keys; append to it")
        version_number = lit(self.folder.next_number()).cast("long")
        changes = df.select(
            "*",
            version_number.alias("_version", metadata={"keys": self.keys}),
            (lit(False) if delete is None else delete).alias("_deleted"),
        )
        return self._write(changes, tag, _CHANGES)

    def compact(self, max_versions: int = 1) -> None:
        """Compact the newest versions into one if the table has more than ``max_versions``.

        An earlier compacted version is included only once the newer versions reach half its size.
        This keeps both write amplification and the number of compacted versions logarithmic.
        """
        versions = self._current_versions(None)
        if len(versions) <= max_versions:
            return
        sizes = [size_in_bytes(self.spark, version.path) for version in versions]
        cutoffs = (
            n
            for n in range(len(versions) - max_versions + 1, len(versions))
            if versions[n].kind != _CHANGES and sizes[n] > 2 * sum(sizes[:n])
        )
        to_compact = versions[: next(cutoffs, None)]
        keys = self._keys_of(versions[0])
        if to_compact == versions:
            df, kind = self.read(), _COMPACTED
        else:
            df = self._load([v.path for v in to_compact])
            kind = f"{_COMPACTED}.{to_compact[-1].oldest}"
            if keys:
                # Keep tombstones, since older versions may still contain the deleted keys.
                df = _get_latest_records(df, keys).withMetadata(
                    "_version", {"keys": keys}
                )
        # An empty partitioned write produces no data files, so the schema would be lost.
        partition_cols = ["_day"] if self.time and not df.isEmpty() else []
        # Sort so that each row group covers a narrow id range, which enables data skipping.
        self._write(df, None, kind, partition_cols, order=[*partition_cols, *keys])

    def read(
        self,
        *,
        since: Column | None = None,
        days: Column | None = None,
        matching: DataFrame | RowFilter | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before the write tagged ``before``.

        ``since`` is the earliest date of ``time`` to include, and ``matching`` holds the values of
        an integer key to select. Both filters apply at the scan, before deduplication. Reads of
        the same values can share one :func:`build_id_filter` result as ``matching``.

        ``days``, an array of dates, prunes the partitions of all other dates. Only rows for the
        given dates are then guaranteed to be complete and current.
        """
        versions = self._current_versions(before)
        if not versions:
            raise FileNotFoundError(f"{self.folder.path} has no finished version")

        id_filter = matching if callable(matching) else build_id_filter(matching)

        def scan(selected_versions: Sequence[Version]) -> DataFrame:
            df = self._load([version.path for version in selected_versions], days).drop(
                NEW_KEY
            )
            if since is not None:
                # Spark can skip Parquet row groups by date, but not by TIMESTAMP_NTZ.
                df = df.filter((col("_day") >= since) | isnull("_day"))
            return id_filter(df)

        keys = self._keys_of(versions[0])
        if not keys or len(versions) == 1:
            return _drop_tombstones_and_metadata(scan(versions))
        if versions[-1].kind == _CHANGES:
            if since is None and matching is None and self._is_large(versions):
                later_changes = self._load([version.path for version in versions[:-1]])
                if NEW_KEY in later_changes.columns:
                    updates = later_changes.filter(
                        f"{NEW_KEY} IS NULL OR NOT {NEW_KEY}"
                    )
                    return _drop_tombstones_and_metadata(
                        _drop_superseded_rows(scan(versions), keys, updates)
                    )
                group_keys = [key for key in keys if key in (keys[0], self.time)]
                return _drop_tombstones_and_metadata(
                    _deduplicate_multi_version_groups(scan(versions), keys, group_keys)
                )
            return _drop_tombstones_and_metadata(
                _get_latest_records(scan(versions), keys)
            )
        # Anti-join against the few changed keys to avoid shuffling the base snapshot.
        changes = scan(versions[:-1])
        unchanged = scan(versions[-1:]).join(changes, keys, "left_anti")
        return _drop_tombstones_and_metadata(
            _get_latest_records(changes, keys).unionByName(unchanged)
        )

    def _current_versions(self, before: str | None) -> list[Version]:
        """Return the table's active versions, newest first."""
        history = self.folder.history()
        tags = [version.tag for version in history]
        if before is not None and before in tags:
            history = history[tags.index(before) + 1 :]
        return _get_active_versions(history)

    def _is_large(self, versions: Sequence[Version]) -> bool:
        return (
            sum(self._size_of(version.path) for version in versions)
            > _SMALL_TABLE_BYTES
        )

    def _keys_of(self, version: Version) -> list[str]:
        return self.keys or self._schema_of(version.path)["_version"].metadata.get(
            "keys", []
        )

    def _write(
        self,
        df: DataFrame,
        tag: str | None,
        kind: str,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        if self.time:
            df = df.withColumn("_day", col(self.time).cast("date"))
        if order:
            df = df.orderBy(*order)
        path = self.folder.write(
            df.write.format("parquet").partitionBy(*partition_by), tag, kind
        )
        self._schema = df.schema
        return _drop_tombstones_and_metadata(self._load([path]))

    def _schema_of(self, path: str) -> StructType:
        """Return the table schema plus the metadata columns, which read as null where missing."""
        if self._schema is None:
            self._schema = self.spark.read.parquet(path).drop("_day").schema
        missing_fields = [
            field for field in _BOOKKEEPING if field.name not in self._schema.names
        ]
        return StructType([*self._schema, *missing_fields])

    def _scan(self, *paths: str) -> DataFrame:
        schema = self._schema_of(paths[0])
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _load(self, paths: Sequence[str], days: Column | None = None) -> DataFrame:
        """Load ``paths``, scanning compacted versions separately since each may be partitioned."""
        uncompacted_paths = [path for path in paths if not _is_compacted(path)]
        scans = [self._scan(*uncompacted_paths)] if uncompacted_paths else []
        for scan in map(self._scan_once, filter(_is_compacted, paths)):
            if days is not None:
                scan = scan.filter(array_contains(days, col("_day")) | isnull("_day"))
            scans.append(scan)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def _is_compacted(path: str) -> bool:
    return _VERSION_NAME.fullmatch(path.rpartition("/")[2])[2].startswith(_COMPACTED)


def build_id_filter(ids_df: DataFrame | None) -> RowFilter:
    """Build a filter that keeps rows whose id appears in the single-column ``ids_df``.

    A short id list is pushed down to the scan to skip row groups, so a small update reads little
    of a large table. For a long list, the ranges covering the ids are pushed down instead.
    """
    if ids_df is None:
        return lambda df: df
    (key,) = ids_df.columns
    distinct_ids = ids_df.dropna().distinct()
    id_literals = [str(int(row[key])) for row in distinct_ids.take(_MAX_LISTED_IDS + 1)]
    if len(id_literals) > _MAX_LISTED_IDS:
        partitioned_ids = distinct_ids.repartitionByRange(_ID_RANGES, key).withColumn(
            "slice", spark_partition_id()
        )
        ranges = (
            partitioned_ids.groupBy("slice")
            .agg(F.min(key), F.max(key), F.count("*"))
            .collect()
        )
        range_predicate = " OR ".join(
            f"`{key}` BETWEEN {low} AND {high}" for _, low, high, _ in ranges
        )
        if sum(count for *_, count in ranges) <= _MAX_BROADCAST_IDS:
            distinct_ids = broadcast(distinct_ids)
        return lambda df: df.filter(range_predicate).join(
            distinct_ids, key, "left_semi"
        )
    return lambda df: df.filter(f"`{key}` IN ({', '.join(id_literals) or 'NULL'})")


def _get_latest_records(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = max_by(struct(*changes.drop(*keys).columns), "_version").alias("newest")
    return (
        changes.groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.*")
        .select(*changes.columns)
    )


def _deduplicate_multi_version_groups(
    changes: DataFrame, keys: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Like :func:`_get_latest_records`, but skip shuffling groups found in only one version."""
    is_rewritten = (F.min("_version") < F.max("_version")).alias("_rewritten")
    rewritten_groups = (
        changes.groupBy(*group_keys).agg(is_rewritten).filter("_rewritten")
    )
    return _deduplicate_rewritten_groups(changes, keys, rewritten_groups, group_keys)


def _drop_superseded_rows(
    changes: DataFrame, keys: Sequence[str], updates: DataFrame
) -> DataFrame:
    """Like :func:`_get_latest_records`, given the ``updates`` that may supersede earlier rows.

    If the updated keys fit in a broadcast, ``changes`` is scanned once and not shuffled.
    """
    latest_versions = materialize(
        updates.groupBy(*keys).agg(F.max("_version").alias("_latest"))
    )
    if latest_versions.count() > _MAX_BROADCAST_KEYS:
        return _deduplicate_rewritten_groups(changes, keys, latest_versions, keys)
    joined = lookup_join(changes, broadcast(latest_versions), keys)
    return joined.filter("_latest IS NULL OR _version = _latest").drop("_latest")


def _deduplicate_rewritten_groups(
    changes: DataFrame,
    keys: Sequence[str],
    rewritten_groups: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Like :func:`_get_latest_records`, but deduplicate only the rows in ``rewritten_groups``.

    ``rewritten_groups`` must contain the ``group_keys`` values of every rewritten row.
    """
    candidates, unchanged = (
        bloom_prefilter(changes, rewritten_groups, group_keys, f"left_{x}")
        for x in ("semi", "anti")
    )
    # Keep each group in one partition for better compression.
    return _get_latest_records(candidates.repartition(*group_keys), keys).unionByName(
        unchanged
    )


def _drop_tombstones_and_metadata(df: DataFrame) -> DataFrame:
    return df.filter("_deleted IS NOT TRUE").drop(*_BOOKKEEPING.names, NEW_KEY)


class Store:
    """A job's output folder: ``root``, or a new folder in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: Location | None = None) -> None:
        self.spark = spark
        self.root = os.fspath(
            root or f"{get_scratch_dir(spark)}/onsetflow-{uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(name))

    def table(
        self, name: str, keys: Sequence[str] = (), time: str | None = None
    ) -> Table:
        return Table(self.spark, self.path(name), keys, time)
