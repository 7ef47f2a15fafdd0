"""Versioned Parquet tables with atomic multi-table commits.

Overwriting Parquet in place exposes partial writes and cannot be rolled back. Instead, each write
goes to a new folder, and a small release manifest lists the folders that make up each table:

    silver/_releases/0000000007.json
    silver/dim_customer/load-7-<id>/
    silver/fact_orders/load-4-<id>/part=202103/

Readers use the latest manifest. Published folders are immutable, so a DataFrame remains a
snapshot of the release it was read from.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillhouse.operators.sizing import estimate_task_count
from tillhouse.sources.buckets import (
    BUCKET_COLUMN,
    read_bucketed,
    write_bucketed,
    with_bucket,
)
from tillhouse.sources.extracts import create_local_dataframe
from tillhouse.sources.files import Folder, TemporaryFolder
from tillhouse.sources.schemas import HIGH_CARDINALITY_COLUMNS
from tillhouse.sources.sql_names import Namespace

MAX_APPENDED_FOLDERS = 32

# Partitions a task keeps open during a large write: eight years of monthly partitions. Each open
# file uses memory, so Spark falls back to sorting the task's remaining rows at this limit.
MAX_OPEN_PARTITIONS = 96
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Parquet options for all published tables, overriding the session defaults.
# Writer v1 uses plain encoding, so zstd can compress values repeated across an order's lines.
# Writer v2 uses bit-packed delta encoding, which hides that repetition.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v1",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in HIGH_CARDINALITY_COLUMNS
    },
}

# Partition value for rows appended without a partition, such as streaming micro-batches.
UNPARTITIONED = None


class Layer:
    """A folder of tables that are committed atomically, by one writer at a time.

    Once its SQL `database` has been created, the views in it are refreshed on every publish.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.namespace = database and Namespace(spark, database, self.folder.uri)
        self._newest = 0
        self._own_loads: list[tuple[str, TemporaryFolder]] = []

    def create_database(self) -> None:
        """Create the catalog database with a view per table, unless it already exists."""
        if not self.namespace.exists():
            self.namespace.create()
            release = self.current()
            self.namespace.replace_views(
                {table: release.sql(table) for table in release.tables}
            )

    def current(self) -> "Release":
        """Return the latest release, which gives a consistent snapshot across tables."""
        return Release(self, self.newest_release())

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(table)

    def draft(self) -> "Draft":
        """Start a draft of the next release, based on the current one."""
        return Draft(self)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows`, publish it, and return the published table."""
        with self.draft() as draft:
            draft.replace(table, rows)
            draft.publish()
        return draft.read(table)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows and publish. Intended for tables that grow in small batches, such as logs."""
        with self.draft() as draft:
            draft.append(table, rows)
            draft.publish()

    def newest_release(self) -> int:
        """Return the latest release number. Numbering starts at 1; release 0 has no tables.

        Streams add a release per micro-batch, so manifests are listed only once. Later calls probe
        forward from the cached number.
        """
        if not self._newest:
            name = self.folder.last_name("_releases/*.json")
            self._newest = int(name.removesuffix(".json")) if name else 0
        while self.folder.exists(_release_file(self._newest + 1)):
            self._newest += 1
        return self._newest

    def superseded_paths(self, keep_releases: int = 2) -> list[str]:
        """List cleanup candidates: folders not referenced by the last `keep_releases` releases.

        Includes folders orphaned by killed writers, but nothing that could still be published.
        """
        latest = self.newest_release()
        recent = [
            Release(self, number)
            for number in range(latest, 0, -1)[: max(1, keep_releases)]
        ]
        referenced = {
            path for rel in recent for table in rel.tables for path in rel.paths(table)
        }
        past_loads = [
            load
            for load in self.folder.names("*/load-*")
            if _parse_release_number(load) <= latest
        ]
        stored = {
            f"{self.folder.path}/{folder}"
            for load in past_loads
            for folder in self.folder.names(f"{load}/part=*") or [load]
        }
        return sorted(stored - referenced)

    def new_load(self, table: str, release: int) -> TemporaryFolder:
        """Allocate a unique output folder for a write to `table`."""
        folder = TemporaryFolder(
            self.spark, f"{self.folder.path}/{table}", f"load-{release}"
        )
        self._own_loads.append((table, folder))
        return folder

    def free_superseded(self, keep_releases: int = 1) -> Counter[str]:
        """Delete the `superseded_paths` written by this instance and return bytes freed per table.

        Folders written by other processes are never deleted. Readers of an expired release will fail.
        """
        superseded = set(self.superseded_paths(keep_releases))
        freed_bytes = Counter()
        for table, load in list(self._own_loads):
            partitions = load.names("part=*")
            unused = [
                name for name in partitions if f"{load.path}/{name}" in superseded
            ]
            if load.path in superseded or (partitions and unused == partitions):
                freed_bytes[table] += load.free()
                self._own_loads.remove((table, load))
            else:
                freed_bytes[table] += sum(map(load.free, unused))
        return freed_bytes


class Release:
    """A point-in-time snapshot of a layer's tables.

    `notes` holds small JSON metadata values committed together with the tables, such as the ID of
    the last streaming micro-batch they include.
    """

    def __init__(self, layer: Layer, number: int) -> None:
        self.spark = layer.spark
        self.number = number
        self._folder = layer.folder
        manifest = (
            json.loads(self._folder.read_text(_release_file(number))) if number else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    @property
    def tables(self) -> list[str]:
        """The names of the tables in this release."""
        return list(self._tables)

    def schema(self, table: str) -> StructType:
        """Return the schema the table was written with."""
        return StructType.fromJson(self._entry(table)["schema"])

    def parts(self, table: str) -> list[int]:
        """Return the sorted values of the table's non-empty partitions, excluding UNPARTITIONED."""
        return sorted(
            set(map(_parse_partition_value, self._entry(table)["folders"]))
            - {UNPARTITIONED}
        )

    def paths(
        self, table: str, partitions: Collection[int | None] | None = None
    ) -> list[str]:
        """Return the table's folder paths, optionally limited to `partitions`."""
        return [
            f"{self._folder.path}/{folder}"
            for folder in self._folders(table, partitions)
        ]

    def read(
        self, table: str, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to `partitions`."""
        return self.read_paths(table, self.paths(table, partitions))

    def read_in_buckets(
        self, table: str, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read the same rows as `read`, including BUCKET_COLUMN if the table is bucketed."""
        buckets = self._entry(table).get("buckets")
        path_glob = self._pattern(table, partitions)
        if not (buckets and path_glob):
            return self.read(table, partitions)
        stored_df = read_bucketed(self.spark, path_glob, self.schema(table), buckets)
        return stored_df.selectExpr(*self._columns(table), BUCKET_COLUMN)

    def read_paths(self, table: str, paths: Collection[str]) -> DataFrame:
        """Read a subset of the table's folder paths."""
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema(table))
        stored_df = self.spark.read.schema(self.schema(table)).parquet(*paths)
        return stored_df.selectExpr(self._columns(table))

    def sql(self, table: str) -> str:
        """Build a SELECT statement equivalent to `read`."""
        if path_glob := self._pattern(table, None):
            return (
                f"SELECT {', '.join(self._columns(table))} FROM parquet.`{path_glob}`"
            )
        types = {
            field.name: field.dataType.simpleString() for field in self.schema(table)
        }
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        return f"SELECT {nulls} WHERE FALSE"

    def _columns(self, table: str) -> list[str]:
        computed = self._entry(table).get("computed", {})
        return [
            f"{computed.get(name, name)} AS {name}" for name in self.schema(table).names
        ]

    def _folders(
        self, table: str, partitions: Collection[int | None] | None
    ) -> list[str]:
        folders = self._entry(table)["folders"]
        return [
            folder
            for folder in folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def _pattern(
        self, table: str, partitions: Collection[int | None] | None
    ) -> str | None:
        folders = ",".join(self._folders(table, partitions))
        return f"{self._folder.uri}/{{{folders}}}" if folders else None

    def _entry(self, table: str) -> dict:
        if table not in self._tables:
            raise LookupError(f"no table {table} is published in {self._folder.path}")
        return self._tables[table]


class Draft(Release):
    """An uncommitted release, whose changes are visible only to its writer until `publish`.

    Use it as a context manager to delete unpublished writes on exit.
    Different tables may be written from different threads.
    """

    def __init__(self, layer: Layer) -> None:
        super().__init__(layer, layer.newest_release())
        self.number += 1
        self._layer = layer
        self._unpublished: list[TemporaryFolder] = []
        self._changed: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for folder in self._unpublished:
            folder.remove()

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table, {"schema": schema.jsonValue(), "folders": {}})
        self._changed.add(table)

    def drop(self, *tables: str) -> None:
        """Drop tables from the release if they exist."""
        for table in tables:
            self._tables.pop(table, None)
            self._changed.add(table)

    def compute_on_read(self, table: str, **columns: str) -> None:
        """Override stored column values with SQL expressions evaluated at read time."""
        self._entry(table)["computed"] = columns
        self._changed.add(table)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        part: Column | None = None,
        buckets: int | None = None,
    ) -> int:
        """Overwrite the table with `rows`, optionally partitioned by the integer expression `part`.

        If `buckets` is set, each task's rows stay colocated for `read_in_buckets`.
        """
        self.drop(table)
        if buckets:
            self.create(table, rows.drop(BUCKET_COLUMN).schema.toNullable())
            self._entry(table)["buckets"] = buckets
        return self.append(table, rows, part)

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        part: Column | None,
        partitions: Collection[int | None],
    ) -> int:
        """Overwrite the given `partitions` with `rows`, without rewriting the others."""
        self._forget(table, self._folders(table, partitions))
        return self.append(table, rows, part)

    def append(self, table: str, rows: DataFrame, part: Column | None = None) -> int:
        """Append rows, creating the table if needed. All writes return the number of rows written."""
        schema = rows.drop(BUCKET_COLUMN).schema
        self.create(table, schema.toNullable())
        if schema.simpleString() != self.schema(table).simpleString():
            raise ValueError(f"{table} cannot take rows of {schema.simpleString()}")
        target = self._layer.new_load(table, self.number)
        self._unpublished.append(target)
        row_count = _write(rows, target, part, self._entry(table).get("buckets"))
        folders = self._tables[table]["folders"]
        if part is not None:
            folders |= {
                f"{table}/{target.name}/{name}": None for name in target.names("part=*")
            }
        elif row_count:
            folders[f"{table}/{target.name}"] = row_count
            self._merge_small_appends(table)
        return row_count

    def publish(self) -> None:
        """Commit all changes atomically; raise FileExistsError if another writer published first."""
        manifest = {"notes": self.notes, "tables": self._tables}
        # After any other error the manifest may exist, so the folders it references must be kept.
        staged_folders, self._unpublished = self._unpublished, []
        try:
            self._folder.write_new(_release_file(self.number), json.dumps(manifest))
        except FileExistsError:
            self._unpublished = staged_folders
            raise
        if (namespace := self._layer.namespace) and namespace.exists():
            updated = self._changed.intersection(self.tables)
            namespace.replace_views(
                dict.fromkeys(self._changed) | {t: self.sql(t) for t in updated}
            )

    def _merge_small_appends(self, table: str) -> None:
        """Compact the smaller half of the appended folders once they exceed MAX_APPENDED_FOLDERS."""
        row_counts = {
            folder: n for folder, n in self._entry(table)["folders"].items() if n
        }
        if len(row_counts) > MAX_APPENDED_FOLDERS:
            smallest = sorted(row_counts, key=row_counts.get)[: len(row_counts) // 2]
            self._forget(table, smallest)
            self.append(
                table,
                self.read_paths(table, [f"{self._folder.path}/{f}" for f in smallest]),
            )

    def _forget(self, table: str, folders: Collection[str]) -> None:
        for folder in folders:
            del self._tables[table]["folders"][folder]


def _release_file(number: int) -> str:
    return f"_releases/{number:010d}.json"


def _write(
    rows: DataFrame, target: TemporaryFolder, part: Column | None, buckets: int | None
) -> int:
    partition_cols = []
    if part is not None:
        rows = rows.withColumn("part", part)
        partition_cols = ["part"]
    if buckets:
        rows = with_bucket(rows, buckets, lit(target.name), *map(col, partition_cols))
    # Each task writes one file per partition it has rows for. Rebalance small inputs to avoid small
    # files. Skip this for large inputs, where the shuffle is several times the table's size.
    skip_rebalance = partition_cols and estimate_task_count(rows)
    if partition_cols and not skip_rebalance:
        rows = rows.hint("rebalance", *partition_cols)
    observation = Observation()
    observed_df = rows.observe(observation, expr("count(*) AS rows"))
    writer = (
        observed_df.write.format("parquet")
        .options(**PARQUET_WRITE_OPTIONS)
        .partitionBy(*partition_cols)
    )
    with (
        _use_concurrent_writers(rows.sparkSession) if skip_rebalance else nullcontext()
    ):
        if buckets:
            write_bucketed(rows.sparkSession, writer, target.uri, buckets)
        else:
            writer.save(target.path)
    return observation.get["rows"]


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so tasks write directly to each partition.

    By default a task first sorts its rows by partition. The sort buffers them uncompressed, at
    roughly 20 times their stored size, and spills whatever does not fit in memory.
    """
    previous_value = spark.conf.get(MAX_FILE_WRITERS_KEY)
    spark.conf.set(MAX_FILE_WRITERS_KEY, max(int(previous_value), MAX_OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(MAX_FILE_WRITERS_KEY, previous_value)


def _parse_release_number(load: str) -> int:
    """Parse the release number from a `<table>/load-<release>-<id>` folder name."""
    return int(load.split("-")[-2])


def _parse_partition_value(folder: str) -> int | None:
    _, separator, value = folder.rpartition("/part=")
    return int(value) if separator else UNPARTITIONED
