"""A set of Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A small JSON manifest, written last, lists the folders in
the next version, so readers never see partial writes and an interrupted job needs no rollback.
"""

import copy
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from quotabook.scaling.side_by_side import run_concurrently
from quotabook.sources import schemas
from quotabook.sources.files import Folder
from quotabook.sources.schemas import Table, Tables
from quotabook.sources.tables import (
    conform_to_schema,
    empty_table,
    upsert_rows,
    read_table,
)

# A predicate on partition values, used for partition pruning.
PartitionFilter = Callable[[str], bool]

_VERSIONS = "_versions"
# A table has two parts: folders of base rows, and folders of changes that override them by key.
_ROWS = "rows"
_CHANGES = "changes"
_SMALL = "small"
_REPLACED_IN = "replaced_in"
_CHANGED_IN = "_changed_in"
_PARTITION = "partition"
_SMALL_THRESHOLD_BYTES = 64 * 1024 * 1024
_MAX_SMALL_FOLDERS = 16


@dataclass(frozen=True)
class _Write:
    """A pending write to a table's base rows or change sets, optionally superseding existing folders."""

    table: Table
    rows: DataFrame
    part: str
    supersedes: Sequence[str] = ()

    def run(self, location: str) -> tuple[DataFrame, dict[str, int]]:
        """Write the rows; return a DataFrame over the new files and the size of each folder to add to the manifest."""
        table = self.table
        folder = Folder(self.rows.sparkSession, location)
        partition_cols = {_PARTITION: table.partition()} if table.partition else {}
        sort_cols = [*partition_cols, *filter(None, [table.cluster_by])]
        df = self.rows.withColumns(partition_cols)
        (df.sortWithinPartitions(sort_cols) if sort_cols else df).write.parquet(
            location, partitionBy=list(partition_cols)
        )

        names = (
            [name for name in folder.names() if _partition_value(name)]
            if partition_cols
            else [""]
        )
        sizes = {
            f"{location}/{name}".rstrip("/"): folder.size_of(name) for name in names
        }
        written_df = self.rows.sparkSession.read.schema(
            self.rows.drop(_CHANGED_IN).schema
        ).parquet(*sizes)
        return written_df, (
            {}
            if table.columns and not partition_cols and written_df.isEmpty()
            else sizes
        )


class Store:
    """A snapshot of the tables at `location`, at the given version or the latest one by default.

    A plain folder of `<table>.parquet` exports is a store at version 0. Only one writer is supported
    at a time; a job fails to publish if another job committed first.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        if version is None:
            manifest_stems = (
                name.removesuffix(".json") for name in self._folder.names(_VERSIONS)
            )
            version = max(
                (int(name) for name in manifest_stems if name.isdigit()), default=0
            )
        self._open(version)

    @property
    def plans(self) -> DataFrame:
        return self.read(schemas.PLANS)

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @property
    def subscriptions(self) -> DataFrame:
        return self.read(schemas.SUBSCRIPTIONS)

    @property
    def history(self) -> DataFrame:
        return self.read(schemas.HISTORY)

    @property
    def event_log(self) -> DataFrame:
        return self.read(schemas.EVENT_LOG)

    @property
    def devices(self) -> DataFrame:
        return self.read(schemas.DEVICES)

    @property
    def ownership(self) -> DataFrame:
        return self.read(schemas.OWNERSHIP)

    @property
    def access(self) -> DataFrame:
        return self.read(schemas.ACCESS)

    def holds(self, table: Table) -> bool:
        """Return whether the table has been exported or written, even if it is empty."""
        return table.name in self._manifest["tables"] or bool(self.folders(table))

    def read(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Read the table with all upserts applied (merge-on-read).

        `partition_filter` prunes folders, not rows. Exports are unpartitioned, so they are never pruned.
        """
        if partition_filter:
            return self._assemble(table, partition_filter)
        if table not in self._frames:
            self._frames[table] = self._assemble(table)
        return self._frames[table]

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions that the rows of `df` map to."""
        if not self.folders(table):
            return self.read(table)
        return self.read(
            table,
            {
                row[0] for row in df.select(table.partition()).distinct().collect()
            }.__contains__,
        )

    def appended_since(self, table: Table, version: int) -> DataFrame:
        """Return the rows appended after `version`, for incremental consumers."""
        entry = self._entry(table)
        if entry[_REPLACED_IN] > version:
            raise ValueError(
                f"{table.name} has been rewritten since version {version}; read it whole"
            )
        previous_folders = set(Store(self.spark, self.location, version).folders(table))
        candidates_df = self._versioned(
            table, [folder for folder in entry[_ROWS] if folder not in previous_folders]
        )
        return candidates_df.filter(col(_CHANGED_IN) > version).drop(_CHANGED_IN)

    def folders(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> list[str]:
        """List the table's data folders. Their contents are immutable."""
        entry = self._entry(table)
        return _prune_folders(entry[_ROWS] + entry[_CHANGES], partition_filter)

    def progress(self, name: str) -> int | None:
        """Return the last progress marker published under `name`, if any."""
        return self._manifest["progress"].get(name)

    def publish(
        self,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        upsert: Tables | None = None,
        within: Mapping[Table, PartitionFilter] | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> Tables:
        """Commit the next version and return the written rows, read back from their new files.

        `replace` overwrites whole tables or, for tables in `within`, everything `read` returns for that filter.
        `append` adds rows with new keys. `upsert` takes complete rows, one per key, and updates or inserts
        them. Appends and upserts write only the given rows and periodically compact small folders from
        earlier writes, so neither their cost nor the folder list grows with the number of commits.
        """
        replace, append, upsert, within = (
            replace or {},
            append or {},
            upsert or {},
            within or {},
        )
        version = self.version + 1

        def with_version(table: Table, df: DataFrame) -> DataFrame:
            version_col = (
                {_CHANGED_IN: lit(version).cast("bigint")} if table.columns else {}
            )
            return conform_to_schema(df, table).withColumns(version_col)

        def run_write(write: _Write) -> tuple[DataFrame, dict[str, int]]:
            return write.run(
                f"{self.location}/{write.table.name}/{version:010d}-{uuid.uuid4().hex}"
            )

        writes = [
            compaction
            for table in {*append, *upsert} - {*replace}
            for compaction in self._merges(table)
        ]
        for table, df in replace.items():
            writes.append(
                _Write(
                    table,
                    with_version(table, df),
                    _ROWS,
                    self.folders(table, within.get(table)),
                )
            )
        writes += [
            _Write(table, with_version(table, df), _ROWS)
            for table, df in append.items()
        ]
        writes += [
            _Write(table, with_version(table, df), _CHANGES)
            for table, df in upsert.items()
        ]
        results = run_concurrently(self.spark, run_write, writes)

        entries = {
            write.table.name: copy.deepcopy(self._entry(write.table))
            for write in writes
        }
        for write, (_, sizes) in zip(writes, results):
            entry, superseded = entries[write.table.name], set(write.supersedes)
            for part in (_ROWS, _CHANGES, _SMALL):
                entry[part] = [
                    folder for folder in entry[part] if folder not in superseded
                ]
            entry[write.part] += sizes
            entry[_SMALL] += [
                folder
                for folder, size in sizes.items()
                if write.part == _ROWS and size < _SMALL_THRESHOLD_BYTES
            ]
            if write.table in replace:
                entry[_REPLACED_IN] = version
        tables = self._manifest["tables"] | entries
        markers = {**self._manifest["progress"], **(progress or {})}
        self._commit(self._manifest | {"tables": tables, "progress": markers}, version)
        return {
            write.table: written_df for write, (written_df, _) in zip(writes, results)
        }

    def fork(self, location: str) -> "Store":
        """Create a shallow clone of this version, which shares its data files and never modifies them."""
        fork = Store(self.spark, location)
        if fork.version:
            raise FileExistsError(f"there is a store at {fork.location} already")
        fork._commit(self._manifest | {"progress": {}}, self.version + 1)
        return fork

    def refresh(self) -> None:
        """Load the latest version, which another job may have published."""
        version = self.version
        while self._folder.contains(_manifest_name(version + 1)):
            version += 1
        if version != self.version:
            self._open(version)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by old versions or interrupted jobs. Delete them once no fork or running job needs them."""
        unused = []
        for table_name, entry in self._manifest["tables"].items():
            referenced = {*entry[_ROWS], *entry[_CHANGES]}
            for write_dir in self._folder.names(table_name):
                folder = f"{self.location}/{table_name}/{write_dir}"
                partitions = {
                    f"{folder}/{name}"
                    for name in self._folder.names(f"{table_name}/{write_dir}")
                    if _partition_value(name)
                }
                unused += sorted(
                    (partitions if partitions & referenced else {folder}) - referenced
                )
        return unused

    def _merges(self, table: Table) -> Iterator[_Write]:
        """Yield compaction writes for small folders and change sets once too many have accumulated."""
        entry = self._entry(table)
        if small_folders := _select_folders_to_compact(entry[_SMALL]):
            yield _Write(
                table,
                self._versioned(table, small_folders).hint("rebalance"),
                _ROWS,
                small_folders,
            )
        if change_sets := _select_folders_to_compact(entry[_CHANGES]):
            yield _Write(
                table, self._latest_changes(table, change_sets), _CHANGES, change_sets
            )

    def _open(self, version: int) -> None:
        self.version = version
        self._frames: dict[Table, DataFrame] = {}
        if version:
            self._manifest = json.loads(self._folder.read_text(_manifest_name(version)))
        else:
            self._manifest = {"exports": self.location, "tables": {}, "progress": {}}

    def _commit(self, manifest: dict, version: int) -> None:
        self._folder.create_text(
            _manifest_name(version), json.dumps(manifest, indent=1)
        )
        self._open(version)

    def _entry(self, table: Table) -> dict:
        empty_entry = {_ROWS: [], _CHANGES: [], _SMALL: [], _REPLACED_IN: 0}
        if table.name in self._manifest["tables"]:
            return empty_entry | self._manifest["tables"][table.name]
        export_dir = self._manifest["exports"]
        name = f"{table.name}.parquet"
        folder = (
            self._folder
            if export_dir == self.location
            else Folder(self.spark, export_dir)
        )
        return empty_entry | {
            _ROWS: [f"{export_dir}/{name}"] if folder.contains(name) else []
        }

    def _assemble(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        entry = self._entry(table)
        base_folders = _prune_folders(entry[_ROWS], partition_filter)
        change_sets = _prune_folders(entry[_CHANGES], partition_filter)
        if not (base_folders or table.starts_empty or self.holds(table)):
            raise FileNotFoundError(
                f"there is no table {table.name} at {self.location}"
            )
        base_df = (
            read_table(self.spark, table, *base_folders)
            if base_folders
            else empty_table(self.spark, table)
        )
        return (
            upsert_rows(base_df, self._latest_changes(table, change_sets), table)
            if change_sets
            else base_df
        )

    def _versioned(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the folders, including each row's commit version."""
        return self.spark.read.schema(f"{table.ddl}, {_CHANGED_IN} bigint").parquet(
            *folders
        )

    def _latest_changes(self, table: Table, change_sets: Sequence[str]) -> DataFrame:
        changes_df = self._versioned(table, change_sets)
        if len(change_sets) == 1:
            return changes_df
        # Window partitions stay small: keys are unique within a change set, and there are few change sets.
        latest_first = Window.partitionBy(*table.key).orderBy(desc(_CHANGED_IN))
        return (
            changes_df.withColumn("_age", row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )


def _manifest_name(version: int) -> str:
    return f"{_VERSIONS}/{version:010d}.json"


def _partition_value(folder: str) -> str | None:
    """Return the folder's partition value, or None if it is not a partition folder."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return value if column == _PARTITION else None


def _prune_folders(
    folders: list[str], partition_filter: PartitionFilter | None
) -> list[str]:
    return [
        folder
        for folder in folders
        if not (partition_filter and _partition_value(folder))
        or partition_filter(_partition_value(folder))
    ]


def _select_folders_to_compact(folders: list[str]) -> list[str]:
    """Once any partition reaches the folder limit, return all folders that share a partition with another."""
    counts = Counter(map(_partition_value, folders))
    needs_compaction = max(counts.values(), default=0) >= _MAX_SMALL_FOLDERS
    return [
        folder
        for folder in folders
        if needs_compaction and counts[_partition_value(folder)] > 1
    ]
