"""Track a store's id high-water marks so that new rows get unused ids."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quotabook.functions.frames import union_all
from quotabook.sources.outputs import HISTORY_ARCHIVE
from quotabook.sources.schemas import (
    ACCESS,
    COMMANDS,
    EVENT_LOG,
    HISTORY,
    OWNERSHIP,
    SUBSCRIPTIONS,
    USERS,
    Table,
)
from quotabook.sources.store import Store
from quotabook.sources.tables import read_table

# Every column that holds a table's ids, including foreign keys: a new row that reused
# a dangling id would inherit the devices or history of a deleted row.
_ID_COLUMNS = {
    USERS: {
        USERS: ("id",),
        SUBSCRIPTIONS: ("userid",),
        HISTORY: ("userid",),
        HISTORY_ARCHIVE: ("userid",),
        EVENT_LOG: ("userid",),
        OWNERSHIP: ("ownerid", "transferred_from"),
        ACCESS: ("userid",),
        COMMANDS: ("userid",),
    },
    SUBSCRIPTIONS: {
        SUBSCRIPTIONS: ("id",),
        HISTORY: ("subscription_id",),
        HISTORY_ARCHIVE: ("subscription_id",),
        COMMANDS: ("subscription_id",),
    },
    HISTORY: {HISTORY: ("id",), HISTORY_ARCHIVE: ("id",)},
    EVENT_LOG: {EVENT_LOG: ("id",)},
}
# Commands can reference arbitrary ids. Skip past them only until there is a gap of this many unused ids.
_ID_HEADROOM = 2**40


class MaxIdTracker:
    """Track the maximum id in use for the given tables of a store; new rows get higher ids.

    Each folder is scanned once, so a stream that reuses this object reads only newly written data. The same
    applies to the next run of a job that has published the result of `marks`.
    """

    def __init__(self, store: Store, *tables: Table):
        self._store = store
        self._holders = list(
            dict.fromkeys(
                source_table for table in tables for source_table in _ID_COLUMNS[table]
            )
        )
        self._name = "ids of " + ", ".join(table.name for table in tables)
        self._highest = {
            table: store.progress(f"{self._name}: highest in {table.name}") or 0
            for table in tables
        }
        self._named = {
            table: store.progress(f"{self._name}: named in {table.name}") or 0
            for table in tables
        }
        self._scanned: set[str] = set()
        self._scanned_version = store.progress(self._name)
        if self._scanned_version is not None:
            snapshot = Store(store.spark, store.location, self._scanned_version)
            self._scanned.update(*map(snapshot.folders, self._holders))

    def marks(self) -> dict[str, int]:
        """Return the scanned version and high-water marks as progress entries to publish."""
        self.refresh()
        return {
            self._name: self._scanned_version,
            **{
                f"{self._name}: highest in {table.name}": max_id
                for table, max_id in self._highest.items()
            },
            **{
                f"{self._name}: named in {table.name}": max_id
                for table, max_id in self._named.items()
            },
        }

    def highest(self, table: Table) -> int:
        self.refresh()
        return self._highest[table]

    def refresh(self) -> None:
        """Update the high-water marks to the store's current version."""
        if self._scanned_version != self._store.version:
            self._scan_new_folders()
            self._scanned_version = self._store.version

    def _scan_new_folders(self) -> None:
        id_dfs, scanned_folders = [], []
        for source_table in self._holders:
            new_folders = [
                folder
                for folder in self._store.folders(source_table)
                if folder not in self._scanned
            ]
            if new_folders:
                id_exprs = [
                    f"{_greatest_id_sql(table, source_table)} AS {table.name}"
                    for table in self._highest
                ]
                source_df = read_table(self._store.spark, source_table, *new_folders)
                id_dfs.append(
                    source_df.selectExpr(
                        f"{source_table is COMMANDS} AS merely_named", *id_exprs
                    )
                )
                scanned_folders += new_folders
        if not id_dfs:
            return
        maxima = (
            union_all(id_dfs)
            .groupBy("merely_named")
            .max(*(table.name for table in self._highest))
            .collect()
        )
        for from_commands, *new_max_ids in maxima:
            max_ids = self._named if from_commands else self._highest
            max_ids.update(
                {
                    table: max(max_ids[table], max_id)
                    for table, max_id in zip(max_ids, new_max_ids)
                }
            )
        self._scanned.update(scanned_folders)
        self._highest = {table: self._past_named_ids(table) for table in self._highest}

    def _past_named_ids(self, table: Table) -> int:
        """Return the first id, from the maximum in use upward, with headroom before the next command-referenced id."""
        max_id = self._highest[table]
        if self._named[table] <= max_id + _ID_HEADROOM:
            return max(max_id, self._named[table])
        ids_expr = (
            f"explode(array({_greatest_id_sql(table, COMMANDS)}, {max_id}L)) AS id"
        )
        ids_df = self._store.read(COMMANDS).selectExpr(ids_expr)
        ranges_df = (
            ids_df.filter(col("id") >= max_id)
            .groupBy(expr(f"id div {_ID_HEADROOM} AS stretch"))
            .max("id")
        )
        before_gap_df = ranges_df.join(
            ranges_df.selectExpr("stretch - 1 AS stretch"), "stretch", "left_anti"
        )
        return before_gap_df.agg(F.min("max(id)")).first()[0]


def _greatest_id_sql(table: Table, source_table: Table) -> str:
    columns = _ID_COLUMNS[table].get(source_table)
    return f"greatest({', '.join(columns)}, 0L)" if columns else "0L"
