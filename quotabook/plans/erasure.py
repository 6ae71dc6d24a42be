"""Cascading deletes of users, devices and subscriptions from a store."""

from pyspark.sql import DataFrame

from quotabook.functions.frames import union_all
from quotabook.operators import integrity
from quotabook.scaling.side_by_side import run_concurrently
from quotabook.sources import outputs
from quotabook.sources.schemas import (
    DEVICES,
    EVENT_LOG,
    HISTORY,
    OWNERSHIP,
    SUBSCRIPTIONS,
    USERS,
    Table,
    Tables,
)
from quotabook.sources.store import Store
from quotabook.sources.tables import conform_to_schema, upsert_rows

# Maps each erasable table to its delete command kind and the command column that holds the row id.
ERASURES = {
    USERS: ("delete_user", "userid"),
    DEVICES: ("delete_device", "deviceid"),
    SUBSCRIPTIONS: ("delete_subscription", "subscription_id"),
}
# Maps each report or feed that contains a user's name or email to the column that identifies the user.
_PERSONAL_DATA_OUTPUTS = {
    outputs.SUBSCRIPTION_ROSTER: "userid",
    outputs.ACCOUNTS_WITHOUT_SUBSCRIPTION: "userid",
    outputs.SUBSCRIPTION_CHANGES: "userid",
    outputs.FAILED_DELIVERIES: "email",
    outputs.ACCEPTED_DELIVERIES: "email",
    outputs.BILLING_EVENTS: "email",
    outputs.CHECKOUT_INTENTS: "email",
}


def publish_with_erasure(
    store: Store,
    ids_to_erase: Tables,
    *,
    append: Tables,
    upsert: Tables | None = None,
    replace: Tables | None = None,
) -> Tables:
    """Apply the given changes, erase the `id`s in `ids_to_erase` from the result, and publish it as one version.

    Only tables with affected rows are rewritten, and for logs only the affected monthly partitions. Affected
    billing table rows are recorded in erased_rows, and an erased user's rows are also removed from the store's
    reports and feeds. Raw input is retained: deliveries, requests, commands, the provider's export, quarantined
    lines and event log payloads. The bare ids in device_access are also retained.
    """
    append, upsert, replace = dict(append), dict(upsert or {}), dict(replace or {})

    def read_with_pending_changes(table: Table) -> DataFrame:
        df = replace[table] if table in replace else store.read(table)
        df = (
            df.unionByName(conform_to_schema(append[table], table))
            if table in append
            else df
        )
        return upsert_rows(df, upsert[table], table) if table in upsert else df

    cascade_tables = (
        *ERASURES,
        HISTORY,
        EVENT_LOG,
        OWNERSHIP,
        *filter(store.holds, [outputs.HISTORY_ARCHIVE]),
    )
    delete_plan = integrity.plan_cascade_delete(
        {table: read_with_pending_changes(table) for table in cascade_tables},
        ids_to_erase,
    )
    erased_rows = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "*",
            "if(deleted, 'deleted', 'cleared') AS effect",
        )
        for table, df in delete_plan.items()
    )
    affected_partitions = (
        erased_rows.select("table_name", "partition").distinct().collect()
    )

    partition_filters = {}
    for table in cascade_tables:
        if partitions := {
            partition for name, partition in affected_partitions if name == table.name
        }:
            if table not in replace:
                partition_filters[table] = partitions.__contains__
                replace[table] = store.read(table, partition_filters[table])
            for changes in (replace, append, upsert):
                if table in changes:
                    changes[table] = integrity.apply_cascade_delete(
                        conform_to_schema(changes[table], table),
                        table,
                        delete_plan[table],
                    )
    replace |= _erase_users_from_outputs(
        store, delete_plan[USERS].selectExpr("row_id AS id")
    )
    return store.publish(
        replace=replace,
        within=partition_filters,
        upsert=upsert,
        append={**append, outputs.ERASED_ROWS: erased_rows},
    )


def _erase_users_from_outputs(store: Store, erased_users: DataFrame) -> Tables:
    """Return the reports and feeds that reference the erased users, with those users' rows removed.

    Rows matched by email are kept if a remaining user shares the address.
    """
    remaining_users = store.users.join(erased_users, "id", "left_anti")
    erased_keys = {
        "userid": erased_users.toDF("userid"),
        "email": store.users.join(erased_users, "id", "left_semi")
        .select("email")
        .subtract(remaining_users.select("email")),
    }

    def join_erased_keys(table: Table, how: str) -> DataFrame:
        join_key = _PERSONAL_DATA_OUTPUTS[table]
        df = store.read(table)
        return df.join(erased_keys[join_key], join_key, how).select(df.columns)

    existing_outputs = list(filter(store.holds, _PERSONAL_DATA_OUTPUTS))
    unaffected_flags = run_concurrently(
        store.spark,
        lambda table: join_erased_keys(table, "left_semi").isEmpty(),
        existing_outputs,
    )
    return {
        table: join_erased_keys(table, "left_anti")
        for table, is_unaffected in zip(existing_outputs, unaffected_flags)
        if not is_unaffected
    }
