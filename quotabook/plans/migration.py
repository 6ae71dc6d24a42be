"""Migrations from the legacy schema, which stored billing state on the account rows.

Each publishes one version and adds only missing data, so it is safe to interrupt and rerun.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lower

from quotabook.functions.frames import count_by_condition, union_all
from quotabook.functions.times import timestamp_literal
from quotabook.operators import accounts, attributes, backfill, entitlements, revenue
from quotabook.plans.tidy import tidy
from quotabook.plans.views import register_views
from quotabook.scaling.numbering import with_ids
from quotabook.sources import outputs
from quotabook.sources.ids import MaxIdTracker
from quotabook.sources.schemas import (
    ACCESS,
    DEVICES,
    EVENT_LOG,
    HISTORY,
    OWNERSHIP,
    PLANS,
    SUBSCRIPTIONS,
    USERS,
    Tables,
)
from quotabook.sources.scratch import materialize
from quotabook.sources.store import Store
from quotabook.sources.tables import (
    apply_defaults,
    conform_to_schema,
    empty_table,
    read_table,
)


def _build_subscriptions(
    df: DataFrame, ids: MaxIdTracker, as_of: datetime
) -> DataFrame:
    new_subscriptions = with_ids(df, ["userid"], after=ids.highest(SUBSCRIPTIONS))
    return conform_to_schema(
        apply_defaults(new_subscriptions, SUBSCRIPTIONS, timestamp_literal(as_of)),
        SUBSCRIPTIONS,
    )


def _build_migration_entries(
    store: Store, subscriptions: DataFrame, ids: MaxIdTracker, as_of: datetime
) -> DataFrame:
    # Include the archive so that archived entries are not written again.
    history = store.history.unionByName(store.read(outputs.HISTORY_ARCHIVE))
    entries = backfill.backfill_history(subscriptions, history, as_of)
    return with_ids(entries, ["subscription_id"], after=ids.highest(HISTORY))


def _evaluate_attribute_backfill(store: Store, as_of: datetime) -> DataFrame:
    return materialize(
        backfill.backfill_from_attributes(
            store.users, store.subscriptions, store.plans, as_of
        )
    )


def _filter_inserted(evaluated: DataFrame) -> DataFrame:
    return evaluated.filter("outcome = 'inserted'")


def _build_rejected_output(evaluated: DataFrame) -> Tables:
    return {
        outputs.REJECTED_USERS: evaluated.filter(
            "outcome <> 'inserted'"
        ).withColumnRenamed("outcome", "reason")
    }


def _build_inferred_ownership(store: Store, as_of: datetime) -> DataFrame:
    owners = backfill.infer_owners(
        store.access, store.ownership, store.users, store.devices, as_of
    )
    return apply_defaults(owners, OWNERSHIP, timestamp_literal(as_of))


def _count_table_rows(store: Store) -> DataFrame:
    return backfill.migration_summary(
        store.users, store.subscriptions, store.ownership, store.history
    )


@tidy
def backfill_from_attributes(store: Store, as_of: datetime) -> Tables:
    """Create subscriptions from legacy attributes and write rejected_users. Returns the rows written."""
    evaluated = _evaluate_attribute_backfill(store, as_of)
    new_subscriptions = _build_subscriptions(
        _filter_inserted(evaluated), MaxIdTracker(store, SUBSCRIPTIONS), as_of
    )
    return store.publish(
        append={SUBSCRIPTIONS: new_subscriptions},
        replace=_build_rejected_output(evaluated),
    )


def backfill_from_limits(store: Store, as_of: datetime) -> DataFrame:
    """Create subscriptions for accounts that have only a device limit. Returns the new rows."""
    from_limits = backfill.backfill_from_limits(store.users, store.subscriptions, as_of)
    new_subscriptions = _build_subscriptions(
        from_limits, MaxIdTracker(store, SUBSCRIPTIONS), as_of
    )
    return store.publish(append={SUBSCRIPTIONS: new_subscriptions})[SUBSCRIPTIONS]


def infer_owners(store: Store, as_of: datetime) -> DataFrame:
    """Infer owners for unowned devices from the users with access to them. Returns the new rows."""
    return store.publish(append={OWNERSHIP: _build_inferred_ownership(store, as_of)})[
        OWNERSHIP
    ]


def backfill_history(store: Store, as_of: datetime) -> DataFrame:
    """Backfill the migration history entry for each subscription. Returns the new rows."""
    entries = _build_migration_entries(
        store, store.subscriptions, MaxIdTracker(store, HISTORY), as_of
    )
    return store.publish(append={HISTORY: entries})[HISTORY]


def strip_attributes(store: Store) -> DataFrame:
    """Remove the legacy billing keys once they are no longer needed. Returns the users that changed."""
    return store.publish(upsert={USERS: attributes.strip_attributes(store.users)})[
        USERS
    ]


@tidy
def legacy_migration(store: Store, as_of: datetime) -> DataFrame:
    """Run all backfills and sync the accounts, then write reports for verifying the migration.

    The reports are migration_summary, subscribers_by_plan, subscription_roster and
    accounts_without_subscription. Returns migration_summary.
    """
    ids = MaxIdTracker(store, SUBSCRIPTIONS, HISTORY)
    evaluated = _evaluate_attribute_backfill(store, as_of)
    # The two backfills cover disjoint users (those with and without a provider subscription reference),
    # so neither depends on the other's output.
    from_limits = backfill.backfill_from_limits(store.users, store.subscriptions, as_of)
    to_insert = _filter_inserted(evaluated).unionByName(
        from_limits, allowMissingColumns=True
    )
    new_subscriptions = materialize(_build_subscriptions(to_insert, ids, as_of))
    subscriptions = store.subscriptions.unionByName(new_subscriptions)
    written = store.publish(
        append={
            SUBSCRIPTIONS: new_subscriptions,
            OWNERSHIP: _build_inferred_ownership(store, as_of),
            HISTORY: _build_migration_entries(store, subscriptions, ids, as_of),
        },
        upsert={USERS: entitlements.bulk_sync(store.users, subscriptions)},
        replace=_build_rejected_output(evaluated),
    )

    has_provider_id = isnotnull("provider_subscription_id")
    step_counts = [
        count_by_condition(
            written[SUBSCRIPTIONS],
            {"from_attributes": has_provider_id, "from_limits": ~has_provider_id},
        ),
        count_by_condition(written[outputs.REJECTED_USERS], {"rejected": None}),
        count_by_condition(written[OWNERSHIP], {"owners_inferred": None}),
        count_by_condition(written[HISTORY], {"history_added": None}),
        count_by_condition(written[USERS], {"users_changed": None}),
    ]
    migrated_tables = store.users, store.subscriptions, store.ownership
    reports = {
        outputs.MIGRATION_SUMMARY: union_all([*step_counts, _count_table_rows(store)]),
        outputs.SUBSCRIBERS_BY_PLAN: revenue.subscribers_by_plan(
            store.plans, store.subscriptions
        ),
        outputs.SUBSCRIPTION_ROSTER: accounts.subscription_roster(*migrated_tables),
        outputs.ACCOUNTS_WITHOUT_SUBSCRIPTION: accounts.accounts_without_subscription(
            *migrated_tables
        ),
    }
    return store.publish(replace=reports)[outputs.MIGRATION_SUMMARY]


def install_billing(
    legacy_store: Store, plans_file: str, store: Store, file_format: str = "parquet"
) -> None:
    """Create the store's missing tables, copying the legacy tables and initializing empty billing tables.

    Plans in the file are inserted unless their `plan_id` or `id` already exists. No table is ever truncated.
    """
    missing_tables = {
        table: legacy_store.read(table)
        for table in (USERS, DEVICES, ACCESS)
        if not store.holds(table)
    }
    billing_tables = (PLANS, SUBSCRIPTIONS, HISTORY, EVENT_LOG, OWNERSHIP)
    missing_tables |= {
        table: empty_table(store.spark, table)
        for table in billing_tables
        if not store.holds(table)
    }
    seed_plans = read_table(store.spark, PLANS, plans_file, file_format=file_format)
    if PLANS not in missing_tables:
        existing_plans = store.plans.selectExpr("id", "lower(plan_id) AS known_plan")
        seed_plans = seed_plans.join(existing_plans, "id", "left_anti").join(
            existing_plans, lower("plan_id") == col("known_plan"), "left_anti"
        )
    store.publish(append=missing_tables | {PLANS: seed_plans})


def first_migration(
    legacy_store: Store, plans_file: str, store: Store, as_of: datetime
) -> DataFrame:
    """Install billing for the first time, migrate every account, and register the report views."""
    install_billing(legacy_store, plans_file, store)
    summary = legacy_migration(store, as_of)
    register_views(store, as_of)
    return summary


@tidy
def quick_migration(store: Store, as_of: datetime) -> Tables:
    """Create a one-year subscription for each account with a device limit and no subscription, ignoring attributes.

    Only expiry dates are synced. Writes migration_summary afterwards, and returns the inserted
    and updated rows.
    """
    ids = MaxIdTracker(store, SUBSCRIPTIONS, HISTORY)
    from_limits = backfill.backfill_from_limits(
        store.users, store.subscriptions, as_of, skip_linked=False, keep_expiry=False
    )
    new_subscriptions = materialize(_build_subscriptions(from_limits, ids, as_of))
    subscriptions = store.subscriptions.unionByName(new_subscriptions)
    written = store.publish(
        append={
            SUBSCRIPTIONS: new_subscriptions,
            HISTORY: _build_migration_entries(store, subscriptions, ids, as_of),
        },
        upsert={
            USERS: entitlements.bulk_sync(
                store.users, subscriptions, ["expirationtime"]
            )
        },
    )
    store.publish(replace={outputs.MIGRATION_SUMMARY: _count_table_rows(store)})
    return written
