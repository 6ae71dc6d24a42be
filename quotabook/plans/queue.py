"""Process the entire service command queue, as if each command had been applied when it was requested."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, least, lit, when

from quotabook.operators import attributes, entitlements, ownership_changes, timelines
from quotabook.operators import subscription_changes as changes
from quotabook.operators import subscription_edits as edits
from quotabook.operators.catalogue import attach_plan
from quotabook.operators.commands import (
    ADD_HISTORY,
    CREATE,
    MAX_POSITION,
    PATCH,
    QUEUE_ORDER,
    SYNC,
    UPSERT,
    filter_by_kind,
    valid,
    with_parent_exists_flag,
)
from quotabook.plans.commands import get_pending_commands, build_receipts
from quotabook.plans.erasure import ERASURES, publish_with_erasure
from quotabook.plans.tidy import tidy
from quotabook.scaling.numbering import with_ordered_ids
from quotabook.scaling.side_by_side import run_concurrently, run_actions_concurrently
from quotabook.sources.ids import MaxIdTracker
from quotabook.sources.schemas import (
    DEVICES,
    HISTORY,
    OWNERSHIP,
    SUBSCRIPTIONS,
    USERS,
    Table,
    Tables,
)
from quotabook.sources.scratch import materialize
from quotabook.sources.store import Store
from quotabook.sources.tables import upsert_rows

_OWNERSHIP_KINDS = (ownership_changes.ASSIGN, ownership_changes.REMOVE)
_DELETE_KINDS = tuple(kind for kind, _ in ERASURES.values())


@tidy
def work_off_queue(store: Store, as_of: datetime) -> Tables:
    """Apply all pending commands in queue order and publish the result as one version.

    Each command sees the effects of earlier ones. Deletes run last, but every command is validated against
    whether its user, device or subscription still existed at its queue position. Nothing is written if the
    queue is empty. Returns the rows written.
    """
    spark = store.spark
    ids = MaxIdTracker(store, SUBSCRIPTIONS, HISTORY)
    pending = get_pending_commands(
        store, *timelines.KINDS, PATCH, *_OWNERSHIP_KINDS, *_DELETE_KINDS
    )
    if pending.isEmpty():
        return {}
    queue, _ = run_actions_concurrently(
        spark, lambda: with_ordered_ids(pending, QUEUE_ORDER, name="turn"), ids.refresh
    )
    users, devices = run_concurrently(
        spark,
        lambda table: materialize(_get_referenced_rows(store, table, queue)),
        [USERS, DEVICES],
    )
    subscriptions = materialize(_get_affected_subscriptions(store, queue, users))
    validated = materialize(
        _validate_commands(queue, users, devices, subscriptions, store.plans)
    )
    accepted = valid(validated)

    def build_updated_ownership() -> Tables:
        ownership_commands = filter_by_kind(accepted, *_OWNERSHIP_KINDS)
        if ownership_commands.isEmpty():
            return {}
        return {
            OWNERSHIP: ownership_changes.apply_ownership_changes(
                store.ownership, ownership_commands, as_of, _filter_erased(users)
            )
        }

    command_timelines, ownership = run_actions_concurrently(
        spark,
        lambda: timelines.CommandTimelines(
            accepted, subscriptions, ids.highest(SUBSCRIPTIONS), as_of
        ),
        build_updated_ownership,
    )
    changed_users, changed_subscriptions, history = run_actions_concurrently(
        spark,
        lambda: materialize(
            _build_updated_users(
                store, command_timelines, filter_by_kind(accepted, PATCH)
            )
        ),
        lambda: materialize(command_timelines.changed_subscriptions()),
        lambda: with_ordered_ids(
            command_timelines.history(),
            timelines.HISTORY_ORDER,
            after=ids.highest(HISTORY),
        ),
    )
    return publish_with_erasure(
        store,
        {
            USERS: _filter_erased(users),
            DEVICES: _filter_erased(devices),
            SUBSCRIPTIONS: _filter_erased(subscriptions),
        },
        replace=ownership,
        upsert={USERS: changed_users, SUBSCRIPTIONS: changed_subscriptions},
        append={
            HISTORY: history,
            **build_receipts(validated, made=command_timelines.opened()),
        },
    )


def _with_deletions(df: DataFrame, table: Table, queue: DataFrame) -> DataFrame:
    """Add `erased_in`: the queue position of the row's first delete command, or `MAX_POSITION` if there is none."""
    kind, id_col = ERASURES[table]
    first_deletes = (
        filter_by_kind(queue, kind)
        .groupBy(col(id_col).alias("id"))
        .agg(F.min("turn").alias("erased_in"))
    )
    return df.join(first_deletes, "id", "left").withColumn(
        "erased_in", coalesce("erased_in", lit(MAX_POSITION))
    )


def _filter_erased(df: DataFrame) -> DataFrame:
    return df.filter(col("erased_in") < MAX_POSITION)


def _get_referenced_rows(store: Store, table: Table, queue: DataFrame) -> DataFrame:
    referenced_ids = queue.select(col(ERASURES[table][1]).alias("id")).distinct()
    return _with_deletions(
        store.read(table).select("id").join(referenced_ids, "id", "left_semi"),
        table,
        queue,
    )


def _get_affected_subscriptions(
    store: Store, queue: DataFrame, users: DataFrame
) -> DataFrame:
    """Return all subscriptions of the users that commands reference, directly or through a subscription.

    Deleting a user cascades to their subscriptions.
    """
    referenced = store.subscriptions.join(
        queue.selectExpr("subscription_id AS id").distinct(), "id", "left_semi"
    )
    user_ids = queue.select("userid").union(referenced.select("userid")).distinct()
    subscriptions = store.subscriptions.join(user_ids, "userid", "left_semi")
    return (
        _with_deletions(subscriptions, SUBSCRIPTIONS, queue)
        .join(
            _filter_erased(users).toDF("userid", "holder_erased_in"), "userid", "left"
        )
        .withColumn("erased_in", least("erased_in", "holder_erased_in"))
        .drop("holder_erased_in")
    )


def _validate_commands(
    queue: DataFrame,
    users: DataFrame,
    devices: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Return every command with its rejection `reason`, which is null for valid commands."""
    subscription_lookup = subscriptions.selectExpr(
        "id AS subscription_id", "userid AS holder", "erased_in"
    )
    history_commands = with_parent_exists_flag(
        filter_by_kind(queue, ADD_HISTORY), "userid", users
    ).join(subscription_lookup, "subscription_id", "left")
    history_rejection_reason = (
        when(isnull("event_type"), "missing_event_type")
        .when(~col("userid_known"), "unknown_user")
        .when(
            expr("subscription_id IS NOT NULL AND (turn < erased_in) IS NOT TRUE"),
            "unknown_subscription",
        )
    )
    validated_by_kind = [
        changes.judge_creations(filter_by_kind(queue, CREATE), users, plans),
        changes.judge_upserts(filter_by_kind(queue, UPSERT), users, plans),
        attach_plan(
            filter_by_kind(queue, *edits.KINDS, SYNC, *_DELETE_KINDS),
            plans,
            "plan_limit",
        ),
        attributes.validate_patches(filter_by_kind(queue, PATCH), users),
        ownership_changes.validate_ownership_changes(
            filter_by_kind(queue, *_OWNERSHIP_KINDS), users, devices
        ),
        history_commands.withColumn("reason", history_rejection_reason).drop(
            "erased_in"
        ),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), validated_by_kind
    )


def _build_updated_users(
    store: Store, command_timelines: timelines.CommandTimelines, patches: DataFrame
) -> DataFrame:
    """Return the user rows with their last sync and patches applied. A later sync overrides a patched limit."""
    last_syncs = materialize(command_timelines.last_syncs())
    synced = materialize(
        entitlements.sync_entitlements(
            store.users, command_timelines.subscriptions_at(last_syncs), last_syncs
        )
    )
    effective_limit = expr("if(turn < synced_in, NULL, device_limit)")
    effective_patches = patches.join(last_syncs, "userid", "left").withColumn(
        "device_limit", effective_limit
    )
    return upsert_rows(
        synced,
        attributes.patch_accounts(
            upsert_rows(store.users, synced, USERS), effective_patches
        ),
        USERS,
    )
