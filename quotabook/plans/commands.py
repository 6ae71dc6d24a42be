"""Jobs that each process specific kinds of queued service commands. `plans.queue` processes all kinds together.

Jobs are idempotent: each publishes its changes together with the ids of the commands it handled, so a rerun
never applies a command twice. Commands that cannot be applied are written to rejected_commands with the reason.
Every job returns the rows it wrote, keyed by table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotabook.operators import attributes, audit, entitlements, ownership_changes
from quotabook.operators import subscription_changes as changes
from quotabook.operators import subscription_edits as edits
from quotabook.operators.commands import (
    ADD_HISTORY,
    CREATE,
    PATCH,
    SYNC,
    UPSERT,
    filter_by_kind,
    valid,
)
from quotabook.plans.erasure import ERASURES, publish_with_erasure
from quotabook.plans.tidy import tidy
from quotabook.scaling.numbering import with_ordered_ids
from quotabook.scaling.side_by_side import run_actions_concurrently
from quotabook.sources.ids import MaxIdTracker
from quotabook.sources.outputs import (
    COMMAND_ENTRIES,
    HANDLED_COMMANDS,
    REJECTED_COMMANDS,
)
from quotabook.sources.schemas import (
    COMMANDS,
    HISTORY,
    OWNERSHIP,
    SUBSCRIPTIONS,
    USERS,
    Tables,
)
from quotabook.sources.scratch import materialize
from quotabook.sources.store import Store
from quotabook.sources.tables import upsert_rows


def get_pending_commands(store: Store, *kinds: str) -> DataFrame:
    """Return the queued commands of the given kinds that have not been handled yet."""
    return filter_by_kind(store.read(COMMANDS), *kinds).join(
        store.read(HANDLED_COMMANDS), "id", "left_anti"
    )


def _mark_handled(commands: DataFrame, made: DataFrame | None = None) -> Tables:
    """Build the handled_commands rows; `made` holds the rows the commands created, each with its `command_id`."""
    if made is None:
        return {HANDLED_COMMANDS: commands.withColumn("row_id", lit(None))}
    return {
        HANDLED_COMMANDS: commands.join(
            made.selectExpr("command_id AS id", "id AS row_id"), "id", "left"
        )
    }


def build_receipts(validated: DataFrame, made: DataFrame | None = None) -> Tables:
    return {
        **_mark_handled(validated, made),
        REJECTED_COMMANDS: validated.filter("reason IS NOT NULL"),
    }


def _publish_subscriptions(
    store: Store,
    changed: DataFrame,
    history: DataFrame,
    affected_users: DataFrame,
    receipts: Tables,
) -> Tables:
    """Publish changed subscriptions with their audit entries and sync the entitlements of `affected_users`."""
    merged = upsert_rows(store.subscriptions, changed, SUBSCRIPTIONS)
    return store.publish(
        upsert={
            SUBSCRIPTIONS: changed,
            USERS: entitlements.sync_entitlements(store.users, merged, affected_users),
        },
        append={HISTORY: history, **receipts},
    )


@tidy
def upsert_subscriptions(store: Store, as_of: datetime) -> Tables:
    """Upsert queued subscription records, audit their net changes, and sync the users."""
    ids = MaxIdTracker(store, SUBSCRIPTIONS, HISTORY)
    existing = store.subscriptions
    validated = materialize(
        changes.judge_upserts(
            get_pending_commands(store, UPSERT), store.users, store.plans
        )
    )
    changed = materialize(
        changes.upsert_subscriptions(
            existing, valid(validated), as_of, ids.highest(SUBSCRIPTIONS)
        )
    )
    history = audit.derive_history(existing, changed, as_of, ids.highest(HISTORY))
    return _publish_subscriptions(
        store, changed, history, changed, build_receipts(validated)
    )


@tidy
def create_subscriptions(store: Store, as_of: datetime) -> Tables:
    """Create the requested subscriptions and sync their users."""
    ids = MaxIdTracker(store, SUBSCRIPTIONS, HISTORY)
    validated = materialize(
        changes.judge_creations(
            get_pending_commands(store, CREATE), store.users, store.plans
        )
    )
    created = changes.create_subscriptions(
        valid(validated), as_of, ids.highest(SUBSCRIPTIONS)
    )
    history = audit.derive_history(
        created.limit(0), created, as_of, ids.highest(HISTORY)
    )
    return _publish_subscriptions(
        store, created, history, created, build_receipts(validated, made=created)
    )


@tidy
def edit_subscriptions(store: Store, as_of: datetime) -> Tables:
    """Apply plan changes, cancellations, reactivations and terminations.

    command_entries links each command to the history entries it produced.
    """
    commands = get_pending_commands(store, *edits.KINDS)
    existing = store.subscriptions
    sequenced = materialize(edits.sequence_edits(commands, existing, store.plans))
    entries = edits.build_edit_history(existing, sequenced, as_of)
    entry_order = ["requested_at", "command_id", "subscription_id", audit.ENTRY_ORDER]
    changed, history = run_actions_concurrently(
        store.spark,
        lambda: materialize(edits.apply_edits(existing, sequenced, as_of)),
        lambda: with_ordered_ids(
            entries, entry_order, after=MaxIdTracker(store, HISTORY).highest(HISTORY)
        ),
    )
    affected_users = changed.select("userid").union(
        filter_by_kind(sequenced, edits.END).select("userid")
    )
    return _publish_subscriptions(
        store,
        changed,
        history,
        affected_users,
        {**_mark_handled(commands), COMMAND_ENTRIES: history},
    )


def sync_entitlements(store: Store) -> Tables:
    """Recompute the limit and expiry of the users referenced by pending sync commands."""
    commands = get_pending_commands(store, SYNC)
    synced = entitlements.sync_entitlements(store.users, store.subscriptions, commands)
    return store.publish(upsert={USERS: synced}, append=_mark_handled(commands))


@tidy
def append_history(store: Store, as_of: datetime) -> Tables:
    """Append queued audit entries to the history, skipping entries for users without a subscription."""
    commands = get_pending_commands(store, ADD_HISTORY)
    candidate_entries = with_ordered_ids(
        audit.build_history_rows(commands, store.subscriptions, store.users, as_of),
        ["requested_at", "command_id"],
        after=MaxIdTracker(store, HISTORY).highest(HISTORY),
    )
    entries = valid(candidate_entries).filter("subscription_id IS NOT NULL")
    validated = commands.join(
        candidate_entries.selectExpr("command_id AS id", "reason"), "id"
    )
    return store.publish(
        append={HISTORY: entries, **build_receipts(validated, made=entries)}
    )


@tidy
def change_ownership(store: Store, as_of: datetime) -> Tables:
    """Assign, transfer and remove device ownership."""
    commands = get_pending_commands(
        store, ownership_changes.ASSIGN, ownership_changes.REMOVE
    )
    validated = materialize(
        ownership_changes.validate_ownership_changes(
            commands, store.users, store.devices
        )
    )
    ownership = ownership_changes.apply_ownership_changes(
        store.ownership, valid(validated), as_of
    )
    return store.publish(
        replace={OWNERSHIP: ownership}, append=build_receipts(validated)
    )


@tidy
def patch_accounts(store: Store) -> Tables:
    """Apply queued changes to limits, disabled flags and attributes."""
    validated = materialize(
        attributes.validate_patches(get_pending_commands(store, PATCH), store.users)
    )
    patched = attributes.patch_accounts(store.users, valid(validated))
    return store.publish(upsert={USERS: patched}, append=build_receipts(validated))


@tidy
def erase(store: Store) -> Tables:
    """Delete the requested users, devices and subscriptions, cascading to dependent rows.

    See `publish_with_erasure` for the scope of the deletion. The rows remain on disk until the store's
    unused directories are removed.
    """
    commands = get_pending_commands(store, *(kind for kind, _ in ERASURES.values()))
    ids_to_erase = {
        table: filter_by_kind(commands, kind).select(col(id_col).alias("id"))
        for table, (kind, id_col) in ERASURES.items()
    }
    return publish_with_erasure(store, ids_to_erase, append=_mark_handled(commands))
