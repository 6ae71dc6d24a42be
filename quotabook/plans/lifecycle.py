"""Apply webhook deliveries to accounts, subscriptions, the audit history and the event log."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from quotabook.operators import deliveries, replay
from quotabook.operators.audit import ENTRY_ORDER
from quotabook.operators.event_log import log_events
from quotabook.operators.routing import (
    provision_accounts,
    resolve_accounts,
    route_events,
)
from quotabook.scaling.joins import prefilter_and_materialize, prefilter_by_keys
from quotabook.scaling.numbering import with_ordered_ids
from quotabook.scaling.side_by_side import run_actions_concurrently
from quotabook.sources.ids import MaxIdTracker
from quotabook.sources.outputs import (
    ACCEPTED_DELIVERIES,
    FAILED_DELIVERIES,
    REFUSED_DELIVERIES,
)
from quotabook.sources.schemas import (
    DELIVERIES,
    EVENT_LOG,
    HISTORY,
    PROVIDER_OBJECTS,
    SUBSCRIPTIONS,
    USERS,
)
from quotabook.sources.scratch import materialize, scratch_scope
from quotabook.sources.store import Store
from quotabook.sources.tables import conform_to_schema, read_table

LIFECYCLE_TABLES = (USERS, SUBSCRIPTIONS, HISTORY, EVENT_LOG)


class EventRouting:
    """First phase: deduplicate events, resolve their accounts, and determine which events to apply.

    Payloads are dropped from the events, as they make up most of a delivery's size and only the event log needs them.
    """

    def __init__(self, store: Store, accepted: DataFrame, ids: MaxIdTracker):
        self.store = store
        self.ids = ids
        join_keys = accepted.selectExpr("event_id AS provider_event_id", "email")
        self._log, self.users = run_actions_concurrently(
            store.spark,
            lambda: prefilter_and_materialize(
                store.event_log, join_keys, "provider_event_id"
            ),
            lambda: prefilter_and_materialize(store.users, join_keys, "email"),
        )
        events = deliveries.dedupe_events(accepted.drop("payload"), self._log)
        self._events, _ = run_actions_concurrently(
            store.spark,
            lambda: with_ordered_ids(events, deliveries.ARRIVAL_ORDER, name="turn"),
            ids.refresh,
        )
        self.accounts = materialize(
            resolve_accounts(self._events, self.users, ids.highest(USERS))
        )

    @cached_property
    def routed(self) -> DataFrame:
        provider_objects = self.store.read(PROVIDER_OBJECTS)
        return materialize(
            route_events(
                self._events, self.accounts, self.store.plans, provider_objects
            )
        )

    def new_users(self) -> DataFrame:
        return provision_accounts(self.accounts)

    def log_rows(self, payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the event log rows to append and the rows to upsert."""
        return log_events(self._log, self.routed, payloads, self.ids.highest(EVENT_LOG))


class EventReplay:
    """Second phase: compute the changes that the applied events make to accounts, subscriptions and history.

    The stored tables are prefiltered to the accounts in the events to avoid shuffling unrelated rows.
    """

    def __init__(self, routing: EventRouting):
        self._routing = routing
        store = routing.store
        user_ids = routing.accounts.select("userid")
        subscriptions = conform_to_schema(
            store.subscriptions.join(user_ids, "userid", "left_semi"), SUBSCRIPTIONS
        )
        self._users = routing.users.join(user_ids.toDF("id"), "id", "left_semi")
        routed, self._held = run_actions_concurrently(
            store.spark, lambda: routing.routed, lambda: materialize(subscriptions)
        )
        self.steps = materialize(
            replay.build_subscription_transitions(
                routed, self._held, routing.ids.highest(SUBSCRIPTIONS)
            )
        )

    def changed_users(self) -> DataFrame:
        """Return the user rows to upsert: all new accounts, plus existing accounts with an applied event."""
        new_users = conform_to_schema(self._routing.new_users(), USERS)
        return replay.replay_accounts(self._users, new_users, self._held, self.steps)

    def changed_subscriptions(self) -> DataFrame:
        return replay.replay_subscriptions(self._held, self.steps)

    def history_entries(self) -> DataFrame:
        entries = replay.replay_history(self._held, self.steps)
        return with_ordered_ids(
            entries,
            ["turn", "subscription_id", ENTRY_ORDER],
            after=self._routing.ids.highest(HISTORY),
        )


def apply_deliveries(
    store: Store,
    raw_deliveries: DataFrame,
    secret: str,
    ids: MaxIdTracker,
    progress: Mapping[str, int] | None = None,
) -> None:
    """Validate a batch of deliveries, apply their events, and publish all resulting changes as one version.

    The first delivery of a failed event is saved in failed_deliveries and retried whenever the event
    is redelivered. An event is therefore always evaluated using its first delivery, regardless of how
    the deliveries are split into runs or micro-batches.
    """
    validated = materialize(deliveries.validate_deliveries(raw_deliveries, secret))
    accepted = deliveries.accepted(validated)
    retries = store.read(FAILED_DELIVERIES).join(
        accepted.select("event_id").distinct(), "event_id", "left_semi"
    )
    routing = EventRouting(store, accepted.unionByName(retries), ids)
    event_replay = EventReplay(routing)
    users, subscriptions, history, (new_log_rows, retried_log_rows) = (
        run_actions_concurrently(
            store.spark,
            event_replay.changed_users,
            event_replay.changed_subscriptions,
            event_replay.history_entries,
            lambda: routing.log_rows(accepted),
        )
    )
    refused = deliveries.refused(validated)
    newly_refused = refused.join(
        prefilter_by_keys(store.read(REFUSED_DELIVERIES), refused, "seq"),
        "seq",
        "left_anti",
    )
    failed = accepted.join(
        routing.routed.filter("outcome = 'failed'"), "seq", "left_semi"
    )
    store.publish(
        append={
            HISTORY: history,
            EVENT_LOG: new_log_rows,
            REFUSED_DELIVERIES: newly_refused,
        },
        upsert={
            USERS: users,
            SUBSCRIPTIONS: subscriptions,
            EVENT_LOG: retried_log_rows,
            FAILED_DELIVERIES: failed,
        },
        progress={**ids.marks(), **(progress or {})},
    )


def process_archive(
    archive_path: str, store: Store, secret: str, file_format: str = "parquet"
) -> None:
    """Apply an archive of deliveries. Deduplication against the event log makes reruns idempotent."""
    raw_deliveries = read_table(
        store.spark, DELIVERIES, archive_path, file_format=file_format
    )
    with scratch_scope(store.spark):
        apply_deliveries(
            store, raw_deliveries, secret, MaxIdTracker(store, *LIFECYCLE_TABLES)
        )


def split_deliveries(
    raw_deliveries: DataFrame, output_store: Store, secret: str
) -> None:
    """Write accepted_deliveries and refused_deliveries without applying any events."""
    with scratch_scope(output_store.spark):
        validated = materialize(deliveries.validate_deliveries(raw_deliveries, secret))
        output_store.publish(
            replace={
                ACCEPTED_DELIVERIES: deliveries.accepted(validated),
                REFUSED_DELIVERIES: deliveries.refused(validated),
            }
        )
