"""Build audit log entries, with descriptions and metadata, from table changes and queued commands."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    from_json,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from quotabook import vocabulary
from quotabook.functions.columns import ColumnOrName, as_column
from quotabook.functions.times import timestamp_literal
from quotabook.operators.subscriptions import (
    normalize_plan_and_status,
    get_primary_subscriptions,
)
from quotabook.scaling.joins import salted_join
from quotabook.scaling.numbering import with_ids
from quotabook.sources.schemas import HISTORY

ENTRY_ORDER = "entry_order"


def entry(event_type: str, description: Column, /, **metadata: ColumnOrName) -> Column:
    """Build an audit entry struct. Keyword arguments are serialized as its JSON metadata, including nulls."""
    metadata_struct = struct(
        *(as_column(value).alias(key) for key, value in metadata.items())
    )
    metadata_json = (
        to_json(metadata_struct, {"ignoreNullFields": "false"})
        if metadata
        else lit(None).cast("string")
    )
    return struct(
        lit(event_type).alias("event_type"),
        description.alias("description"),
        metadata_json.alias("metadata"),
    )


def ended_entry() -> Column:
    return entry(vocabulary.ENTRY_ENDED, lit("Subscription ended"))


def change_entries() -> list[Column]:
    """Build the entries for a change from `old_plan_id`, `old_status` to `plan_id`, `status`, `device_limit`.

    Entries that do not apply are null. A null `old_status` indicates a new subscription.
    """
    created = entry(
        vocabulary.ENTRY_CREATED,
        expr("concat('Subscription created: ', plan_id)"),
        plan_id="plan_id",
        status="status",
        device_limit="device_limit",
    )
    status_changed = entry(
        vocabulary.ENTRY_STATUS_CHANGED,
        expr("concat('Status changed from ', old_status, ' to ', status)"),
        old_status="old_status",
        new_status="status",
    )
    plan_changed = entry(
        vocabulary.ENTRY_PLAN_CHANGED,
        expr("concat('Plan changed from ', old_plan_id, ' to ', plan_id)"),
        old_plan="old_plan_id",
        new_plan="plan_id",
    )
    return [
        when(isnull("old_status"), created),
        when(expr("old_status <> status"), status_changed),
        when(expr("old_plan_id <> plan_id"), plan_changed),
    ]


def explode_entries(df: DataFrame, *entries: Column) -> DataFrame:
    """Return one row per non-null entry, with `event_type`, `description`, `metadata` and `entry_order`."""
    exploded_entries = posexplode(array_compact(array(*entries))).alias(
        ENTRY_ORDER, "entry"
    )
    return (
        df.select("*", exploded_entries)
        .drop("event_type", "description")
        .select("*", "entry.*")
        .drop("entry")
    )


def old_value() -> Column:
    """Return the previous status or plan of a change entry, or null for other entries."""
    metadata = from_json("metadata", "old_status string, old_plan string")
    return coalesce(metadata["old_status"], metadata["old_plan"])


def derive_history(
    before: DataFrame, after: DataFrame, as_of: datetime, max_id: int
) -> DataFrame:
    """Derive history rows by diffing two snapshots of the subscriptions table.

    `after` may contain just the upserted rows. Only plan and status are compared, case-insensitively.
    """
    old_state = normalize_plan_and_status(before).selectExpr(
        "id AS subscription_id", "plan_id AS old_plan_id", "status AS old_status"
    )
    new_state = normalize_plan_and_status(after).selectExpr(
        "id AS subscription_id", "userid", "plan_id", "status", "device_limit"
    )
    entries = explode_entries(
        new_state.join(old_state, "subscription_id", "left"), *change_entries()
    )
    timestamped_entries = entries.withColumn("created_at", timestamp_literal(as_of))
    return with_ids(
        timestamped_entries, ["subscription_id", ENTRY_ORDER], max_id
    ).select(*HISTORY.columns)


def build_history_rows(
    commands: DataFrame, subscriptions: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Convert queued entries to history rows enriched with the subscription's current plan and status.

    An entry uses the subscription it specifies, defaulting to its user's lowest-id one; if there is neither,
    `subscription_id` is null. Each row keeps its `command_id` and has a `reason` if it is rejected.
    """
    subscription_states = normalize_plan_and_status(subscriptions).selectExpr(
        "id", "userid", "struct(id, plan_id, status) AS stamp"
    )
    accounts = users.selectExpr("id AS userid", "true AS known").join(
        get_primary_subscriptions(subscription_states, "stamp"), "userid", "left"
    )
    return (
        salted_join(commands, accounts, "userid", "left", spread_by="id")
        .join(
            subscription_states.selectExpr("id AS subscription_id", "stamp AS named"),
            "subscription_id",
            "left",
        )
        .withColumns(
            {
                "stamp": expr("if(subscription_id IS NULL, stamp, named)"),
                "created_at": timestamp_literal(as_of),
            }
        )
        .selectExpr(
            "id AS command_id",
            "requested_at",
            "userid",
            "stamp.id AS subscription_id",
            "stamp.plan_id",
            "stamp.status",
            "event_type",
            "description",
            "details AS metadata",
            "created_at",
            """CASE WHEN event_type IS NULL THEN 'missing_event_type'
                    WHEN known IS NULL THEN 'unknown_user'
                    WHEN subscription_id IS NOT NULL AND named IS NULL THEN 'unknown_subscription'
               END AS reason""",
        )
    )
