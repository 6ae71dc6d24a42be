"""Apply queued edit commands to existing subscriptions and build their audit entries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from quotabook.functions.columns import is_true, last_non_null
from quotabook.functions.times import timestamp_literal
from quotabook.operators import audit
from quotabook.operators.catalogue import attach_plan
from quotabook.operators.commands import is_kind
from quotabook.operators.subscriptions import (
    has_status,
    normalize_plan_and_status,
    get_primary_subscriptions,
)
from quotabook.scaling import scans
from quotabook.scaling.joins import salted_join
from quotabook.vocabulary import ACTIVE, CANCELED, ENTRY_CANCELED, TRIALING

CHANGE_PLAN = "change_plan"
CANCEL = "cancel"
UNDO_CANCEL = "undo_cancel"
REACTIVATE = "reactivate"
END = "end_subscription"
KINDS = (CHANGE_PLAN, CANCEL, UNDO_CANCEL, REACTIVATE, END)


def build_command_entry() -> Column:
    """Build the audit entry logged for every cancel, undo or end command, even a no-op; null for other kinds."""
    return (
        when(
            is_kind(CANCEL),
            audit.entry(ENTRY_CANCELED, lit("Subscription will cancel at period end")),
        )
        .when(
            is_kind(UNDO_CANCEL),
            audit.entry(ENTRY_CANCELED, lit("Subscription cancellation undone")),
        )
        .when(is_kind(END), audit.ended_entry())
    )


def sequence_edits(
    commands: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Annotate each edit command with the user's initial state and the effects of their preceding edits.

    `ended` is true after an earlier end command, which leaves nothing to edit. `previous_plan` and
    `previous_flag_edit` are the latest selected plan and the latest cancel, undo or reactivation.
    `primary` is the stored lowest-id subscription. Commands that can have no effect are dropped.
    """
    edits = (
        attach_plan(
            commands.filter(is_kind(*KINDS) & isnotnull("userid")), plans, "plan_limit"
        )
        .filter(~is_kind(CHANGE_PLAN) | isnotnull("plan_limit"))
        .selectExpr(
            "id AS command_id",
            "requested_at",
            "kind",
            "userid",
            "plan_id AS new_plan",
            "plan_limit",
        )
    )
    preceding_aggs = {
        "ended": scans.greatest(is_kind(END)),
        "previous_plan": scans.nearest(when(is_kind(CHANGE_PLAN), col("new_plan"))),
        "previous_flag_edit": scans.nearest(
            when(is_kind(CANCEL, UNDO_CANCEL, REACTIVATE), col("kind"))
        ),
        "primary": scans.initial_value(
            "struct<id: bigint, plan_id: string, status: string>"
        ),
    }
    initial_state = get_primary_subscriptions(
        normalize_plan_and_status(subscriptions), "id", "plan_id", "status"
    ).selectExpr("userid", "false AS ended", "struct(id, plan_id, status) AS primary")
    sequenced = scans.with_preceding(
        edits, ["userid"], ["requested_at", "command_id"], preceding_aggs, initial_state
    )
    return sequenced.filter("primary IS NOT NULL")


def apply_edits(
    subscriptions: DataFrame,
    edits: DataFrame,
    as_of: datetime,
    cancel_trials: bool = True,
) -> DataFrame:
    """Return the final state of each subscription affected by a command from `sequence_edits`.

    All command kinds apply to active subscriptions. With `cancel_trials`, cancels and undos also apply
    to trials. End commands apply to every subscription not yet canceled. Commands are pre-aggregated
    to one row per user to avoid a many-to-many join with subscriptions.
    """
    sort_key = struct("requested_at", "command_id")
    # Reactivation requires the cancel flag to be set, by the previous flag edit or, if there is none, in the stored row.
    revokes_cancel = is_kind(REACTIVATE) & (col("previous_flag_edit") == CANCEL)
    sets_flag = is_kind(CANCEL, UNDO_CANCEL)
    edits_by_user = (
        edits.filter("NOT ended")
        .groupBy("userid")
        .agg(
            last_non_null(
                when(is_kind(CHANGE_PLAN), struct("new_plan", "plan_limit")), sort_key
            ).alias("chosen"),
            last_non_null(when(sets_flag, is_kind(CANCEL)), sort_key).alias(
                "trial_flag"
            ),
            last_non_null(
                when(sets_flag | revokes_cancel, is_kind(CANCEL)), sort_key
            ).alias("flag"),
            last_non_null(
                when(is_kind(CANCEL) | revokes_cancel, is_kind(CANCEL)), sort_key
            ).alias("stamps_cancel"),
            bool_or(is_kind(CANCEL)).alias("ever_canceled"),
            bool_or(is_kind(REACTIVATE) & isnull("previous_flag_edit")).alias(
                "reactivates_stored"
            ),
            bool_or(is_kind(END)).alias("ends"),
        )
    )
    now = timestamp_literal(as_of)
    is_active = has_status(ACTIVE)
    is_cancelable_trial = has_status(TRIALING) & lit(cancel_trials)
    has_plan_change = is_active & isnotnull("chosen")
    is_reactivated = (
        is_active & col("reactivates_stored") & is_true("cancel_at_period_end")
    )
    cancel_flag = coalesce(
        when(is_active, col("flag")).when(is_cancelable_trial, col("trial_flag")),
        when(is_reactivated, False),
    )
    canceled_at = (
        when(
            (is_active & col("stamps_cancel"))
            | (is_cancelable_trial & col("ever_canceled")),
            now,
        )
        .when((is_active & ~col("stamps_cancel")) | is_reactivated, None)
        .otherwise(col("canceled_at"))
    )
    is_ended = col("ends")
    return (
        salted_join(
            subscriptions.filter(~has_status(CANCELED)),
            edits_by_user,
            "userid",
            spread_by="id",
        )
        .filter(has_plan_change | cancel_flag.isNotNull() | is_ended)
        .withColumns(
            {
                "plan_id": when(has_plan_change, col("chosen.new_plan")).otherwise(
                    col("plan_id")
                ),
                "device_limit": when(
                    has_plan_change, col("chosen.plan_limit")
                ).otherwise(col("device_limit")),
                "cancel_at_period_end": coalesce(cancel_flag, "cancel_at_period_end"),
                "canceled_at": canceled_at,
                "status": when(is_ended, CANCELED).otherwise(col("status")),
                "ended_at": when(is_ended, now).otherwise(col("ended_at")),
                "updated_at": now,
            }
        )
        .select(subscriptions.columns)
    )


def build_edit_history(
    subscriptions: DataFrame, edits: DataFrame, as_of: datetime
) -> DataFrame:
    """Build audit entries for the commands from `sequence_edits`, including `command_id` and `entry_order`.

    Plan and status changes are logged against the affected subscription. Every cancel, undo and end
    command is logged against the user's lowest-id subscription, even if it was a no-op.
    """
    columns = [
        "requested_at",
        "command_id",
        "userid",
        "subscription_id",
        "plan_id",
        "status",
    ]
    columns += ["event_type", "description", "metadata", audit.ENTRY_ORDER]
    entries = (
        _build_change_history(subscriptions, edits)
        .select(columns)
        .unionByName(_build_command_history(edits).select(columns))
    )
    return entries.withColumn("created_at", timestamp_literal(as_of))


def _plan_at_command(plan_column: str, status_column: str) -> Column:
    """Return a stored subscription's plan just before a command, assuming the subscription has not ended."""
    return coalesce(
        when(col(status_column) == ACTIVE, col("previous_plan")), plan_column
    )


def _build_change_history(subscriptions: DataFrame, edits: DataFrame) -> DataFrame:
    # Include `is_active` in the join key so each command matches only subscriptions that need an audit entry.
    target_active_flags = when(is_kind(END), array(lit(True), lit(False))).otherwise(
        array(lit(True))
    )
    change_commands = edits.filter(
        ~col("ended")
        & (
            is_kind(END)
            | (is_kind(CHANGE_PLAN) & expr("new_plan IS DISTINCT FROM previous_plan"))
        )
    ).withColumn("is_active", explode(target_active_flags))
    non_canceled = normalize_plan_and_status(
        subscriptions.filter(~has_status(CANCELED))
    ).withColumn("is_active", has_status(ACTIVE))
    old_plan = _plan_at_command("plan_id", "status")
    transitions = change_commands.join(
        non_canceled, ["userid", "is_active"]
    ).withColumns(
        {
            "subscription_id": col("id"),
            "old_plan_id": old_plan,
            "old_status": col("status"),
            "plan_id": when(is_kind(END), old_plan).otherwise(col("new_plan")),
            "status": when(is_kind(END), CANCELED).otherwise(col("status")),
        }
    )
    return audit.explode_entries(transitions, *audit.change_entries())


def _build_command_history(edits: DataFrame) -> DataFrame:
    first_end_commands = edits.filter(is_kind(END) & ~col("ended")).selectExpr(
        "userid", "previous_plan AS final_plan"
    )
    commands_with_state = (
        edits.filter(is_kind(CANCEL, UNDO_CANCEL, END))
        .join(first_end_commands, "userid", "left")
        .withColumn("previous_plan", expr("if(ended, final_plan, previous_plan)"))
        .withColumns(
            {
                "subscription_id": col("primary.id"),
                "plan_id": _plan_at_command("primary.plan_id", "primary.status"),
                "status": when(col("ended") | is_kind(END), CANCELED).otherwise(
                    col("primary.status")
                ),
            }
        )
    )
    # Sort a command's own entry after any change entry it produces.
    return audit.explode_entries(commands_with_state, build_command_entry()).withColumn(
        audit.ENTRY_ORDER, lit(1)
    )
