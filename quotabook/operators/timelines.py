"""Replay each user's queued commands of all kinds in a single order, using set-based operations.

A subscription's lifecycle is a sequence of *segments* (the `spell` column). Each starts with a write (the
stored row, a create or an upsert). Until the next write, only edits apply, up to the first end command.
Their net effect depends only on the latest edit of each kind, so running aggregates can derive the
subscription's state before every command. These aggregates can be split into chunks for skewed users.

Commands have `turn`, a positive sequence number that increases in queue order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from quotabook.functions.columns import is_true
from quotabook.functions.times import timestamp_literal
from quotabook.operators import audit
from quotabook.operators.commands import (
    ADD_HISTORY,
    CREATE,
    MAX_POSITION,
    SYNC,
    UPSERT,
    is_kind,
)
from quotabook.operators.subscription_changes import IMAGE
from quotabook.operators.subscription_edits import (
    CANCEL,
    CHANGE_PLAN,
    END,
    REACTIVATE,
    UNDO_CANCEL,
    build_command_entry,
)
from quotabook.operators.subscription_edits import KINDS as EDIT_KINDS
from quotabook.scaling import scans
from quotabook.sources.schemas import SUBSCRIPTIONS
from quotabook.sources.scratch import materialize
from quotabook.vocabulary import ACTIVE, CANCELED, ENTITLED_STATUSES

KINDS = (CREATE, UPSERT, *EDIT_KINDS, SYNC, ADD_HISTORY)
HISTORY_ORDER = ("turn", "is_note", "subscription_id", audit.ENTRY_ORDER)

# Besides commands, a timeline has sentinel rows: an entrance per stored subscription and an exit for every subscription.
_ENTRANCE, _EXIT = "entrance", "exit"
_TIMELINE_ORDER = ("turn", "subscription_id")
_EDIT_COLUMNS = ("plan_edit", "cancel", "undo")


class CommandTimelines:
    """Replay valid commands against `subscriptions`, the stored subscriptions of every affected user.

    `subscriptions` has `erased_in`, the `turn` at which each row is deleted. History commands that specify
    a subscription have its owner in `holder`. A new subscription's id is `max_id` plus the `turn` that creates it.
    """

    def __init__(
        self,
        commands: DataFrame,
        subscriptions: DataFrame,
        max_id: int,
        as_of: datetime,
    ):
        self._held = subscriptions
        self._now = timestamp_literal(as_of)
        self._rows = materialize(
            _with_subscription_context(
                materialize(_build_timeline(commands, subscriptions, max_id)), max_id
            )
        )
        end_commands = self._rows.filter(is_kind(END)).selectExpr(
            "turn AS next_end", "edits AS edits_at_end"
        )
        segment = struct("turn", "image", "next_flag_edit", "next_end", "edits_at_end")
        self._steps = materialize(
            self._rows.filter(isnotnull("subscription_id") & ~is_kind(SYNC, REACTIVATE))
            .join(end_commands, "next_end", "left")
            .withColumn("opens", when(isnotnull("image"), segment))
        )
        segmented = scans.with_preceding(
            self._steps,
            ["subscription_id"],
            ["turn"],
            {"spell": scans.nearest("opens")},
        )
        self._found = materialize(
            segmented.withColumn("found", self._state()).drop(
                "opens", "edits", "edits_at_end"
            )
        )
        self._finals = materialize(
            self._found.filter(is_kind(UPSERT, _EXIT) & isnotnull("spell"))
            .groupBy(col("subscription_id").alias("id"), "userid")
            .agg(
                max_by("found", "turn").alias("final"),
                F.max("spell.turn").alias("written_in"),
                F.max("turn").alias("exit"),
                bool_or("found.ended").alias("ever_ended"),
            )
        )

    def changed_subscriptions(self) -> DataFrame:
        """Return the final state of each subscription that a command wrote or edited."""
        stored = self._held.selectExpr("id", "struct(*) AS stored")
        insert_defaults = {
            "user_limit": lit(0),
            "start_date": self._now,
            "created_at": self._now,
        }
        columns = {
            **{name: col("final.image")[name] for name in IMAGE},
            **{
                name: when(isnull("stored"), default).otherwise(col("stored")[name])
                for name, default in insert_defaults.items()
            },
            "provider_payment_method_id": expr(
                "if(written_in = 0, stored.provider_payment_method_id, NULL)"
            ),
            "ended_at": when(col("ever_ended"), self._now).otherwise(
                col("stored.ended_at")
            ),
            "updated_at": self._now,
        }
        changed = self._finals.filter("written_in > 0 OR final.edited_in IS NOT NULL")
        return (
            changed.join(stored, "id", "left")
            .withColumns(columns)
            .select(*SUBSCRIPTIONS.columns)
        )

    def opened(self) -> DataFrame:
        """Return the `id` of each new subscription and the `command_id` that created it."""
        first_writes = self._found.filter(is_kind(CREATE, UPSERT) & isnull("spell"))
        return first_writes.selectExpr("subscription_id AS id", "command_id")

    def last_syncs(self) -> DataFrame:
        """Return `synced_in` per `userid`: the `turn` of the last command that triggered an account sync."""
        unconditional_syncs = self._rows.filter(
            is_kind(CREATE, UPSERT, END, SYNC)
        ).select("userid", "turn")
        edit_syncs = self._finals.select("userid", "final.edited_in").dropna()
        return (
            unconditional_syncs.union(edit_syncs)
            .groupBy("userid")
            .agg(F.max("turn").alias("synced_in"))
        )

    def subscriptions_at(self, last_syncs: DataFrame) -> DataFrame:
        """Return subscriptions as of each user's last sync. Only deletions can occur after that point."""
        return (
            self._finals.join(last_syncs, "userid")
            .filter("exit > synced_in")
            .select("id", "userid", "final.image.*")
        )

    def history(self) -> DataFrame:
        """Build the audit entries for all commands, including the `HISTORY_ORDER` sort columns."""
        direct_steps = self._found.filter(~is_kind(_ENTRANCE, _EXIT)).withColumn(
            "note", coalesce("entry", build_command_entry())
        )
        steps = direct_steps.unionByName(
            self._further_steps(), allowMissingColumns=True
        )
        old_plan = lower("found.image.plan_id")
        old_status = lower("found.image.status")
        new_plan = when(
            is_kind(CHANGE_PLAN) & (old_status == ACTIVE), col("plan.plan_id")
        )
        transitions = steps.withColumns(
            {
                "userid": col("author"),
                "old_plan_id": old_plan,
                "old_status": old_status,
                "plan_id": coalesce("image.plan_id", new_plan, old_plan),
                "status": coalesce(
                    "image.status", when(is_kind(END), CANCELED), old_status
                ),
                "device_limit": col("image.device_limit"),
                "created_at": self._now,
            }
        )
        entries = audit.explode_entries(
            transitions.drop("entry"), *audit.change_entries(), col("note")
        )
        return entries.withColumn("is_note", expr("event_type <=> note.event_type"))

    def _further_steps(self) -> DataFrame:
        """Fan out plan changes and end commands to non-primary subscriptions.

        Upserts target the primary subscription, so the others are still in their first segment. Including
        `next_end` and `is_active` in the join key matches each command only to subscriptions it can affect.
        """
        target_active_flags = when(is_kind(END), lit([True, False])).otherwise(
            lit([True])
        )
        commands = self._steps.filter(is_kind(CHANGE_PLAN, END)).select(
            *("userid", "author", "turn", "kind", "plan", "edits"),
            col("subscription_id").alias("primary_id"),
            when(is_kind(END), col("turn"))
            .otherwise(col("next_end"))
            .alias("next_end"),
            explode(target_active_flags).alias("is_active"),
        )
        status = lower("image.status")
        segments = self._steps.filter(
            is_kind(_ENTRANCE, CREATE) & (status != CANCELED)
        ).select(
            *("userid", "subscription_id", "next_end", "erased_in"),
            col("opens").alias("spell"),
            (status == ACTIVE).alias("is_active"),
        )
        matched = commands.join(segments, ["userid", "next_end", "is_active"]).filter(
            f"subscription_id <> primary_id AND spell.turn < turn AND turn < coalesce(erased_in, {MAX_POSITION})"
        )
        return matched.withColumn("found", self._state())

    def _state(self) -> Column:
        """Return the segment's state just before the row's `turn`: `image`, `ended` and `edited_in` (last edit)."""
        image = col("spell.image")
        segment_start = col("spell.turn")
        is_after_end = col("spell.next_end") < col("turn")
        edits = when(is_after_end, col("spell.edits_at_end")).otherwise(col("edits"))
        plan_edit, cancel, undo = (edits[name] for name in _EDIT_COLUMNS)
        status = lower(image["status"])

        has_plan_change = is_true(
            (status == ACTIVE) & (plan_edit["turn"] > segment_start)
        )
        is_canceled = is_true(
            status.isin(*ENTITLED_STATUSES) & (cancel["turn"] > segment_start)
        )
        is_undone = is_true(
            status.isin(*ENTITLED_STATUSES)
            & (undo > greatest(segment_start, cancel["turn"]))
        )
        # Reactivation requires the cancel flag, so it must be the first flag edit after the write or cancel that set it.
        next_flag_edit = when(is_canceled, cancel["next_flag_edit"]).otherwise(
            col("spell.next_flag_edit")
        )
        has_prior_reactivation = (next_flag_edit["kind"] == REACTIVATE) & (
            next_flag_edit["turn"] < least("turn", "spell.next_end")
        )
        is_reactivated = is_true(
            (status == ACTIVE)
            & (is_canceled | image["cancel_at_period_end"])
            & has_prior_reactivation
        )
        is_ended = is_after_end & (status != CANCELED)

        changes = {
            "plan_id": when(has_plan_change, plan_edit["plan_id"]),
            "device_limit": when(has_plan_change, plan_edit["plan_limit"]),
            "status": when(is_ended, CANCELED),
            "cancel_at_period_end": when(is_reactivated | is_undone, False).when(
                is_canceled, True
            ),
            "canceled_at": when(is_reactivated, None).when(is_canceled, self._now),
        }
        updated_values = (
            changes[name].otherwise(image[name]) if name in changes else image[name]
            for name in IMAGE
        )
        edit_positions = (
            plan_edit["turn"],
            cancel["turn"],
            undo,
            next_flag_edit["turn"],
            col("spell.next_end"),
        )
        return struct(
            struct(
                *(value.alias(name) for name, value in zip(IMAGE, updated_values))
            ).alias("image"),
            is_ended.alias("ended"),
            greatest(
                *map(
                    when,
                    (has_plan_change, is_canceled, is_undone, is_reactivated, is_ended),
                    edit_positions,
                )
            ).alias("edited_in"),
        )


def _build_timeline(
    commands: DataFrame, subscriptions: DataFrame, max_id: int
) -> DataFrame:
    """Union commands with entrance and exit sentinel rows, keyed by the subscription owner's `userid`."""
    upsert_values = {
        "status": lower("status"),
        "cancel_at_period_end": is_true("cancel_at_period_end"),
    }
    create_values = {
        "plan_id": col("plan_id"),
        "device_limit": col("plan_limit"),
        **SUBSCRIPTIONS.defaults,
    }
    image_fields = (
        when(is_kind(UPSERT), upsert_values.get(name, col(name)))
        .otherwise(create_values.get(name))
        .alias(name)
        for name in IMAGE
    )
    new_id = col("turn") + max_id
    has_unknown_plan = is_kind(CHANGE_PLAN) & isnull("plan_limit")
    valid_commands = commands.filter(
        is_kind(*KINDS) & isnotnull("userid") & ~has_unknown_plan
    )
    command_rows = valid_commands.select(
        coalesce("holder", "userid").alias("userid"),
        col("userid").alias("author"),
        col("id").alias("command_id"),
        "turn",
        "kind",
        when(is_kind(CREATE), new_id)
        .when(is_kind(ADD_HISTORY), col("subscription_id"))
        .alias("subscription_id"),
        when(is_kind(CREATE, UPSERT), struct(*image_fields)).alias("image"),
        when(is_kind(CHANGE_PLAN), struct("turn", "plan_id", "plan_limit")).alias(
            "plan"
        ),
        when(
            is_kind(ADD_HISTORY),
            expr("struct(event_type, description, details AS metadata)"),
        ).alias("entry"),
    )
    stored = subscriptions.select(
        "userid",
        col("id").alias("subscription_id"),
        "erased_in",
        struct(*IMAGE).alias("image"),
    )
    # It is not yet known whether an upsert inserts a subscription. If it does not, its exit row matches no segment.
    candidate_exits = valid_commands.filter(is_kind(CREATE, UPSERT)).select(
        "userid", new_id.alias("subscription_id"), lit(MAX_POSITION)
    )
    exits = stored.selectExpr("userid", "subscription_id", "erased_in AS turn").union(
        candidate_exits
    )
    exits = exits.withColumn("kind", lit(_EXIT))
    entrances = stored.withColumns({"turn": lit(0), "kind": lit(_ENTRANCE)})
    return command_rows.unionByName(entrances, allowMissingColumns=True).unionByName(
        exits, allowMissingColumns=True
    )


def _with_subscription_context(timeline: DataFrame, max_id: int) -> DataFrame:
    """Add each row's `subscription_id`, preceding `edits`, and following `next_flag_edit` and `next_end`.

    Commands that specify no subscription target the primary one: the lowest id as of their `turn`.
    """
    is_stored_exit = is_kind(_EXIT) & (col("subscription_id") <= max_id)
    following_aggs = {
        "stored_primary": scans.least(when(is_stored_exit, col("subscription_id"))),
        "next_flag_edit": scans.nearest(
            when(is_kind(CANCEL, UNDO_CANCEL, REACTIVATE), struct("turn", "kind"))
        ),
        "next_end": scans.least(when(is_kind(END), col("turn"))),
    }
    may_insert = is_kind(CREATE) | (is_kind(UPSERT) & isnull("stored_primary"))
    preceding_aggs = {
        "first_opened": scans.least(when(may_insert, col("turn"))),
        "plan_edit": scans.nearest("plan"),
        "cancel": scans.nearest(
            when(is_kind(CANCEL), struct("turn", "next_flag_edit"))
        ),
        "undo": scans.greatest(when(is_kind(UNDO_CANCEL), col("turn"))),
    }
    with_lookahead = materialize(
        scans.with_following(timeline, ["userid"], _TIMELINE_ORDER, following_aggs)
    )
    new_primary_id = coalesce("first_opened", when(may_insert, col("turn"))) + max_id
    # Clear `canceled_at` when an upsert inserts, since a new subscription cannot already be canceled.
    canceled_at = when(
        ~may_insert | isnotnull("first_opened"), col("image.canceled_at")
    )
    resolved_columns = {
        "image": col("image").withField("canceled_at", canceled_at),
        "subscription_id": coalesce(
            "subscription_id", "stored_primary", new_primary_id
        ),
        "next_end": coalesce("next_end", lit(MAX_POSITION)),
        "edits": struct(*_EDIT_COLUMNS),
    }
    with_lookback = scans.with_preceding(
        with_lookahead, ["userid"], _TIMELINE_ORDER, preceding_aggs
    )
    return with_lookback.withColumns(resolved_columns).drop(
        *preceding_aggs, "stored_primary"
    )
