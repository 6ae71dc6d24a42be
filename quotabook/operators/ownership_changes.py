"""Assign, transfer and remove the billing owners of devices."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, max_by, struct, when

from quotabook.functions.times import timestamp_literal
from quotabook.operators.commands import QUEUE_ORDER, with_parent_exists_flag
from quotabook.scaling import scans
from quotabook.sources.scratch import materialize

ASSIGN = "assign_owner"
REMOVE = "remove_owner"


def validate_ownership_changes(
    commands: DataFrame, users: DataFrame, devices: DataFrame
) -> DataFrame:
    """Add a rejection `reason` to each command, null if it is valid. Removals are always valid."""
    reason = (
        when(col("kind") == REMOVE, None)
        .when(~col("deviceid_known"), "unknown_device")
        .when(~col("userid_known"), "unknown_user")
    )
    return with_parent_exists_flag(
        with_parent_exists_flag(commands, "userid", users), "deviceid", devices
    ).withColumn("reason", reason)


def apply_ownership_changes(
    ownership: DataFrame,
    commands: DataFrame,
    as_of: datetime,
    erased_users: DataFrame | None = None,
) -> DataFrame:
    """Apply valid commands in queue order and return the full ownership table.

    Assigning an owned device records a transfer, even to the same owner. An assignment creates a new
    row if it follows a removal, or if the previous owner is in `erased_users` with an `erased_in`
    before the command's `turn`. When few devices are affected, only those are shuffled.
    """
    changes = commands.withColumn(
        "new_owner", when(col("kind") == ASSIGN, col("userid"))
    )
    existing = materialize(
        ownership.join(changes.select("deviceid"), "deviceid", "left_semi")
    )
    initial_state = existing.selectExpr(
        "deviceid", "struct(ownerid AS new_owner) AS previous"
    )
    running_aggs = {"previous": scans.nearest(struct("new_owner"))}
    transitions = scans.with_preceding(
        changes, ["deviceid"], QUEUE_ORDER, running_aggs, initial_state
    )
    transitions = transitions.withColumn("old_owner", col("previous.new_owner"))
    if erased_users is not None:
        transitions = transitions.join(
            erased_users.selectExpr("id AS old_owner", "erased_in"), "old_owner", "left"
        )
        transitions = transitions.withColumn(
            "old_owner", expr("if(erased_in < turn, NULL, old_owner)")
        )
    final_states = transitions.groupBy("deviceid").agg(
        max_by(struct("new_owner", "old_owner"), struct(*QUEUE_ORDER)).alias("last"),
        expr("bool_or(old_owner IS NULL) AS starts_afresh"),
    )
    now = timestamp_literal(as_of)
    upserts = (
        final_states.filter("last.new_owner IS NOT NULL")
        .join(existing, "deviceid", "left")
        .select(
            "deviceid",
            col("last.new_owner").alias("ownerid"),
            when(col("starts_afresh"), now)
            .otherwise(col("created_at"))
            .alias("created_at"),
            col("last.old_owner").alias("transferred_from"),
            when(isnotnull("last.old_owner"), now).alias("transferred_at"),
        )
    )
    return ownership.join(existing, "deviceid", "left_anti").unionByName(
        materialize(upserts)
    )
