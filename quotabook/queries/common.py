"""Shared query defaults and helpers for dry-running jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, explode, lit, when

from quotabook.operators import deliveries
from quotabook.operators.commands import filter_by_kind
from quotabook.operators.devices import with_owned_devices
from quotabook.operators.subscriptions import (
    normalize_plan_and_status,
    get_primary_subscriptions,
)
from quotabook.sources.schemas import COMMANDS, DELIVERIES
from quotabook.sources.scratch import new_scratch_path
from quotabook.sources.store import Store

# Export timestamp of the sample tables and the dummy secret used to sign their webhook deliveries.
# Only queries use these defaults; jobs and the CLI always take real values.
SAMPLE_TIME = datetime(2024, 1, 31, 12, tzinfo=UTC)
SAMPLE_SECRET = "whsec_fixture"


def rehearsal(spark: SparkSession, folder: str) -> Store:
    """Fork the store into the shared checkpoint directory so a dry run can write to it."""
    return Store(spark, folder).fork(new_scratch_path(spark, "rehearsal"))


def create_output_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared checkpoint directory."""
    return Store(spark, new_scratch_path(spark, "output"))


def get_lookup_requests(
    store: Store, ids: Sequence[int | str] | None = None, id_column: str = "userid"
) -> DataFrame:
    """Return lookup requests for `ids`, defaulting to the queued user and customer lookups."""
    if ids is None:
        return filter_by_kind(store.read(COMMANDS), "lookup")
    id_array = lit(list(ids)).cast(f"array<{COMMANDS.columns[id_column]}>")
    return store.spark.range(1).select(explode(id_array).alias(id_column))


def accepted_deliveries(store: Store, secret: str) -> DataFrame:
    return deliveries.accepted(
        deliveries.validate_deliveries(store.read(DELIVERIES), secret)
    )


def stable_key(id_column: str, existing_df: DataFrame, fallback_column: str) -> Column:
    """Build a deterministic key: the ID for existing rows, or 'new:' plus `fallback_column` for new rows.

    Generated IDs are greater than all IDs in `existing_df`, but vary between dry runs.
    """
    is_existing = col(id_column) <= existing_df.agg(F.max("id")).scalar()
    return when(is_existing, col(id_column).cast("string")).otherwise(
        concat(lit("new:"), fallback_column)
    )


def with_written_flag(
    df: DataFrame, written_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's `id` appears in `written_df`."""
    return df.join(
        written_df.select("id", lit(True).alias(flag_column)), "id", "left"
    ).fillna(False, flag_column)


def get_account_totals(store: Store) -> DataFrame:
    """Return users with their `owned_devices` and `history_entries` counts."""
    entry_counts = store.history.groupBy(col("userid").alias("id")).agg(
        count("*").alias("history_entries")
    )
    return (
        with_owned_devices(store.users, store.ownership)
        .join(entry_counts, "id", "left")
        .fillna(0, "history_entries")
    )


def get_account_outcomes(updated_store: Store, original_store: Store) -> DataFrame:
    """Return each account's device limit, expiry, disabled flag, primary subscription and history entry count."""
    primary_subscriptions = get_primary_subscriptions(
        normalize_plan_and_status(updated_store.subscriptions), "plan_id", "status"
    )
    return (
        updated_store.users.withColumnRenamed("id", "userid")
        .join(primary_subscriptions, "userid", "left")
        .join(updated_store.history.groupBy("userid").count(), "userid", "left")
        .select(
            stable_key("userid", original_store.users, "email").alias("account_key"),
            "devicelimit",
            "expirationtime",
            "disabled",
            "plan_id",
            "status",
            coalesce("count", lit(0)).alias("history_entries"),
        )
    )
