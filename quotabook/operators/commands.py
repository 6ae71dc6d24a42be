"""Shared constants and helpers for queued service commands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

QUEUE_ORDER = ("requested_at", "id")
# Sentinel queue position that sorts after every command.
MAX_POSITION = 2**63 - 1

CREATE = "create_subscription"
UPSERT = "upsert_subscription"
SYNC = "sync_user"
PATCH = "patch_account"
ADD_HISTORY = "add_history"


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def filter_by_kind(commands: DataFrame, *kinds: str) -> DataFrame:
    return commands.filter(is_kind(*kinds))


def with_parent_exists_flag(
    df: DataFrame, fk_col: str, parents: DataFrame
) -> DataFrame:
    """Add a `<fk_col>_known` flag indicating whether the foreign key matches an `id` in `parents`.

    If `parents` has an `erased_in` column, a parent only matches rows with an earlier queue position (`turn`).
    """
    if "erased_in" in parents.columns:
        lookup = parents.selectExpr(f"id AS {fk_col}", "erased_in AS parent")
        exists = expr("(turn < parent) IS TRUE")
    else:
        lookup = parents.selectExpr(f"id AS {fk_col}", "true AS parent")
        exists = isnotnull("parent")
    return (
        df.join(lookup, fk_col, "left")
        .withColumn(f"{fk_col}_known", exists)
        .drop("parent")
    )


def valid(validated_commands: DataFrame) -> DataFrame:
    """Return the commands with no rejection `reason`."""
    return validated_commands.filter("reason IS NULL")
