"""Plan catalogue lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, min_by

from quotabook.scaling.sizes import broadcast_if_tiny


def normalize_plans(plans: DataFrame) -> DataFrame:
    """Lowercase `plan_id` and rename plan columns to avoid name collisions in joins."""
    return plans.selectExpr(
        "lower(plan_id) AS plan_id",
        "name AS plan_name",
        "price",
        "device_limit AS plan_limit",
        "features",
        "provider_price_id",
    )


def attach_plan(df: DataFrame, plans: DataFrame, *columns: str) -> DataFrame:
    """Lowercase `plan_id` and add the given catalogue columns, which are null for an unknown plan."""
    plan_lookup = broadcast_if_tiny(normalize_plans(plans).select("plan_id", *columns))
    return df.withColumn("plan_id", lower("plan_id")).join(
        plan_lookup, "plan_id", "left"
    )


def attach_plan_by_price(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add `plan_id` and `plan_limit` by exact match on `price_id`, breaking ties by the lowest plan `id`."""
    plans_by_price = plans.groupBy(col("provider_price_id").alias("price_id")).agg(
        lower(min_by("plan_id", "id")).alias("plan_id"),
        min_by("device_limit", "id").alias("plan_limit"),
    )
    return df.join(broadcast_if_tiny(plans_by_price), "price_id", "left")
