"""Reports and upserts for the provider event log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, struct

from quotabook.functions.frames import newest
from quotabook.functions.times import utc_date
from quotabook.scaling.joins import prefilter_by_keys, salted_join


def latest_events(event_log: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest `limit` logged events, numbered from 1."""
    return newest(event_log, limit).select(
        "provider_event_id",
        "position",
        "event_type",
        "userid",
        "processed",
        "created_at",
        "processed_at",
    )


def failed_events(event_log: DataFrame) -> DataFrame:
    """Return unprocessed or errored events with their payloads, newest first."""
    return (
        event_log.filter("processed = false OR error_message IS NOT NULL")
        .select(
            "id",
            "provider_event_id",
            "event_type",
            "error_message",
            "created_at",
            "payload",
        )
        .orderBy(desc("created_at"), desc("id"))
    )


def customer_events(event_log: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return all logged events for each `provider_customer_id` in `lookups`, newest first."""
    join_key = "provider_customer_id"
    events_with_customer = event_log.filter(col(join_key).isNotNull())
    return (
        salted_join(
            events_with_customer,
            lookups.select(join_key).distinct(),
            join_key,
            "left_semi",
            spread_by="id",
        )
        .select(
            "provider_event_id",
            join_key,
            "event_type",
            "processed",
            "error_message",
            "created_at",
        )
        .orderBy(join_key, desc("created_at"), "provider_event_id")
    )


def webhook_success_rate(event_log: DataFrame) -> DataFrame:
    """Compute event counts, success rate and average processing latency per UTC day and event type."""
    return (
        event_log.filter("created_at IS NOT NULL")
        .groupBy(utc_date("created_at").alias("day"), "event_type")
        .agg(
            expr("count(*) AS events"),
            expr("count_if(processed AND error_message IS NULL) AS succeeded"),
            expr("count(error_message) AS errored"),
            expr(
                "avg(unix_micros(processed_at) - unix_micros(created_at)) AS delay_micros"
            ),
        )
        .selectExpr(
            "day",
            "event_type",
            "events",
            "succeeded",
            "errored",
            "events - succeeded - errored AS pending",
            "succeeded / events AS success_rate",
            "delay_micros / 1e6 AS avg_delay_seconds",
        )
    )


def log_events(
    event_log: DataFrame, routed_events: DataFrame, payloads: DataFrame, max_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the event log inserts and updates for `routed_events`. `payloads` maps `seq` to `payload`.

    An already logged event keeps its id, payload and creation time and is updated with the new result.
    Skipped events count as processed; only failed events can be retried. A failure that is already
    logged produces no update, so reprocessing the same deliveries is idempotent.
    """
    results = routed_events.selectExpr(
        f"turn + {max_id}L AS id",
        "event_id AS provider_event_id",
        "event_type",
        "customer_id AS provider_customer_id",
        "provider_subscription_id",
        "userid",
        "outcome <> 'failed' AS processed",
        "error_message",
        "received_at AS created_at",
        "if(outcome = 'failed', last_received_at, received_at) AS processed_at",
        "seq",
    )
    unprocessed = prefilter_by_keys(
        event_log.filter("processed IS NOT TRUE"), results, "provider_event_id"
    )
    inserts = results.join(unprocessed, "provider_event_id", "left_anti").join(
        payloads.select("seq", "payload"), "seq", "left"
    )

    result_cols = ("processed", "error_message", "processed_at")
    retries = results.select(
        "provider_event_id",
        col("userid").alias("resolved"),
        struct(*result_cols).alias("result"),
    )
    updates = (
        unprocessed.join(retries, "provider_event_id")
        .filter(col("result") != struct(*result_cols))
        .withColumns(
            {"userid": coalesce("resolved", "userid")}
            | {name: col("result")[name] for name in result_cols}
        )
    )
    return inserts.select(event_log.columns), updates.select(event_log.columns)
