"""Shared SQL fragments for the DuckDB queries, which run in UTC against views named after the tables."""

from quotabook.queries.common import SAMPLE_TIME

NOW = f"TIMESTAMPTZ '{SAMPLE_TIME.isoformat()}'"
TODAY = f"DATE '{SAMPLE_TIME.date()}'"
ENTITLED_STATUSES = "('active', 'trialing')"
LOOKUP_USER_IDS = "(SELECT userid FROM admin_commands WHERE kind = 'lookup')"


def day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def month(timestamp: str) -> str:
    return f"CAST(date_trunc('month', {day(timestamp)}) AS DATE)"


def count_owned_devices(userid: str) -> str:
    return f"(SELECT count(*) FROM device_ownership WHERE ownerid = {userid})"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def first_row_per_user(condition: str = "true", source: str = "subscriptions") -> str:
    return f"(SELECT DISTINCT ON (userid) * FROM {source} WHERE {condition} ORDER BY userid, id)"


def json_object(text: str) -> str:
    """Build a SQL expression that parses `text` as a JSON object, or yields null if it is not one."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def json_text(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {json_text(document, path)} END"


def json_sorted_keys(text: str) -> str:
    return f"coalesce(list_sort(list_distinct(json_keys({json_object(text)}))), [])"


def metric_rows(metric_sources: dict[str, str]) -> str:
    """Build a query with one row count per metric, given a mapping of metric names to FROM clauses."""
    return "\nUNION ALL ".join(
        f"SELECT '{metric}' AS metric, count(*) AS total FROM {source}"
        for metric, source in metric_sources.items()
    )


ENTITLEMENTS = first_row_per_user(f"lower(status) IN {ENTITLED_STATUSES}")
