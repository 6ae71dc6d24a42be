"""Builders for small test tables. All addresses, secrets and passwords in the tests are synthetic."""

import hashlib
import hmac
import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotabook.queries.common import SAMPLE_SECRET, SAMPLE_TIME
from quotabook.sources.schemas import (
    BILLING_TABLES,
    INPUT_TABLES,
    PLANS,
    PROVIDER_OBJECTS,
    Table,
)

NOW = SAMPLE_TIME
SECRET = SAMPLE_SECRET
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

RowsByTable = Mapping[Table, list[dict]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<string>": pa.list_(pa.string()),
    PROVIDER_OBJECTS.columns["items"]: pa.struct(
        {"data": pa.list_(pa.struct({"price": pa.struct({"id": pa.string()})}))}
    ),
}


def plan(row_id: int, plan_id: str, price: str, device_limit: int, **overrides) -> dict:
    return {
        "id": row_id,
        "plan_id": plan_id,
        "name": f"{plan_id.title()} Plan",
        "price": Decimal(price),
        "device_limit": device_limit,
        "provider_price_id": f"price_{plan_id}",
        "active": True,
    } | overrides


DEFAULT_PLANS = [
    plan(1, "test", "5", 5),
    plan(2, "basic", "20", 30),
    plan(3, "moderate", "40", 80),
    plan(4, "advance", "100", 350),
]


def user(userid: int, **overrides) -> dict:
    return {
        "id": userid,
        "name": f"User {userid}",
        "email": f"user{userid}@example.com",
        "administrator": False,
        "disabled": False,
        "devicelimit": -1,
    } | overrides


def subscription(row_id: int, userid: int, **overrides) -> dict:
    return {
        "id": row_id,
        "userid": userid,
        "plan_id": "basic",
        "status": "active",
        "device_limit": 30,
    } | overrides


def queue(*commands: dict) -> list[dict]:
    """Build command rows in the given order, with ascending request times and descending ids."""
    return [
        {"id": len(commands) - index, "requested_at": NOW - DAY + index * MINUTE}
        | command
        for index, command in enumerate(commands)
    ]


def make_price_items(*price_ids: str | None) -> dict:
    return {"data": [{"price": {"id": price_id}} for price_id in price_ids]}


def make_event_body(event_id: str, event_type: str, **fields) -> str:
    return json.dumps({"id": event_id, "type": event_type, "data": {"object": fields}})


def sign(body: str, timestamp: int | str, secret: str = SECRET) -> str:
    return hmac.new(
        secret.encode(), f"{timestamp}.{body}".encode(), hashlib.sha256
    ).hexdigest()


def delivery(seq: int, body: str, received_at: datetime | None = None) -> dict:
    received_at = received_at or NOW + seq * MINUTE
    timestamp = int(received_at.timestamp())
    return {
        "seq": seq,
        "received_at": received_at,
        "signature": f"t={timestamp},v1={sign(body, timestamp)}",
        "body": body,
    }


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict] = ()
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_file(path: Path, table: Table, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, rows_by_table: RowsByTable) -> str:
    """Export all tables to a folder. Omitted tables are empty, except plans, which defaults to `DEFAULT_PLANS`."""
    for table in (*BILLING_TABLES, *INPUT_TABLES):
        write_file(
            folder / f"{table.name}.parquet",
            table,
            ({PLANS: DEFAULT_PLANS} | dict(rows_by_table)).get(table, []),
        )
    return str(folder)
