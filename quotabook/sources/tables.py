"""Helpers for reading files with a declared table schema and conforming DataFrames to it."""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    isnull,
    json_object_keys,
    lit,
    trim,
    when,
)

from quotabook.functions import json_text
from quotabook.functions.times import timestamp_literal
from quotabook.sources.schemas import Table

# JSON writer options that let rows round-trip through `read_export` unchanged.
EXPORT_FORMAT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def read_table(
    spark: SparkSession, table: Table, *locations: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC or JSON Lines files with the table's declared schema."""
    reader = spark.read.schema(table.ddl) if table.columns else spark.read
    return reader.format(file_format).load(list(locations))


def read_export(
    spark: SparkSession, table: Table, location: str, as_of: datetime
) -> DataFrame:
    """Read a JSON Lines export, applying defaults to missing fields and preserving explicit nulls.

    Lines that are not JSON objects or contain a value of the wrong type are returned in the `unreadable` column.
    """
    defaults = _defaults(table, timestamp_literal(as_of))
    columns = {name: col("row")[name] for name in table.columns}
    may_need_defaults = reduce(
        operator.or_, (columns[name].isNull() for name in defaults), lit(False)
    )
    parsed_df = (
        spark.read.text(location)
        .filter(trim("value") != "")
        .withColumn("row", json_text.parse_strict("value", table.ddl))
        .withColumn("given", when(may_need_defaults, json_object_keys("value")))
    )
    for name, default in defaults.items():
        columns[name] = when(~array_contains("given", name), default).otherwise(
            columns[name]
        )
    columns["unreadable"] = when(isnull("row"), col("value"))
    return parsed_df.select(*(column.alias(name) for name, column in columns.items()))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def apply_defaults(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Add any table columns missing from `df`, filled with their default or null if they have none."""
    defaults = _defaults(table, now)
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: defaults.get(name, lit(None)).cast(data_type)
            for name, data_type in table.columns.items()
            if name not in existing_cols
        }
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    if not table.columns:
        return df
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        )
    )


def upsert_rows(base_df: DataFrame, changes_df: DataFrame, table: Table) -> DataFrame:
    """Upsert `changes_df` into `base_df` on the table's key."""
    unchanged_df = base_df.join(
        changes_df.select(*table.key), list(table.key), "left_anti"
    )
    return changes_df.select(base_df.columns).unionByName(unchanged_df)


def _defaults(table: Table, now: Column) -> dict[str, Column]:
    return {name: lit(value) for name, value in table.defaults.items()} | dict.fromkeys(
        table.stamped, now
    )
