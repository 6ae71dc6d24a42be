"""Enforce the constraints in the table definitions, since file storage does not enforce them."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    sequence,
    size,
    when,
)

from quotabook.functions.columns import matching_labels
from quotabook.functions.frames import union_all
from quotabook.scaling.side_by_side import run_concurrently
from quotabook.scaling.sizes import broadcast_if_tiny
from quotabook.sources.schemas import PLANS, ForeignKey, Table, Tables
from quotabook.sources.scratch import materialize

_VALUE_COLUMNS = ("number", "text")


def topological_levels(tables: Iterable[Table]) -> Iterator[tuple[Table, ...]]:
    """Yield tables by dependency level, parents first. Tables within a level can be processed concurrently."""
    tables = tuple(tables)
    sorter = TopologicalSorter(
        {
            table: [fk.parent for fk in table.foreign_keys if fk.parent in tables]
            for table in tables
        }
    )
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)


def _normalize_key_sql(column: str) -> str:
    """Return the SQL expression used to compare a key. Only plan ids are case-insensitive."""
    return f"lower({column})" if column == "plan_id" else column


def _parent_keys(fk: ForeignKey, tables: Tables) -> DataFrame:
    keys = tables[fk.parent].selectExpr(_normalize_key_sql(fk.parent_column))
    if fk.parent is PLANS:
        return broadcast_if_tiny(keys.distinct())
    # Rebalance after the aggregation so that AQE can still split a skewed join against these keys.
    return keys.distinct().hint("rebalance")


def _row_id(table: Table) -> Column:
    return col(table.first_column).alias("row_id")


def check_constraints(tables: Tables) -> DataFrame:
    """Return every constraint violation as `table_name`, `row_id`, `column_name` and `rule`.

    The rules are primary_key, required, unique, length and foreign_key. `tables` must include each
    table's parents. The first pass over a table finds invalid key values, shuffling only distinct
    values. The second finds the rows containing them and runs the row-level checks.
    """
    # Sort key checks first, because their indexes are used as positions in a 64-bit mask.
    checks = sorted(
        (check for table in tables for check in _build_checks(table)),
        key=lambda check: check.home is None,
    )
    invalid_keys = materialize(_find_key_violations(tables, checks))
    # Rows with a duplicate primary key are indistinguishable, so report the key once.
    is_primary_key = col("check").isin(
        [index for index, check in enumerate(checks) if check.rule == "primary_key"]
    )
    violations = (
        _extract_check_values(tables, checks, with_faults=True)
        .join(
            invalid_keys.filter(~is_primary_key).withColumn("offends", lit(True)),
            ["check", *_VALUE_COLUMNS],
            "left",
        )
        .filter("offends OR home IS NULL")
        .select("row_id", "check")
        .union(invalid_keys.filter(is_primary_key).select("number", "check"))
    )
    labels = ", ".join(
        f"array('{check.table.name}', '{check.column}', '{check.rule}')"
        for check in checks
    )
    return violations.selectExpr(
        "row_id", f"array({labels})[check] AS label"
    ).selectExpr(
        "label[0] AS table_name",
        "row_id",
        "label[1] AS column_name",
        "label[2] AS rule",
    )


class _ConstraintCheck(NamedTuple):
    """A constraint on a single column.

    Key checks set `home`, the referenced table and column (the column itself for primary and unique
    keys). Row-level checks set `fault`, a SQL predicate that is true for invalid rows.
    """

    table: Table
    column: str
    rule: str
    home: tuple[Table, str] | None = None
    fault: str | None = None


def _build_checks(table: Table) -> Iterator[_ConstraintCheck]:
    for rule, columns in (("primary_key", table.key), ("unique", table.unique)):
        yield from (
            _ConstraintCheck(table, column, rule, home=(table, column))
            for column in columns
        )
    for fk in table.foreign_keys:
        yield _ConstraintCheck(
            table, fk.column, "foreign_key", home=(fk.parent, fk.parent_column)
        )
    for column in table.required:
        yield _ConstraintCheck(table, column, "required", fault=f"{column} IS NULL")
    for column, max_length in table.max_lengths.items():
        yield _ConstraintCheck(
            table, column, "length", fault=f"length({column}) > {max_length}"
        )


def _extract_check_values(
    tables: Tables, checks: Sequence[_ConstraintCheck], with_faults: bool
) -> DataFrame:
    """Unpivot the tables to one row per input row and check, with the key value in `number` or `text`.

    `check` and `home` are indexes into `checks`; `home` identifies the check on the referenced column.
    `with_faults` also includes row-level violations, whose value and `home` are null.
    """
    key_indexes = {
        check.home: index
        for index, check in enumerate(checks)
        if check.home == (check.table, check.column)
    }

    def build_check_sql(index: int, check: _ConstraintCheck) -> str:
        if check.fault:
            condition = check.fault
            key_index = "NULL"
            number = "NULL"
            text = "NULL"
        else:
            condition = f"{check.column} IS NOT NULL"
            key_index = key_indexes[check.home]
            is_text = check.table.columns[check.column] == "string"
            number, text = (
                ("0", _normalize_key_sql(check.column))
                if is_text
                else (check.column, "''")
            )
        fields = f"{index} AS check, int({key_index}) AS home, bigint({number}) AS number, string({text}) AS text"
        return f"if({condition}, struct({fields}), NULL)"

    exprs_by_table = defaultdict(list)
    for index, check in enumerate(checks):
        if with_faults or check.home:
            exprs_by_table[check.table].append(build_check_sql(index, check))
    return union_all(
        tables[table].select(_row_id(table), expr(f"inline(array({', '.join(exprs)}))"))
        for table, exprs in exprs_by_table.items()
    ).filter("check IS NOT NULL")


def _find_key_violations(
    tables: Tables, checks: Sequence[_ConstraintCheck]
) -> DataFrame:
    """Return key values duplicated in or missing from their referenced column, once per violated `check`."""
    return (
        _extract_check_values(tables, checks, with_faults=False)
        .groupBy("home", *_VALUE_COLUMNS)
        .agg(
            expr("count_if(check = home) AS holders"),
            expr("bit_or(shiftleft(1L, check)) AS seen_by"),
        )
        .filter("holders <> 1")
        .withColumn(
            "check",
            explode(
                sequence(lit(0), lit(sum(bool(check.home) for check in checks) - 1))
            ),
        )
        .filter("if(holders = 0, getbit(seen_by, check) = 1, check = home)")
        .select("check", *_VALUE_COLUMNS)
    )


def validate_rows(df: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Validate incoming rows against the parent rows that will be stored.

    A row gets a rejection `reason` if a required column is null or references a missing parent.
    Orphaned optional foreign keys are set to null instead, and counted in `cleared`.
    """
    reject_conditions = {f"missing {name}": isnull(name) for name in table.required}
    set_null_conditions = {}
    for fk in table.foreign_keys:
        parent_key = f"{fk.column}_parent"
        keys = _parent_keys(fk, parents).toDF(parent_key)
        df = df.join(
            keys, expr(_normalize_key_sql(fk.column)) == col(parent_key), "left"
        )
        is_orphan = isnotnull(fk.column) & isnull(parent_key)
        if fk.column in table.required:
            reject_conditions[f"unknown {fk.column}"] = is_orphan
        else:
            set_null_conditions[fk.column] = is_orphan
    validated = df.withColumns(
        {
            "reason": nullif(
                array_join(matching_labels(reject_conditions), ", "), lit("")
            ),
            "cleared": size(matching_labels(set_null_conditions)),
            **{
                column: when(~is_orphan, col(column))
                for column, is_orphan in set_null_conditions.items()
            },
        }
    )
    return validated.drop(*(f"{fk.column}_parent" for fk in table.foreign_keys))


def plan_cascade_delete(tables: Tables, delete_ids: Tables) -> dict[Table, DataFrame]:
    """Compute the changes to each table caused by deleting the `id`s in `delete_ids`.

    Each affected `row_id` has its `partition`, a `deleted` flag and, if retained, the columns to set to
    null in `cleared`. Required foreign keys act as ON DELETE CASCADE, optional ones as ON DELETE SET NULL.
    """
    delete_plans: dict[Table, DataFrame] = {}

    def plan_table_delete(table: Table) -> DataFrame:
        df = tables[table]
        deleted_keys = [
            (fk.column, delete_plans[fk.parent].filter("deleted").select("row_id"))
            for fk in table.foreign_keys
            if fk.parent in delete_plans
        ]
        if table in delete_ids:
            deleted_keys.append(
                (table.first_column, delete_ids[table].select("id").distinct())
            )
        row_locator = _row_id(table), (
            table.partition() if table.partition else lit("")
        ).alias("partition")
        affected_rows = union_all(
            df.join(keys.toDF(column), column, "left_semi").select(
                *row_locator, lit(column).alias("column")
            )
            for column, keys in deleted_keys
        )
        return materialize(
            affected_rows.groupBy("row_id", "partition").agg(
                bool_or(col("column").isin(*table.required)).alias("deleted"),
                collect_set("column").alias("cleared"),
            )
        )

    for level in topological_levels(tables):
        delete_plans.update(
            zip(
                level,
                run_concurrently(
                    tables[level[0]].sparkSession, plan_table_delete, level
                ),
            )
        )
    return delete_plans


def apply_cascade_delete(
    df: DataFrame, table: Table, delete_plan: DataFrame
) -> DataFrame:
    """Apply one table's plan from `plan_cascade_delete`, dropping rows and nulling optional foreign keys."""
    nullable_fks = [
        fk.column for fk in table.foreign_keys if fk.column not in table.required
    ]
    return (
        df.join(delete_plan, col(table.first_column) == col("row_id"), "left")
        .filter("deleted IS NOT TRUE")
        .withColumns(
            {
                name: when(array_contains("cleared", name), None).otherwise(col(name))
                for name in nullable_fks
            }
        )
        .select(df.columns)
    )
