"""Parse and edit JSON objects that are stored as strings and may be malformed.

Edits operate on each member's raw text, so unmodified members are preserved verbatim, including numbers of
any size, escape sequences, and nested duplicate keys. Results do not depend on the session configuration.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    concat,
    create_map,
    expr,
    json_object_keys,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_values,
    schema_of_variant,
    sort_array,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from quotabook.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"
# Sentinel keys for the wrapper object used in parsing, randomized so that input cannot spoof them.
_OPENING_KEY, _CLOSING_KEY = (f"_{secrets.token_hex(8)}" for _ in range(2))

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_KEY_PATTERN = rf"\A\s*+({_STRING_PATTERN})\s*+:\s*+"
# Split valid JSON into segments, each ending with the next bracket or comma outside a string literal.
_SEGMENTS_SQL = rf"""regexp_extract_all(text, r'(?:{_STRING_PATTERN}|[^"{{}}\[\],]++)*+[{{}}\[\],]', 0)"""
_DEPTH_DELTA_SQL = "CASE WHEN right(step, 1) IN ('{', '[') THEN 1 WHEN endswith(step, ',') THEN 0 ELSE -1 END"


def is_object(json_col: ColumnOrName) -> Column:
    """Check whether the input is exactly one valid JSON object. Never returns null."""
    return parse_strict(json_col, "").isNotNull()


def parse_strict(json_col: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object into a struct with the schema's fields; null for non-objects or on a type mismatch."""
    return _apply_sql_to_text(json_col, _parse_strict_sql(schema))


def fields(json_col: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object with a schema such as `a string, b variant`; null if the input is not an object.

    A `string` field accepts a value of any type as text, and a `variant` field preserves a scalar's JSON type.
    A field is null on a type mismatch; only then is the input reparsed member by member.
    """
    parsed_sql = f"transform_values({_members_sql()}, (key, member) -> from_json('{{' || member || '}}', '{schema}'))"
    fields_sql = ", ".join(
        f"'{name}', parsed['{name}'].`{name}`"
        for name in StructType.fromDDL(schema).fieldNames()
    )
    fallback_sql = _let(
        "parsed",
        parsed_sql,
        f"if(parsed IS NULL, NULL, named_struct({fields_sql}, '{_CLOSING_KEY}', false))",
    )
    return _apply_sql_to_text(
        json_col, f"coalesce({_parse_strict_sql(schema)}, {fallback_sql})"
    )


def string_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def get_string_member(json_col: ColumnOrName, key: str) -> Column:
    """Return the top-level value for `key` if it is a JSON string, otherwise null."""
    return transform(array(fields(json_col, f"`{key}` variant")[key]), string_value)[0]


def variant_to_integer(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def members(json_col: ColumnOrName) -> Column:
    """Map each top-level key to its raw member text, `"key": value`; null if the input is not an object.

    For duplicate keys, the last occurrence is kept.
    """
    return _apply_sql_to_text(json_col, _members_sql())


def get_member_json(json_col: ColumnOrName, key: str) -> Column:
    """Return the raw JSON value of a top-level key; null if the key is missing or the input is not an object."""
    return _apply_sql_to_text(
        json_col,
        f"if({_may_contain_key_sql('text', key)}, regexp_replace({_members_sql()}['{key}'], r'{_KEY_PATTERN}', ''), NULL)",
    )


def as_members(map_col: Column) -> Column:
    """Convert a map of plain values to the format returned by `members`."""
    strip_braces_sql = "substr(text, 2, length(text) - 2)"
    return transform_values(
        map_col,
        lambda key, value: _apply_sql_to_text(
            to_json(create_map(key, value)), strip_braces_sql
        ),
    )


def sorted_keys(json_col: ColumnOrName) -> Column:
    """Return the distinct top-level keys in code point order; empty if the input is not an object."""
    keys = sort_array(array_distinct(json_object_keys(json_col)))
    return when(is_object(json_col), keys).otherwise(array())


def drop_keys(json_col: ColumnOrName, keys: Iterable[str]) -> Column:
    """Remove the given top-level keys; return null if the input is not an object."""
    return _members_to_json(
        map_filter(members(json_col), lambda key, _: ~key.isin(*keys))
    )


def merged(json_col: ColumnOrName, patch: Column) -> Column:
    """Shallow-merge `patch`, a `members` map, over the object. Non-object input is treated as `{}`."""
    existing = coalesce(members(json_col), create_map())
    return _members_to_json(
        map_concat(
            map_filter(existing, lambda key, _: ~map_contains_key(patch, key)), patch
        )
    )


def drop_key_recursively(valid_json_col: ColumnOrName, key: str) -> Column:
    """Remove all members named `key` at any depth, regardless of value. The input must be valid JSON."""
    # `inside` tracks the nesting depth within the member being dropped, and is null elsewhere.
    skip_depth_sql = f"coalesce(state.inside, if({_may_contain_key_sql('step', key)} AND {_member_key_sql('step')} = '{key}', 0, NULL))"
    next_state_sql = f"""named_struct(
        'inside', if(inside > 0 OR {_DEPTH_DELTA_SQL} > 0, inside + {_DEPTH_DELTA_SQL}, NULL),
        'kept', CASE WHEN inside IS NULL THEN state.kept || step
                     WHEN inside = 0 AND endswith(step, '}}') THEN trim(TRAILING ',' FROM state.kept) || '}}'
                     ELSE state.kept END
    )"""
    initial_state_sql = "named_struct('inside', int(NULL), 'kept', '')"
    aggregate_sql = f"aggregate({_SEGMENTS_SQL}, {initial_state_sql}, (state, step) -> {_let('inside', skip_depth_sql, next_state_sql)})"
    return _apply_sql_to_text(
        valid_json_col,
        f"if({_may_contain_key_sql('text', key)}, {aggregate_sql}.kept, text)",
    )


def _members_to_json(member_map: Column) -> Column:
    return concat(lit("{"), array_join(map_values(member_map), ","), lit("}"))


# The helpers below generate SQL over a `text` variable. Expressions this large are slow to build with the Column API.


def _apply_sql_to_text(json_col: ColumnOrName, body_sql: str) -> Column:
    return call_function("transform", array(json_col), expr(f"text -> {body_sql}"))[0]


def _let(name: str, value: str, body_sql: str) -> str:
    """Bind `value` to `name` in `body_sql`, so that it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body_sql})[0]"


def _parse_strict_sql(schema: str) -> str:
    # Spark stops parsing after the first value and would accept `{} junk`. The closing sentinel key
    # appears in the second array element only if the input is exactly one value.
    wrapped_sql = (
        f"""'{{"{_OPENING_KEY}":[' || text || ',{{"{_CLOSING_KEY}":true}}]}}'"""
    )
    element_schema = ", ".join(filter(None, [schema, f"{_CLOSING_KEY} boolean"]))
    from_json_sql = f"from_json({wrapped_sql}, '{_OPENING_KEY} array<struct<{element_schema}>>, flaw string', {_STRICT_JSON_OPTIONS})"
    elements_sql = f"read.{_OPENING_KEY}"
    is_valid_sql = f"read.flaw IS NULL AND size({elements_sql}) = 2 AND get({elements_sql}, 1).{_CLOSING_KEY}"
    return _let("read", from_json_sql, f"if({is_valid_sql}, {elements_sql}[0], NULL)")


def _members_sql() -> str:
    is_member_end_sql = "state.depth = 1 AND right(step, 1) IN (',', '}')"
    member_text_sql = "btrim(state.member || left(step, length(step) - 1), ' \t\r\n')"
    aggregate_sql = f"""aggregate(
        {_SEGMENTS_SQL},
        named_struct('depth', 0, 'member', '', 'done', cast(array() AS array<string>)),
        (state, step) -> named_struct(
            'depth', state.depth + {_DEPTH_DELTA_SQL},
            'member', if(state.depth = 0 OR {is_member_end_sql}, '', state.member || step),
            'done', if({is_member_end_sql}, array_append(state.done, {member_text_sql}), state.done)
        )
    )"""
    entries_sql = f"transform(array_remove({aggregate_sql}.done, ''), member -> struct({_member_key_sql('member')} AS key, member AS value))"
    is_last_sql = "NOT array_contains(slice(keys, place + 2, size(keys)), entry.key)"
    deduplicate_sql = f"if(size(array_distinct(keys)) < size(keys), filter(entries, (entry, place) -> {is_last_sql}), entries)"
    unique_entries_sql = _let(
        "entries", entries_sql, _let("keys", "entries.key", deduplicate_sql)
    )
    return f"if({_parse_strict_sql('')} IS NULL, NULL, map_from_entries({unique_entries_sql}))"


def _member_key_sql(member_sql: str) -> str:
    """Build SQL that extracts and unescapes the leading key, yielding an empty string if there is none."""
    unescaped_sql = "coalesce(get_json_object(quoted, '$'), quoted)"
    decoded_sql = f"if(contains(quoted, chr(92)), {unescaped_sql}, substr(quoted, 2, length(quoted) - 2))"
    return _let(
        "quoted", f"regexp_extract({member_sql}, r'{_KEY_PATTERN}', 1)", decoded_sql
    )


def _may_contain_key_sql(text_sql: str, key: str) -> str:
    return rf"(contains({text_sql}, '{key}') OR contains({text_sql}, r'\u'))"
