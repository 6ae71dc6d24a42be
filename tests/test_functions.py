import hashlib
import hmac
import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit

from quotabook.functions import json_text, times
from quotabook.functions.signatures import hmac_sha256, derive_padded_keys
from tests.comparing import pairs


def evaluate(spark, expression: Column, values: list) -> dict:
    df = spark.createDataFrame(pa.table({"value": values}))
    return pairs(df.withColumn("result", expression), "value", "result")


def test_is_object_accepts_only_a_single_valid_json_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    # Non-object values and intentionally malformed JSON.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "1",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "{",
    ]
    invalid += ['{"a":1},{}]} junk', '{},{}],"more":[{}', '{}],"pair":[{}', "{},null"]
    assert evaluate(spark, json_text.is_object("value"), valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


def test_parsers_agree_with_python_on_fuzzed_json(spark):
    valid_json = '{"id": "a\\"b", "n": [1, {"x": null}], "data": {"object": {"name": "é", "count": 12, "on": true}}}'
    rng = random.Random(5)
    texts = {valid_json}
    while len(texts) < 4000:
        offset = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices("{}[]\",:\\\t' x1", k=rng.randrange(3)))
        texts.add(valid_json[:offset] + noise + valid_json[offset + rng.randrange(3) :])

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    parsed = json_text.fields(
        "value", "id variant, data struct<object: struct<name: string, count: bigint>>"
    )
    validity_flags = array(
        json_text.is_object("value"),
        parsed.isNotNull(),
        json_text.members("value").isNotNull(),
    )
    results = evaluate(spark, validity_flags, list(texts))
    assert {
        text: flags for text, flags in results.items() if flags != [is_object(text)] * 3
    } == {}


def test_merge_preserves_types_and_keeps_last_duplicate_key(spark):
    original = '{"n": 1, "s": "1", "o": {"b": true}, "z": null, "k": "first", "old": 0, "k": "last"}'
    patch = json_text.members(lit('{"old": {"x": [2.5]}, "new": 1, "new": null}'))
    merged = evaluate(spark, json_text.merged("value", patch), [original, "[1]"])

    assert json.loads(merged[original]) == json.loads(original) | {
        "old": {"x": [2.5]},
        "new": None,
    }
    assert json.loads(merged["[1]"]) == {"old": {"x": [2.5]}, "new": None}


def test_json_edits_preserve_other_members_verbatim(spark):
    other_members = [
        '"big":1e400',
        '"long":' + "9" * 43,
        r'"half":"\ud83d"',
        r'"\ud83d":0',
    ]
    other_members += ['"ui":{"k":1, "k":[2,{}]}', '"":"},"']
    original = (
        "{ "
        + " , ".join([r'"\u006fld":[1,{"a":2}]', *other_members, '"old":3'])
        + "\n}"
    )
    patch = json_text.members(lit('{"old":{"k":1,"k":2}}'))
    edits = array(
        json_text.drop_keys("value", ["old"]), json_text.merged("value", patch)
    )
    preserved = ",".join(other_members)
    assert evaluate(spark, edits, [original])[original] == [
        "{" + preserved + "}",
        "{" + preserved + ',"old":{"k":1,"k":2}}',
    ]


def test_schema_mismatch_in_one_field_does_not_affect_others(spark):
    text = '{"a": {"x": {"k": 1, "k": 2}, "b": "inner"}, "n": [{"b": "listed"}], "c": "outer"}'
    parsed = json_text.fields("value", "a variant, b string, c string, n bigint")
    other_fields = array(parsed["b"], parsed["c"], parsed["n"].cast("string"))
    assert evaluate(spark, other_fields, [text]) == {text: [None, "outer", None]}


def test_drop_key_recursively_removes_only_target_key_at_any_depth(spark):
    cases = {
        '{"pin":"1"}': "{}",
        '{"x":{"pin":["1",{"pin":{}}]},"y":[{ "\\u0070in" : {"a":[]} ,"z":1}]}': '{"x":{},"y":[{"z":1}]}',
        '{"pin":"a\\"},b","x":1}': '{"x":1}',
        '{"x":[{"y":1,"pin":-1.5E3}],"pin":null}': '{"x":[{"y":1}]}',
        '{"pin":"\\\\","pin":2,"x":1,"pin":3}': '{"x":1}',
        '{"x":",\\"pin\\":1","spin":1,"y":["a","pin"]}': '{"x":",\\"pin\\":1","spin":1,"y":["a","pin"]}',
        '{"pin":"' + "\\n" * 20_000 + '"}': "{}",
    }
    assert (
        evaluate(
            spark, json_text.drop_key_recursively(col("value"), "pin"), list(cases)
        )
        == cases
    )


# Dummy secrets with lengths below, equal to and above the SHA-256 block size.
@pytest.mark.parametrize("secret", ["clé-secrète", "k" * 64, "long" * 40])
def test_hmac_matches_python_and_does_not_leak_secret_in_query_plan(spark, secret):
    messages = ["", "1706702400.{}", "Zoë 𝒜\n" * 5000]
    signature = hmac_sha256(spark, secret, col("value"))
    assert evaluate(spark, signature, messages) == {
        message: hmac.new(secret.encode(), message.encode(), hashlib.sha256).hexdigest()
        for message in messages
    }

    query_plans = (
        spark.range(1)
        .toDF("id")
        .select(hmac_sha256(spark, secret, lit("x")))
        ._jdf.queryExecution()
        .toString()
    )
    for key_material in (
        secret,
        *(padded_key[:6].hex() for padded_key in derive_padded_keys(secret)),
    ):
        assert key_material not in query_plans.lower()


def test_rejects_empty_secret():
    with pytest.raises(ValueError):
        derive_padded_keys("")


@pytest.mark.usefixtures("far_from_utc")
def test_dates_and_iso_timestamps_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),
    ]
    dates = [date(2024, 3, 10), date(1969, 12, 31)]
    assert evaluate(spark, times.utc_date("value"), timestamps) == dict(
        zip(timestamps, dates)
    )
    assert (
        evaluate(spark, times.format_iso_timestamp("value"), timestamps)[timestamps[0]]
        == "2024-03-10T02:30:00.999Z"
    )


def test_zero_and_out_of_range_epochs_parse_to_null(spark):
    assert evaluate(spark, times.parse_provider_timestamp("value"), [0, 60, 2**62]) == {
        0: None,
        60: datetime(1970, 1, 1, 0, 1, tzinfo=UTC),
        2**62: None,
    }


def test_shift_months_preserves_time_and_clamps_to_month_end():
    assert times.shift_months(datetime(2024, 2, 29, 12), 12) == datetime(
        2025, 2, 28, 12, tzinfo=UTC
    )
    ahead_of_utc = datetime(2024, 2, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert times.shift_months(ahead_of_utc, -2) == datetime(
        2023, 11, 30, 23, tzinfo=UTC
    )
