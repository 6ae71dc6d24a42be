"""Test the skew-handling utilities against plain Python reference implementations."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quotabook.scaling import first_hit_windows, scans
from quotabook.scaling.components import connected_components
from quotabook.scaling.hot_keys import SPLIT_POINTS_COLUMN, find_hot_keys
from quotabook.scaling.joins import salted_join
from quotabook.scaling.numbering import with_ordered_ids, with_ids
from tests.comparing import assert_same_rows, pairs, collect_rows
from tests.settings import applied

pytestmark = pytest.mark.usefixtures("as_if_large")


def table(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(scope="module")
def skewed() -> list[dict]:
    """Generate skewed rows: about a third share key 0 and one time value, and another third have a null key."""
    rng = random.Random(7)
    keys = [rng.choice([0, None, rng.randrange(1, 200)]) for _ in range(3000)]
    times = [5 if key == 0 else rng.randrange(9) for key in keys]
    return [
        {"key": key, "time": time, "id": n, "value": rng.choice([n, -n, *[None] * 99])}
        for n, (key, time) in enumerate(zip(keys, times))
    ]


def test_only_hot_keys_are_split_and_bucket_size_is_bounded(spark, skewed):
    df = table(spark, skewed)
    split_df = find_hot_keys(df, ["key"], col("id")).attach(df)
    bucket_sizes = Counter(
        (
            row["key"],
            sum(start <= row["id"] for start in row[SPLIT_POINTS_COLUMN] or []),
        )
        for row in collect_rows(split_df)
    )

    assert {key for key, bucket in bucket_sizes if bucket} == {0, None}
    assert max(bucket_sizes.values()) < len(skewed) / 12
    assert find_hot_keys(df, ["id"], col("id")) is None


@pytest.mark.parametrize(
    ("backwards", "opening"), [(False, None), (False, 40), (True, None)]
)
@pytest.mark.parametrize("partitions", ["8", "2000"])
def test_running_aggregates_carry_across_buckets(
    spark, skewed, backwards, opening, partitions
):
    aggs = {
        name: getattr(scans, name)("value")
        for name in ("total", "least", "greatest", "nearest")
    }
    seed_keys = [0, 3, 999] if opening else []
    seed_df = (
        table(spark, [{"key": key} | dict.fromkeys(aggs, opening) for key in seed_keys])
        if seed_keys
        else None
    )

    expected = []
    values_by_key = defaultdict(list, {key: [opening] for key in seed_keys})
    for row in sorted(
        skewed, key=lambda row: (row["time"], row["id"]), reverse=backwards
    ):
        values = values_by_key[row["key"]]
        agg_values = (
            (sum(values), min(values), max(values), values[-1])
            if values
            else [None] * 4
        )
        expected.append(row | dict(zip(aggs, agg_values)))
        if row["value"] is not None:
            values.append(row["value"])

    args = (table(spark, skewed), ["key"], ["time", "id"], aggs)
    with applied(spark, {"spark.sql.shuffle.partitions": partitions}):
        result_df = (
            scans.with_following(*args)
            if backwards
            else scans.with_preceding(*args, seed_df)
        )
        assert_same_rows(collect_rows(result_df), expected)
    assert len(result_df._jdf.queryExecution().optimizedPlan().toString()) < 20_000


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    fact_df = table(spark, skewed)
    dim_df = table(
        spark, [{"key": key, "label": str(key)} for key in (None, *range(0, 400, 2))]
    )
    assert_same_rows(
        collect_rows(salted_join(fact_df, dim_df, "key", how, spread_by="id")),
        collect_rows(fact_df.join(dim_df, "key", how)),
    )


def test_ordered_ids_strictly_increase_with_few_gaps(spark, skewed):
    with applied(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = collect_rows(
            with_ordered_ids(
                table(spark, skewed), ["time", "id"], after=2**50, name="number"
            )
        )
    ids = [
        row["number"]
        for row in sorted(result, key=lambda row: (row["time"], row["id"]))
    ]

    assert ids == sorted(set(ids))
    assert len(ids) == len(skewed)
    assert 2**50 < ids[0] and ids[-1] < 2**50 + 2 * len(skewed)


def test_ids_are_unique_and_independent_of_row_order(spark, skewed):
    ids = pairs(with_ids(table(spark, skewed), ["id"], 2**50, "number"), "id", "number")

    assert len(set(ids.values())) == len(skewed)
    assert all(2**50 < new_id < 2**50 + 3 * len(skewed) for new_id in ids.values())
    assert (
        pairs(
            with_ids(
                table(spark, skewed[::-1]).repartition(3), ["id"], 2**50, "number"
            ),
            "id",
            "number",
        )
        == ids
    )


def test_connected_components_handles_chain_star_duplicate_edges_and_self_loop(spark):
    chain, star = range(300), range(1000, 1200)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        (-5, -6),
        (-6, -5),
        (-5, -6),
        (777, 777),
    ]
    labels = pairs(
        connected_components(table(spark, [{"a": a, "b": b} for a, b in edges])),
        "node",
        "component",
    )

    members = defaultdict(set)
    for node, component in labels.items():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [{-6, -5}, set(chain), set(star)]
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize(
    "most_per_task", [1_000_000, 60], ids=["by blocks", "busy keys by joins"]
)
def test_first_hit_windows(spark, most_per_task):
    rng = random.Random(3)
    times_by_key = {
        "every tick": list(range(-500, 500)),
        "exactly a window apart": list(range(3, 1500, 10)),
        "just inside a window": list(range(0, 1500, 9)),
        "once": [239],
        "over a block's edge": [239, 240, 248],
        **{
            f"{count} at random": rng.choices(range(-1000, 2000), k=count)
            for count in (20, 300, 2000)
        },
    }
    expected = []
    for key, hits in times_by_key.items():
        window_start = None
        for time in sorted(hits):
            window_start = (
                time
                if window_start is None or time >= window_start + 10
                else window_start
            )
            expected.append(
                {"key": key, "time": time, "length": 10, "window_start": window_start}
            )

    hits = table(spark, expected).drop("window_start")
    assert_same_rows(
        collect_rows(first_hit_windows.with_window_start(hits, ["key"], most_per_task)),
        expected,
    )
