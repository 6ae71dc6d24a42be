from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from quotabook.sources.ids import MaxIdTracker
from quotabook.sources.outputs import BILLING_EVENTS, CHECKOUT_PAYMENTS, REJECTED_USERS
from quotabook.sources.schemas import (
    ACCESS,
    COMMANDS,
    DEVICES,
    HISTORY,
    SUBSCRIPTIONS,
    USERS,
)
from quotabook.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from quotabook.sources.store import Store
from tests.building import DAY, NOW, make_dataframe, queue, user
from tests.comparing import pairs


def names(store: Store) -> dict[int, str]:
    return pairs(store.users, "id", "name")


def test_writes_accumulate_and_old_versions_remain_readable(spark, store_of):
    store = store_of({USERS: [user(1, name="a"), user(2, name="b")]})
    store.publish(append={USERS: make_dataframe(spark, USERS, [user(3, name="c")])})
    store.publish(
        upsert={
            USERS: make_dataframe(spark, USERS, [user(1, name=None), user(4, name="d")])
        }
    )
    store.publish(upsert={USERS: make_dataframe(spark, USERS, [user(4, name="e")])})

    assert names(Store(spark, store.location)) == {1: None, 2: "b", 3: "c", 4: "e"}
    store.publish(replace={USERS: make_dataframe(spark, USERS, [user(9, name="z")])})
    assert names(store) == {9: "z"}
    assert names(Store(spark, store.location, version=1)) == {1: "a", 2: "b", 3: "c"}


def test_upserts_are_compacted_by_month(spark, tmp_path):
    store, expected = Store(spark, str(tmp_path)), {}
    for i in range(22):
        months_ago = 2 if i == 0 else 1 if i < 4 else 0
        row = {
            "event_id": f"{months_ago}-{i % 2}",
            "checkout_at": NOW - 31 * months_ago * DAY,
        }
        store.publish(
            upsert={
                CHECKOUT_PAYMENTS: make_dataframe(
                    spark, CHECKOUT_PAYMENTS, [row | {"amount_paid": i}]
                )
            }
        )
        expected[row["event_id"]] = i

    assert pairs(store.read(CHECKOUT_PAYMENTS), "event_id", "amount_paid") == expected
    oldest, *later = store.folders(CHECKOUT_PAYMENTS)
    assert [oldest] == Store(spark, store.location, version=1).folders(
        CHECKOUT_PAYMENTS
    ) and len(later) == 4


def test_fork_upsert_overrides_inherited_changes(spark, store_of, tmp_path):
    origin = store_of({})
    for name in "abc":
        origin.publish(
            upsert={USERS: make_dataframe(spark, USERS, [user(1, name=name)])}
        )
    fork = origin.fork(str(tmp_path))
    fork.publish(upsert={USERS: make_dataframe(spark, USERS, [user(1, name="d")])})
    assert names(fork) == {1: "d"}


def test_failed_write_publishes_nothing(spark, store_of):
    store = store_of({USERS: [user(1, name="a")], DEVICES: [{"id": 1}]})
    failing_df = store.devices.withColumn(
        "name", raise_error("made to fail").cast("string")
    )
    with pytest.raises(PySparkException):
        store.publish(
            upsert={
                USERS: make_dataframe(spark, USERS, [user(1, name="b")]),
                DEVICES: failing_df,
            }
        )

    reopened = Store(spark, store.location)
    assert (reopened.version, names(reopened), names(store)) == (0, {1: "a"}, {1: "a"})


def test_stale_writer_fails_until_refreshed(spark, store_of):
    first_writer = store_of({})
    second_writer = Store(spark, first_writer.location)
    first_writer.publish(
        append={USERS: make_dataframe(spark, USERS, [user(1, name="a")])}
    )
    pending_changes = {USERS: make_dataframe(spark, USERS, [user(2, name="b")])}
    with pytest.raises(FileExistsError):
        second_writer.publish(append=pending_changes)

    second_writer.refresh()
    second_writer.publish(append=pending_changes)
    assert names(second_writer) == {1: "a", 2: "b"}


def test_fork_does_not_modify_origin(spark, store_of, tmp_path):
    origin = store_of({USERS: [user(1, name="a")]})
    files_before = sorted(Path(origin.location.removeprefix("file:")).rglob("*"))
    fork = origin.fork(str(tmp_path))
    fork.publish(upsert={USERS: make_dataframe(spark, USERS, [user(1, name="b")])})

    assert (names(origin), names(fork)) == ({1: "a"}, {1: "b"})
    assert (
        sorted(Path(origin.location.removeprefix("file:")).rglob("*")) == files_before
    )
    with pytest.raises(FileExistsError):
        origin.fork(str(tmp_path))


def test_missing_billing_table_raises_but_missing_output_is_empty(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.read(REJECTED_USERS).isEmpty()
    with pytest.raises(FileNotFoundError):
        store.read(USERS)


def test_max_id_includes_orphaned_foreign_keys_and_new_rows(spark, store_of):
    entry = {"id": 3, "userid": 1, "subscription_id": 70, "event_type": "migrated"}
    store = store_of(
        {USERS: [user(1)], ACCESS: [{"userid": 2**40, "deviceid": 1}], HISTORY: [entry]}
    )
    tracker = MaxIdTracker(store, USERS, SUBSCRIPTIONS, HISTORY)
    assert [tracker.highest(table) for table in (USERS, SUBSCRIPTIONS, HISTORY)] == [
        2**40,
        70,
        3,
    ]

    store.publish(append={HISTORY: make_dataframe(spark, HISTORY, [entry | {"id": 8}])})
    assert [tracker.highest(table) for table in (USERS, SUBSCRIPTIONS, HISTORY)] == [
        2**40,
        70,
        8,
    ]


def test_published_high_water_marks_avoid_rescanning_old_folders(spark, store_of):
    store = store_of({USERS: [user(50)]})
    store.publish(
        append={USERS: make_dataframe(spark, USERS, [user(7)])},
        progress=MaxIdTracker(store, USERS).marks(),
    )
    # Corrupt the original file so that any attempt to rescan it fails.
    Path(store.folders(USERS)[0].removeprefix("file:")).write_bytes(
        b"no longer Parquet"
    )
    assert MaxIdTracker(store, USERS).highest(USERS) == 50

    store.publish(append={USERS: make_dataframe(spark, USERS, [user(60)])})
    assert MaxIdTracker(store, USERS).highest(USERS) == 60


def test_ids_referenced_by_commands_are_reserved_without_exhausting_range(store_of):
    ids = [9, 2**40, 2**41 - 1, 2**62, 2**63 - 1]
    store = store_of(
        {
            COMMANDS: queue(
                *(
                    {"kind": "add_history", "userid": 7, "subscription_id": n}
                    for n in ids
                )
            )
        }
    )
    tracker = MaxIdTracker(store, USERS, SUBSCRIPTIONS)
    assert (tracker.highest(USERS), tracker.highest(SUBSCRIPTIONS)) == (7, 2**41 - 1)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = materialize(spark.range(3)).inputFiles()
        assert Path(scoped_file.removeprefix("file:")).exists()
    assert not Path(scoped_file.removeprefix("file:")).exists()
    assert outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_spark)
