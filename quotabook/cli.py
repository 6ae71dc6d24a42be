"""Command-line interface. See `python -m quotabook --help`."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from quotabook.functions.times import to_utc
from quotabook.plans import (
    checkout,
    database_sync,
    lifecycle,
    loading,
    migration,
    queue,
    upkeep,
    views,
)
from quotabook.queries.catalog import all_queries
from quotabook.session import create_session
from quotabook.sources.database import Database
from quotabook.sources.outputs import MIGRATION_SUMMARY
from quotabook.sources.scratch import scratch_scope
from quotabook.sources.store import Store
from quotabook.streaming.intake import start_event_intake
from quotabook.streaming.lifecycle import start_change_feed, start_lifecycle
from quotabook.streaming.payments import start_checkout_payments, start_failure_alerts
from quotabook.streaming.quotas import start_quota_watch
from quotabook.streaming.runner import FileStreamSource

Options = argparse.Namespace

_DELIVERY_STREAM_JOBS = {
    "lifecycle": start_lifecycle,
    "changes": start_change_feed,
    "intake": start_event_intake,
    "failure-alerts": start_failure_alerts,
    "checkout-payments": start_checkout_payments,
}
_FILE_FORMATS = ("parquet", "json", "orc")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {inspect.getdoc(query)}")
        return
    spark = create_session(f"quotabook {options.command}")
    with scratch_scope(spark):
        result_df = options.run(Store(spark, options.store), options)
        if result_df is None:
            return
        if options.save:
            result_df.write.save(options.save, options.save_format)
        else:
            result_df.show(options.rows, truncate=False)


def _read_secret(options: Options) -> str:
    if not options.secret_file:
        raise SystemExit("this needs the webhook signing secret: pass --secret-file")
    return options.secret_file.read_text().strip()


def _run_query(store: Store, options: Options) -> DataFrame:
    """Run a report, or dry-run a job without modifying the store."""
    query = all_queries()[options.name]
    parameters = inspect.signature(query).parameters
    query_kwargs = dict(options.parameters)
    if "as_of" in parameters:
        query_kwargs["as_of"] = options.as_of
    if "secret" in parameters:
        query_kwargs["secret"] = _read_secret(options)
    return query(store.spark, store.location, **query_kwargs)


def _sql(store: Store, options: Options) -> DataFrame:
    """Run Spark SQL over the store's tables and the three report views."""
    views.register_tables(store)
    views.register_views(store, options.as_of)
    return store.spark.sql(options.statement)


def _run_load(store: Store, options: Options) -> DataFrame:
    """Load JSON Lines exports into the store."""
    return loading.load_store(options.exports, store, options.as_of)


def _run_import(store: Store, options: Options) -> DataFrame:
    """Import the provider's export, queued service commands or both into the store."""
    return loading.import_inputs(
        store, options.provider_export, options.commands, options.format
    )


def _run_fork(store: Store, options: Options) -> None:
    """Create a new store as a zero-copy clone of this store or of a directory of Parquet exports."""
    store.fork(options.to)


def _read_database_config(options: Options) -> Database:
    return Database(**json.loads(options.connection.read_text()))


def _run_pull(store: Store, options: Options) -> None:
    """Populate the store from the live database."""
    database_sync.pull(store, _read_database_config(options))


def _run_push(store: Store, options: Options) -> DataFrame:
    """Write rows modified by jobs back to the live database."""
    return database_sync.push(store, _read_database_config(options))


def _run_webhooks(store: Store, options: Options) -> None:
    """Process an archive of webhook deliveries."""
    lifecycle.process_archive(
        options.source, store, _read_secret(options), options.format
    )


def _run_checkouts(store: Store, options: Options) -> None:
    """Convert logged checkout requests into checkout intents."""
    checkout.checkout_intake(
        options.source, Store(store.spark, options.output), store.plans, options.format
    )


def _run_stream(store: Store, options: Options) -> None:
    """Run a streaming job that writes to the store."""
    source = FileStreamSource(
        options.source, options.format, options.files_per_batch, options.interval
    )
    if options.name == "quotas":
        stream = start_quota_watch(source, store, options.checkpoint)
    else:
        stream = _DELIVERY_STREAM_JOBS[options.name](
            source, store, options.checkpoint, _read_secret(options)
        )
    stream.awaitTermination()


def _run_commands(store: Store, options: Options) -> None:
    """Process queued service commands in request order."""
    queue.work_off_queue(store, options.as_of)


def _run_migrate(store: Store, options: Options) -> DataFrame:
    """Migrate legacy billing state from accounts to the subscription tables."""
    if options.plans:
        legacy_store = Store(store.spark, options.legacy) if options.legacy else store
        migration.install_billing(legacy_store, options.plans, store, options.format)
    (migration.quick_migration if options.quick else migration.legacy_migration)(
        store, options.as_of
    )
    return store.read(MIGRATION_SUMMARY)


def _run_strip_attributes(store: Store, _: Options) -> None:
    """Remove legacy billing keys from accounts. Run this after verifying the migration."""
    migration.strip_attributes(store)


def _run_sync(store: Store, _: Options) -> DataFrame:
    """Sync limit and expiry from subscriptions to all entitled accounts."""
    return upkeep.bulk_sync(store)


def _run_expire(store: Store, options: Options) -> DataFrame:
    """Cancel subscriptions that are past due beyond the grace period."""
    return upkeep.expire_past_due(store, options.as_of, options.grace_days)


def _run_cleanup(store: Store, options: Options) -> DataFrame:
    """Purge old events and archive old history."""
    return upkeep.monthly_cleanup(
        store,
        options.as_of,
        options.event_days,
        options.history_months,
        not options.purge_errors,
    )


def _run_compact(store: Store, _: Options) -> None:
    """Compact each table and print the unused directories that can be deleted."""
    upkeep.compact(store)
    print("\n".join(store.unused_folders()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotabook", description="Subscription billing jobs and reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable[[Store, Options], DataFrame | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--store",
            required=True,
            help="a store, or a folder of <table>.parquet exports",
        )
        subparser.add_argument(
            "--as-of",
            type=_parse_timestamp,
            default=datetime.now(UTC),
            help="an ISO time; by default now",
        )
        if inspect.signature(handler).return_annotation is DataFrame:
            subparser.add_argument(
                "--rows",
                type=int,
                default=50,
                help="how many rows of the result to print",
            )
            subparser.add_argument(
                "--save", help="a new folder to write the whole result to instead"
            )
            subparser.add_argument(
                "--save-format", choices=_FILE_FORMATS, default="parquet"
            )
        return subparser

    def with_secret(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--secret-file",
            type=Path,
            help="a file that holds the webhook signing secret",
        )
        return subparser

    def with_format(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument("--format", choices=_FILE_FORMATS, default="parquet")
        return subparser

    def with_source(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--source", required=True, help="the folder of the log to read"
        )
        return with_format(subparser)

    query_parser = with_secret(add_command("query", _run_query))
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help='as JSON, such as {"days": 14}',
    )
    add_command("sql", _sql).add_argument("statement")
    add_command("load", _run_load).add_argument(
        "--exports", required=True, help="the folder of <table>.jsonl exports"
    )
    import_parser = with_format(add_command("import", _run_import))
    import_parser.add_argument(
        "--provider-export",
        help="the files of the provider's subscriptions and checkout sessions",
    )
    import_parser.add_argument(
        "--commands", help="the files of queued service commands"
    )
    add_command("fork", _run_fork).add_argument(
        "--to", required=True, help="where the new store is to be"
    )
    for subparser in (add_command("pull", _run_pull), add_command("push", _run_push)):
        subparser.add_argument(
            "--connection",
            type=Path,
            required=True,
            help="a JSON file with url, properties and names",
        )
    with_source(with_secret(add_command("webhooks", _run_webhooks)))
    with_source(add_command("checkouts", _run_checkouts)).add_argument(
        "--output", required=True, help="the store to write"
    )
    stream_parser = with_source(with_secret(add_command("stream", _run_stream)))
    stream_parser.add_argument("name", choices=[*_DELIVERY_STREAM_JOBS, "quotas"])
    stream_parser.add_argument("--checkpoint", required=True)
    stream_parser.add_argument(
        "--interval",
        help='keep running, with a batch every so often, such as "1 minute"',
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    add_command("commands", _run_commands)
    migrate_parser = with_format(add_command("migrate", _run_migrate))
    migrate_parser.add_argument(
        "--quick", action="store_true", help="go by device limits alone"
    )
    migrate_parser.add_argument(
        "--plans",
        help="a file of plans to seed; missing billing tables are then created",
    )
    migrate_parser.add_argument(
        "--legacy",
        help="with --plans: the folder of users, devices and grants, if not the store",
    )
    add_command("strip-attributes", _run_strip_attributes)
    add_command("sync", _run_sync)
    add_command("expire", _run_expire).add_argument(
        "--grace-days", type=int, default=30
    )
    cleanup_parser = add_command("cleanup", _run_cleanup)
    cleanup_parser.add_argument("--event-days", type=int, default=90)
    cleanup_parser.add_argument("--history-months", type=int, default=24)
    cleanup_parser.add_argument(
        "--purge-errors",
        action="store_true",
        help="purge old processed events with an error too",
    )
    add_command("compact", _run_compact)
    return parser


def _parse_timestamp(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))
