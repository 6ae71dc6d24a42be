"""Load billing table exports, the provider's export and the command queue from files into a store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from quotabook.functions.frames import union_all
from quotabook.operators.integrity import topological_levels, validate_rows
from quotabook.operators.provider import strip_passwords
from quotabook.plans.views import register_views
from quotabook.scaling.side_by_side import run_concurrently
from quotabook.sources.outputs import LOAD_REPORT, QUARANTINED_ROWS
from quotabook.sources.schemas import (
    BILLING_TABLES,
    COMMANDS,
    PROVIDER_OBJECTS,
    Table,
    Tables,
)
from quotabook.sources.scratch import materialize, scratch_scope
from quotabook.sources.store import Store
from quotabook.sources.tables import EXPORT_FORMAT, read_export, read_table


def load_store(export_dir: str, store: Store, as_of: datetime) -> DataFrame:
    """Overwrite the billing tables with the `<table>.jsonl` files or directories in `export_dir`.

    Rows that are malformed, lack a required value or reference a missing row are written to
    quarantined_rows with the reason. Registers the report views on the loaded store and returns
    load_report, which holds the counts per table. The load is idempotent.
    """
    with scratch_scope(store.spark):
        validated = _validate_exports(store.spark, export_dir, as_of)
        validation_results = union_all(
            df.select(lit(table.name).alias("table_name"), "reason", "line", "cleared")
            for table, df in validated.items()
        )
        store.publish(
            replace={
                **_filter_valid_rows(validated),
                QUARANTINED_ROWS: validation_results.filter("reason IS NOT NULL"),
            }
        )
        report = store.publish(
            replace={LOAD_REPORT: _build_load_report(store, validation_results)}
        )[LOAD_REPORT]
    register_views(store, as_of)
    return report


def import_inputs(
    store: Store,
    provider_export: str | None = None,
    commands: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Import the provider's export, queued commands or both as input for the webhook and command jobs.

    Provider objects are upserted by id, with buyer passwords stripped from checkout sessions. A command is
    queued only if its id is new, so the same files can safely be reimported. Returns the `rows_read`, how many
    of them are now stored (`rows_stored`), and the `passwords_removed` per table and kind.
    """
    inputs, append, upsert = {}, {}, {}
    if provider_export:
        provider_objects = strip_passwords(
            read_table(
                store.spark, PROVIDER_OBJECTS, provider_export, file_format=file_format
            )
        )
        inputs[PROVIDER_OBJECTS] = provider_objects.withColumn(
            "kind", col("object_type")
        )
        (upsert if store.holds(PROVIDER_OBJECTS) else append)[PROVIDER_OBJECTS] = (
            _deduplicate_by_id(provider_objects)
        )
    if commands:
        incoming_commands = read_table(
            store.spark, COMMANDS, commands, file_format=file_format
        )
        inputs[COMMANDS] = incoming_commands.withColumn("had_password", lit(False))
        append[COMMANDS] = _deduplicate_by_id(incoming_commands).join(
            store.read(COMMANDS), "id", "left_anti"
        )
    if not inputs:
        raise ValueError("name the provider's export, the commands or both")
    store.publish(append=append, upsert=upsert)
    return union_all(
        df.join(store.read(table).selectExpr("id", "true AS stored"), "id", "left")
        .groupBy(lit(table.name).alias("table_name"), "kind")
        .agg(
            count("*").alias("rows_read"),
            count("stored").alias("rows_stored"),
            count_if("had_password").alias("passwords_removed"),
        )
        for table, df in inputs.items()
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.filter("id IS NOT NULL").dropDuplicates(["id"])


def _filter_valid_rows(validated: Tables) -> Tables:
    return {table: df.filter("reason IS NULL") for table, df in validated.items()}


def _validate_exports(spark: SparkSession, export_dir: str, as_of: datetime) -> Tables:
    """Return all exported rows by table, with a `reason` and the `line` to quarantine set on rejected rows."""
    validated: dict[Table, DataFrame] = {}

    def validate_table(table: Table) -> DataFrame:
        exported = read_export(spark, table, f"{export_dir}/{table.name}.jsonl", as_of)
        df = validate_rows(exported, table, _filter_valid_rows(validated))
        reason = expr("if(unreadable IS NULL, reason, 'unreadable')")
        line = coalesce("unreadable", to_json(struct(*table.columns), EXPORT_FORMAT))
        return materialize(
            df.withColumns({"reason": reason, "line": when(reason.isNotNull(), line)})
        )

    for level in topological_levels(BILLING_TABLES):
        validated.update(zip(level, run_concurrently(spark, validate_table, level)))
    return validated


def _build_load_report(store: Store, validation_results: DataFrame) -> DataFrame:
    stored_counts = union_all(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS rows_stored"
        )
        for table in BILLING_TABLES
    )
    read_counts = validation_results.groupBy("table_name").agg(
        count("*").alias("rows_read"),
        expr("sum(if(reason IS NULL, cleared, 0)) AS references_cleared"),
    )
    quarantined_counts = (
        store.read(QUARANTINED_ROWS)
        .groupBy("table_name")
        .agg(count("*").alias("rows_quarantined"))
    )
    return (
        stored_counts.join(read_counts, "table_name", "left")
        .join(quarantined_counts, "table_name", "left")
        .select(
            "table_name",
            "rows_read",
            "rows_stored",
            "rows_quarantined",
            "references_cleared",
        )
        .fillna(0)
    )
