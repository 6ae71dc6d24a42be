"""Materialize intermediate tables in the cluster's shared checkpoint folder, where they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotabook.sources.files import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It must be configured except in local mode, which falls back to a temporary folder deleted on process exit.
    """
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="quotabook-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or under the checkpoint folder if there is none."""
    return f"{_active_scope.get() or get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch path as Parquet and read it back.

    This truncates the lineage, and gives downstream steps accurate size statistics for join planning
    and a columnar source that supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit; they must not be read afterwards."""
    folder = ScratchFolder(spark, get_checkpoint_folder(spark))
    token = _active_scope.set(folder.location)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.discard()
