"""Scratch files for the running application, kept on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from zonepulse.folders import TemporaryFolder
from zonepulse.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_scratch_dirs: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a session on one machine may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write."
    )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    if root not in _app_scratch_dirs:
        app_dir = TemporaryFolder(spark, root, "zonepulse")
        app_dir.remove_at_exit()
        _app_scratch_dirs[root] = app_dir.path
    return _app_scratch_dirs[root]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's scratch directory, which is deleted on exit."""
    return f"{_scope.get() or _get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block when it exits, so they don't accumulate in long-running streams."""
    scope_dir = TemporaryFolder(spark, _get_app_scratch_dir(spark), "step")
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, to avoid recomputation and survive executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
