"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.files import Location
from storelens.sources.tuning import WRITE_SETTINGS, file_options, session_defaults

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's configured checkpoint directory.

    Only local-mode sessions may fall back to the local temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _new_location(spark: SparkSession) -> Location:
    return Location(spark, f"{get_checkpoint_dir(spark)}/storelens-{uuid4().hex}")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    location = _new_location(spark)
    location.make_temporary_folder()
    return location.path


def _write_and_reload(
    df: DataFrame, cleanup_stack: ExitStack, **options: str
) -> DataFrame:
    location = _new_location(df.sparkSession)
    cleanup_stack.callback(location.make_temporary_folder())
    path = f"{location.path}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and lets later joins be planned using the actual data size. The table
    is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    return _write_and_reload(df, _scope.get() or ExitStack())


def materialize_compact(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use lake write settings for full feeds with lineage columns."""
    with session_defaults(df.sparkSession, WRITE_SETTINGS):
        return _write_and_reload(
            df, _scope.get() or ExitStack(), **file_options("parquet")
        )


class RollingCheckpoint:
    """A sequence of scratch tables, each derived from and replacing the previous one."""

    def __init__(self) -> None:
        self._current = (_scope.get() or ExitStack()).enter_context(ExitStack())

    def advance(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but also delete the previous checkpoint."""
        with self._current.pop_all():
            return _write_and_reload(df, self._current)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit. Results must be persisted elsewhere."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    checkpoint = RollingCheckpoint()
    with scratch_scope():
        return checkpoint.advance(build())
