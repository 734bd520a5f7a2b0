"""Spark session helpers and shared storage for the working data of jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SETTINGS_LOCK = threading.RLock()
_SCRATCH_SCOPE_FOLDERS: ContextVar[list[Folder] | None] = ContextVar(
    "scope_folders", default=None
)


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. No job depends on the session time zone or other special settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the block retain them."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder under ``spark.checkpoint.dir`` that is shared by all executors.

    The setting is optional only in local mode, where all tasks use the same file system.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="marketflow-"))
        path = context.getCheckpointDir()
    return Folder(spark, path) / "marketflow"


def create_run_folder(spark: SparkSession, job_name: str) -> Folder:
    """Return a unique folder path for the tables and checkpoints of one job run."""
    return get_shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, job_name: str) -> Folder:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` (or else the app) exits."""
    folder = create_run_folder(spark, job_name)
    folder.create()
    scope_folders = _SCRATCH_SCOPE_FOLDERS.get()
    if scope_folders is None:
        folder.remove_at_exit()
    else:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Streaming jobs wrap each micro-batch in a scope so that intermediate tables do not accumulate.
    """
    scope_folders: list[Folder] = []
    token = _SCRATCH_SCOPE_FOLDERS.set(scope_folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE_FOLDERS.reset(token)
        for folder in scope_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a folder from ``create_scratch_folder`` and read it back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a join broadcasts the result only if it is small and shuffles it otherwise.
    """
    table_folder = create_scratch_folder(df.sparkSession, "intermediate") / "rows"
    df.write.parquet(table_folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(table_folder.path)
