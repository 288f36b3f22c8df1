"""Materialize intermediate tables in the cluster's shared folder so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from panelsmith import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_output_path(spark: SparkSession) -> str:
    """Return a unique, persistent path in the shared folder, for jobs given no output folder."""
    return f"{get_shared_folder(spark)}/panelsmith-output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch root in the shared folder.

    The scratch root is created on first use and deleted when the application exits.
    """
    key = shared_folder, app_id = (
        get_shared_folder(spark),
        spark.sparkContext.applicationId,
    )
    with _lock:
        if key not in _scratch_roots:
            root = f"{shared_folder}/panelsmith-{app_id}-{uuid.uuid4().hex[:12]}"
            files.create_temporary_folder(spark, root)
            _scratch_roots[key] = root
    return f"{_scratch_roots[key]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch path and return a DataFrame that reads them back.

    Unlike a cache, the copy survives executor loss. Parquet also enables column pruning downstream
    and gives the planner accurate size statistics. ``options`` are passed to the writer.
    """
    return _write_and_read_back(new_scratch_path(rows.sparkSession), rows, **options)


def materialize_with_total(rows: DataFrame, total: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute ``total``, a count or sum, during the same write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, total.alias("total")))
    return materialized_df, observation.get["total"] or 0


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the copy on exit, so micro-batches don't leak files."""
    folder = new_scratch_path(rows.sparkSession)
    with files.short_lived_folder(rows.sparkSession, folder):
        yield _write_and_read_back(f"{folder}/rows", rows)


def _write_and_read_back(path: str, rows: DataFrame, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
