"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from lakesync.errors import LakesyncError
from lakesync.session import session_settings
from lakesync.sources.storage import Folder, observe_metrics, read_parquet

# Upstream shuffle files are no longer needed once a result has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise LakesyncError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakesync-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/lakesync-{label}-{uuid4().hex}"


class SavedDataFrame(NamedTuple):
    """A DataFrame read back from storage, and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]


class ScratchDirectory(Folder):
    """A temporary directory for intermediate results, under ``parent`` or by default the checkpoint directory.

    Saving a DataFrame truncates its lineage and gives Spark its actual size for join planning. The directory
    is deleted when the ``with`` block exits; use :func:`materialize` for results that are read later.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark,
            (
                f"{parent}/{uuid4().hex}"
                if parent
                else new_scratch_location(spark, "scratch")
            ),
        )
        self._is_kept = False

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        # A recursive delete is safe: the name is random, so the directory holds only this instance's data.
        if not self._is_kept:
            self._fs.delete(self._path, True)

    def keep(self) -> None:
        """Skip cleanup on exit. Call this when a table references the directory."""
        self._is_kept = True

    def save(self, rows: DataFrame, **metrics: Column) -> SavedDataFrame:
        """Write ``rows``, computing ``metrics`` in the same pass, and read the result back."""
        location = f"{self.location}/{uuid4().hex}"
        rows, observation = observe_metrics(rows, metrics) if metrics else (rows, None)
        with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(location, mode="errorifexists")
        observed_metrics = observation.get if observation else {}
        return SavedDataFrame(
            read_parquet(rows.sparkSession, [location], rows.schema), observed_metrics
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that the result stays readable after its scratch directory is deleted.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes the files once they are unreferenced.
    """
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return rows.select("*").checkpoint()
