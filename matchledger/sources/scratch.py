"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matchledger.sources.filesystem import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder inside the one that ``spark.checkpoint.dir`` names.

    Without that setting, only a session on a single machine may use a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchledger-"))
        folder = sc.getCheckpointDir()
    return f"{folder.rstrip('/')}/{sc.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{_unique_name(purpose)}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it on exit."""
    shared = Folder(spark, get_shared_folder(spark))
    name = _unique_name(purpose)
    try:
        yield shared.uri(name)
    finally:
        shared.remove(name)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``scratch_dir`` (default: the shared folder) and read it back.

    This truncates lineage. Unlike a checkpoint, it also gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = f"{scratch_dir or get_shared_folder(spark)}/{_unique_name('pinned')}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metric(
    df: DataFrame, metric: Column, scratch_dir: str | None = None
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, metric.alias("value")), scratch_dir
    )
    return materialized, observation.get["value"]


def _unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex}"
