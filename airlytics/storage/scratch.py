"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from airlytics.session import is_local


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Where none is set, a local session gets a temporary folder. A cluster gets an error, because
    its executors could not see such a folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="airlytics-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random UUID suffix."""
    return f"{prefix}_{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the checkpoint root."""
    return (
        f"{ensure_checkpoint_root(spark).rstrip('/')}/airlytics/{unique_name(prefix)}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint and truncate its lineage."""
    ensure_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, **options: str | int) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that large results allow column pruning.

    ``options`` are passed to the Parquet writer.
    """
    folder = scratch_folder(df.sparkSession, "staged")
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metrics)), observation.get
