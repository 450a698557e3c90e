"""Intermediate results that survive executor loss.

All data is stored under the shared directory configured in `spark.checkpoint.dir`.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and urlsplit(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(sc.master)
            )
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_local_checkpoint_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="kerbtime-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch Parquet table and read them back.

    Use for large results and iterative joins: downstream steps benefit from column pruning and
    are planned on the actual size instead of an estimate compounded over earlier joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized_df, metrics["count"]


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and evaluate aggregates over them in the same pass."""
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in measures.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute rows once and truncate their lineage; cheaper than `materialize` for aggregates."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measuring(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows and evaluate aggregates over them in the same pass."""
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in measures.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get
