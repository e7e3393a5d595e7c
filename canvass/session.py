"""Session-level helpers: shared working folders and tables, and functions sent to executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide working folder.

    Uses the checkpoint folder the session names (``spark.checkpoint.dir`` or
    the SparkContext's checkpoint dir); falls back to the warehouse folder,
    which is shared storage on a cluster.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/canvass-work"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused sub-folder of the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_with_closures(module_name: str) -> None:
    """Serialize a module's functions by value with the closures that use them.

    Executor-side Python (Arrow UDFs, ``mapInPandas`` and ``applyInPandas``
    functions) then runs on executors that do not have this package
    installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used for aggregates that several branches of a job read. Writing a table
    cuts the lineage in one pass (a reliable RDD checkpoint would compute the
    plan twice), survives the loss of an executor, and the re-read prunes
    columns per branch.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
