"""Session helpers: where jobs write their tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "parlance.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present; only a local session without
    it gets a fresh scratch folder, made here and remembered in the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        configured = tempfile.mkdtemp(prefix="parlance-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder for a job's output table ``name``.

    Taken from ``parlance.output.dir`` when set, else next to the checkpoint
    folder. ``source`` (the input root) is folded into the name so jobs over
    different inputs never share a table.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-tables"
        spark.conf.set(OUTPUT_CONF, base)
    if source is not None:
        tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:10]
        name = f"{name}-{tag}"
    return f"{base.rstrip('/')}/{name}"


def stream_checkpoint(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Checkpoint folder of streaming job ``name``, under the shared
    checkpoint folder and tagged with its input like ``output_dir``."""
    if source is not None:
        tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:10]
        name = f"{name}-{tag}"
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Cuts the lineage, so later actions and a lost executor read the written
    rows instead of recomputing them. The rows are compressed Parquet: they
    take less disk than a checkpoint, later steps read only the columns they
    need, and the size is known when joins are planned. The files stay until
    the folder's owner clears it.
    """
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
