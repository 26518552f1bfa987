"""Session helpers: where jobs keep the tables and checkpoints they write.

Jobs never use a machine-local folder on a cluster.  They write under the
shared folder that the cluster names in ``spark.checkpoint.dir`` (or the
folder already given to ``SparkContext.setCheckpointDir``).  Only a local
session without either setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tillroll-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by the whole cluster"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this run, under the shared folder."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage, so
    later passes read the written rows and a lost executor does not force a
    recomputation from the raw tables."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df, name: str):
    """``checkpointed`` as compressed columns: write ``df`` to a fresh folder and read it back.
    It takes far less disk for many rows, and they can be counted without reading them."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
