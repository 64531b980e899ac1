"""Where jobs keep the files they write.

Written outputs, streaming checkpoints and saved models go under the shared
folder that the cluster names in ``spark.checkpoint.dir``: every executor
must be able to read what another one wrote, so a machine-local temporary
folder is never used.  Each run takes a fresh sub-folder, so concurrent or
repeated runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that write files")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/sideline/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used before iterative work (model fits, repeated scans) so that a lost
    executor recomputes from the checkpoint, not from the raw inputs.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
