"""Where jobs keep the tables and checkpoints they write.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
so that written tables and checkpoints survive the loss of any executor.  The
setting is read from the session; only a local session without it gets a
fresh private folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use for local sessions."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="weblogs-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).mkdirs(path)
    return folder.rstrip("/")


def job_folder(spark: SparkSession, source: str, job: str) -> str:
    """A stable folder for one job's outputs over one input folder.

    The name is derived from the input folder so that runs over different
    inputs never write into each other's tables, while reruns over the same
    input find the tables of earlier runs.
    """
    source = source.rstrip("/")
    tag = os.path.basename(source) + "-" + hashlib.sha1(source.encode()).hexdigest()[:8]
    return f"{shared_folder(spark)}/weblogs/{tag}/{job}"


def step_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one intermediate result of one run."""
    return f"{shared_folder(spark)}/weblogs/steps/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to the shared folder and read it back.

    Later steps then start from the stored rows: nothing is computed twice, and
    a lost executor costs no more than the step it was in.
    """
    path = step_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
