"""Where jobs keep their outputs, and plain table writers.

Outputs and lineage cuts go to the shared folder the cluster names in
``spark.checkpoint.dir``. When a session has no such setting, a folder of its
own under ``/tmp`` on the cluster's default file system (``fs.defaultFS``) is
registered as the checkpoint folder, so every executor and every later job of
the session reaches the same one.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        jvm = sc._jvm
        fs = jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        path = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f"/tmp/stratum/{uuid.uuid4().hex}")).toString()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "stratum", job, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A one-line text file written through Spark (works on shared storage)."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).first()["value"]


def _runs_path(spark: SparkSession, job: str, data_dir: str) -> str:
    return os.path.join(shared_dir(spark), "stratum", "runs", job, hashlib.sha256(data_dir.encode()).hexdigest()[:16])


def remember_run(spark: SparkSession, job: str, data_dir: str, out_dir: str) -> None:
    """Note in the shared folder that ``job`` has finished for ``data_dir`` and left its outputs in ``out_dir``."""
    write_text(spark, os.path.join(_runs_path(spark, job, data_dir), f"{time.time_ns():020d}"), out_dir)


def last_run(spark: SparkSession, job: str, data_dir: str) -> str | None:
    """Output folder of the latest finished run of ``job`` for ``data_dir``, from any process that shares the folder."""
    path = _runs_path(spark, job, data_dir)
    done = [n for n in list_names(spark, path) if exists(spark, os.path.join(path, n, "_SUCCESS"))]
    return read_text(spark, os.path.join(path, max(done))).strip() if done else None


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """CSV with a header and no index column. ``single_file`` is for small
    reports (one row per model) that readers expect as one file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back: later
    steps start from the files, whatever executors are lost meanwhile."""
    path = run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
