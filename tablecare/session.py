"""Session-level helpers: where intermediate results may be stored, and how to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def scratch_root(spark: SparkSession) -> str:
    """A folder for job-owned intermediate output that every executor can reach.

    It is the configured checkpoint folder. Only a local-mode session without one falls
    back to a fresh temporary folder, since a machine-local folder is useless on a cluster.
    """
    d = checkpoint_dir(spark)
    if d:
        return d.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="tablecare-")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder; this job stores "
                       "intermediate results there")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under :func:`scratch_root` for one run of a job."""
    return os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex}")


def observed(obs, df: DataFrame, exprs: list) -> dict:
    """Metrics of an observation; when the optimizer removed the observed node (an empty
    input, for example), the same aggregates are computed directly."""
    try:
        got = dict(obs.get)
    except Exception:
        got = {}
    return got if got else df.agg(*exprs).first().asDict()


def materialize(df: DataFrame, name: str = "stage", observe: list | None = None):
    """Compute ``df`` once and cut its lineage for the several passes that follow.

    With a checkpoint folder the rows are written there as Parquet into a new folder and
    read back: a lost executor then costs no recomputation of upstream shuffles, and later
    scans prune columns. Without one, they are persisted to memory and disk, which Spark
    recomputes from lineage if blocks are lost.

    With ``observe`` (aggregate expressions), returns ``(frame, metrics)``: the metrics are
    gathered while the rows are written, without another pass.
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    obs = Observation(f"{name}-metrics") if observe else None
    src = df.observe(obs, *observe) if obs else df
    if checkpoint_dir(spark):
        path = new_run_folder(spark, name)
        src.write.parquet(path)
        out = spark.read.parquet(path)
        _STAGES[id(out)] = path
    else:
        out = src.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
    return (out, observed(obs, out, observe)) if obs else out


_SHIPPED: set[int] = set()
# Folders written by materialize in this process, by the id of the frame reading them.
_STAGES: dict[int, str] = {}


def release(df: DataFrame) -> None:
    """Free what :func:`materialize` stored for ``df`` once nothing reads it any more.

    Persisted frames are unpersisted. A Parquet folder this process wrote is removed when
    it lies on a local file system; on shared storage it is left to the checkpoint
    folder's retention. Only folders made by :func:`materialize` are ever removed.
    """
    import shutil

    path = _STAGES.pop(id(df), None)
    if path is None:
        df.unpersist()
        return
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isdir(local):
        shutil.rmtree(local)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local-mode Python workers (once per session).

    Only Python-side tasks (workbook decoding) need it. On a cluster the package is
    installed on the workers or passed with ``--py-files``, so nothing is shipped there.
    """
    import importlib.util
    import shutil

    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    spec = importlib.util.find_spec(__package__)
    root = os.path.dirname(spec.origin)
    folder = tempfile.mkdtemp(prefix="tablecare-py-")
    archive = shutil.make_archive(os.path.join(folder, "tablecare"), "zip",
                                  os.path.dirname(root), os.path.basename(root))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
