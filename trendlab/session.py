"""Session-level helpers: where jobs write, and how they cut lineage.

Jobs that write tables, models or streaming checkpoints need a shared folder
that every executor can reach.  The folder comes from an explicit argument or
from ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so a run
never removes what another run wrote.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _local_dir() -> str:
    return tempfile.mkdtemp(prefix="trendlab-")


def shared_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Base folder for job output: the argument or ``spark.checkpoint.dir``.

    Without either, a session that runs in this one process gets a temporary
    folder; on a cluster that is an error, as executors would write to their own disks.
    """
    base = out_dir or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.conf.get("spark.master", "")
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or pass out_dir")
        base = _local_dir()
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{shared_dir(spark, out_dir)}/trendlab/{name}-{uuid.uuid4().hex[:12]}"


def _checkpoint_ready(spark: SparkSession) -> bool:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return True
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return True
    return False


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses.

    With a checkpoint folder the result is written there (``checkpoint``), which
    cuts the lineage and survives lost executors.  Without one it is persisted
    in memory and on disk, and lost blocks are recomputed from the lineage.
    """
    if _checkpoint_ready(df.sparkSession):
        # Writing a checkpoint runs a second job over the same plan; the
        # persisted copy lets that job read the result instead of recomputing it.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def release(df: DataFrame) -> None:
    """Drop a persisted copy made by :func:`materialize`; checkpoints stay on disk."""
    if df.storageLevel != StorageLevel.NONE:
        df.unpersist()


def plain_fractions(df: DataFrame) -> dict[str, str]:
    """Parquet options that leave out dictionaries of fractions: these seldom repeat, and looking each one up takes a third of a write."""
    return {f"parquet.enable.dictionary#{name}": "false" for name, kind in df.dtypes if kind in ("double", "float")}


def stored(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Cuts the lineage: later steps read the files, also after executors are lost.
    """
    path = fresh_dir(df.sparkSession, name, out_dir)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
