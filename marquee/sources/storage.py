"""Shared storage locations and lineage cutting.

Jobs that keep state (published tables, merge progress, stream checkpoints)
write under one shared root.  The root is the cluster's checkpoint directory
(``spark.checkpoint.dir``) when the session names one, else the SQL warehouse
directory; both are shared file systems on a real cluster.  Nothing here ever
creates a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint directory, if one is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_root(spark: SparkSession) -> str:
    """Root folder for state this library keeps between runs."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/marquee"


def input_key(tables_dir: str) -> str:
    """Short name for the state that belongs to one folder of tables."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def new_run_id() -> str:
    """Sortable id for one run: UTC time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


#: Frees the shuffle files of a query as soon as its result is stored.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once and return a DataFrame with a short lineage.

    Uses a reliable ``checkpoint()`` into the shared checkpoint directory, so a
    lost executor does not force recomputation from the source, and the shuffle
    files behind it can go at once: jobs of many steps need the disk for one
    step at a time.  Without a checkpoint directory the rows are persisted
    (memory, then disk) instead.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return df.select("*").checkpoint(eager=True)  # a new DataFrame takes up the setting
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def forget_estimate(df: DataFrame) -> DataFrame:
    """The same rows without the size that Spark estimated for them from the steps before.

    Checkpointed rows keep that estimate, and a join multiplies those of its
    sides.  Where each step joins the result of the last one, the estimate gets
    more digits than the memory of Spark's driver can hold.
    """
    spark = df.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema()), spark)
