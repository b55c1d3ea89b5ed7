"""Publishing tables and views.

A published table is a folder ``<root>/<name>`` holding one sub-folder per
published version.  A version is written in full by Spark's Parquet writer,
which creates ``_SUCCESS`` only after every task has committed; readers take
the newest version that has ``_SUCCESS``.  So a table is replaced all at once
or not at all, a stopped write is never read, and nothing already published is
deleted.  Version names sort by time, so "newest" is well defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.storage import new_run_id

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if ``path`` is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Versions of a table whose write finished, oldest first."""
    return [v for v in list_dirs(spark, table_path)
            if path_exists(spark, f"{table_path}/{v}/{SUCCESS_MARKER}")]


def latest_version_path(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return f"{table_path}/{versions[-1]}" if versions else None


def publish_table(df: DataFrame, root: str, name: str, version: str | None = None,
                  sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``.

    ``sort_by`` orders rows inside each file (no global sort, so no extra
    range shuffle).  Returns the version folder.
    """
    version = version or new_run_id()
    path = f"{root.rstrip('/')}/{name}/{version}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return path


def ensure_table(spark: SparkSession, root: str, name: str, schema) -> str:
    """Publish an empty version with ``schema`` if table ``name`` has no committed version."""
    table = f"{root.rstrip('/')}/{name}"
    path = latest_version_path(spark, table)
    if path is None:
        path = publish_table(spark.createDataFrame([], schema), root, name, "0-empty")
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed version of table ``name`` under ``root``."""
    path = latest_version_path(spark, f"{root.rstrip('/')}/{name}")
    if path is None:
        raise FileNotFoundError(f"table {name} has no committed version under {root}")
    return spark.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view: computed on read, never stored."""
    df.createOrReplaceTempView(name)
    return df
