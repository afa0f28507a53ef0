"""Parquet sinks: idempotent append of landed files, and atomically published snapshots.

There is no table format with transactions here, so three patterns give
readers a consistent view with plain Parquet:

* **Append by file.**  Rows carry the name of the file they came from.  Each
  load goes to a folder of its own and counts only once its entry in the ledger
  is complete, so a load that stopped halfway is never read and its files are
  loaded again, while files of complete loads are skipped.
* **Summaries.**  The same, but a load keeps what later reports need of its rows
  (counts, means, sketches) instead of the rows.
* **Snapshots.**  A merged table is written to a new folder; readers take the
  newest folder whose ``_SUCCESS`` marker exists, so they never see half a
  write, and rewriting the same inputs gives the same rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..storage import saved

SNAPSHOT_PREFIX = "snapshot-"
LOAD_PREFIX = "load-"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def complete_loads(spark: SparkSession, ledger_path: str) -> list[str]:
    """Names of the loads whose ledger entry was written completely."""
    root = ledger_path.rstrip("/")
    return sorted(name for name in list_dirs(spark, root) if path_exists(spark, f"{root}/{name}/_SUCCESS"))


def read_appended(spark: SparkSession, table_path: str, ledger_path: str, schema: StructType | str) -> DataFrame:
    """All rows of the complete loads under ``table_path``."""
    loads = [f"{table_path.rstrip('/')}/{name}" for name in complete_loads(spark, ledger_path)]
    return spark.read.schema(schema).parquet(*loads) if loads else spark.createDataFrame([], schema)


def append_new_files(spark: SparkSession, rows: DataFrame, table_path: str, ledger_path: str,
                     file_col: str = "source_file") -> dict:
    """Append rows of files that no complete load holds, and enter these files in the ledger.

    Only the ledger is read to tell which files are new, not the table.
    Returns the number of files and rows appended.
    """
    entry = f"{file_col} string, n_rows bigint, loaded_at timestamp"
    known = read_appended(spark, ledger_path, ledger_path, entry).select(file_col)
    load = f"{LOAD_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_path.rstrip('/')}/{load}"
    rows.join(known, file_col, "left_anti").select(*rows.columns).write.parquet(target)
    per_file = spark.read.schema(rows.schema).parquet(target).groupBy(file_col).agg(F.count("*").alias("n_rows"))
    totals = per_file.agg(F.count("*").alias("files"), F.sum("n_rows").alias("rows")).first()
    if totals["files"]:
        per_file.withColumn("loaded_at", F.current_timestamp()).write.parquet(f"{ledger_path.rstrip('/')}/{load}")
    return {"files": int(totals["files"]), "rows": int(totals["rows"] or 0)}


def summarize_new_files(spark: SparkSession, rows: DataFrame, summarize: Callable[[DataFrame], DataFrame], table_path: str, ledger_path: str,
                        file_col: str = "file_name") -> int:
    """Append what ``summarize`` makes of the rows whose files no complete load holds, and enter these files in the ledger.

    Readers merge the summaries of all loads (:func:`read_appended`), so rows are
    read once, whatever is asked later.  Returns the number of new files.
    """
    known = read_appended(spark, ledger_path, ledger_path, f"{file_col} string").select(file_col)
    load = f"{LOAD_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    # The files are listed before their rows are read: one that lands in between waits for the next load.
    files = saved(rows.select(file_col).distinct().join(known, file_col, "left_anti"), "new-files")
    n_files = files.count()
    if n_files:
        summarize(rows.join(files, file_col, "left_semi")).write.parquet(f"{table_path.rstrip('/')}/{load}")
        files.write.parquet(f"{ledger_path.rstrip('/')}/{load}")
    return n_files


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` to a new snapshot folder under ``root`` and return its path."""
    path = f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root`` (empty when it does not exist)."""
    if not path_exists(spark, root):
        return []
    fs, p = _hadoop_fs(spark, root)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest complete snapshot folder under ``root`` (one with a ``_SUCCESS`` marker)."""
    for name in sorted(list_dirs(spark, root), reverse=True):
        if name.startswith(SNAPSHOT_PREFIX) and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            return f"{root.rstrip('/')}/{name}"
    return None


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    path = latest_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(path)
