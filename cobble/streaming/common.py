"""Sources, sinks and run helpers shared by the streaming jobs.

Landed data arrives as Parquet files of line tables ``(file_name, line_no,
value)``; the file source remembers processed files in the query checkpoint.
Sinks written from ``foreachBatch`` put each micro-batch in its own folder
``batch_id=N`` and overwrite it, so a batch replayed after a restart replaces
its own earlier, possibly partial, output instead of adding to it.  Tables
maintained by upserts are kept as such a batch log and read back as the
latest row per key (merge on read).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.sinks import is_folder, list_dirs, path_exists
from ..tables import table_path

LINE_SCHEMA = "file_name string, line_no bigint, value string"


def landed_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream the table ``name`` from, be it a folder of part files or a single file."""
    path = table_path(base_dir, name)
    return (path, None) if is_folder(spark, path) else (base_dir, f"{name}.parquet")


def line_stream(spark: SparkSession, source_dir: str, schema: str | StructType = LINE_SCHEMA,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``source_dir`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed batch's output."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All batch folders under ``root`` (with a ``batch_id`` column), optionally only batches before one."""
    full = f"{schema}, batch_id bigint"
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(root)
    return df if before is None else df.where(F.col("batch_id") < before)


def latest_per_key(log: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Merge on read: for each key the row written by the greatest batch."""
    best = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *columns)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in columns])


def compacted_root(root: str) -> str:
    return f"{root.rstrip('/')}_compacted"


def _latest_compaction(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """The newest complete compaction of a batch log, as (path, last batch included)."""
    base = compacted_root(root)
    done = [int(name.split("=", 1)[1]) for name in list_dirs(spark, base)
            if name.startswith("upto=") and path_exists(spark, f"{base}/{name}/_SUCCESS")]
    return (f"{base}/upto={max(done)}", max(done)) if done else None


def read_table_log(spark: SparkSession, root: str, schema: str, keys: Sequence[str],
                   columns: Sequence[str], last: int | None = None) -> DataFrame:
    """The maintained table, up to batch ``last``: the latest compaction (if any) overlaid with the batches after it."""
    log = read_batches(spark, root, schema, None if last is None else last + 1)
    found = _latest_compaction(spark, root)
    if found is not None:
        path, upto = found
        snapshot = spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(upto).cast("bigint"))
        log = snapshot.unionByName(log.where(F.col("batch_id") > upto))
    return latest_per_key(log, keys, columns)


def compact_table_log(spark: SparkSession, root: str, schema: str, keys: Sequence[str],
                      columns: Sequence[str]) -> int | None:
    """Write the table as of the newest completely written batch to ``<root>_compacted/upto=N`` and return N.

    Later reads start from this snapshot and only read batches after N, so
    read cost stays proportional to the table plus recent changes.  Batch
    folders are left in place; the stream keeps writing new ones.
    """
    if not path_exists(spark, root):
        return None
    done = [int(name.split("=", 1)[1]) for name in list_dirs(spark, root)
            if name.startswith("batch_id=") and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS")]
    if not done:
        return None
    upto = max(done)
    table = read_table_log(spark, root, schema, keys, columns, upto)
    table.write.mode("overwrite").parquet(f"{compacted_root(root)}/upto={int(upto)}")
    return int(upto)


def run_to_completion(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                      fmt: str | None = None, path: str | None = None, output_mode: str = "append",
                      available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start the query (``foreachBatch`` sink or a file sink), process what has landed, and wait.

    With ``available_now`` the query stops after the files present at start;
    otherwise it keeps running and the caller stops it.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt or "parquet").option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
