"""Running streaming queries to completion and storing their results restart-safely.

Sources are file streams over table folders, read with declared schemas.
Queries run with an ``availableNow`` trigger: they process everything present
when they start, in as many micro-batches as the source's limits ask for,
record progress in their checkpoint and stop.  Starting the same query again
with the same checkpoint resumes where it stopped.

Two sinks are used:

* Rows that only ever get appended go to Spark's file sink, which commits
  each batch in its own log, so a restarted query writes no batch twice.
* Running aggregates run in update mode.  Each micro-batch's changed groups
  are written by ``foreachBatch`` into a folder named after the batch id,
  replacing that folder if a batch is replayed after a failure, so a replay
  can never count twice.  The current result is the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripweave.session import work_path
from tripweave.sources.schemas import SCHEMAS
from tripweave.sources.tables import path_exists, stream_path, table_location, table_schema

BATCH = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming query keeps its progress and its output."""

    checkpoint: str
    sink: str


def stream_paths(spark: SparkSession, name: str, out_dir: str | None = None) -> StreamPaths:
    """Checkpoint and sink folders under ``out_dir`` (default: a fresh folder in the checkpoint dir)."""
    base = (out_dir or work_path(spark, f"streams/{name}")).rstrip("/")
    return StreamPaths(checkpoint=f"{base}/_checkpoint", sink=f"{base}/output")


def stream_source(spark: SparkSession, tables_dir: str, name: str,
                  max_files_per_trigger: int | None = None, source_path: str | None = None) -> DataFrame:
    """A known table read as a file stream with its declared schema.

    ``source_path`` overrides the table's location, for a folder that files
    keep arriving in.  Columns take the names in the files that are there; a
    folder without files is read under the declared names.
    """
    path = source_path or table_location(tables_dir, name)
    try:
        schema = table_schema(spark, path, name)
    except AnalysisException as nothing_there:
        if nothing_there.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def run_until_caught_up(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has processed everything."""
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def append_to_files(stream: DataFrame, paths: StreamPaths, fmt: str = "parquet",
                    query_name: str | None = None) -> DataFrame:
    """Append ``stream`` to the file sink at ``paths.sink`` exactly once per row, until caught up.

    Returns the committed rows of the sink (its log decides which files count).
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", paths.checkpoint).option("path", paths.sink))
    if query_name:
        writer = writer.queryName(query_name)
    run_until_caught_up(writer)
    return stream.sparkSession.read.format(fmt).schema(stream.schema).load(paths.sink)


def _ensure_log(stream: DataFrame, sink: str) -> None:
    """Leave a batch without rows at ``sink`` if no batch has been written yet."""
    spark = stream.sparkSession
    if not path_exists(spark, sink):
        write_batch(spark.createDataFrame([], stream.schema), sink, -1)


def _batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of that batch."""
    batch.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))


def run_update_log(stream: DataFrame, paths: StreamPaths,
                   on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Run an aggregating stream in update mode, logging each batch's changed groups by batch id."""
    sink = paths.sink

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    writer = (stream.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", paths.checkpoint))
    run_until_caught_up(writer)
    _ensure_log(stream, sink)


def latest_per_key(spark: SparkSession, paths: StreamPaths, keys: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """The newest logged row per key: the current state of an update-mode aggregate.

    One grouped pass over the log with ``max_by`` on the batch id; NULL keys
    form their own group as in the aggregate itself.
    """
    log = spark.read.parquet(paths.sink)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH)).alias("__latest")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__latest.{v}").alias(v) for v in values])
