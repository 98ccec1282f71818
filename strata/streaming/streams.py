"""Running file streams to completion and reading stored tables back."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.sources.tables import COMPRESSION

#: The folder column of log tables.
BATCH = "batch_id"


def _query_name(name: str, checkpoint: str) -> str:
    """A readable query name made unique by its checkpoint, so deployments never clash."""
    return f"{name}@{hashlib.sha1(checkpoint.encode()).hexdigest()[:8]}"


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> StreamingQuery:
    """Starts an append of ``df`` into a Parquet table that takes everything available now.

    The file sink's own metadata log makes the append exactly-once: a restart
    from ``checkpoint`` never writes a micro-batch twice.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("compression", COMPRESSION)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(_query_name(name, checkpoint))
    return writer.start(path)


def start_batches(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Starts a stream that hands each micro-batch to ``handler(batch_df, batch_id)``."""
    writer = (
        df.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(_query_name(name, checkpoint))
    return writer.start()


def start_log(
    df: DataFrame, path: str, checkpoint: str, *, name: str, watch: Callable[[Callable], Callable],
) -> StreamingQuery:
    """Starts an append of ``df`` into a log table with one folder per micro-batch; a repeated batch replaces its folder.

    ``watch`` may wrap the function that writes a batch. Read the log only while no run is under way.
    """
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).mkdirs(folder)  # a log without rows exists too

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{path}/{BATCH}={batch_id}")

    return start_batches(df, watch(write), checkpoint, name=name)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Waits for every query; queries run concurrently on the cluster meanwhile.

    When one fails, the others are stopped before the failure is raised, so that
    a rerun never meets them on the same checkpoints.
    """
    queries = list(queries)
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def read_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored Parquet table read as a stream, with its declared schema."""
    return spark.readStream.schema(schema).parquet(path)


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A log table of ``start_log`` read as a stream."""
    stored = T.StructType([*schema, T.StructField(BATCH, T.LongType())])
    return spark.readStream.schema(stored).parquet(path).select(*schema.names)
