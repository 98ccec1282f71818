"""Landing feeds: read landed files against a fixed schema, with lineage.

A landing feed is a folder that a source system drops files into.  Files are
read with an explicit, all-nullable schema -- nothing is inferred, cleaned or
cast -- and every row gets its lineage:

* ``_source_file``: the landing file the row arrived in;
* ``_landed_at``: when that file landed;
* ``_ingested_at``: when the row was loaded (one value per micro-batch).

Two kinds of landing folder are supported.  Plain CSV or JSON-lines files take
their lineage from the file itself (path and modification time).  Consolidated
landing exports -- Parquet files whose rows already carry ``file_name`` and
``landed_at`` -- take it from those columns, so the original file identity
survives the consolidation.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

logger = logging.getLogger(__name__)

LINEAGE_FILE = "file_name"
LINEAGE_LANDED = "landed_at"
# CSV: an empty field means NULL and a quoted empty field ("") an empty string.
# Spark reads both as its null marker, so quoted empties are read as this
# marker first and turned back into "" afterwards.
_CSV_EMPTY = "\u0000"


@dataclass(frozen=True)
class LandingSource:
    """One feed's landing folder.

    ``path`` is the folder a stream lists; ``glob`` narrows it to matching file
    names.  ``carries_lineage`` marks Parquet exports whose rows hold
    ``file_name`` and ``landed_at``.  ``max_files_per_trigger`` caps how many new
    files one micro-batch takes.  For plain files, ``root`` is the landing root
    that ``_source_file`` is reported relative to (the full path otherwise).
    ``multiline`` lets quoted CSV values span lines; it makes every file a
    single read task, so it is off unless a feed needs it (then large files
    cannot be split across tasks).
    """

    path: str
    format: str
    glob: str | None = None
    carries_lineage: bool = False
    max_files_per_trigger: int | None = None
    root: str | None = None
    multiline: bool = False


def _reader(reader, source: LandingSource, schema: T.StructType):
    if source.carries_lineage:
        schema = T.StructType(
            list(schema.fields)
            + [
                T.StructField(LINEAGE_FILE, T.StringType()),
                T.StructField(LINEAGE_LANDED, T.TimestampType()),
            ]
        )
    reader = reader.format(source.format).schema(schema)
    if source.format == "csv":
        # RFC 4180 files: header line, doubled quotes, blanks kept.
        reader = (
            reader.option("header", True)
            .option("multiLine", source.multiline)
            .option("escape", '"')
            .option("emptyValue", _CSV_EMPTY)
            .option("mode", "PERMISSIVE")
        )
    elif source.format == "json":
        reader = reader.option("mode", "PERMISSIVE")
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    # Landing folders nest files by day: orders/2026-08-14/orders-000.csv.
    return reader.option("recursiveFileLookup", True)


def _data_column(f: T.StructField, source: LandingSource):
    c = F.col(f"`{f.name}`")
    if source.format == "csv" and isinstance(f.dataType, T.StringType):
        c = F.when(c == _CSV_EMPTY, F.lit("")).otherwise(c).alias(f.name)
    return c


def _with_file_lineage(df: DataFrame, source: LandingSource, schema: T.StructType) -> DataFrame:
    data = [_data_column(f, source) for f in schema.fields]
    if source.carries_lineage:
        lineage = [
            F.col(LINEAGE_FILE).alias("_source_file"),
            F.col(LINEAGE_LANDED).alias("_landed_at"),
        ]
    else:
        path = F.col("_metadata.file_path")
        if source.root:
            # The file URI contains the root as given (after its scheme); keep what follows it.
            root = source.root.split("://", 1)[-1].rstrip("/")
            relative = F.regexp_extract(path, re.escape(root) + "/(.+)$", 1)
            path = F.when(relative == "", path).otherwise(relative)
        lineage = [
            path.alias("_source_file"),
            F.col("_metadata.file_modification_time").alias("_landed_at"),
        ]
    return df.select(*data, *lineage)


def read_landed(
    spark: SparkSession, source: LandingSource, schema: T.StructType, *, stream: bool = False
) -> DataFrame:
    """Landed rows with the feed schema plus ``_source_file`` and ``_landed_at``.

    With ``stream=True`` the result is a file-source stream that, given a
    checkpoint, reads each landed file once, oldest first.
    """
    if stream:
        reader = _reader(spark.readStream, source, schema)
        if source.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    else:
        reader = _reader(spark.read, source, schema)
    return _with_file_lineage(reader.load(source.path), source, schema)


def unpack_landings(spark: SparkSession, export: LandingSource, schema: T.StructType, folder: str) -> LandingSource:
    """Writes each landing of a consolidated export as a file of its own, to be streamed one at a time in landing order.

    A stream takes files by their modification time, so every file is given the time of its landing; landings of the same
    time follow each other by name. The file system must keep such times, as HDFS and local disks do and object
    stores do not.
    """
    rows = _reader(spark.read, export, schema).load(export.path)
    # One landing is written by one task, however few tasks there are.
    rows.withColumn("_landing", F.col(LINEAGE_FILE)).repartition("_landing").write.partitionBy("_landing").parquet(folder)
    written = LandingSource(folder, "parquet", carries_lineage=True, max_files_per_trigger=1)
    files = _reader(spark.read, written, schema).load(folder).groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.unix_millis(F.min(LINEAGE_LANDED)).alias("landed"), F.first(LINEAGE_FILE).alias("name"))
    last = 0
    for file in sorted(files.collect(), key=lambda f: (f.landed, f.name)):  # one small row per landing
        last = max(last + 1, file.landed)
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file.path))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).setTimes(path, last, -1)
    return written


def with_ingest_time(df: DataFrame) -> DataFrame:
    """Adds ``_ingested_at``; on a stream it is the micro-batch's start time."""
    return df.withColumn("_ingested_at", F.current_timestamp())


def read_feed(
    spark: SparkSession, source: LandingSource, schema: T.StructType, *, stream: bool = False
) -> DataFrame:
    """The raw bronze view of a feed: landed rows, lineage and load time."""
    return with_ingest_time(read_landed(spark, source, schema, stream=stream))


def envelope_schema(row: T.StructType) -> T.StructType:
    """Change-data-capture envelope around a row type: op, ts_ms, before, after."""
    return T.StructType(
        [
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("before", row),
            T.StructField("after", row),
        ]
    )


def landing_audit(
    spark: SparkSession, sources: Mapping[str, tuple[LandingSource, T.StructType, str]]
) -> DataFrame:
    """Rows landed per source as ``(source, format, row_count)``.

    ``sources`` maps a source name to its landing folder, schema and the
    format label to report.  A source that is missing or cannot be read counts 0 and
    does not keep the others from being counted; a warning says why.
    """
    found = []
    for name, (source, schema, label) in sources.items():
        try:
            rows = _reader(spark.read, source, schema).load(source.path).count()
        except (PySparkException, Py4JJavaError) as error:
            logger.warning("Cannot read source %s at %s: %s", name, source.path, str(error).splitlines()[0])
            rows = 0
        found.append((name, label, rows))
    return spark.createDataFrame(found, "source string, format string, row_count bigint")
