"""Stored tables that are replaced, whole or part by part, and are never half there.

A replaced table has two places for each of its parts.  New rows go to the
place that is not in use; then one small file, ``_current.json``, is swapped to
name the places in use.  A job killed at any moment thus leaves either the old
rows or the new ones.  Readers that started before a replacement can finish, as
long as the same part is not replaced twice meanwhile.  Each table has one writer
at a time.

Append-only tables are plain Parquet folders written by a stream.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"
_PLACE = "_place"
_POINTER = "_current.json"
#: How stored Parquet files are compressed: smaller than Spark's default, and read as fast.
COMPRESSION = "zstd"


def _file(spark: SparkSession, path: str):
    """A path, and the file system it is on."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = _file(spark, path)
    return files.exists(found)


def _current(spark: SparkSession, path: str) -> dict | None:
    """What the pointer says: ``schema``, and per part the place in use (null: no rows). None if nothing was ever stored."""
    pointer, files = _file(spark, f"{path}/{_POINTER}")
    if not files.exists(pointer):
        return None
    stream = files.open(pointer)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _point_to(spark: SparkSession, path: str, state: Mapping) -> None:
    """Swaps the pointer in one step."""
    new, files = _file(spark, f"{path}/{_POINTER}.new")
    stream = files.create(new, True)
    stream.write(bytearray(json.dumps(state).encode()))
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    over = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    over[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(new), files.makeQualified(_file(spark, f"{path}/{_POINTER}")[0]), over)


def replace_parts(df: DataFrame, path: str, parts: Collection[int], gathered: bool = False) -> None:
    """Stores ``df``, which has a part number from 0 in ``_part``, in place of the ``parts`` (at least one) of the table at ``path``.

    All named parts change together, those without new rows become empty, and other parts are not touched.
    ``df`` may read the table itself. If the rows of each part are ``gathered`` in one task or a few, they are written as they lie.
    """
    spark = df.sparkSession
    schema = df.drop(PART).schema
    places = (_current(spark, path) or {"places": {}})["places"]
    fresh = {part: 1 if places.get(str(part)) == 0 else 0 for part in parts}
    in_turn = F.lit([fresh.get(part, -1) for part in range(max(parts) + 1)])
    place = F.try_element_at(in_turn, F.col(PART) + 1)
    stray = F.raise_error(F.concat(F.lit("a row for a part that is not being replaced: "), F.col(PART))).cast("int")
    seen = Observation()
    rows = df.withColumn(_PLACE, F.when(place >= 0, place).otherwise(stray)).observe(seen, F.collect_set(PART).alias("parts"))
    if len(parts) > 1 and not gathered:
        # About one file a part; adaptive execution splits a part that is too large.
        rows = rows.hint("rebalance", PART)
    (
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
        .partitionBy(_PLACE, PART)
        .parquet(f"{path}/_data")
    )
    filled = set(seen.get["parts"])
    now = {str(part): place if part in filled else None for part, place in fresh.items()}
    _point_to(spark, path, {"schema": schema.json(), "places": places | now})


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Stores ``df``'s current result at ``path`` in place of what was there, and reads it back.

    For snapshot tables that each refresh recomputes: they never accumulate old rows.
    """
    replace_parts(df.withColumn(PART, F.lit(0)), path, [0])
    return read_table(df.sparkSession, path)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a replaced table was ever stored at ``path``."""
    return _current(spark, path) is not None


def read_table(spark: SparkSession, path: str, parts: Collection[int] | None = None) -> DataFrame:
    """A replaced table as last stored, or only some parts of it."""
    state = _current(spark, path)
    if state is None:
        raise FileNotFoundError(f"no table was ever stored at {path}")
    return _rows(spark, path, state, T.StructType.fromJson(json.loads(state["schema"])), parts)


def _rows(spark: SparkSession, path: str, state: dict, schema: T.StructType, parts: Collection[int] | None) -> DataFrame:
    folders = [
        f"{path}/_data/{_PLACE}={place}/{PART}={part}" for part, place in state["places"].items()
        if place is not None and (parts is None or int(part) in parts)
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str, parts: Collection[int] | None = None) -> DataFrame:
    """A stored table of either kind with its declared schema; empty if it was never written.

    Any other failure to read is raised, so a damaged or unreachable table is never taken for an empty one.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    state = _current(spark, path)
    if state is not None:
        return _rows(spark, path, state, schema, parts)
    if not exists(spark, path) or exists(spark, f"{path}/_data"):  # never written, or begun but never finished
        return spark.createDataFrame([], schema)
    # Partition columns outside the declared schema are storage detail.
    return spark.read.schema(schema).parquet(path).select(*[f"`{name}`" for name in schema.names])
