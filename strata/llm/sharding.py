"""Contiguous shards of near-equal byte size.

Rows are put in one fixed order, by the range of their text's hash and then by parts that their id
decides, so many copies of one text never fill a single task.  That makes a few thousand ranges; equal texts lie near each other.
Each range is totalled where the data lie; a prefix sum over those totals gives
every range its global byte offset, and a running sum inside the range gives
every row its own.  A row goes to the shard in whose equal slice of all bytes
its middle falls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the text hash, as a power of two.
RANGE_BITS = 9
#: Parts of each range, so that no single task gets all copies of one text.
PARTS = 16


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``size``, ``text_crc32``, ``shard`` and ``slot`` within the shard.

    ``size`` is the text's UTF-8 bytes plus 1, so that a NULL or empty text
    still takes room. Shard sizes differ by at most about one text. Slots count from
    0 without gaps. Repeated rows, and rows without an id, each get their own
    slot; an empty table gives no rows. Other columns are left out.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_hash"),
    ).withColumn(
        "_range",
        F.shiftrightunsigned("_hash", 64 - RANGE_BITS) * PARTS + F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)),
    )

    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = (
        rows.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
        .select(
            "_range",
            F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_byte_offset"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset"),
            F.sum("_bytes").over(everything).alias("_total"),
        )
    )
    # At most 2 ** RANGE_BITS * PARTS rows, whatever the input size.
    placed = rows.join(F.broadcast(ranges), "_range")
    order = Window.partitionBy("_range").orderBy("_hash", "doc_id", "size", "text_crc32")
    end = F.col("_byte_offset") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    part, whole = F.col("_part"), F.col("_whole")
    placed = placed.select(
        "doc_id", "size", "text_crc32",
        (F.col("_row_offset") + F.row_number().over(order) - 1).alias("_rank"),
        ((2 * end - F.col("size")).cast("decimal(38,0)") * shards).alias("_part"),
        (2 * F.col("_total")).cast("decimal(38,0)").alias("_whole"),
    ).select(
        "doc_id", "size", "text_crc32", "_rank",
        ((part - part % whole) / whole).cast("int").alias("shard"),  # exact: decimal division of a multiple
    )
    firsts = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))  # one row a shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_rank") - F.col("_first")).alias("slot"),
    )
