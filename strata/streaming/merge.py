"""Keyed merges applied micro-batch by micro-batch.

Plain Parquet tables have no row-level ``MERGE``, so a keyed table (current state
or history) is kept in key buckets, beside a log of the changes that can still
matter.  For each micro-batch

1. the buckets that hold the batch's keys are looked up,
2. their part of the log takes in the batch and is compacted,
3. the merged rows are worked out again for the batch's keys alone, from
   their changes in the log, so a late change lands in its place in history; the
   rows of all other keys are carried over as they are.

Rows are shuffled once, by their key, for each table that they are stored in: a task then holds whole buckets, works out
their keys and writes them without another shuffle.

Buckets without any of the batch's keys are neither read nor written.  Log and
table are replaced in one step each (``strata.sources.tables``).  The result depends
only on the set of change rows seen, not on how they were cut into batches or
replayed: a job killed between the two steps repeats the batch, which the compacted log
already holds.

A current-state table that keeps all columns of its changes is its own log: its rows are the only
changes that can still matter, so nothing is stored twice.

Rows that cannot be ordered (NULL key or sequence) go to a rejects table, one folder per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import PART, is_stored, read_stored, replace_parts


@dataclass
class KeyedMerge:
    """A ``foreachBatch`` handler keeping ``target`` as ``merge(all change rows)``.

    ``compact`` drops change rows that can no longer decide anything; ``merge`` must give the same without them.
    Without a ``log`` the table's own rows stand for all earlier changes; they need every column of a change.
    """

    target: str
    log: str | None
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    compact: Callable[[DataFrame], DataFrame] | None
    buckets: int = 64
    rejects: str | None = None
    unorderable: Callable[[DataFrame], DataFrame] | None = None

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        # The hash by which Spark repartitions rows, so that ``_gathered`` rows of a bucket stand together.
        return rows.withColumn(PART, F.pmod(F.hash(*self.keys), F.lit(self.buckets)))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """``rows`` shuffled such that each bucket is whole in one task; steps that go by key need no further shuffle."""
        if rows.sparkSession.conf.get("spark.sql.shuffle.partitions") == str(self.buckets):
            return rows.repartition(*self.keys)  # as many partitions, and adaptive execution may join small ones
        return rows.repartition(self.buckets, *self.keys)

    def _store(self, rows: DataFrame, path: str, touched: list[int]) -> None:
        replace_parts(self._bucketed(rows), path, touched, gathered=True)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.rejects is not None and self.unorderable is not None:
            self.unorderable(batch).write.mode("overwrite").parquet(f"{self.rejects}/batch_id={batch_id}")
        rows = batch.dropna(subset=list(self.keys))
        # Bucket numbers are bounded by ``buckets``, so this list is small.
        touched = [r[0] for r in self._bucketed(rows.select(*self.keys)).select(PART).distinct().collect()]
        if not touched:
            return
        if self.log is None:
            known = read_stored(spark, self.target, batch.schema, touched).unionByName(rows)
            self._store(self.merge(self._gathered(known)), self.target, touched)
            return
        logged = read_stored(spark, self.log, batch.schema, touched).unionByName(rows)
        self._store(self.compact(self._gathered(logged)), self.log, touched)

        history = self._gathered(read_stored(spark, self.log, batch.schema, touched))
        if not is_stored(spark, self.target):
            self._store(self.merge(history), self.target, touched)
            return
        changed = rows.select(*self.keys).distinct()
        merged = self.merge(history.join(changed, list(self.keys), "left_semi").select(*batch.columns))
        stored = self._gathered(read_stored(spark, self.target, merged.schema, touched))
        others = stored.join(changed, list(self.keys), "left_anti")
        self._store(merged.unionByName(others), self.target, touched)
