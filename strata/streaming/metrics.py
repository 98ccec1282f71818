"""Rule counts taken while a stream's own job reads the rows.

Each micro-batch is observed on its way into the table it feeds, so the rules cost
no read of their own.  The few counts are stored under
``stream=<dataset>/batch_id=<id>`` and overwritten on replay; a restart never counts a
batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import quality
from strata.operators.quality import Rules
from strata.sources.tables import read_stored

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("unknown", T.LongType()),
    ]
)


def measured(handler: Callable[[DataFrame, int], None], rules: Rules, dataset: str, path: str) -> Callable[[DataFrame, int], None]:
    """``handler`` for ``foreachBatch``, which also stores how many of a batch's rows keep each rule.

    The first pass that ``handler`` makes over the batch is the one observed. It must read every row and write without
    a shuffle: only then does Spark count each row once even if an executor is lost.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        handler(batch.observe(seen, *quality.rule_counts(rules)), batch_id)
        counts = [(dataset, rule, *found) for rule, found in quality.counts_by_rule(rules, seen.get).items()]
        batch.sparkSession.createDataFrame(counts, METRIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{path}/stream={dataset}/batch_id={batch_id}"
        )

    return handle


def metrics_report(spark: SparkSession, path: str, rules_by_dataset: dict[str, Rules]) -> DataFrame:
    """Summed counts per (dataset, rule); rules whose dataset saw no rows count zero."""
    zero = spark.createDataFrame(
        [(d, r, 0, 0, 0) for d, rules in rules_by_dataset.items() for r in rules], METRIC_SCHEMA
    )
    measured_so_far = read_stored(spark, path, METRIC_SCHEMA)
    return zero.unionByName(measured_so_far).groupBy("dataset", "rule").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("passed", "failed", "unknown")]
    )
