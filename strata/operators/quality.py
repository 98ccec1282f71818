"""Data-quality rules: flag, route, measure and explain.

A rule set is an ordered mapping of rule name to a SQL predicate (text or
``Column``) that is TRUE when a row is acceptable.  Rules are judged one by
one; a rule that evaluates to NULL cannot be judged and counts as broken, so
the quarantine flag is never NULL and every row lands in exactly one of the
valid and quarantined tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLAG = "is_quarantined"

Rules = Mapping[str, "str | Column"]


def rule_column(rule: str | Column) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def _require(rules: Rules) -> None:
    if not rules:
        raise ValueError("a rule set needs at least one rule")


def quarantine_condition(rules: Rules) -> Column:
    """TRUE when any rule is FALSE or NULL; never NULL."""
    _require(rules)
    passes = [F.coalesce(rule_column(r), F.lit(False)) for r in rules.values()]
    return ~reduce(lambda a, b: a & b, passes)


def literal_quarantine_condition(rules: Rules) -> Column:
    """The flag as ``NOT (r1 AND r2 AND ...)`` over the rule texts, unparenthesised.

    This reproduces a common mistake: SQL precedence lets an ``OR`` inside one
    rule swallow the others, and three-valued logic can make the flag NULL.
    Kept for comparison with that historic behaviour only.
    """
    _require(rules)
    texts = [r if isinstance(r, str) else None for r in rules.values()]
    if any(t is None for t in texts):
        raise TypeError("the literal flag needs rules written as SQL text")
    return F.expr("NOT (" + " AND ".join(texts) + ")")


def flag(df: DataFrame, rules: Rules, *, literal: bool = False) -> DataFrame:
    """Adds the boolean ``is_quarantined`` column; rows are neither dropped nor changed."""
    cond = literal_quarantine_condition(rules) if literal else quarantine_condition(rules)
    return df.withColumn(FLAG, cond)


def split(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) views of a flagged table; both keep the flag."""
    return flagged.filter(~F.col(FLAG)), flagged.filter(F.col(FLAG))


def rule_counts(rules: Rules) -> list[Column]:
    """Three aggregates per rule: rows where it is TRUE (``p0``, ``p1``, ...), FALSE (``f0``, ...) and NULL (``u0``, ...)."""
    _require(rules)
    aggs = []
    for i, r in enumerate(rules.values()):
        c = rule_column(r)
        aggs += [
            F.count_if(c).alias(f"p{i}"),
            F.count_if(~c).alias(f"f{i}"),
            F.count_if(c.isNull()).alias(f"u{i}"),
        ]
    return aggs


def counts_by_rule(rules: Rules, counts: Mapping[str, int]) -> dict[str, tuple[int, int, int]]:
    """The values of ``rule_counts`` by rule name: passed, failed, unknown."""
    return {name: (counts[f"p{i}"], counts[f"f{i}"], counts[f"u{i}"]) for i, name in enumerate(rules)}


def measure_flagged(valid: DataFrame, quarantined: DataFrame, rules: Rules, dataset: str) -> DataFrame:
    """``measure`` of all rows of a flagged table, reading only those in quarantine.

    A valid row passes every rule, so valid rows are only counted, which takes no column of theirs.
    """
    n = valid.agg(F.count("*").alias("_valid"))
    return measure(quarantined, rules, dataset).join(F.broadcast(n)).select(  # one row
        "dataset", "rule", (F.col("passed") + F.col("_valid")).alias("passed"), "failed", "unknown",
    )


def measure(df: DataFrame, rules: Rules, dataset: str) -> DataFrame:
    """Counts per rule of rows where it is TRUE, FALSE or NULL: ``(dataset, rule, passed, failed, unknown)``.

    One pass over ``df`` computes every rule's three counts (partial
    aggregation on each partition, one tiny shuffle); the result is unpivoted
    into one row per rule.  Rows are never dropped.
    """
    per_rule = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(name).alias("rule"),
            F.col(f"p{i}").alias("passed"),
            F.col(f"f{i}").alias("failed"),
            F.col(f"u{i}").alias("unknown"),
        )
        for i, name in enumerate(rules)
    ]
    return df.agg(*rule_counts(rules)).select(F.inline(F.array(*per_rule)))


def reasons(df: DataFrame, rules: Rules, dataset: str, key: str | Column) -> DataFrame:
    """One row per (quarantined row, rule it breaks): ``(dataset, rule, record_key, _source_file)``."""
    _require(rules)
    broken = F.filter(
        F.array(
            *[
                F.when(~F.coalesce(rule_column(r), F.lit(False)), F.lit(name))
                for name, r in rules.items()
            ]
        ),
        lambda x: x.isNotNull(),
    )
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(
        F.lit(dataset).alias("dataset"),
        F.explode(broken).alias("rule"),
        key_col.cast("string").alias("record_key"),
        F.col("_source_file"),
    )


def check_contract(
    df: DataFrame, table_name: str, declared: T.StructType, primary_key: str
) -> DataFrame:
    """Violation counts of a declared table contract, instead of failing.

    Returns three rows ``(table_name, check, violations)``: ``not_null`` (rows
    with a NULL key), ``primary_key`` (non-NULL keys minus distinct keys) and
    ``columns`` (declared columns missing or of another type, plus extra
    columns).  The column check is decided from the schema alone.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    column_violations = sum(1 for n, t in wanted.items() if actual.get(n) != t) + sum(
        1 for n in actual if n not in wanted
    )
    key = F.col(primary_key)
    counts = df.agg(
        F.count_if(key.isNull()).alias("not_null"),
        (F.count(key) - F.count_distinct(key)).alias("primary_key"),
    )
    checks = F.array(
        F.struct(F.lit("not_null").alias("check"), F.col("not_null").alias("violations")),
        F.struct(F.lit("primary_key").alias("check"), F.col("primary_key").alias("violations")),
        F.struct(
            F.lit("columns").alias("check"),
            F.lit(column_violations).cast("bigint").alias("violations"),
        ),
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(checks))
