"""Quality rules: flag, historic literal flag, split, metrics, reasons, contracts."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from strata.operators import quality

RULES = {"valid_k": "k IS NOT NULL", "valid_v": "v IS NULL OR v > 0"}
CASES = [  # (k, v, default flag, literal flag)
    (1, 1, False, False),
    (1, None, False, False),
    (1, -1, True, True),
    (None, -1, True, True),
    (None, 1, True, False),
    (None, None, True, None),
]


def cases(spark):
    return spark.createDataFrame([(k, v) for k, v, _, _ in CASES], "k int, v int")


def test_flag_is_never_null_and_judges_rules_alone(spark):
    got = {(r.k, r.v): r.is_quarantined for r in quality.flag(cases(spark), RULES).collect()}
    assert got == {(k, v): f for k, v, f, _ in CASES}


def test_literal_flag_reproduces_the_unparenthesised_text(spark):
    got = {(r.k, r.v): r.is_quarantined for r in quality.flag(cases(spark), RULES, literal=True).collect()}
    assert got == {(k, v): f for k, v, _, f in CASES}


def test_empty_rule_set_is_an_error(spark):
    with pytest.raises(ValueError):
        quality.flag(cases(spark), {})


def test_split_keeps_every_row_once(spark):
    ok, bad = quality.split(quality.flag(cases(spark), RULES))
    assert ok.count() + bad.count() == len(CASES)
    assert ok.count() == 2


def test_measure_counts_true_false_and_null(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "v int")
    rows = quality.measure(df, {"positive": "v > 0", "tolerant": "v IS NULL OR v > 0"}, "d").collect()
    got = {r.rule: (r.passed, r.failed, r.unknown) for r in rows}
    assert got == {"positive": (1, 1, 1), "tolerant": (2, 1, 0)}


def test_reasons_list_each_broken_rule(spark):
    df = quality.flag(cases(spark), RULES).withColumn("_source_file", quality.F.lit("f"))
    rows = quality.reasons(quality.split(df)[1], RULES, "d", "k").collect()
    got = sorted((r.rule, r.record_key or "") for r in rows)
    assert got == sorted([("valid_v", "1"), ("valid_k", ""), ("valid_v", ""), ("valid_k", ""), ("valid_k", "")])


def test_contract_counts_violations(spark):
    declared = T.StructType([T.StructField("id", T.StringType(), False), T.StructField("x", T.LongType())])
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 2), (None, 3.0, 3)], "id string, x double, y int")
    got = {r.check: r.violations for r in quality.check_contract(df, "t", declared, "id").collect()}
    # x has the wrong type and y is extra; one NULL key; "a" twice.
    assert got == {"not_null": 1, "primary_key": 1, "columns": 2}


ITEM_RULES = {
    "valid_order_item_id": "order_item_id IS NOT NULL",
    "valid_order_ref": "order_id IS NOT NULL",
    "valid_product_ref": "product_id IS NOT NULL",
    "valid_quantity": "quantity IS NULL OR quantity > 0",
}


def python_flag(r):
    """Each rule alone; a rule that cannot be judged fails."""
    ok = r[0] is not None and r[1] is not None and r[2] is not None and (r[3] is None or r[3] > 0)
    return not ok


def python_literal_flag(r):
    """NOT((a AND b AND c AND q IS NULL) OR q > 0) under three-valued logic."""
    ids = r[0] is not None and r[1] is not None and r[2] is not None
    left = ids and r[3] is None
    if r[3] is None:
        return None if not left else False
    return not (left or r[3] > 0)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[st.sampled_from(["x", None])] * 3, st.one_of(st.none(), st.integers(-2, 2))), max_size=20))
def test_flags_match_a_plain_evaluation(spark, rows):
    df = spark.createDataFrame(rows, "order_item_id string, order_id string, product_id string, quantity bigint")
    got = [(tuple(r)[:4], r.is_quarantined) for r in quality.flag(df, ITEM_RULES).collect()]
    assert all(flag == python_flag(r) for r, flag in got)
    got = [(tuple(r)[:4], r.is_quarantined) for r in quality.flag(df, ITEM_RULES, literal=True).collect()]
    assert all(flag == python_literal_flag(r) for r, flag in got)
    ok, bad = quality.split(quality.flag(df, ITEM_RULES))
    assert ok.count() + bad.count() == len(rows)
