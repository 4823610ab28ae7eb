import os

from cartflow.plans.landing import landed_rows, rejected_rows
from cartflow.operators.audit import redelivered_messages


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_parses_each_payload_once_without_python(spark, mid_dir):
    msgs = spark.read.parquet(os.path.join(mid_dir, "event_messages.parquet"))
    for df in (landed_rows(msgs), rejected_rows(msgs)):
        plan = _plan(df)
        assert plan.count("from_json(StructField") == 1
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_landing_scan_reads_only_the_payload(spark, mid_dir):
    msgs = spark.read.parquet(os.path.join(mid_dir, "event_messages.parquet"))
    assert "ReadSchema: struct<value:binary>" in _plan(landed_rows(msgs))


def test_copy_finding_shuffles_fingerprints_not_payloads(spark, mid_dir):
    msgs = spark.read.parquet(os.path.join(mid_dir, "event_messages.parquet"))
    plan = _plan(redelivered_messages(msgs))
    # The repeated groups were aggregated on fingerprints and proven small, so the
    # payload bytes are matched to them by broadcast, never shuffled.
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning(key" not in plan and "Exchange hashpartitioning(value" not in plan
