"""Physical plans: pushdown, pruning, and no Python in the hot path."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from eventlayers.operators.silver import new_rows, refine
from eventlayers.plans import envelope_reports, feed, lineage, typed_reports
from eventlayers.functions.time import utc_day_range
from eventlayers.shapes import CIRCLE
from eventlayers.sources.tables import bronze


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kind_filter_reaches_the_scan(spark, small):
    plan = _plan(refine(bronze(spark, small), CIRCLE))
    pushed = plan.split("PushedFilters: [")[1]
    assert pushed.startswith("IsNotNull(event_type), IsNotNull(event_sub_type), "
                             "EqualTo(event_type,shape), EqualTo(event_sub_t")


def test_typed_reports_read_only_needed_columns(spark, small):
    plan = _plan(typed_reports.gold_daily_shape_stats(spark, small))
    assert "ReadSchema: struct<circle_event_id:string,area:decimal(10,2),loaded_at:timestamp>" in plan
    assert "event_id" not in plan.split("circle_event_id")[0].split("ReadSchema")[-1]


JOBS = [
    typed_reports.gold_daily_shape_stats, typed_reports.top_dimensions,
    envelope_reports.top_payloads, envelope_reports.activity_daily_stats,
    lineage.silver_backlog, lineage.silver_bronze_lineage,
    feed.feed_outcome_reconciliation, feed.landing_field_drift, feed.duplicate_landing_files,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_in_plans(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_touched_day_reaches_the_scan(spark, small):
    rows = spark.read.parquet(f"{small}/silver_circle.parquet").where(
        utc_day_range("loaded_at", date(2024, 3, 5)))
    pushed = _plan(rows).split("PushedFilters: [")[1]
    assert "GreaterThanOrEqual(loaded_at," in pushed and "LessThan(loaded_at," in pushed


@pytest.mark.parametrize("job", [typed_reports.top_dimensions, envelope_reports.top_payloads],
                         ids=["top_dimensions", "top_payloads"])
def test_top_rows_are_limited_before_the_shuffle(spark, small, job):
    plan = _plan(job(spark, small))
    limits = plan.count("WindowGroupLimit")
    assert limits >= 2, plan
    assert "Partial" in plan.split("WindowGroupLimit")[-1] or "Partial" in plan


def test_a_hot_key_is_split_in_an_insert_only_load(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        key = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key")
        candidates = spark.range(0, 40_000, 1, 8).select(key, "id")
        stored = spark.range(0, 20_000, 1, 4).select(F.col("id").cast("string").alias("key"))
        fresh = new_rows(candidates, stored, "key")
        assert len(fresh.collect()) == 30_000
        assert "skew=true" in _plan(fresh)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
