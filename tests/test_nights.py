"""Missed and broken-off nightly loads against unbroken ones."""

import collections
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlayers.operators.silver import load_kind
from eventlayers.plans import nights
from eventlayers.session import run_dir, utc_stamp
from eventlayers.shapes import SHAPES
from eventlayers.sources.keyed import add_keyed, known_keys
from eventlayers.sources.parts import read_parts
from eventlayers.sources.tables import bronze, typed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _loaded(spark, folder, envelope, clock):
    """Totals of each typed table after one load into a copy of it."""
    run, found = run_dir(spark, "unbroken"), {}
    for spec in SHAPES:
        table = f"{run}/{spec.table}"
        typed(spark, folder, spec).write.parquet(table)
        added = load_kind(spark, envelope, spec, table, clock=utc_stamp(clock))
        rows = read_parts(spark, table, spec.ddl())
        found[spec.table] = (added, *rows.agg(F.count(F.lit(1)), F.count_distinct(spec.key_column),
                                              F.sum(spec.measure_name)).first())
    return found


def test_missed_nights_add_up_to_one_load(spark, folder):
    rows = nights.silver_missed_nights(spark, folder).collect()
    runs = [datetime(2024, 3, 15, 1, 30) + timedelta(days=n) for n in range(7)]
    assert collections.Counter((r.run_at, r.table_name) for r in rows) == collections.Counter(
        (run, spec.table) for run in runs for spec in SHAPES)
    last = "2024-03-21 01:30:00"
    arrived = bronze(spark, folder).where(F.col("loaded_at") < utc_stamp(last))
    for table, (added, total, keys, area) in _loaded(spark, folder, arrived, last).items():
        own = sorted((r for r in rows if r.table_name == table), key=lambda r: r.run_at)
        before = total - added
        assert sum(r.rows_inserted for r in own) == added
        for r in own:
            before += r.rows_inserted
            assert r.rows_total == before
            assert 0 <= r.keys_inserted <= r.rows_inserted


def test_a_broken_load_is_not_seen(spark, folder):
    rows = {(r.moment, r.table_name): r for r in nights.silver_interrupted_load(spark, folder).collect()}
    assert len(rows) == 9
    for table in ("silver_rectangle", "silver_triangle"):
        assert rows["before", table][2:] == rows["broken_off", table][2:]
    assert rows["broken_off", "silver_circle"][2:] == rows["rerun", "silver_circle"][2:]
    for table, (_, total, keys, area) in _loaded(spark, folder, bronze(spark, folder), nights.RUN_AT).items():
        assert rows["rerun", table][2:5] == (total, keys, area)


def test_keys_are_found_without_moving_stored_rows(spark):
    # With no broadcast, as for tables of any size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = run_dir(spark, "keyed")
        add_keyed(spark.range(1000).withColumn("other", F.col("id") * 2), "keyed_test", ["id"], folder)
        add_keyed(spark.range(1000, 1100).withColumn("other", F.lit(0)), "keyed_test", ["id"], folder)
        found = known_keys(spark.range(900, 2000), spark.table("keyed_test"), ["id"])
        assert sorted(r.id for r in found.collect()) == list(range(900, 1100))
        plan = found._jdf.queryExecution().executedPlan().toString()
        stored = plan[:plan.index("keyed_test")].splitlines()
        assert not any("Exchange" in line for line in stored)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS keyed_test")
