"""Tables by name, source lines, withdrawn files and upkeep of the typed tables."""

import collections
import json
import os
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlayers.operators.silver import load_kind
from eventlayers.plans import feed, lineage, provenance, replay, upkeep
from eventlayers.session import run_dir
from eventlayers.shapes import CIRCLE, SHAPES
from eventlayers.sources.parts import create_table, location, read_parts, replace_rows
from eventlayers.sources.tables import bronze, landing, typed
from tests import row_rules as ref

KINDS = {"rectangle", "triangle", "circle"}


def _bag(rows):
    return collections.Counter(map(tuple, rows))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_a_load_that_breaks_off_adds_nothing(spark, small, monkeypatch):
    table = f"{run_dir(spark, 'broken')}/silver_circle"
    typed(spark, small, CIRCLE).write.parquet(table)
    before = _bag(read_parts(spark, table, CIRCLE.ddl()).collect())

    def broken(rows, folder):
        # Part of the rows reach the disk before the write fails.
        bad = F.when(F.col("radius") % 5 == 1, F.raise_error(F.lit("lost"))).otherwise(F.col("radius"))
        rows.withColumn("radius", bad.cast("int")).write.parquet(f"{folder}/_incoming/half")

    with monkeypatch.context() as patch:
        patch.setattr("eventlayers.operators.silver.add_part", broken)
        with pytest.raises(Exception, match="lost"):
            load_kind(spark, bronze(spark, small), CIRCLE, table)
    assert _bag(read_parts(spark, table, CIRCLE.ddl()).collect()) == before
    added = load_kind(spark, bronze(spark, small), CIRCLE, table)
    assert added > 0 and read_parts(spark, table, CIRCLE.ddl()).count() == sum(before.values()) + added
    assert load_kind(spark, bronze(spark, small), CIRCLE, table) == 0


def test_tables_are_replaced_as_a_whole(spark):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS replaced_test LOCATION '{run_dir(spark, 'replaced')}'")
    for _ in range(2):
        create_table(spark, "replaced_test.t", "a BIGINT")
    spark.range(5).toDF("a").write.insertInto("replaced_test.t")
    old = location(spark, "replaced_test.t")
    with pytest.raises(Exception, match="lost"):
        replace_rows(spark.table("replaced_test.t").select(F.raise_error(F.lit("lost")).cast("long").alias("a")), "replaced_test.t")
    assert spark.table("replaced_test.t").count() == 5 and location(spark, "replaced_test.t") == old
    replace_rows(spark.table("replaced_test.t").where("a > 2"), "replaced_test.t")
    assert sorted(r.a for r in spark.table("replaced_test.t").collect()) == [3, 4]


def test_every_typed_row_has_its_line(spark, folder):
    expected = []
    for row in pq.read_table(f"{folder}/landing_lines.parquet").to_pylist():
        if ref.envelope_reason(row["line"]) is None and (kind := json.loads(row["line"])["type"]) in KINDS:
            reason, key, ints, area = ref.typed(kind, row["line"], row["arrived_at"])
            if reason is None:
                expected.append((row["file_path"], row["line_no"], row["arrived_at"].replace(tzinfo=None), kind, key,
                                 ints[0], ints[1] if len(ints) > 1 else None, area))
    found = provenance.landed_line_lineage(spark, folder).drop("event_id").collect()
    assert _bag(found) == _bag(expected)


def test_withdrawn_files_leave_no_trace(spark, folder):
    lines = collections.defaultdict(dict)
    for row in pq.read_table(f"{folder}/landing_lines.parquet").to_pylist():
        lines[row["file_path"]][row["line_no"]] = row["line"]
    resent = [path for path in lines if (m := re.fullmatch(r"(.*)-retry[0-9]+(\.json)", path))
              and lines.get(m[1] + m[2]) == lines[path]]
    rest = landing(spark, folder).where(~F.col("file_path").isin(resent))
    expected = {r.loadedDate: (r.numberOfShapes, r.totalArea)
                for r in feed.feed_to_gold(spark, rest, run_dir(spark, "rest")).collect()}
    before = {r.loadedDate: (r.numberOfShapes, r.totalArea) for r in feed.feed_to_gold_daily(spark, folder).collect()}
    found = provenance.resent_files_withdraw(spark, folder).collect()
    assert {r.loadedDate: (r.shapes_before, r.area_before) for r in found} == before
    assert {r.loadedDate: (r.shapes_after, r.area_after) for r in found} == {d: expected.get(d, (0, 0)) for d in before}


def test_a_day_without_rows_left_disappears(spark):
    # Made-up lines: the second day has only one file.
    rows = [("a.json", 1, '{"type":"circle","radius":1}', datetime(2024, 3, 1)), ("b.json", 1, '{"type":"circle","radius":2}', datetime(2024, 3, 2))]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string, arrived_at timestamp")
    tables = provenance.load_feed(spark, lines, run_dir(spark, "withdraw"))
    files = spark.createDataFrame([("b.json",)], "file_path string")
    for lost in (1, 0):
        assert len(provenance.withdraw_files(spark, tables, files)) == lost
        assert {name: provenance.read_sourced(spark, path).count() for name, path in tables.items()} == {
            "bronze_event": 1, "silver_circle": 1, "silver_rectangle": 0, "silver_triangle": 0}


def test_repaired_history_passes_its_audits(spark, folder):
    events = bronze(spark, folder)
    for spec in SHAPES:
        once = upkeep.repaired(typed(spark, folder, spec), events, spec).checkpoint()
        assert _bag(upkeep.repaired(once, events, spec).collect()) == _bag(once.collect())
    wrong = {(r.sub_type, r.event_id) for r in lineage.silver_key_audit(spark, folder).collect()}
    keys = {r.expected_key for r in lineage.silver_key_audit(spark, folder).collect()}
    mended = [r for r in upkeep.silver_history_repair(spark, folder).collect() if (r.sub_type, r.event_id) in wrong]
    assert {r.shape_key for r in mended} >= keys


def test_colours_of_stored_and_new_rows(spark, folder):
    events = pq.read_table(f"{folder}/bronze_event.parquet").to_pylist()
    colours = collections.defaultdict(list)
    for row in events:
        value = json.loads(row["value"])
        if isinstance(value, dict) and (colour := ref.member_text(value, "colour")) is not None:
            colours[row["event_id"]].append(colour)
    expected, stored = [], collections.defaultdict(set)
    for spec in SHAPES:
        for row in pq.read_table(f"{folder}/{spec.table}.parquet").to_pylist():
            stored[spec.name].add(row[spec.key_column])
            dims = [row[d] for d in spec.dims] + [None]
            expected.append((spec.name, row[spec.key_column], row["event_id"], dims[0], dims[1], row["area"],
                             row["loaded_at"].replace(tzinfo=None), min(colours[row["event_id"]], default=None)))
    for row in events:
        kind = row["event_sub_type"]
        if row["event_type"] == "shape" and kind in KINDS:
            reason, key, ints, area = ref.typed(kind, row["value"], row["loaded_at"])
            if reason is None and key not in stored[kind]:
                dims = [*ints, None]
                expected.append((kind, key, row["event_id"], dims[0], dims[1], area, datetime(2024, 3, 21, 1, 30),
                                 ref.member_text(json.loads(row["value"]), "colour")))
    assert len({e[-1] for e in expected}) > 2
    assert _bag(upkeep.silver_add_colour(spark, folder).collect()) == _bag(expected)


def test_extra_members(spark):
    # Made-up events: one id with two colours, one without any.
    events = spark.createDataFrame([("a", '{"colour":"red"}'), ("a", '{"colour":"blue"}'), ("b", '{"colour":null}')],
                                   "event_id string, value string")
    spec = CIRCLE.with_extras("colour")
    stamp = datetime(2024, 3, 1)
    rows = spark.createDataFrame([("k", i, 1, None, stamp) for i in "aabc"], CIRCLE.ddl())
    once = upkeep.with_extras(rows, events, spec)
    assert sorted((r.event_id, r.colour) for r in once.collect()) == [("a", "blue"), ("a", "blue"), ("b", None), ("c", None)]
    # What a row has stays, and further members can follow.
    later = spark.createDataFrame([("a", '{"colour":"aqua","note":""}')], "event_id string, value string")
    again = upkeep.with_extras(once, later, spec.with_extras("note"))
    assert {(r.event_id, r.colour, r.note) for r in again.collect()} == {("a", "blue", ""), ("b", None, None), ("c", None, None)}
    with pytest.raises(ValueError, match="radius"):
        CIRCLE.with_extras("radius")


def test_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(upkeep, "REPEATS", 3)
    rows = spark.createDataFrame([("a", 1), ("b", 7), ("c", 3)], "k string, n long")
    found = collections.Counter(r.k for r in upkeep.repeated(rows, F.col("n")).collect())
    assert found == {"a": 1, "b": 7, "c": 3}


def test_compaction_keeps_rows_and_joins_keys(spark, folder):
    for row in upkeep.silver_compaction(spark, folder).collect():
        stored = typed(spark, folder, next(s for s in SHAPES if s.table == row.table_name))
        key = stored.columns[0]
        assert row[1:4] == (stored.count(), stored.select(key).distinct().count(), stored.agg(F.sum("area")).first()[0])
        assert row.split_keys == 0 and row.files_after < max(row.files_before, 2)


def test_replayed_quarantine(spark, folder):
    expected = collections.defaultdict(lambda: [0, 0])
    for row in pq.read_table(f"{folder}/landing_lines.parquet").to_pylist():
        if reason := ref.envelope_reason(row["line"]):
            # Plain parsing keeps the last value of a repeated key.
            loads = reason == "duplicate_key" and isinstance(json.loads(row["line"]).get("type"), str)
            expected["bronze", reason] = [a + b for a, b in zip(expected["bronze", reason], (1, loads))]
    for row in pq.read_table(f"{folder}/bronze_event.parquet").to_pylist():
        kind = row["event_sub_type"]
        if row["event_type"] == "shape" and kind in KINDS and (reason := ref.typed(kind, row["value"], row["loaded_at"])[0]):
            texts = [ref.member_text(json.loads(row["value"]), d) for d in ref.DIMS[kind]]
            cut = [t and re.sub(r"^(-?[0-9]+)\.[0-9]+$", r"\1", t.strip()) for t in texts]
            ints = [None if t is None else ref.int32(t) for t in cut]
            loads = None not in ints and abs(ref.area(kind, ints)) < 10 ** 16
            expected["silver", reason] = [a + b for a, b in zip(expected["silver", reason], (1, loads))]
    found = replay.quarantine_replay(spark, folder).collect()
    assert {(r.layer, r.reason): [r.quarantined_rows, r.loadable_rows] for r in found} == expected
