"""Landing-feed jobs against a row-by-row Python statement of the rules."""

import collections
import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from eventlayers.operators.bronze import checked_lines
from eventlayers.plans import feed
from eventlayers.session import run_dir
from eventlayers.sources.tables import landing
from tests import row_rules as ref

SHAPE_KINDS = ("rectangle", "triangle", "circle")


def _lines(folder):
    return pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()


def _bag(rows):
    return collections.Counter(rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_quarantine_reasons(spark, folder):
    expected = _bag((r["file_path"], r["line_no"], ref.envelope_reason(r["line"]))
                    for r in _lines(folder) if ref.envelope_reason(r["line"]))
    got = feed.bronze_reject_quarantine(spark, folder).collect()
    assert _bag((r.file_path, r.line_no, r.reason) for r in got) == expected


def test_backfill_rows(spark, folder):
    expected = collections.Counter()
    for r in _lines(folder):
        if ref.envelope_reason(r["line"]) is None:
            obj = json.loads(r["line"])
            expected[(obj["type"], json.dumps(obj, sort_keys=True), r["arrived_at"])] += 1
    got = feed.bronze_batch_backfill(spark, folder).collect()
    assert _bag((r.event_sub_type, json.dumps(json.loads(r.value), sort_keys=True), r.loaded_at)
                for r in got) == _bag(
        (k, v, t.replace(tzinfo=None)) for (k, v, t), n in expected.items() for _ in range(n))
    for r in got:
        assert r.event_type == "shape"
        assert r.event_id == ref.md5(ref.stamp_text(r.loaded_at) + r.event_sub_type + r.value)


def _outcome(line, stamp):
    reason = ref.envelope_reason(line)
    if reason:
        return "rejected_bronze", "bronze", reason
    obj = json.loads(line)
    if obj["type"] not in SHAPE_KINDS:
        return "unrouted", None, None
    value = json.dumps(obj, separators=(",", ":"), sort_keys=True)
    typed_reason = ref.typed(obj["type"], value, stamp)[0]
    if typed_reason:
        return "rejected_silver", "silver", typed_reason
    return "loaded", None, None


def test_outcomes_and_rejections(spark, folder):
    outcomes, rejections = collections.Counter(), collections.Counter()
    for r in _lines(folder):
        outcome, layer, reason = _outcome(r["line"], r["arrived_at"])
        day = r["arrived_at"].date()
        outcomes[(day, outcome)] += 1
        if layer:
            rejections[(day, layer, reason)] += 1
    got = feed.feed_outcome_reconciliation(spark, folder).collect()
    assert {(r.arrived_date, r.outcome): r.lines for r in got} == dict(outcomes)
    got = feed.rejection_daily_summary(spark, folder).collect()
    assert {(r.arrived_date, r.layer, r.reason): r.lines for r in got} == dict(rejections)


def _kind(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "int64" if -2**63 <= value < 2**63 else "number"
    if isinstance(value, float):
        return "number"
    return {dict: "struct", list: "array", str: "string"}[type(value)]


def _widest(kinds):
    if not kinds:
        return "string"
    for name, allowed in (("bigint", {"int64"}), ("double", {"int64", "number"}),
                          ("boolean", {"boolean"}), ("struct", {"struct"}), ("array", {"array"})):
        if kinds <= allowed:
            return name
    return "string"


def _objects(folder):
    for r in _lines(folder):
        reason = ref.envelope_reason(r["line"])
        if reason in (None, "missing_type"):
            yield r, json.loads(r["line"])


def test_schema_inference_and_widening(spark, folder):
    lines, kinds = collections.Counter(), collections.defaultdict(set)
    for _, obj in _objects(folder):
        for k, v in obj.items():
            lines[k] += 1
            if v is not None:
                kinds[k].add(_kind(v))
    expected = {k: (_widest(kinds[k]), n) for k, n in lines.items()}
    got = feed.feed_schema_infer(spark, folder).collect()
    assert {r.field: (r.data_type, r.lines) for r in got} == expected
    # Two runs over two halves of the feed, on one schema location, give the same schema.
    checked = checked_lines(landing(spark, folder))
    location = f"{run_dir(spark, 'schema')}/schema"
    feed.infer_feed_schema(spark, checked.where("line_no % 2 = 0"), location)
    again = feed.infer_feed_schema(spark, checked.where("line_no % 2 = 1"), location).collect()
    assert {r.field: (r.data_type, r.lines) for r in again} == expected


def test_field_drift(spark, folder):
    seen = {}
    for r, obj in _objects(folder):
        if not isinstance(obj.get("type"), str):
            continue
        for k in obj:
            if k == "type":
                continue
            key = (obj["type"], k)
            t = r["arrived_at"].replace(tzinfo=None)
            first, last, n = seen.get(key, (t, t, 0))
            seen[key] = (min(first, t), max(last, t), n + 1)
    got = feed.landing_field_drift(spark, folder).collect()
    assert {(r.sub_type, r.field): (r.first_arrived_at, r.last_arrived_at, r.lines)
            for r in got} == seen


def test_files(spark, folder):
    files = collections.defaultdict(list)
    for r in _lines(folder):
        files[r["file_path"]].append(r)
    late, profile, by_content = {}, {}, collections.defaultdict(list)
    for path, rows in files.items():
        arrived = rows[0]["arrived_at"]
        y, m, d = map(int, re.search(r"landing/shapes/(\d{4})/(\d{2})/(\d{2})/", path).groups())
        folder_day = date(y, m, d)
        if folder_day < arrived.date():
            late[path] = (folder_day, arrived.date(), (arrived.date() - folder_day).days, len(rows))
        valid = [json.loads(r["line"])["type"] for r in rows if ref.envelope_reason(r["line"]) is None]
        profile[path] = (len(rows), sum(len(r["line"].encode()) for r in rows), len(valid),
                         len(set(valid)))
        content = tuple(r["line"] for r in sorted(rows, key=lambda r: r["line_no"]))
        by_content[content].append((arrived, path))
    got = feed.late_landing_files(spark, folder).collect()
    assert {r.file_path: (r.folder_date, r.arrived_date, r.days_late, r.lines) for r in got} == late
    got = feed.landing_file_profile(spark, folder).collect()
    assert {r.file_path: (r.lines, r.bytes, r.valid_lines, r.distinct_types) for r in got} == profile
    copies = {}
    for group in by_content.values():
        original = min(group)[1]
        for _, path in group:
            if path != original:
                copies[path] = original
    got = feed.duplicate_landing_files(spark, folder).collect()
    assert {r.file_path: r.original_path for r in got} == copies


def test_feed_to_gold(spark, folder):
    per_kind = collections.defaultdict(lambda: [set(), 0])
    for r in _lines(folder):
        if ref.envelope_reason(r["line"]):
            continue
        obj = json.loads(r["line"])
        if obj["type"] not in SHAPE_KINDS:
            continue
        value = json.dumps(obj, separators=(",", ":"), sort_keys=True)
        reason, key, _, area = ref.typed(obj["type"], value, r["arrived_at"])
        if reason:
            continue
        acc = per_kind[(obj["type"], r["arrived_at"].date())]
        acc[0].add(key)
        acc[1] += area
    combined = {(day, len(keys), total) for (_, day), (keys, total) in per_kind.items()}
    gold = collections.defaultdict(lambda: [0, 0])
    for day, shapes, total in combined:
        gold[day][0] += shapes
        gold[day][1] += total
    got = feed.feed_to_gold_daily(spark, folder).collect()
    assert {r.loadedDate: (r.numberOfShapes, r.totalArea) for r in got} == \
        {d: (s, a) for d, (s, a) in gold.items()}


def test_inferred_schema_ingest_keeps_every_event(spark, folder):
    plain = feed.bronze_batch_backfill(spark, folder).collect()
    evolved = feed.bronze_ingest_inferred_schema(spark, folder).collect()

    def shape(r):
        return r.event_sub_type, r.loaded_at, tuple(sorted(json.loads(r.value)))

    assert _bag(shape(r) for r in evolved) == _bag(shape(r) for r in plain)
    for r in evolved:
        assert r.event_id == ref.md5(ref.stamp_text(r.loaded_at) + r.event_sub_type + r.value)


def test_gold_by_sent_day(spark, folder):
    per_kind = collections.defaultdict(lambda: [set(), 0])
    for r in _lines(folder):
        if ref.envelope_reason(r["line"]):
            continue
        obj = json.loads(r["line"])
        if obj["type"] not in SHAPE_KINDS:
            continue
        value = json.dumps(obj, separators=(",", ":"), sort_keys=True)
        reason, key, _, area = ref.typed(obj["type"], value, r["arrived_at"])
        if reason:
            continue
        y, m, d = map(int, re.search(r"landing/shapes/(\d{4})/(\d{2})/(\d{2})/", r["file_path"]).groups())
        acc = per_kind[(obj["type"], date(y, m, d))]
        acc[0].add(key)
        acc[1] += area
    gold = collections.defaultdict(lambda: [0, 0])
    for (_, day), (keys, total) in per_kind.items():
        gold[day][0] += len(keys)
        gold[day][1] += total
    got = feed.gold_by_sent_day(spark, folder).collect()
    assert {r.sentDate: (r.numberOfShapes, r.totalArea) for r in got} == \
        {d: (s, a) for d, (s, a) in gold.items()}


def test_invalid_lines_add_no_fields(spark):
    # Made-up lines; the second has text after its object.
    lines = ['{"type":"circle","radius":7}', '{"ghost":1} x', '{"side":2}']
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    found = feed.field_stats(checked_lines(frame)).collect()
    assert {r.field for r in found} == {"type", "radius", "side"}
