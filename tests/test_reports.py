"""Reports without SQL checks, against plain Python over the same tables."""

import collections
import json
import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from eventlayers.plans import envelope_reports, loads, typed_reports
from eventlayers.session import run_dir
from tests import row_rules as ref

KEY = {"rectangle": ("rectangle_event_id", ("width", "height")),
       "triangle": ("triangle_event_id", ("base", "height")),
       "circle": ("circle_event_id", ("radius",))}


def _typed_rows(folder):
    for kind, (key, dims) in KEY.items():
        for r in pq.read_table(f"{folder}/silver_{kind}.parquet").to_pylist():
            yield kind, r[key], r["area"], r["loaded_at"].date(), tuple(r[d] for d in dims)


def _envelope(folder):
    return pq.read_table(f"{folder}/bronze_event.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_quantiles_meet_the_rank_bound(spark, folder):
    groups = collections.defaultdict(list)
    for kind, _, area, day, _ in _typed_rows(folder):
        groups[(kind, day)].append(float(area))
    got = typed_reports.area_quantiles_approx(spark, folder).collect()
    assert {(r.sub_type, r.loadedDate) for r in got} == set(groups)
    for r in got:
        areas = sorted(groups[(r.sub_type, r.loadedDate)])
        n = len(areas)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(areas) if a == value]
            assert positions, (r, q)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (r, q)


def test_approx_distinct_within_five_percent(spark, folder):
    keys = collections.defaultdict(set)
    for kind, key, _, day, _ in _typed_rows(folder):
        keys[(kind, day)].add(key)
    got = typed_reports.approx_daily_distinct_shapes(spark, folder).collect()
    assert {(r.sub_type, r.loadedDate) for r in got} == set(keys)
    for r in got:
        exact = len(keys[(r.sub_type, r.loadedDate)])
        assert abs(r.approx_shapes - exact) <= 0.05 * exact


def test_near_misses(spark, folder):
    counts = collections.Counter()
    for r in _envelope(folder):
        kind = r["event_sub_type"]
        if r["event_type"] == "shape" and kind not in KEY and kind.strip().lower() in KEY:
            counts[(kind, kind.strip().lower())] += 1
    got = envelope_reports.subtype_near_misses(spark, folder).collect()
    assert {(r.event_sub_type, r.registered_as): r.rows for r in got} == dict(counts)


def test_extra_fields(spark, folder):
    counts = collections.Counter()
    for r in _envelope(folder):
        kind = r["event_sub_type"]
        if r["event_type"] == "shape" and kind in KEY:
            declared = {"type", *KEY[kind][1]}
            for field in json.loads(r["value"]):
                if field not in declared:
                    counts[(kind, field)] += 1
    got = envelope_reports.payload_extra_fields(spark, folder).collect()
    assert {(r.event_sub_type, r.field): r.rows for r in got} == dict(counts)


def test_partitioned_rewrite_keeps_every_row(spark, folder):
    parts = collections.defaultdict(list)
    for r in _envelope(folder):
        parts[(r["event_type"], r["event_sub_type"])].append(r["loaded_at"].replace(tzinfo=None))
    got = loads.bronze_repartition_by_kind(spark, folder).collect()
    assert {(r.event_type, r.event_sub_type): (r.rows, r.min_loaded_at, r.max_loaded_at)
            for r in got} == {k: (len(v), min(v), max(v)) for k, v in parts.items()}


def test_partitioned_rewrite_keeps_an_empty_kind(spark):
    stamp = datetime(2024, 3, 1)
    rows = [("1", "shape", "", "{}", stamp), ("2", "shape", "a/b ", "{}", stamp), ("3", "shape", "", "{}", stamp)]
    folder = run_dir(spark, "empty-kind")
    spark.createDataFrame(rows, "event_id string, event_type string, event_sub_type string, value string, "
                                "loaded_at timestamp").write.parquet(f"{folder}/bronze_event.parquet")
    got = loads.bronze_repartition_by_kind(spark, folder).collect()
    assert {(r.event_sub_type, r.rows) for r in got} == {("", 2), ("a/b ", 1)}


def test_separated_key_counts(spark, folder):
    plain, separated = collections.defaultdict(set), collections.defaultdict(set)
    for r in _envelope(folder):
        kind = r["event_sub_type"]
        if r["event_type"] != "shape" or kind not in KEY:
            continue
        if ref.typed(kind, r["value"], r["loaded_at"])[0]:
            continue
        obj = json.loads(r["value"])
        texts = tuple(ref.member_text(obj, d) for d in KEY[kind][1])
        group = (kind, r["loaded_at"].date())
        plain[group].add(ref.stamp_text(r["loaded_at"]) + "".join(texts))
        separated[group].add((r["loaded_at"], texts))
    got = loads.silver_keys_separated_counts(spark, folder).collect()
    assert {(r.sub_type, r.loaded_date): (r.keys_plain, r.keys_separated) for r in got} == \
        {g: (len(plain[g]), len(separated[g])) for g in plain}


def test_activity_daily_stats(spark, folder):
    stats = collections.defaultdict(lambda: [set(), 0, Decimal(0)])
    for r in _envelope(folder):
        if r["event_type"] != "activity" or r["event_sub_type"] not in ("purchase", "click"):
            continue
        obj = json.loads(r["value"])
        ints = all(type(obj.get(k)) is int and -2**63 <= obj[k] < 2**63 for k in ("id", "user_id"))
        amount = obj.get("amount")
        if not ints or type(amount) not in (int, float):
            continue
        cents = Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(cents) >= 10**8:
            continue
        acc = stats[(r["loaded_at"].date(), r["event_sub_type"])]
        acc[0].add(obj["id"])
        acc[1] += 1
        acc[2] += cents
    got = envelope_reports.activity_daily_stats(spark, folder).collect()
    assert {(r.loadedDate, r.sub_type): (r.events, r.rows, r.total_amount) for r in got} == \
        {k: (len(ids), n, total) for k, (ids, n, total) in stats.items()}
