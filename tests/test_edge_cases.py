"""Golden values for the kept semantics, on made-up envelope rows.

Every payload below is made up for the test. Each case is a tiny envelope
table; typed rows keep the envelope stamp unless a clock is given.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventlayers.operators.gold import gold_daily
from eventlayers.operators.silver import dedupe_shapes, refine, route, stored_form
from eventlayers.shapes import CIRCLE, RECTANGLE, SHAPES, TRIANGLE, triangle_with_cents
from eventlayers.sources.tables import typed_long

DAY1 = datetime(2024, 1, 1, 10, 0, 0, tzinfo=timezone.utc)
DAY1_LATER = datetime(2024, 1, 1, 11, 0, 0, tzinfo=timezone.utc)


def _envelope(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", "shape", kind, value, stamp) for i, (kind, value, stamp) in enumerate(rows)],
        "event_id string, event_type string, event_sub_type string, value string, "
        "loaded_at timestamp")


def _typed(spark, rows, specs=SHAPES, sep=None):
    envelope = _envelope(spark, rows)
    frames = [typed_long(stored_form(refine(envelope, s, sep=sep), s), s) for s in specs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _gold(spark, rows, distinct=True, sep=None):
    return [(r.numberOfShapes, r.totalArea)
            for r in gold_daily(_typed(spark, rows, sep=sep), distinct=distinct).collect()]


def _reasons(spark, rows, spec):
    refined = refine(_envelope(spark, rows), spec)
    return [(r.reason, r[spec.measure_name]) for r in refined.orderBy("event_id").collect()]


def test_triangle_half_rounds_away_from_zero(spark):
    rows = [("triangle", '{"base":1,"height":5,"type":"triangle"}', DAY1),
            ("triangle", '{"base":-1,"height":5,"type":"triangle"}', DAY1)]
    assert sorted(r.area for r in _typed(spark, rows, [TRIANGLE]).collect()) == \
        [Decimal("-3.00"), Decimal("3.00")]
    cents = triangle_with_cents()
    stored = stored_form(refine(_envelope(spark, rows), cents), cents).collect()
    assert sorted(r.area for r in stored) == [Decimal("-2.50"), Decimal("2.50")]


def test_unseparated_keys_collide(spark):
    rows = [("rectangle", '{"height":11,"type":"rectangle","width":1}', DAY1),
            ("rectangle", '{"height":1,"type":"rectangle","width":11}', DAY1)]
    assert len({r.shape_key for r in _typed(spark, rows, [RECTANGLE]).collect()}) == 1
    assert _gold(spark, rows) == [(1, Decimal("22.00"))]
    assert _gold(spark, rows, sep="|") == [(2, Decimal("22.00"))]


def test_repeated_event_in_one_batch_counts_once_adds_twice(spark):
    same = ("circle", '{"radius":4,"type":"circle"}', DAY1)
    assert _gold(spark, [same, same]) == [(1, Decimal("100.54"))]
    refined = refine(_envelope(spark, [same, same]), CIRCLE, sep="|")
    assert [r.area for r in dedupe_shapes(refined, CIRCLE).collect()] == [pytest.approx(50.27)]
    later = ("circle", '{"radius":4,"type":"circle"}', DAY1_LATER)
    assert _gold(spark, [same, later]) == [(2, Decimal("100.54"))]


def test_tied_kinds_collapse_unless_all_rows(spark):
    rows = [("rectangle", '{"height":3,"type":"rectangle","width":2}', DAY1),
            ("triangle", '{"base":4,"height":3,"type":"triangle"}', DAY1)]
    assert _gold(spark, rows) == [(1, Decimal("6.00"))]
    assert _gold(spark, rows, distinct=False) == [(2, Decimal("12.00"))]


def test_gold_day_follows_the_clock(spark):
    rows = [("circle", '{"radius":4,"type":"circle"}', DAY1)]
    clock = F.lit(datetime(2024, 1, 2, 1, 30, tzinfo=timezone.utc))
    typed = typed_long(stored_form(refine(_envelope(spark, rows), CIRCLE, clock=clock), CIRCLE), CIRCLE)
    assert [r.loadedDate for r in gold_daily(typed).collect()] == [date(2024, 1, 2)]
    assert [r.loadedDate for r in gold_daily(_typed(spark, rows)).collect()] == [date(2024, 1, 1)]


@pytest.mark.parametrize("radius,reason,area", [
    ('"4"', None, 50.27), ('" 4 "', None, 50.27), ('"abc"', "not_integer", None),
    ("5.7", "not_integer", None), ("5641", None, 99968245.98), ("5642", "area_overflow", None),
    ("-4", None, 50.27), ("0", None, 0.0), ("null", "missing_dimension", None),
    ('{"v":4}', "not_integer", None), ("2147483648", "not_integer", None),
])
def test_circle_dimension_rules(spark, radius, reason, area):
    rows = [("circle", f'{{"radius":{radius},"type":"circle"}}', DAY1)]
    [(got_reason, got_area)] = _reasons(spark, rows, CIRCLE)
    assert got_reason == reason
    if area is not None:
        assert got_area == pytest.approx(area)


@pytest.mark.parametrize("width,height,reason,area", [
    (65536, 65536, None, 4294967296), (100000, 100000, "area_overflow", None),
    (-2, 3, None, -6), (2147483647, 1, None, 2147483647),
])
def test_rectangle_area_limits(spark, width, height, reason, area):
    rows = [("rectangle", f'{{"height":{height},"type":"rectangle","width":{width}}}', DAY1)]
    [(got_reason, got_area)] = _reasons(spark, rows, RECTANGLE)
    assert got_reason == reason
    if area is not None:
        assert got_area == area


def test_missing_dimension_and_extra_fields(spark):
    rows = [("rectangle", '{"type":"rectangle","width":2}', DAY1),
            ("rectangle", '{"colour":"blue","height":2,"type":"rectangle","width":2}', DAY1)]
    assert [r for r, _ in _reasons(spark, rows, RECTANGLE)] == ["missing_dimension", None]


def test_other_kinds_stay_unrouted(spark):
    rows = [("hexagon", '{"side":8,"type":"hexagon"}', DAY1),
            ("Circle", '{"radius":3,"type":"Circle"}', DAY1)]
    assert _typed(spark, rows).count() == 0
    with pytest.raises(ValueError):
        route(spark, _envelope(spark, rows), SHAPES, "hexagon", "/nonexistent")


def test_no_input_gives_no_gold(spark):
    assert gold_daily(_typed(spark, [])).count() == 0
