"""Column functions against plain Python, and the demo feed as golden values."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventlayers.functions.keys import hash_key
from eventlayers.functions.payload import canonical, envelope_reason, int32, parse
from eventlayers.functions.time import utc_date, utc_text
from eventlayers.operators.bronze import checked_lines, envelope, envelope_from_columns
from eventlayers.operators.gold import gold_daily
from eventlayers.operators.silver import refine, stored_form
from eventlayers.shapes import SHAPES
from eventlayers.sources.tables import typed_long
from tests import row_rules as ref

STAMPS = [
    datetime(2024, 3, 1, 0, 0, 0, tzinfo=timezone.utc),
    datetime(2024, 3, 9, 23, 59, 59, 999999, tzinfo=timezone.utc),
    datetime(2024, 3, 10, 1, 30, 1, 234500, tzinfo=timezone.utc),
    datetime(2024, 3, 12, 7, 5, 4, 10, tzinfo=timezone.utc),
    datetime(1999, 12, 31, 23, 0, 0, 500000, tzinfo=timezone.utc),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_utc_text_and_date_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s in STAMPS], "ts timestamp")
        got = df.select(utc_text(F.col("ts")).alias("t"), utc_date(F.col("ts")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.t for r in got] == [ref.stamp_text(s) for s in STAMPS]
    assert [r.d for r in got] == [s.date() for s in STAMPS]


def test_int32_rule(spark):
    texts = ["7", " 7", "7\t", "-3", "0", "007", "+7", "7.0", "5.5", "1e2", "abc", "", "  ",
             "2147483647", "2147483648", "-2147483648", "-2147483649", "１２", '{"v":1}', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(int32(F.col("t")).alias("v")).collect()]
    assert got == [None if t is None else ref.int32(t) for t in texts]


# Made-up landed lines covering each envelope rule.
LINES = [
    '{"type":"circle","radius":7}', '{"type": "circle", "radius": 7}', ' {"radius":4,"type":"circle"} ',
    '', '   ', '\t', '{"type":"circle","radius"', '{"type":', 'not json', "{'type':'circle'}",
    '[1, 2, 3]', '42', '"circle"', 'null', 'true', '[{"a":1,"a":2}]',
    '{"type":"circle","radius":8,"radius":9}', '{"meta":{"a":1,"a":2},"type":"circle"}',
    '{"width":2,"height":10}', '{"type":null,"radius":3}', '{"type":7}', '{"type":{"x":1}}',
    '{"type":"Circle","radius":3}', '{"type":" triangle","base":1,"height":2}',
    '{"type":"círculo","radius":2}', '{"type":"hexagon","side":8}', '{"a":NaN,"type":"x"}',
    '{"type":"rectangle","width":5,"height":11,"colour":"  violet ","note":"\\u00e9toile"}',
    '{"type":"circle","radius":1} x', '[1, 2] x', '{"type":"circle","a":1,"a":2} }x',
    '{"type":"circle"} {"type":"circle"}', '{"type":"circle"},{"type":"circle"}', '42 x',
    '[1] [2]', '{"type":"circle"}]', '42]', '1],[2', '{"type":"circle","a":1,"a":2} x',
    '{"type":"circle"}//note', '  {"type":"circle"}\t', '{"type":"circle"}\u2028', ' \u2028{"type":"circle"}', '\u2028',
    '\r\n{"type":"circle"} \r\n', '[1]\u00a0',
]


def test_envelope_reason_matches_python(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "i int, line string")
    got = df.select("i", envelope_reason(F.col("line"), parse("line")).alias("r")).orderBy("i")
    assert [r.r for r in got.collect()] == [ref.envelope_reason(line) for line in LINES]


def test_canonical_payload_sorts_keys_everywhere(spark):
    df = spark.createDataFrame([('{"b":1,"a":{"z":[1, {"y":2,"x":null}],"c":"é"}}',)], "line string")
    assert df.select(canonical(parse("line"))).first()[0] == \
        '{"a":{"c":"é","z":[1,{"x":null,"y":2}]},"b":1}'


def test_hash_key_null_and_separator(spark):
    df = spark.createDataFrame([("a", "1", "11"), ("a", "11", "1"), ("a", None, "1")],
                               "s string, x string, y string")
    plain = [r[0] for r in df.select(hash_key(F.col("s"), F.col("x"), F.col("y"))).collect()]
    sep = [r[0] for r in df.select(hash_key(F.col("s"), F.col("x"), F.col("y"), sep="|")).collect()]
    assert plain[0] == plain[1] == ref.md5("a111") and plain[2] is None
    assert sep[0] != sep[1] and sep[0] == ref.md5("a|1|11")


# The four records of the original demo feed, each landed at its own time.
DEMO = [
    ("2024-01-01 00:00:00", '{"type": "rectangle", "width": 5, "height": 10}'),
    ("2024-01-01 00:00:15", '{"type": "triangle", "base": 2, "height": 3}'),
    ("2024-01-01 00:00:30", '{"type": "circle", "radius": 4}'),
    ("2024-01-01 00:00:45", '{"type": "rectangle", "width": 5, "height": 5}'),
]
DEMO_IDS = ["32e411dc3bd5acb051578c8b01db5dd3", "aa2aea4b400248450f2ed507a49d53ec",
            "769027febc042625d450a39f6a7f49e8", "f570ba234c8042e2f7272d4b21b4d44f"]
DEMO_KEYS = {"rectangle": {"c7f6b8b71919c249e43e0fec5e9e5a5b": Decimal("50"),
                           "afc19bf9ee87634ad05a08c1527f8094": Decimal("25")},
             "triangle": {"f9116f87ab2351e5b2165a54ccafce3d": Decimal("3")},
             "circle": {"ec0c23c18f78ee5a2b0bb45f6899928e": Decimal("50.27")}}


def test_demo_feed_end_to_end(spark):
    lines = spark.createDataFrame(
        [(f"f{i}.json", 1, line, datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc))
         for i, (t, line) in enumerate(DEMO)],
        "file_path string, line_no int, line string, arrived_at timestamp")
    events = envelope(checked_lines(lines), F.col("arrived_at"))
    assert sorted(r.event_id for r in events.collect()) == sorted(DEMO_IDS)
    frames = []
    for spec in SHAPES:
        stored = stored_form(refine(events, spec), spec)
        got = {r[spec.key_column]: r[spec.measure_name] for r in stored.collect()}
        assert got == DEMO_KEYS[spec.name]
        frames.append(typed_long(stored, spec))
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    gold = [tuple(r) for r in gold_daily(rows).collect()]
    assert gold == [(datetime(2024, 1, 1).date(), 4, Decimal("128.27"))]


def test_typed_records_pack_like_lines(spark):
    def at(i):
        return datetime.strptime(DEMO[i][0], "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)

    records = spark.createDataFrame(
        [("rectangle", 5, 10, None, None, at(0)), ("triangle", None, 3, 2, None, at(1)),
         ("circle", None, None, None, 4, at(2)), ("rectangle", 5, 5, None, None, at(3)),
         (None, 1, 1, None, None, at(3))],
        "type string, width int, height int, base int, radius int, at timestamp")
    events = envelope_from_columns(records, "type", F.col("at"),
                                   payload=["type", "width", "height", "base", "radius"])
    assert sorted(r.event_id for r in events.collect()) == sorted(DEMO_IDS)
