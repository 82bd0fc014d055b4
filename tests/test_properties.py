"""Properties over generated inputs, checked against the row-by-row rules.

Each test draws many made-up payloads or lines with Hypothesis, runs them
through Spark in one job and compares every row with plain Python.
"""

import json
from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlayers.functions.payload import envelope_reason, parse
from eventlayers.operators.silver import refine
from eventlayers.plans import envelope_reports, loads, typed_reports
from eventlayers.shapes import CIRCLE, RECTANGLE, TRIANGLE
from tests import row_rules as ref

STAMP = datetime(2024, 3, 5, 6, 7, 8, 120000, tzinfo=timezone.utc)
SPECS = {"rectangle": RECTANGLE, "triangle": TRIANGLE, "circle": CIRCLE}

edge_ints = st.sampled_from([0, 1, -1, 2**31 - 1, -2**31, 2**31, -2**31 - 1, 5641, 5642,
                             65536, 100000, 99999])
dimension = st.one_of(
    st.integers(min_value=-3 * 10**9, max_value=3 * 10**9),
    edge_ints,
    edge_ints.map(str),
    edge_ints.map(lambda n: f" {n} "),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["abc", "", "+7", "007", "1e2", None, True, {"v": 1}, [1, 2]]),
)


def _payload(kind, dims, values):
    obj = {"type": kind}
    for name, value in zip(dims, values):
        if value != "<missing>":
            obj[name] = value
    return json.dumps(obj, separators=(",", ":"), sort_keys=True)


payloads = st.sampled_from(sorted(SPECS)).flatmap(
    lambda kind: st.tuples(
        st.just(kind),
        st.lists(st.one_of(dimension, st.just("<missing>")),
                 min_size=len(SPECS[kind].dims), max_size=len(SPECS[kind].dims))))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads, min_size=30, max_size=60))
def test_typing_matches_the_rules(spark, cases):
    rows = []
    for i, (kind, values) in enumerate(cases):
        rows.append((f"e{i}", "shape", kind, _payload(kind, SPECS[kind].dims, values), STAMP))
    envelope = spark.createDataFrame(
        rows, "event_id string, event_type string, event_sub_type string, value string, "
              "loaded_at timestamp")
    for kind, spec in SPECS.items():
        got = {r.event_id: (r.reason, r[spec.key_column] if r.reason is None else None,
                            r[spec.measure_name] if r.reason is None else None)
               for r in refine(envelope, spec).collect()}
        for event_id, _, row_kind, value, stamp in rows:
            if row_kind != kind:
                continue
            reason, key, _, area = ref.typed(kind, value, stamp)
            got_reason, got_key, got_area = got[event_id]
            assert got_reason == reason, value
            if reason is None:
                assert got_key == key, value
                assert Decimal(str(got_area)).quantize(Decimal("0.01")) == \
                    Decimal(area).quantize(Decimal("0.01")), value


line_parts = st.sampled_from(['{', '}', '[', ']', '"type"', ':', ',', '"circle"', '"a"', '1',
                              ' ', 'null', 'true', '"x"', '{"a":1}', '"type":"circle"', '\t'])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(line_parts, max_size=9).map("".join), min_size=40, max_size=80))
def test_envelope_reason_matches_strict_json(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r.r for r in df.select("i", envelope_reason(F.col("line"), parse("line")).alias("r"))
           .orderBy("i").collect()]
    assert got == [ref.envelope_reason(line) for line in lines]


def test_results_do_not_depend_on_partitioning(spark, small):
    jobs = [typed_reports.gold_daily_shape_stats, typed_reports.top_dimensions,
            envelope_reports.top_payloads, loads.silver_dedupe_load]

    def run_all():
        return [sorted(tuple(r) for r in job(spark, small).collect()) for job in jobs]

    default = run_all()
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                            "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        single = run_all()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert single == default
