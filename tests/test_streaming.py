"""The ingest stream over a small landing folder written by the test."""

import collections
import os
import threading
from datetime import datetime, timezone

import pytest

from eventlayers.operators.gold import gold_daily
from eventlayers.session import run_dir
from eventlayers.streaming.silver_stream import read_typed_long, start_silver_stream, type_batch

# Made-up landed files: relative path -> exact file content.
FILES = {
    "landing/shapes/2024/03/12/a.json":
        '{"type":"circle","radius":7}\n\n{"type":"circle","radius"\n{"type":"rectangle","width":2,"height":3}\n',
    "landing/shapes/2024/03/12/b.json": "42\n\n",
    "landing/shapes/2024/03/13/c.json": '{"type":"hexagon","side":8}',
}


def _lines(content: str) -> list[str]:
    body = content[:-1] if content.endswith("\n") else content
    return body.split("\n") if content else []


@pytest.fixture()
def landing_root(spark):
    root = run_dir(spark, "landing")
    for path, content in FILES.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as handle:
            handle.write(content)
    return root


def _envelope_rows(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", family, kind, value, stamp) for i, (family, kind, value, stamp) in enumerate(rows)],
        "event_id string, event_type string, event_sub_type string, value string, "
        "loaded_at timestamp")


def test_silver_stream_types_each_row_once_and_sets_rejects_aside(spark):
    day1 = datetime(2024, 3, 1, 1, 0, tzinfo=timezone.utc)
    day2 = datetime(2024, 3, 2, 1, 0, tzinfo=timezone.utc)
    # Made-up envelope rows in two waves; the repeated circle shares one stamp.
    wave1 = [("shape", "circle", '{"radius":4,"type":"circle"}', day1),
             ("shape", "circle", '{"radius":4,"type":"circle"}', day1),
             ("shape", "circle", '{"radius":"abc","type":"circle"}', day1),
             ("shape", "Circle", '{"radius":4,"type":"Circle"}', day1)]
    wave2 = [("shape", "rectangle", '{"height":3,"type":"rectangle","width":2}', day2),
             ("shape", "rectangle", '{"type":"rectangle","width":2}', day2),
             ("activity", "click", '{"amount":1.5,"id":1,"type":"click","user_id":2}', day2)]
    run = run_dir(spark, "silver-stream")
    for wave in (wave1, wave2):
        _envelope_rows(spark, wave).write.mode("append").parquet(f"{run}/bronze")
        start_silver_stream(spark, f"{run}/bronze", f"{run}/silver", f"{run}/quarantine",
                            f"{run}/checkpoint", available_now=True).awaitTermination()
    typed = read_typed_long(spark, f"{run}/silver").collect()
    assert sorted((r.sub_type, r.dim_a, r.dim_b) for r in typed) == \
        [("circle", 4, None), ("circle", 4, None), ("rectangle", 2, 3)]
    assert {r.loaded_at.replace(tzinfo=None) for r in typed} == \
        {day1.replace(tzinfo=None), day2.replace(tzinfo=None)}
    rejects = spark.read.parquet(f"{run}/quarantine").collect()
    assert sorted(r.reason for r in rejects) == ["missing_dimension", "not_integer"]


def test_micro_batches_own_their_rows_and_gold_follows_each(spark):
    # Made-up events; the first is sent in two micro-batches.
    day1, day2 = datetime(2024, 3, 1, tzinfo=timezone.utc), datetime(2024, 3, 2, tzinfo=timezone.utc)
    circle = ("shape", "circle", '{"radius":4,"type":"circle"}', day1)
    batches = [[circle, ("shape", "rectangle", '{"height":3,"type":"rectangle","width":2}', day2)],
               [circle], [("shape", "circle", '{"radius":"x","type":"circle"}', day2)]]
    run = run_dir(spark, "batches")
    for batch_id, rows in [*enumerate(batches), (1, batches[1]), (0, batches[0])]:
        type_batch(_envelope_rows(spark, rows), batch_id, f"{run}/silver", f"{run}/q", gold_path=f"{run}/gold")
        stored = read_typed_long(spark, f"{run}/silver")
        gold = spark.read.parquet(f"{run}/gold").select("loadedDate", "numberOfShapes", "totalArea")
        assert sorted(map(tuple, gold.collect())) == sorted(map(tuple, gold_daily(stored).collect()))
    # Two equal events make two rows, and the replays added none.
    assert sorted(r.sub_type for r in stored.collect()) == ["circle", "circle", "rectangle"]
