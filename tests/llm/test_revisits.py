import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlayers.llm import revisits

KIND = ("record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, "
        "payload_digest string")


@pytest.mark.parametrize("url, page", [
    ("HTTP://User@WWW.Example.org:80/A/b/?utm_source=x&b=2&a=1#top", "example.org/A/b?a=1&b=2"),
    ("https://example.org", "example.org"), ("example.org/?ref=x", "example.org"), (" http://example.org/x?q ", "example.org/x?q"),
    ("", ""), (None, None)])
def test_canonical_urls(spark, url, page):
    assert spark.createDataFrame([(url,)], "u string").select(revisits.canonical_url("u")).first()[0] == page


def test_equals_looking_back_through_all_records(spark):
    rng, start = random.Random(3), datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        kind = rng.choice(["response", "revisit", "revisit", "request"])
        tag = rng.choice([None, '"a"', 'W/"a"', '"b"'])
        headers = {"ETag": tag, "Date": str(i), "Content-Length": str(i)} if tag else rng.choice([None, {"date": str(i)}])
        site = "hot" if rng.random() < 0.6 else str(rng.randrange(40))
        rows.append((i, rng.choice([f"http://{site}.org/", f"https://www.{site}.org#x", None][:2 + (i % 50 == 0)]),
                     start + timedelta(hours=rng.randrange(300)) if i % 47 else None, kind, headers,
                     f"digest{i}" if kind == "response" else None))
    out = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, KIND).repartition(5)).collect()}
    site = lambda url: url and url.split("//")[1].removeprefix("www.").split(".org")[0]
    lower = lambda headers: {k.lower(): v for k, v in (headers or {}).items()}
    assert set(out) == {r[0] for r in rows if r[3] == "revisit"}
    for key, url, at, kind, headers, _ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[3] == "response" and url and at and r[2] and site(r[1]) == site(url) and r[2] <= at]
        last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        own, row = lower(headers), out[key]
        assert row.refers_to == (last and last[0])
        stored = lower(last[4]) if last else {}
        tags = [h["etag"].removeprefix("W/") for h in (own, stored) if h.get("etag")]
        expected = "missing" if not last else "unverified" if len(tags) < 2 else "matched" if tags[0] == tags[1] else "changed"
        assert row.outcome == expected
        if expected in ("matched", "unverified"):
            assert row.payload_digest == last[5]
            assert row.headers == stored | {k: v for k, v in own.items() if k in revisits.UPDATED}
        else:
            assert row.payload_digest is None and row.headers == own
    assert revisits.resolve_revisits(spark.createDataFrame([], KIND)).count() == 0


def test_last_of_equal_names_counts(spark):
    row = spark.range(1).select(revisits.lower_names(F.create_map(*map(F.lit, ["A", "1", "b", "2", "a", "3"])))).first()
    assert row[0] == {"b": "2", "a": "3"}
