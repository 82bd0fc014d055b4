import re
from functools import partial

import pytest

from eventlayers.llm import decontamination as dc
from eventlayers.operators.joins import BROADCAST_ROWS, join_small


def plain(text, items):
    """Hit word places and items by comparing every window."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    own, hit, found = words(text), set(), set()
    for key, item in items:
        item = words(item)
        n = min(len(item), 13)
        passages = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in passages:
                hit |= set(range(i, i + n))
                found.add(str(key))
    return len(own), len(hit), sorted(found)


ITEMS = [(1, "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"), (2, "short É item"),
         (10, "one two three four five six seven eight nine ten eleven twelve thirteen"), (4, None), (5, "..."), (6, "same")]


@pytest.mark.parametrize("sent", [BROADCAST_ROWS, 0])
def test_equals_comparing_every_window(spark, docs, odd_texts, monkeypatch, sent):
    # The same results whether the hashes of passages go to every task or not.
    monkeypatch.setattr(dc, "join_small", partial(join_small, max_rows=sent))
    texts = [*odd_texts, f"x, {ITEMS[0][1].upper()}! y", "one " + ITEMS[2][1] + " " + ITEMS[0][1], "a SHORT É item short É item",
             "short é item", " ".join(["w"] * 100 + ["same"])]
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in dc.contamination(docs(*texts), items).collect()}
    assert rows == {i: plain(t, ITEMS) for i, t in enumerate(texts)}
    kept = {r.doc_id for r in dc.without_contaminated(docs(*texts), items).collect()}
    assert kept == {i for i, t in enumerate(texts) for n, h, _ in [plain(t, ITEMS)] if not h or 20 * h < n}
    assert dc.contamination(docs("a").where("false"), items).count() == 0
    assert [r.n_hit for r in dc.contamination(docs("same"), items.where("false")).collect()] == [0]


def test_columns_of_any_name_stay(docs, spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    frame = docs("same", "other").selectExpr("*", "1 AS key", "2 AS _key", "3 AS hash", "4 AS k", "5 AS n_hit")
    assert [tuple(r) for r in dc.without_contaminated(frame, items).collect()] == [(1, "other", 1, 2, 3, 4, 5)]


def test_given_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    rows = dc.contamination_report(spark, small).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in rows} == {
        i: (n, h, len(found)) for i, t in texts.items() for n, h, found in [plain(t, items)]}
    assert any(r.contaminated for r in rows)
