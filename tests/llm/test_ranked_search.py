import math
import random
from collections import Counter

from eventlayers.llm import ranked_search as rs


def plain(docs, queries, best=10):
    """Scores every document for every query."""
    counts = {key: Counter(rs.terms(text)) for key, text in docs.items()}
    documents = sum(1 for c in counts.values() if c)
    length = sum(sum(c.values()) for c in counts.values())
    holding = Counter(term for c in counts.values() for term in c)
    out = []
    for name, text in queries:
        scores = []
        for key, own in counts.items():
            norm = 25 + 75 * sum(own.values()) * documents // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                        * (10 ** 9 * own[term] // (1000 * own[term] + 8 * norm)) for term in rs.terms(text) if own[term])
            if score:
                scores.append((-score, key))
        out += [(name, i, key, -score) for i, (score, key) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_equals_scoring_everything(spark, docs, odd_texts, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    often = [1 / (i + 1) for i in range(300)]
    texts = odd_texts + [" ".join(rng.choices(words, often, k=rng.randint(1, 80))) for _ in range(900)]
    # Many copies of one text, so that equal paths and equal scores abound.
    texts += [texts[40]] * 300
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(40)]
    queries += [(100, None), (101, ""), (102, "nowhere"), (103, texts[40]), (103, texts[40]), (104, "W1 w1 w1 SAME é ab")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    wanted = plain(dict(enumerate(texts)), queries)
    assert rows(rs.best_documents(docs(*texts), asked)) == wanted
    # Many slices of queries give the same.
    monkeypatch.setattr(rs, "SLICE_BYTES", 700)
    assert rows(rs.best_documents(docs(*texts), asked)) == wanted


def test_empty_tables(docs, spark):
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rs.best_documents(docs("a").where("false"), asked).count() == 0
    assert rs.best_documents(docs("a", None), asked.where("false")).count() == 0
    assert rs.best_documents(docs(None, ""), asked).count() == 0


def test_names_of_columns_are_free(docs, spark):
    asked = spark.createDataFrame([("q", "b")], "number string, key string")
    frame = docs("a", "b b", "b").withColumnsRenamed({"doc_id": "score", "text": "rank_"}).selectExpr("*", "1 AS length")
    found = rs.best_documents(frame.withColumnRenamed("score", "id"), asked, "id", "rank_", "number", "key")
    assert [tuple(r)[:3] for r in found.orderBy("rank").collect()] == [("q", 1, 1), ("q", 2, 2)]


def test_given_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    queries = [(r.item_id, r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    assert rows(rs.benchmark_sources(spark, small)) == plain(texts, queries)
