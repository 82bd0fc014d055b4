import random
import time
from pathlib import Path

import pytest

from eventlayers.llm import near_duplicates as nd
from eventlayers.llm.graph import components


def plain(texts, words, percent=80):
    """Set size and smallest reachable id by comparing every pair."""
    sets = {}
    for key, text in texts.items():
        found = (text or "").encode().lower().split()
        sets[key] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {key: key for key in texts}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {key: (len(sets[key]), top(key)) for key in texts}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


@pytest.mark.parametrize("words", [2, 5])
def test_equals_comparing_all_pairs(docs, odd_texts, words):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    texts = list(odd_texts)
    for size, copies, edits in ((12, 30, 1), (60, 90, 5), (200, 60, 16), (5, 20, 1)):
        source = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(copies):
            copy = list(source)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [rng.choice(vocabulary) for _ in range(rng.randint(5, 60))]) for _ in range(90)]
    frame = docs(*texts)
    assert found(nd.near_duplicates(frame, words=words)) == plain(dict(enumerate(texts)), words)


def test_given_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert found(nd.document_groups(spark, small)) == plain(texts, 2)


def test_one_of_each_group_stays(docs):
    text = " ".join(f"word{i}" for i in range(50))
    rows = nd.without_near_duplicates(docs(None, text, text.upper(), text + " end", "", None, "x")).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 4, 5, 6]
    assert nd.without_near_duplicates(docs("a").where("false")).count() == 0


def test_shuffled_rows_leave_the_disk(spark, docs):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffles():
        return {path.name.split("_")[1] for top in folders for path in Path(str(top)).glob("*/shuffle_*")}

    before = shuffles()
    nd.near_duplicates(docs(*[f"a b c d e f g h {i // 2}" for i in range(40)]))
    for _ in range(50):
        # Files are deleted in the background.
        if len(left := shuffles() - before) < 5:
            break
        time.sleep(0.2)
    assert len(left) < 5


def test_columns_of_any_name_stay(docs):
    frame = docs("same words", "same words").selectExpr("*", "1 AS key", "2 AS _key", "3 AS kept")
    assert [tuple(r) for r in nd.without_near_duplicates(frame).collect()] == [(0, "same words", 1, 2, 3)]


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(1, 41)}, 100: 90, 95: 90}
