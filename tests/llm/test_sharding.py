import pytest
from pyspark.sql import functions as F

from eventlayers.llm import sharding


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_shards_are_contiguous_and_balanced(spark, data_root, name):
    rows = [r.asDict() for r in sharding.document_shards(spark, f"{data_root}/{name}").collect()]
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").select(
        "doc_id", F.xxhash64("text").alias("h"), F.octet_length("text").alias("n")).collect()
    order = [r.doc_id for r in sorted(docs, key=lambda r: (r.h, r.doc_id))]
    assert {r["doc_id"]: r["size"] for r in rows} == {r.doc_id: (r.n or 0) + 1 for r in docs}
    rows.sort(key=lambda r: (r["shard"], r["slot"]))
    assert [r["doc_id"] for r in rows] == order
    sizes = []
    for shard in range(16):
        own = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        sizes.append(sum(r["size"] for r in own))
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_small_tables(spark):
    frame = spark.createDataFrame([(1, 5), (2, 5), (3, 0)], "id long, bytes long")
    assert {r.id: r.shard for r in sharding.byte_shards(frame, "bytes", ["id"], 2).collect()} == {1: 0, 2: 1, 3: 1}
    assert sharding.byte_shards(frame.where("false"), "bytes", ["id"], 2).count() == 0
