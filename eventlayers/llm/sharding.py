"""Contiguous shards of nearly equal size in bytes.

Documents keep one global order. Each range of it gives its total size; prefix
sums of those totals and of the rows within a range place every document on one
line of bytes, which is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.llm.ranges import RANGE, in_ranges, running
from eventlayers.sources.tables import read_table

SHARDS = 16


def byte_shards(rows: DataFrame, size: str, order: list[str], shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from
    0 within a shard, in ``order``).

    A row goes to the shard in which its middle byte lies, so shards differ by
    less than the largest row. The columns of ``order`` must tell rows apart.
    ``rows`` should hold keys and sizes, not texts: all its columns are moved.
    """
    ranged = in_ranges(rows, order)
    placed, totals = running(ranged, order, {"_offset": F.col(size).cast("long"), "_index": F.lit(1).cast("long")})
    placed = placed.join(F.broadcast(totals.select(F.col("_offset").alias("_total"))))
    middle = (2 * F.col("_offset") + F.col(size)).cast("decimal(38,0)") * shards / (2 * F.col("_total"))
    placed = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return (placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("_index") - F.col("_first"))
            .drop(RANGE, "_offset", "_index", "_total", "_first"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document. Documents are ordered by a hash of
    their text, so that equal texts are neighbours and sources are mixed."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    return byte_shards(docs, "size", ["text_hash", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
