"""Benchmark passages in training documents.

Every run of ``WINDOW`` words of a benchmark item is a passage to look for; a
shorter item is one passage. Each window of a document's words is hashed and
looked up among the hashes of all passages, which go to every task unless they
are too many. Only documents with hits are read again, and the words of
their windows compared with the passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.operators.joins import join_small
from eventlayers.sources.tables import read_table, spread

WINDOW = 13
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column | str) -> Column:
    """Words of a text with A-Z lower-cased; none for a null text."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, BREAKS), "")


def windows(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item`` and ``passage`` (its words, space-joined), ``length`` (its word
    count) for each window of each item."""
    read = items.select(F.col(key).alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    passages = F.transform(starts, lambda i: F.array_join(F.slice("words", i, length), " "))
    return read.select("item", length.alias("length"), F.explode(F.array_distinct(passages)).alias("passage"))


def likely_places(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``key``, ``text_hash`` and ``places`` (``start``, ``length``) of the windows
    whose hash is that of a passage, for the documents that have some."""
    hashed = passages.select("length", F.xxhash64(F.split("passage", " ")).alias("hash")).distinct()
    found = [F.expr(f"transform(IF(size(words) < {length}, array(), sequence(1, size(words) - {length - 1})), "
                    f"i -> struct(i AS start, {length} AS length, xxhash64(slice(words, i, {length})) AS hash))")
             for length, in sorted(passages.select("length").distinct().collect())]
    if not found:
        return docs.limit(0).selectExpr("key", "text_hash", "array(struct(1 AS start, 1 AS length)) AS places")
    hashes = docs.select("key", "text_hash", F.explode(F.concat(*found)).alias("w")).select("key", "text_hash", "w.*")
    return (join_small(hashes, hashed, ["length", "hash"], "left_semi").groupBy("key", "text_hash")
            .agg(F.collect_set(F.struct("start", "length")).alias("places")))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """How far each document consists of benchmark passages: ``key``,
    ``text_hash``, ``n_words``, ``n_hit`` (words inside a passage) and ``items``
    (sorted ids, as text, of the items with passages there).

    One row for each key and text; a null text has no words. Null items and
    items without words match nothing.
    """
    passages = windows(items, item_key, item_text).checkpoint()
    read = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("words"))
    likely = likely_places(read, passages).checkpoint().withColumnsRenamed({"key": "k", "text_hash": "h"})
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h"))
    passage = F.transform("places", lambda p: p.withField(
        "passage", F.array_join(F.slice("words", p["start"], p["length"]), " ")))
    read = join_small(read, likely, same, "left").select(
        "key", "text_hash", F.size("words").cast("long").alias("n_words"), F.explode_outer(passage).alias("hit"))
    places = read.select("key", "text_hash", "n_words", "hit.start", "hit.length", "hit.passage")
    known = passages.groupBy("passage").agg(F.collect_set(F.col("item").cast("string")).alias("items"))
    placed = join_small(places, known, "passage", "left")
    covered = F.when(F.col("items").isNotNull(), F.sequence("start", F.col("start") + F.col("length") - 1))
    return placed.groupBy("key", "text_hash").agg(
        F.first("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set(covered)))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    ).withColumnRenamed("key", key)


def contaminated() -> Column:
    """Whether a twentieth of a document's words or more lie in passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones; all others stay as they are."""
    bad = contamination(docs, items, key, text).where(contaminated()).select(
        F.col(key).alias("key"), F.col("text_hash").alias("hash"))
    # Named by frame, for documents may have columns of any name.
    same = docs[key].eqNullSafe(bad["key"]) & (F.xxhash64(docs[text]) == bad["hash"])
    return join_small(docs, bad, same, "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
