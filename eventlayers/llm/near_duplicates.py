"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles, hashed by one function; its sketch
is the smallest ``SKETCH`` hashes. Texts with equal sets form one class, and
only classes are compared. For every retained hash there is an inverted list of
the classes that retained it. Two sets as similar as asked for share at least
``least_overlap`` retained hashes, so they meet in a list of one of the rarest
few of either; the common hashes of boilerplate make no lists.

Short lists are compared in full. Lists can be long where copies abound; they
take two steps. First each class joins small random blocks of a few of its long
lists. Pairs within a block, as those of short lists, are estimated from the
union of both sketches and confirmed on the full sets. That connects most
copies. Then each class outside the largest component of a list is compared
with all of that component and with the others outside it, in blocks, on full
sets. Every pair in a list is so either connected or compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from eventlayers.llm.graph import components
from eventlayers.llm.texts import small_batches, text_struct
from eventlayers.operators.joins import join_small
from eventlayers.operators.rows import rows_where
from eventlayers.session import setting, shared_root
from eventlayers.sources.tables import read_table, spread

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH = 64
# Chance that a pair just similar enough shares too few retained hashes.
MISS = 1e-6
# Lists up to WHOLE are compared in full at once; of longer ones, each class first
# joins random blocks in TRIES lists.
WHOLE = 8
BLOCK = 2
TRIES = 3
# Rows compared with as many others in one group, by sketches and by full sets.
SKETCH_BLOCK = 2048
SET_BLOCK = 256


def least_overlap(percent: int, size: int = SKETCH, miss: float = MISS) -> int:
    """Retained hashes that two sets with ``percent`` % similarity share, but
    for a chance of ``miss``: each of the union's smallest hashes is in both
    with that probability."""
    p, below, n = percent / 100, 0.0, 0
    while n < size:
        below += math.comb(size, n) * p ** n * (1 - p) ** (size - n)
        if below > miss:
            return n
        n += 1
    return size


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of ``text``. A-Z count as
    lower case and ASCII white space parts words; a text of fewer words is one
    shingle, an empty one has none."""
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.int64)
    parts = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = set(map(xxhash.xxh3_64_intdigest, map(b" ".join, parts)))
    return np.sort(np.fromiter(hashes, dtype=np.uint64, count=len(hashes)).view(np.int64))


def _class_of(found: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None


def signatures(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``key``, ``class`` (a digest of the shingle set), ``n_shingles`` and
    ``sketch`` for each row."""
    def signature(value: str) -> tuple:
        found = shingles(value, words)
        return _class_of(found), len(found), found[:SKETCH]

    read = text_struct(signature, "class binary, n_shingles long, sketch array<long>")(F.col(text))
    return docs.select(F.col(key).alias("key"), read.alias("s")).select("key", "s.*")


def shingle_sets(docs: DataFrame, key: str, text: str, words: int, classes: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` (packed hashes) of ``classes``, read anew from
    the row that names each class."""
    def whole(value: str) -> tuple:
        found = shingles(value, words)
        return _class_of(found), found.tobytes()

    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = join_small(named, classes.select("node", "class", "first"), F.col("key").eqNullSafe(F.col("first")))
    read = text_struct(whole, "found binary, shingles binary")(F.col("text"))
    # A plain filter would be pushed below the reading, and each text read twice.
    return rows_where(rows.select("node", "class", read.alias("s")), F.col("s.found") == F.col("class")).select(
        "node", "s.shingles")


def inverted_lists(classes: DataFrame, percent: int) -> DataFrame:
    """``value``, ``node``, ``n_shingles`` and ``listed`` (how many classes list
    the value), for the rarest retained hashes of each class, of which any
    similar class must share one. Lists of one class are left out."""
    retained = classes.select("node", F.explode("sketch").alias("value"))
    shared = retained.groupBy("value").agg(F.count(F.lit(1)).alias("retained")).where("retained > 1")
    rarest = (retained.join(shared, "value").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("retained", "value"))).alias("rarest")))
    whole = SKETCH * percent // 100
    overlap = F.when(F.col("n_shingles") <= whole, F.ceil(F.col("n_shingles") * percent / 100)).otherwise(
        F.lit(least_overlap(percent)))
    # Hashes that no other class retained are rarer still, and take up places.
    alone = F.col("kept") - F.size("rarest")
    needed = F.greatest(F.lit(0), F.col("kept") - overlap + 1 - alone).cast("int")
    lists = (classes.select("node", "n_shingles", F.size("sketch").alias("kept")).join(rarest, "node")
             .select("node", "n_shingles", F.explode(F.slice("rarest", F.lit(1), needed)["value"]).alias("value")))
    lengths = lists.groupBy("value").agg(F.count(F.lit(1)).alias("listed")).where("listed > 1")
    return lists.join(lengths, "value")


def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of ``table`` for both nodes, ``a`` and ``b``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def in_random_blocks(lists: DataFrame) -> DataFrame:
    """``value``, ``block``, ``node`` and ``n_shingles``: short lists whole, and
    each class in a random block of ``TRIES`` of its long lists. Classes choose
    lists by one order of the values, so that similar ones choose the same."""
    short = lists.where(F.col("listed") <= WHOLE).select(
        "value", F.lit(0).cast("long").alias("block"), "node", "n_shingles")
    choice = F.array_sort(F.collect_list(F.struct(F.xxhash64("value").alias("order"), "value", "listed")))
    chosen = (lists.where(F.col("listed") > WHOLE).groupBy("node", "n_shingles")
              .agg(F.slice(choice, 1, TRIES).alias("chosen")).select("node", "n_shingles", F.inline("chosen")))
    block = F.pmod(F.xxhash64("node", "value"), F.ceil(F.col("listed") / BLOCK))
    return short.unionByName(chosen.select("value", block.alias("block"), "node", "n_shingles"))


def links_in_blocks(lists: DataFrame, classes: DataFrame, sets_of: Callable[[DataFrame], DataFrame],
                    percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes that meet in a random block of a list."""
    dealt = in_random_blocks(lists)
    one = dealt.select("value", "block", F.col("node").alias("a"), F.col("n_shingles").alias("n_a"))
    two = dealt.select("value", "block", F.col("node").alias("b"), F.col("n_shingles").alias("n_b"))
    pairs = one.join(two, ["value", "block"]).where(
        (F.col("a") < F.col("b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    pairs = with_both(pairs.select("a", "b").distinct(), classes, "sketch")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b"))
    likely = pairs.where(SKETCH * F.size(both) >= least_overlap(percent) * F.size(union)).select("a", "b").checkpoint()
    nodes = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    @F.pandas_udf("boolean")
    def confirmed(first: pd.Series, second: pd.Series) -> pd.Series:
        def one_pair(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= percent * (len(x) + len(y) - common)
        return pd.Series([one_pair(x, y) for x, y in zip(first, second)], dtype=bool)

    return with_both(likely, sets_of(nodes), "shingles").where(confirmed("shingles_a", "shingles_b")).select("a", "b")


def across(rows: pd.DataFrame, hashes: str, near: Callable) -> Iterator[tuple[int, np.ndarray]]:
    """For each row that ``asks``, the other rows of further components that are
    near it. ``near`` takes the numbers of common hashes, all sizes and the own size."""
    sets = [np.frombuffer(s, np.int64) if isinstance(s, bytes) else np.asarray(s, np.int64) for s in rows[hashes]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    known, ids = np.unique(np.concatenate(sets), return_inverse=True)
    parts, asks = rows["component"].to_numpy(), rows["asks"].to_numpy()
    for i in np.flatnonzero(asks):
        own = np.zeros(len(known), dtype=np.int64)
        own[ids[starts[i]:starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(own[ids], starts)
        yield i, np.flatnonzero(near(common, sizes, sizes[i]) & (parts != parts[i]) & ~asks)


def asked_in_blocks(groups: DataFrame, table: DataFrame, size: int) -> GroupedData:
    """Rows of each ``core`` with their columns of ``table``, grouped so that each
    row ``outside`` it ``asks`` every row of the core once. A group holds about
    ``size`` rows that ask and as many that are asked, or fewer."""
    counts = groups.groupBy("core").agg(
        F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"),
        F.ceil(F.count_if("outside") / size).cast("int").alias("turns"))
    counted = groups.join(counts, "core")
    block, turn = (F.pmod(F.xxhash64("node"), F.col(n)).cast("int") for n in ("blocks", "turns"))

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    names = ["core", "node", "component", "outside"]
    asked = counted.select(*names, F.lit(False).alias("asks"), block.alias("block"), each("turns").alias("turn"))
    asking = counted.where("outside").select(
        *names, F.lit(True).alias("asks"), each("blocks").alias("block"), turn.alias("turn"))
    return asked.unionByName(asking).join(table, "node").groupBy("core", "block", "turn")


def links_to_outsiders(lists: DataFrame, placed: DataFrame, classes: DataFrame,
                       sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect further components of ``placed``
    (``node``, ``component``): in each long list, those of the classes outside its
    largest component, which is called its core here. Sketches tell which
    classes can have such a link; those are compared on full sets."""
    found = lists.where(F.col("listed") > WHOLE).select("value", "node").join(placed, "node")
    sizes = found.groupBy("value", "component").agg(F.count(F.lit(1)).alias("n"))
    cores = sizes.groupBy("value").agg(F.max_by("component", F.struct("n", "component")).alias("core"),
                                       F.count(F.lit(1)).alias("parts")).where("parts > 1")
    outside = (found.join(cores, "value").where("component <> core")
               .select("core", "node", "component").distinct().withColumn("outside", F.lit(True)))
    inside = placed.join(outside.select(F.col("core").alias("component")).distinct(), "component").select(
        F.col("component").alias("core"), "node", "component", F.lit(False).alias("outside"))
    groups = outside.unionByName(inside).checkpoint()
    overlap = least_overlap(percent)

    def possible(rows: pd.DataFrame) -> pd.DataFrame:
        def near(common, sizes, size):
            return SKETCH * common >= overlap * np.minimum(sizes, size)
        involved = {k for i, others in across(rows, "sketch", near) if len(others) for k in (i, *others)}
        return rows.iloc[sorted(involved)][["core", "node", "component", "outside"]]

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        def near(common, sizes, size):
            return 100 * common >= percent * (sizes + size - common)
        nodes, parts = rows["node"].tolist(), rows["component"].tolist()
        found = [(nodes[i], nodes[j]) for i, others in across(rows, "shingles", near)
                 for j in {parts[j]: j for j in others}.values()]
        return pd.DataFrame(found, columns=["a", "b"])

    likely = (asked_in_blocks(groups, classes.select("node", "sketch"), SKETCH_BLOCK)
              .applyInPandas(possible, groups.schema).distinct().checkpoint())
    sets = sets_of(likely.select("node").distinct())
    return asked_in_blocks(likely, sets, SET_BLOCK).applyInPandas(links, "a long, b long")


def place(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every class."""
    found = components(links)
    return classes.select("node").join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``percent`` %. ``component_id`` is the smallest key that links reach,
    and ``kept`` marks the row that has it. Null and empty texts are linked with
    nothing. Repeated rows with one key are all kept or all not.
    """
    shared_root(docs.sparkSession)
    # Each step ends in a checkpoint, so what it shuffled need not stay on disk after it.
    tidy = setting(docs.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    with small_batches(docs.sparkSession), tidy:
        signed = signatures(docs, key, text, words).checkpoint()
        classes = (signed.where("class IS NOT NULL").groupBy("class", "n_shingles")
                   .agg(F.min("key").alias("first"), F.max("sketch").alias("sketch"))
                   .withColumn("node", F.monotonically_increasing_id()).checkpoint())
        lists = inverted_lists(classes, percent).checkpoint()
        listed = classes.join(lists.select("node").distinct(), "node").checkpoint()

        def sets_of(nodes: DataFrame) -> DataFrame:
            return shingle_sets(docs, key, text, words, listed.join(nodes, "node")).checkpoint()

        links = links_in_blocks(lists, listed, sets_of, percent).checkpoint()
        placed = place(classes, links).checkpoint()
        more = links_to_outsiders(lists, placed, listed, sets_of, percent)
        named = place(classes, links.unionByName(more)).join(classes.select("node", "class", "first"), "node")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = named.join(smallest, "component").select("class", "component_id")
    component = F.when(F.col("class").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return signed.select("key", "n_shingles", "class").join(answers, "class", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates."""
    dropped = near_duplicates(docs, key, text).where("NOT kept").select(F.col(key).alias("key"))
    # Named by frame, for documents may have columns of any name.
    return join_small(docs, dropped, docs[key].eqNullSafe(dropped["key"]), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents, by shingles of two words."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return near_duplicates(docs, words=2)
