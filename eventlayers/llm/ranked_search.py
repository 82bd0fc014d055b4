"""Ranked lexical search: the best documents of a corpus for many queries.

The queries are few beside the documents, so they go to the documents, in slices
of bounded size. A document is cut down to the terms that a slice asks for, the
most frequent first. In each task these vectors form a tree in which documents
share the path of their common first terms. A subtree knows the largest count
of every term and the smallest length norm below it, which bound the score of
its documents. Each query walks the tree depth first, the most promising
branch first, and leaves out subtrees that can't reach its best documents so far.

All scores are whole numbers, so results don't depend on the order of summation.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlayers.llm.slices import in_slices, numbered
from eventlayers.llm.texts import ascii_lower
from eventlayers.operators.rows import union_all
from eventlayers.sources.tables import read_table, spread

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BEST = 10
# Bytes of query texts that are searched for at once.
SLICE_BYTES = 1 << 17
# Documents in a leaf of the tree, which are scored together.
LEAF = 64


def terms(text: str | None) -> list[str]:
    """Terms of a text with A-Z lower-cased; none for a null text."""
    return TERM.findall(ascii_lower(text or ""))


def weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def saturation(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a term adds to a score, before its weight: more for a higher count,
    less for a higher length norm."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


def restricted(docs: DataFrame, key: str, text: str, vocabulary: list[str]) -> DataFrame:
    """``key``, ``length`` (its terms, repeats included), and the ``places`` in
    the vocabulary and ``counts`` of the known terms in each whole text."""
    known = {term: place for place, term in enumerate(vocabulary)}

    @F.arrow_udf("length long, places array<int>, counts array<int>")
    def cut(texts: pa.Array) -> pa.Array:
        lengths, places, counts = [], [], []
        for value in texts:
            found = terms(value.as_py())
            kept = Counter(known[term] for term in found if term in known)
            lengths.append(len(found))
            places.append(list(kept))
            counts.append(list(kept.values()))
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
            names=["length", "places", "counts"])

    return docs.select(F.col(key).alias("key"), cut(F.col(text)).alias("cut")).select("key", "cut.*")


@dataclass
class Node:
    """Documents ``first`` to ``last`` of a tree, and the subtrees they fall into."""

    first: int
    last: int
    children: list[int]


class TermTree:
    """Documents as paths of their terms, the most frequent term first.

    ``starts`` bounds each document's part of ``path`` (ranks of its terms by
    frequency) and ``counts``; ``norms`` has one length norm for each document.
    """

    def __init__(self, starts: np.ndarray, path: np.ndarray, counts: np.ndarray, norms: np.ndarray,
                 vocabulary: int) -> None:
        sizes = np.diff(starts)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        within = np.lexsort((path, owner))
        path, counts = path[within], counts[within]
        packed = path.astype(">u4").tobytes()
        self.order = np.array(sorted(range(len(sizes)), key=lambda i: packed[4 * starts[i]:4 * starts[i + 1]]), dtype=int)
        moved = np.concatenate([[0], np.cumsum(sizes[self.order])])
        take = np.repeat(starts[self.order] - moved[:-1], sizes[self.order]) + np.arange(len(path))
        self.starts, self.path, norms = moved, path[take], norms[self.order]
        self.gains = saturation(counts[take].astype(np.int64), np.repeat(norms, sizes[self.order]))
        self.nodes = self.grow()
        most = np.zeros((len(self.nodes), vocabulary), dtype=np.int64)
        least = np.zeros((len(self.nodes), 1), dtype=np.int64)
        # Children come after their parents.
        for i in range(len(self.nodes) - 1, -1, -1):
            node = self.nodes[i]
            if node.children:
                most[i], least[i] = most[node.children].max(axis=0), least[node.children].min()
            else:
                part = slice(moved[node.first], moved[node.last])
                np.maximum.at(most[i], self.path[part], counts[take[part]])
                least[i] = norms[node.first:node.last].min()
        self.reach = saturation(most, least)

    def grow(self) -> list[Node]:
        """The tree over the sorted documents. Neighbouring branches of few
        documents share a leaf."""
        nodes = [Node(0, len(self.starts) - 1, [])]
        open_nodes = [(0, 0)]
        while open_nodes:
            at, depth = open_nodes.pop()
            first, last = nodes[at].first, nodes[at].last
            if last - first <= LEAF:
                continue
            borders: list[int] = []
            while not borders:
                places = self.starts[first:last] + depth
                ended = places >= self.starts[first + 1:last + 1]
                step = np.where(ended, -1, self.path[np.minimum(places, len(self.path) - 1)])
                borders = (np.flatnonzero(np.diff(step)) + first + 1).tolist()
                if not borders and ended[0]:
                    # Equal vectors have no further branch; they are dealt evenly.
                    borders = list(range(first + LEAF, last, LEAF))
                depth += 1
            begin = first
            for here, following in zip(borders, [*borders[1:], last]):
                if following - begin > LEAF:
                    nodes[at].children.append(len(nodes))
                    nodes.append(Node(begin, here, []))
                    begin = here
            nodes[at].children.append(len(nodes))
            nodes.append(Node(begin, last, []))
            open_nodes += [(child, depth) for child in nodes[at].children]
        return nodes

    def search(self, asked: np.ndarray, weights: np.ndarray, found: list[tuple], keys: list, best: int) -> list[tuple]:
        """The ``best`` lowest of ``found`` and of this tree's documents, as pairs
        of the negative score and the document's key. Scores are above zero."""
        def needed() -> int:
            return -found[-1][0] if len(found) == best else 1

        bounds = self.reach[:, asked] @ weights
        worth = np.zeros(self.reach.shape[1], dtype=np.int64)
        worth[asked] = weights
        branches = [0]
        while branches:
            at = branches.pop()
            if bounds[at] < needed():
                continue
            node = self.nodes[at]
            if node.children:
                branches += sorted(node.children, key=bounds.__getitem__)
                continue
            starts = self.starts[node.first:node.last + 1]
            part = slice(starts[0], starts[-1])
            scores = np.add.reduceat(worth[self.path[part]] * self.gains[part], starts[:-1] - starts[0])
            better = np.flatnonzero(scores >= needed())
            if len(better):
                named = [(-int(scores[i]), keys[self.order[node.first + i]]) for i in better]
                found = heapq.nsmallest(best, found + named)
        return found


def best_in_tasks(vectors: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], ranks: np.ndarray,
                  documents: int, length: int, best: int) -> DataFrame:
    """``number``, ``key`` and ``score`` of the best documents for each query
    (number, ranks of its terms, their weights), from each task's share."""
    key = vectors.schema["key"].dataType.simpleString()
    kind = to_arrow_schema(StructType.fromDDL(f"number long, key {key}, score long"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple]] = {number: [] for number, _, _ in queries}
        for batch in batches:
            if not batch.num_rows:
                continue
            places, counts = batch["places"], batch["counts"]
            starts = places.offsets.to_numpy() - places.offsets[0].as_py()
            norms = 25 + 75 * batch["length"].to_numpy() * documents // length
            tree = TermTree(starts, ranks[places.flatten().to_numpy()], counts.flatten().to_numpy(), norms, len(ranks))
            keys = batch["key"].to_pylist()
            for number, asked, weights in queries:
                found[number] = tree.search(asked, weights, found[number], keys, best)
        rows = [(number, key, -score) for number, pairs in found.items() for score, key in pairs]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)

    return vectors.where("size(places) > 0 AND key IS NOT NULL").mapInArrow(search, f"number long, key {key}, score long")


def best_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text", best: int = BEST) -> DataFrame:
    """``query_key``, ``rank`` (from 1), ``key`` and ``score`` of the ``best``
    documents for each query with a score above 0; equal scores rank by key.

    Every repeated row, of queries and documents alike, counts as a row of its
    own. Texts that are null or have no terms match nothing. Documents without a
    key count in the statistics, but are not returned.
    """
    asked = numbered(queries.select(F.col(query_key).alias("name"), F.coalesce(query_text, F.lit("")).alias("text")))
    parts = []
    for part in in_slices(asked, F.octet_length("text"), SLICE_BYTES):
        wanted = {row["number"]: Counter(terms(row["text"])) for row in part.to_pylist()}
        vocabulary = sorted(set().union(*wanted.values()))
        if not vocabulary and parts:
            continue
        vectors = restricted(docs, key, text, vocabulary).checkpoint()
        documents, length = vectors.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        holding = np.zeros(len(vocabulary), dtype=np.int64)
        for place, count in vectors.select(F.explode("places").alias("place")).groupBy("place").count().collect():
            holding[place] = count
        ranks = np.empty(len(vocabulary), dtype=np.int64)
        ranks[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
        at = dict(zip(vocabulary, range(len(vocabulary))))
        coded = []
        for number, repeats in wanted.items():
            own = [(ranks[at[t]], n * weight(documents, int(holding[at[t]]))) for t, n in repeats.items()]
            coded.append((number, *np.array(own, dtype=np.int64).reshape(-1, 2).T))
        parts.append(best_in_tasks(vectors, coded, ranks, documents, max(length or 0, 1), best).checkpoint())
    order = Window.partitionBy("number").orderBy(F.desc("score"), "key")
    ranked = union_all(parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(asked.select("number", "name"), "number").select(
        F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return best_documents(docs, read_table(spark, data_dir, "benchmark"))
