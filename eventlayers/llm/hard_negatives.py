"""Hard negatives: for an anchor and each of its positives, the vectors of other
labels that score nearly as high as the positive.

Both steps are threshold joins of anchors with all vectors. Each batch of vectors
becomes an inverted index with one list for each dimension, the weightiest
dimension first. A vector is left out of the lists of its last dimensions when
the norm of what it has there can't lift any score to the threshold. Scores are
added up list by list; vectors whose partial scores and remaining norms stay
below every threshold are dropped, the others finished. Thresholds begin where
enough scores are expected, and are lowered until each window of scores is full
or searched to its end, so nothing depends on that guess but the time taken.

Components become whole numbers, so scores are exact in any order of summation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlayers.llm.slices import in_slices, numbered
from eventlayers.operators.rows import union_all

# Steps of a vector's component that become one whole number.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score as a share of the positive's, in percent.
LOWEST, HIGHEST = 30, 90
# Bytes of anchors that are compared with all vectors at once.
SLICE_BYTES = 1 << 22
# Lists added up between two looks at the remaining norms; anchors scored together.
STEP = 16
TILE = 128
# Scores expected above the first threshold for each place to fill, and how many
# times more with each lower one.
SAME_LABEL_FIRST, OTHER_LABEL_FIRST, MORE = 12, 2, 16
# Whole numbers up to this are exact as doubles.
EXACT = 1 << 53


@dataclass(frozen=True)
class Spread:
    """How many vectors there are, and the mean and variance of each dimension."""

    rows: int
    mean: np.ndarray
    variance: np.ndarray
    peak: int

    @property
    def kind(self) -> type:
        """The number type in which every score is exact."""
        return np.float64 if len(self.mean) * self.peak ** 2 < EXACT else np.int64

    def threshold(self, anchor: np.ndarray, below: float, wanted: int) -> float:
        """The score with ``wanted`` of all scores between it and ``below``, were
        they spread normally; minus infinity if there are not that many."""
        middle = float(anchor @ self.mean)
        width = math.sqrt(float(anchor ** 2 @ self.variance)) or 1.0
        above = 0.5 * math.erfc((below - middle) / width / math.sqrt(2)) if below < math.inf else 0.0
        share = above + wanted / max(self.rows, 1)
        return middle - width * NormalDist().inv_cdf(share) if 0 < share < 1 else -math.inf


def whole_vectors(vectors: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """``key``, ``label`` and ``vector`` (whole numbers) of the rows that have all
    three and only finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < math.inf))
    return vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(key).alias("key"), F.col(label).alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def spread_of(rows: DataFrame) -> Spread:
    """Statistics over all vectors; a short vector counts as ending in zeros."""
    count = rows.count()
    value = F.col("value").cast("double")
    found = (rows.select(F.posexplode("vector").alias("dimension", "value")).groupBy("dimension")
             .agg(F.sum(value), F.sum(value * value), F.max(F.abs("value"))).orderBy("dimension").collect())
    sums, squares, peaks = (np.array([row[i] for row in found], dtype=np.float64) for i in (1, 2, 3))
    mean = sums / max(count, 1)
    return Spread(count, mean, np.maximum(squares / max(count, 1) - mean ** 2, 0), int(peaks.max(initial=0)))


def matrix(vectors: pa.Array, dimensions: int, kind: type) -> np.ndarray:
    """The vectors as rows of one matrix, filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), dimensions), dtype=kind)
    out[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def suffix_norms(rows: np.ndarray) -> np.ndarray:
    """The norm of each row from each dimension on, a little rounded up."""
    squares = np.cumsum(rows[:, ::-1].astype(np.float64) ** 2, axis=1)[:, ::-1]
    return np.pad(np.sqrt(squares) * (1 + 1e-9), ((0, 0), (0, 1)))


class DimensionIndex:
    """Inverted lists over a batch of vectors, for anchors with these thresholds."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray, thresholds: np.ndarray) -> None:
        norms, reach = suffix_norms(rows), suffix_norms(anchors)
        positive = thresholds > 0
        # From where on no score can reach a threshold by the last dimensions alone.
        needed = (reach[:, ::STEP] / np.where(positive, thresholds, 1)[:, None]).max(axis=0)
        open_rows = np.ones(norms[:, ::STEP].shape, bool) if not positive.all() else needed * norms[:, ::STEP] >= 1
        self.indexed = np.minimum(open_rows.sum(axis=1) * STEP, rows.shape[1])
        # Rows with the most dimensions come first, so each list is the start of a column.
        self.order = np.argsort(-self.indexed, kind="stable")
        self.indexed = self.indexed[self.order]
        self.lists = np.ascontiguousarray(rows[self.order].T)
        self.left = norms[self.order, self.indexed]

    def scores(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the batch that may reach a threshold, and the scores of all
        ``anchors`` with them."""
        dimensions = len(self.lists)
        listed = int(np.searchsorted(-self.indexed, 0))
        partial = np.zeros((len(anchors), listed), dtype=anchors.dtype)
        for at in range(0, dimensions, STEP):
            holding = int(np.searchsorted(-self.indexed, -at))
            partial[:, :holding] += anchors[:, at:at + STEP] @ self.lists[at:at + STEP, :holding]
        reach = suffix_norms(anchors)
        possible = partial + reach[:, self.indexed[:listed]] * self.left[:listed] >= thresholds[:, None]
        alive = np.flatnonzero(possible.any(axis=0))
        totals = partial[:, alive]
        for at in range(0, dimensions, STEP):
            rest = np.flatnonzero(self.indexed[alive] <= at)
            totals[:, rest] += anchors[:, at:at + STEP] @ self.lists[at:at + STEP, alive[rest]]
        return self.order[alive], totals


def windows_in_tasks(rows: DataFrame, anchors: pa.Table, spread: Spread, windows: dict[int, list[tuple]],
                     same_label: bool, best: int) -> DataFrame:
    """``number``, ``window``, ``key`` and ``score`` of the ``best`` vectors of each
    batch in each window: (its place, the lowest score, the score to stay below)
    for the anchor at that place of ``anchors``."""
    key = rows.schema["key"].dataType.simpleString()
    ddl = f"number long, window int, key {key}, score long"
    kind = to_arrow_schema(StructType.fromDDL(ddl))
    places = sorted(windows)
    taken = anchors.take(places).combine_chunks()
    order = np.argsort(-(spread.mean ** 2 + spread.variance), kind="stable")
    asked = matrix(taken["vector"].combine_chunks(), len(order), spread.kind)[:, order]
    thresholds = np.array([min(low for _, low, _ in windows[p]) for p in places])
    numbers, labels, keys = (taken[name].to_pylist() for name in ("number", "label", "key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            index = DimensionIndex(matrix(batch["vector"], len(order), spread.kind)[:, order], asked, thresholds)
            own_keys, own_labels = batch["key"], np.array(batch["label"].to_pylist(), dtype=object)
            ranks = np.empty(len(batch), dtype=np.int64)
            ranks[pa.compute.sort_indices(own_keys).to_numpy()] = np.arange(len(batch))
            found = []
            for start in range(0, len(places), TILE):
                tile = slice(start, start + TILE)
                members, scores = index.scores(asked[tile], thresholds[tile])
                for i, row in enumerate(scores, start):
                    near = np.flatnonzero(row >= thresholds[i])
                    near = near[(own_labels[members[near]] == labels[i]) == same_label]
                    for window, low, below in windows[places[i]]:
                        inside = near[(row[near] >= low) & (row[near] < below)]
                        first = inside[np.lexsort((ranks[members[inside]], -row[inside]))][:best + same_label]
                        named = ((own_keys[int(members[j])].as_py(), int(row[j])) for j in first)
                        found += [(numbers[i], window, name, score) for name, score in named if name != keys[i]]
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)

    return rows.mapInArrow(search, ddl)


def fill_windows(rows: DataFrame, anchors: DataFrame, spread: Spread, same_label: bool, best: int) -> DataFrame:
    """The ``best`` vectors in each window of scores: ``number`` of the anchor,
    place of the ``window``, ``rank``, ``key`` and ``score``.

    Numbered ``anchors`` have ``key``, ``label``, ``vector`` and ``windows``, an
    array of ``low`` and ``high`` (inclusive; null for no bound). Vectors are of the
    anchor's label or of others, never the anchor itself.
    """
    parts = []
    first = SAME_LABEL_FIRST if same_label else OTHER_LABEL_FIRST
    order = Window.partitionBy("number", "window").orderBy(F.desc("score"), "key")
    for part in in_slices(anchors, 8 * F.size("vector") + 16 * F.size("windows"), SLICE_BYTES):
        vectors = matrix(part["vector"].combine_chunks(), len(spread.mean), np.float64) if len(part) else []
        numbers = part["number"].to_pylist()
        # Window by window: the score to stay below, the lowest one, and places left.
        still_open = {(i, w): [math.inf if r["high"] is None else r["high"] + 1, -math.inf if r["low"] is None else r["low"], best]
                      for i, ranges in enumerate(part["windows"].to_pylist()) for w, r in enumerate(ranges)}
        expected = first * best
        while still_open:
            windows: dict[int, list[tuple]] = {}
            for (i, w), (below, low, _) in still_open.items():
                windows.setdefault(i, []).append((w, max(low, spread.threshold(vectors[i], below, expected)), below))
            found = windows_in_tasks(rows, part, spread, windows, same_label, best)
            parts.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).checkpoint())
            filled = {(row["number"], row["window"]): row["count"]
                      for row in parts[-1].groupBy("number", "window").count().collect()}
            for i, searched in windows.items():
                for w, low, _ in searched:
                    state = still_open[i, w]
                    state[0], state[2] = low, state[2] - filled.get((numbers[i], w), 0)
                    if state[2] <= 0 or low <= state[1]:
                        del still_open[i, w]
            expected *= MORE
    if not parts:
        return rows.limit(0).select(F.lit(0).cast("long").alias("number"), F.lit(0).alias("window"), F.lit(0).alias("rank"),
                                    "key", F.lit(0).cast("long").alias("score"))
    return union_all(parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score`` for the rows that the condition ``anchors`` chooses.

    A score is the inner product of two vectors of whole numbers, ``scale`` times
    the components, rounded down. The positives of an anchor are the other rows of
    its label with the highest scores. The negatives of a positive are the rows of
    other labels with the highest scores from ``lowest`` to ``highest`` percent of
    the positive's. Equal scores rank by key, and fewer rows give fewer results.

    Rows with a null key, label or vector, or a component that is null or not
    finite, take no part. Short vectors count as ending in zeros. Keys are meant to
    be unique: an anchor that is repeated is taken once, other repeated rows count
    each.
    """
    rows = whole_vectors(vectors, key, label, vector, scale)
    spread = spread_of(rows)
    everything = F.array(F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high")))
    chosen = numbered(whole_vectors(vectors.where(anchors), key, label, vector, scale)
                      .dropDuplicates(["key"]).withColumn("windows", everything))
    near = fill_windows(rows, chosen, spread, True, positives).select(
        "number", F.col("rank").alias("place"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # Whole numbers n with lowest * p <= 100 * n <= highest * p.
    low = F.ceil(F.col("positive_score") * lowest / F.lit(100).cast("decimal(3,0)")).cast("long")
    high = F.floor(F.col("positive_score") * highest / F.lit(100).cast("decimal(3,0)")).cast("long")
    ranges = near.groupBy("number").agg(F.array_sort(F.collect_list(F.struct(
        "place", low.alias("low"), high.alias("high")))).alias("windows"))
    found = fill_windows(rows, chosen.drop("windows").join(ranges, "number"), spread, False, negatives)
    return (found.join(near, (found["number"] == near["number"]) & (found["window"] + 1 == near["place"]))
            .join(chosen.select(F.col("number").alias("anchor"), F.col("key").alias("anchor_id")), near["number"] == F.col("anchor"))
            .select("anchor_id", "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
