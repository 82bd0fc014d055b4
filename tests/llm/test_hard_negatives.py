import math
import random

import pytest
from pyspark.sql import functions as F

from eventlayers.llm import hard_negatives as hn


def plain(rows, anchors):
    """Ranks all rows for every anchor."""
    usable = [(key, label, [math.floor(x * 256) for x in vector]) for key, label, vector in rows
              if None not in (key, label, vector) and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for key, label, vector in usable:
        if key not in anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), k, own) for k, own, other in usable if k != key)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(k, s) for s, k, own in ranked if own != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            out += [(key, positive, i, k, -score, -s) for i, (k, s) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows, anchors):
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(3)
    return sorted(map(tuple, hn.hard_negatives(frame, F.col("vec_id").isin(*anchors)).collect()))


def vectors(rng, count, dimensions=24):
    """Made-up vectors: some random, some near copies of one another, under five labels."""
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(4)]
    out = []
    for i in range(count):
        centre = rng.choice(centres) if i % 3 else [0] * dimensions
        vector = [c + rng.gauss(0, 0.3 if i % 3 else 1) for c in centre]
        # Quarters are exact in both single and double precision.
        out.append((i, min(i % 7, 4), [round(x * 4) / 4 for x in vector]))
    return out


@pytest.mark.parametrize("slice_bytes", [1 << 22, 900])
def test_equals_ranking_everything(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(hn, "SLICE_BYTES", slice_bytes)
    rows = vectors(random.Random(5), 400)
    # Odd rows: nulls, components that are not finite, a short, an empty and a zero vector, a label of its own.
    rows += [(1000, None, [1.0] * 24), (1001, 1, None), (1002, 1, [None] * 24), (1003, 1, [math.nan] * 24),
             (1004, 1, [math.inf] * 24), (1005, 2, [1.0, 2.0]), (1006, 2, []), (1007, 3, [0.0] * 24), (1008, 9, [1.0] * 24),
             (None, 1, [1.0] * 24)]
    anchors = {0, 1, 2, 50, 51, 399, 1000, 1003, 1005, 1006, 1007, 1008}
    assert mined(spark, rows, anchors) == plain(rows, anchors)


def test_few_rows(spark):
    assert mined(spark, [], {0}) == []
    assert mined(spark, [(0, 1, [1.0])], {0}) == []
    assert mined(spark, [(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.5]), (3, 2, [1.0])], {0}) == [(0, 1, 1, 2, 65536, 32768)]


def test_large_components_stay_exact(spark):
    rows = [(i, i % 2, [float(2 ** 20 + i), 3.0 + i]) for i in range(40)]
    assert mined(spark, rows, {0, 7}) == plain(rows, {0, 7})
