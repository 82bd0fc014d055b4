import pytest
from pyspark.sql import functions as F

from eventlayers.llm import fingerprints as fp


@pytest.fixture
def prints(docs):
    def build(*texts):
        rows = fp.with_fingerprint(docs(*texts), "text", "print").collect()
        return [r.print for r in sorted(rows, key=lambda r: r.doc_id)]
    return build


def alike(spark, a, b):
    frame = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    return frame.select(fp.likeness("a", "b"), fp.likeness(F.col("b"), F.col("a"))).first()


def test_likeness_follows_edits(spark, prints):
    words = [f"w{i * i % 977}" for i in range(900)]
    texts = [" ".join(words), " ".join(words[:890] + ["new"] * 10), " ".join(words[:450] + words[:450]),
             " ".join(words[450:] + words[:450]), " ".join(f"v{i}" for i in range(900)), " ".join(words)]
    found = prints(*texts)
    same, few, half, moved, other = (alike(spark, found[0], found[i])[0] for i in (5, 1, 2, 3, 4))
    assert same == 1 and few > 0.85 and other == 0
    assert 0.1 < half < few and moved < few
    assert all(len(p) <= fp.SLOTS and p == sorted(p) for p in found)


@pytest.mark.parametrize("size", [20, 50, 100, 400])
def test_moved_halves_lower_the_likeness_at_every_length(spark, docs, size):
    texts = [[f"t{t}w{i}" for i in range(size)] for t in range(40)]
    rows = spark.createDataFrame([(" ".join(w), " ".join(w[size // 2:] + w[:size // 2])) for w in texts],
                                 "text string, moved string")
    rows = fp.with_fingerprint(fp.with_fingerprint(rows, "text", "a"), "moved", "b")
    found = rows.agg(F.avg(fp.likeness("a", "b"))).first()[0]
    # Two runs change on each side. Two random ones must be among the others, and from the same half.
    both = (size - 2) * (size - 3) / ((size + 2) * (size + 1))
    same_half = (size / 2 - 2) / (size - 3)
    assert abs(found - both * same_half) < 0.06


def test_order_counts_beyond_the_last_place(prints, spark, monkeypatch):
    words = [f"w{i}" for i in range(1500)]
    texts = [" ".join(words), " ".join(words[750:] + words[:750]), " ".join(words)]
    fine = prints(*texts)
    monkeypatch.setattr(fp, "PLACE_BITS", 9)
    monkeypatch.setattr(fp, "_PLACE", (1 << 9) - 1)
    coarse = prints(*texts)
    assert coarse[0] == coarse[2]
    assert abs(alike(spark, *coarse[:2])[0] - alike(spark, *fine[:2])[0]) < 0.2


def test_repeats_are_numbered(spark, prints):
    once, more, most = prints("a b " * 3, "a b " * 30, "a b " * 3000)
    assert len(once) == len(more) == len(most) == fp.SLOTS
    # More numbered runs give more different tuples.
    tuples = [len({p % (1 << 58) for p in found}) for found in (once, more, most)]
    assert tuples[0] < tuples[1] <= tuples[2] == fp.SLOTS
    assert alike(spark, once, more)[0] < 1


def test_odd_texts(spark, prints, odd_texts):
    found = prints(*odd_texts)
    assert found[:4] == [[]] * 4 and all(found[4:]) and found[-1] == found[-2]
    assert alike(spark, [], []) == (1.0, 1.0) and alike(spark, found[4], []) == (0.0, 0.0)
