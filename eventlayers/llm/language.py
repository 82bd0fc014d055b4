"""Language identification from character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. A multinomial logistic
regression is trained on them with the follow-the-regularised-leader (FTRL)
rule and elastic-net penalties, which leaves most weights at zero. A temperature fitted on rows kept
back from training makes its probabilities honest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlayers.llm.texts import text_column
from eventlayers.sources.tables import read_table, spread

UNKNOWN = "und"
BITS = 16
LONGEST = 3
# Rows that the classifier is fitted on, for each language at most. The inverse
# document frequencies come from all rows to learn from.
ROWS_PER_LANGUAGE = 1500
CALIBRATION_SHARE = 5
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.0005, 0.0001


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of a lower-cased text and their counts. Runs of
    characters other than letters count as one space."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    letters = np.where((chars > 127) | ((chars >= 97) & (chars <= 122)), chars, 32).astype(np.uint64)
    kept = np.ones(len(letters), dtype=bool)
    kept[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    letters = letters[kept]
    counts = np.zeros(1 << BITS, dtype=np.int64)
    grams = np.zeros(len(letters), dtype=np.uint64)
    for n in range(min(LONGEST, len(letters))):
        grams = grams[:len(letters) - n] * np.uint64(0x9E3779B97F4A7C15) + letters[n:] + np.uint64(n + 1)
        counts += np.bincount(((grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)).astype(np.int64),
                              minlength=1 << BITS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def readable(text: str | None) -> bool:
    """Whether a text has a letter."""
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier; small enough to travel with a task."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[found]
        return values / max(np.sqrt(values @ values), 1e-12)

    def probabilities(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax((self.vector(found, counts) @ self.weights[found] + self.bias) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` for a text
        without letters, or if there was nothing to learn from."""
        if not readable(text) or not self.labels:
            return UNKNOWN, 0.0
        chances = self.probabilities(*ngram_counts(text))
        best = int(np.argmax(chances))
        return self.labels[best], float(min(1.0, chances[best]))


def softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by FTRL-proximal steps over sparse rows (features,
    values, class). A weight stays zero until its gradients outweigh ``L1``."""
    size = 1 << BITS
    z, n = np.zeros((size + 1, classes)), np.zeros((size + 1, classes))

    def weights_of(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            found, values, label = rows[i]
            at, x = np.append(found, size), np.append(values, 1.0)[:, None]
            own = weights_of(z[at], n[at])
            error = softmax((x * own).sum(axis=0))
            error[label] -= 1
            gradient = x * error
            rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * own
            n[at] += gradient ** 2
    weights = weights_of(z, n)
    return weights[:size], weights[size]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that gives the kept-back labels the highest likelihood.
    A little of each label is spread over the others, as if one more row had
    been misjudged; else a faultless set would ask for certainty."""
    if not len(labels) or scores.shape[1] < 2:
        return 1.0
    doubt = 1 / (len(labels) + 2)
    wanted = np.full(scores.shape, doubt / (scores.shape[1] - 1))
    wanted[np.arange(len(labels)), labels] = 1 - doubt

    def loss(temperature: float) -> float:
        return -float((wanted * np.log(np.maximum(softmax(scores / temperature), 1e-300))).sum())

    return float(min(np.geomspace(0.01, 100, 161), key=loss))


def inverse_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Smoothed inverse document frequency of each hashed n-gram over ``docs``."""
    def count(batches):
        seen, rows = np.zeros(1 << BITS, dtype=np.int64), 0
        for batch in batches:
            for value in batch[text]:
                if value:
                    seen[ngram_counts(value)[0]] += 1
                    rows += 1
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"gram": np.append(found, -1), "documents": np.append(seen[found], rows)})

    counted = docs.select(text).mapInPandas(count, "gram long, documents long")
    totals = dict(counted.groupBy("gram").agg(F.sum("documents")).collect())
    frequency = np.zeros(1 << BITS)
    for gram, documents in totals.items():
        if gram >= 0:
            frequency[gram] = documents
    return np.log((1 + (totals.get(-1) or 0)) / (1 + frequency)) + 1


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model learnt from the texts and labels of ``docs``.

    Rows without text or label are left out. N-gram frequencies are counted over
    all rows; the regression is fitted on about ``ROWS_PER_LANGUAGE`` rows of
    each language, chosen by a hash of their key.
    """
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    labels = sorted(sizes)
    if not labels:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0)
    share = F.lit(0.0)
    for label in labels:
        share = F.when(F.col("lang") == label, ROWS_PER_LANGUAGE / sizes[label]).otherwise(share)
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 30))
    features = text_column(lambda t: b"".join(part.astype("<i4").tobytes() for part in ngram_counts(t)), "binary")
    sample = (known.where(place < share * (1 << 30)).limit(2 * ROWS_PER_LANGUAGE * len(labels))
              .select("lang", place.alias("place"), features(F.col("text")).alias("features")).collect())
    idf = inverse_frequencies(known, "text")
    draft = LanguageModel(labels, idf, np.zeros((0, 0)), np.zeros(0), 1.0)
    learnt, kept_back = [], []
    for row in sorted(sample, key=lambda r: (r["place"], r["lang"], r["features"])):
        found, counts = np.frombuffer(row["features"], dtype="<i4").reshape(2, -1)
        rows = kept_back if row["place"] % CALIBRATION_SHARE == 0 else learnt
        rows.append((found, draft.vector(found, counts), labels.index(row["lang"])))
    weights, bias = train_ftrl(learnt, len(labels))
    scores = np.array([values @ weights[found] + bias for found, values, _ in kept_back])
    temperature = fit_temperature(scores, np.array([label for *_, label in kept_back], dtype=int))
    return LanguageModel(labels, idf.astype(np.float32), weights.astype(np.float32), bias, temperature)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def answer(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return (docs.withColumn("_answer", answer(F.col(text))).withColumn("lang_pred", F.col("_answer.lang"))
            .withColumn("score", F.col("_answer.score")).drop("_answer"))


def held_out(key: Column) -> Column:
    """A quarter of the keys, never learnt from."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2, F.lit(False))


def in_known_language(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """``docs`` without the rows whose text has no letters or no language with a
    probability of at least ``least``. All columns stay as they are."""
    model = train(docs.where(~held_out(F.col("doc_id"))))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def clear(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.predict(t)[1] >= least for t in texts], dtype=bool)

    return docs.where(clear("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    model = train(docs.where(~held_out(F.col("doc_id"))))
    answers = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return predict(answers, model).drop("text")
