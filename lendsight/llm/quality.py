"""Text quality without labels: weak heuristics agree on one, a linear model learns it.

Several simple labellers vote on every document or abstain. Expectation
maximisation finds from their agreement how accurate each one is, and so how
likely each pattern of votes means a good text. These likelihoods then train a
linear scorer on hashed word shapes, which also judges texts on which the
labellers are silent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.llm.frames import fresh, with_results

ABSTAIN, BAD, GOOD = 0, 1, 2
LABELLERS = ("repeated words", "capitals", "plain words", "sentences", "repeated lines", "vocabulary")
# The scorer is fitted on at most this many documents.
SAMPLE = 6_000
BUCKETS = 1024
# A text is kept unless it is this unlikely to be good.
LEAST_SCORE = 0.2
REMEMBERED_WORDS = 400_000


def votes(text: str | None) -> list[int]:
    """One vote per labeller; all abstain on a null or blank text."""
    words = (text or "").split()
    if not words:
        return [ABSTAIN] * len(LABELLERS)
    n = len(words)
    repeated = sum(map(eq, words, words[1:])) / n
    capitals = sum(map(str.isupper, words)) / n
    plain = sum(map(str.isalnum, words)) / n
    stops = sum(word[-1] in ".!?" and word[-2:-1].isalnum() for word in words) / n
    lines = text.splitlines()
    distinct_lines = len(set(lines)) / len(lines)
    # Longer texts repeat more words anyway, so each stretch is judged alone.
    stretches = [words[i:i + 200] for i in range(0, n, 200)]
    distinct_words = sum(len(set(s)) for s in stretches) / n
    return [
        _pick(repeated > 0.15, repeated < 0.05),
        _pick(capitals > 0.2, capitals < 0.1),
        _pick(plain < 0.7, plain > 0.75),
        _pick(stops < 0.02 or stops > 0.4, 0.04 < stops < 0.25),
        _pick(distinct_lines < 0.7, distinct_lines > 0.9 and len(lines) > 1),
        _pick(distinct_words < 0.45, distinct_words > 0.6) if n >= 30 else ABSTAIN,
    ]


def _pick(bad: bool, good: bool) -> int:
    return BAD if bad else GOOD if good else ABSTAIN


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        patterns = ["".join(map(str, votes(text.as_py()))) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.string())], ["pattern"])


def label_patterns(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of a good text for each pattern of votes.

    Works on how often each pattern occurs. It starts from the majority of the
    votes, then in turn estimates how each labeller votes on good and on bad
    texts and what each pattern therefore means.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    cast = np.array([[int(vote) for vote in pattern] for pattern in patterns])
    weight = np.array([counts[pattern] for pattern in patterns], "f8")
    good = ((cast == GOOD).sum(1) + 1) / ((cast != ABSTAIN).sum(1) + 2)
    for _ in range(rounds):
        log = []
        for belief in (1 - good, good):
            of_class = weight * belief
            total = of_class.sum() + 1
            ratio = np.log(total)
            for labeller in range(cast.shape[1]):
                habit = np.bincount(cast[:, labeller], of_class, 3) + 0.5
                ratio = ratio + np.log(habit / habit.sum())[cast[:, labeller]]
            log.append(ratio)
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
    return dict(zip(patterns, good.tolist()))


class ShapeBuckets(dict):
    """Word to the bucket of its shape: its case and its last two characters."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        case = "upper" if word.isupper() else "title" if word.istitle() else "other"
        bucket = self[word] = zlib.crc32(f"{case} {word[-2:].lower()}".encode()) % (BUCKETS - 1) + 1
        return bucket


def text_shape(text: str | None, buckets: ShapeBuckets) -> np.ndarray:
    """Roots of the shares that word shapes have; bucket 0 has that of words repeated at once."""
    words = (text or "").split()
    if not words:
        return np.zeros(BUCKETS, "f4")
    shares = np.bincount(np.fromiter(map(buckets.__getitem__, words), "i8", len(words)), minlength=BUCKETS)
    shares[0] = sum(map(eq, words, words[1:]))
    return np.sqrt(shares / len(words)).astype("f4")


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buckets = ShapeBuckets()
    for batch in batches:
        texts = batch.column(0).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(["".join(map(str, votes(t))) for t in texts], pa.string()),
             pa.array([text_shape(t, buckets).tobytes() for t in texts], pa.binary())], ["pattern", "shape"])


@dataclass
class QualityModel:
    weights: np.ndarray
    offset: float
    patterns: dict[str, float]  # what each pattern of votes means

    def score(self, text: str | None, buckets: ShapeBuckets) -> float:
        """Probability between 0 and 1 that the text is good."""
        total = float(text_shape(text, buckets) @ self.weights) + self.offset
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_linear(shapes: np.ndarray, targets: np.ndarray, steps: int = 400, rate: float = 4.0) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by gradient steps with momentum."""
    weights, offset = np.zeros(shapes.shape[1], "f4"), 0.0
    targets = targets.astype("f4")
    speed, offset_speed = np.zeros_like(weights), 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(shapes @ weights + offset, -30, 30))) - targets
        speed = 0.9 * speed - rate * 0.1 * (error @ shapes / len(targets) + 1e-5 * weights)
        offset_speed = 0.9 * offset_speed - rate * 0.1 * error.mean()
        weights, offset = (weights + speed).astype("f4"), offset + float(offset_speed)
    return weights, offset


def fit_quality(docs: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Votes are counted over all documents; the scorer sees at most ``sample`` of them."""
    counted = docs.select("text").mapInArrow(_patterns, "pattern string").groupBy("pattern").count()
    patterns = label_patterns({r["pattern"]: r["count"] for r in counted.collect()})  # at most 3 ** labellers rows
    chosen, = fresh(docs, "chosen_id")
    ids = (docs.select(F.col("doc_id").alias(chosen)).where(F.col(chosen).isNotNull())
           .orderBy(F.xxhash64(chosen), chosen).limit(sample))
    rows = (docs.join(F.broadcast(ids), F.col("doc_id") == F.col(chosen), "left_semi").select("text")
            .mapInArrow(_sample_rows, "pattern string, shape binary").toPandas().sort_values(["pattern", "shape"]))
    if rows.empty:
        return QualityModel(np.zeros(BUCKETS, "f4"), 0.0, patterns)
    shapes = np.frombuffer(b"".join(rows["shape"]), "f4").reshape(len(rows), BUCKETS)
    weights, offset = fit_linear(shapes, rows["pattern"].map(patterns).to_numpy())
    return QualityModel(weights, offset, patterns)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows of ``docs`` with ``score`` (0 to 1, higher is better) and ``kept`` (from ``LEAST_SCORE`` on).

    Null and blank texts get the score of a text without any shape. Input
    columns named like a result column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score, kept = fresh(docs, "score", "kept")

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = ShapeBuckets()
        for texts in batches:
            yield pd.Series([shared.value.score(text, buckets) for text in texts], dtype="f8")

    marked = docs.withColumn(score, scored("text")).withColumn(kept, F.col(score) >= LEAST_SCORE)
    return with_results(marked, docs, {score: "score", kept: "kept"})
