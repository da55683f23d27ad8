"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and each pair of terms in a
document adds the product of its vectors. So a pair, such as an insult and the
mention of a group, can count for more than the two words alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.llm.frames import fresh, with_results

BUCKETS = 1 << 18
FACTORS = 4
# The model is fitted on at most this many labelled documents.
SAMPLE = 12_000
# Terms take part if the share of toxic documents among those that hold them is
# this many standard deviations from the usual share, up or down.
LEAST_DEVIATION = 4.5
# So do those of pairs whose share is this far from what both terms alone
# suggest. Pairs are tried among the most frequent terms; there are more of them
# to be misled by, hence the wider margin.
PAIR_TERMS = 1_500
LEAST_PAIR_DEVIATION = 12.0
EPOCHS = 12
BATCH = 128
RATE = 0.1
REMEMBERED_WORDS = 400_000
EDGES = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))


class TermBuckets(dict):
    """Word to the bucket of its term: lower case, without punctuation around it."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        # Bucket 0 is the one that every document has.
        bucket = self[word] = zlib.crc32(word.strip(EDGES).lower().encode()) % (BUCKETS - 1) + 1
        return bucket


def document_terms(text: str | None, buckets: TermBuckets) -> np.ndarray:
    """The distinct buckets of a whole text, and bucket 0 also for an empty or null one."""
    return np.array([0, *set(map(buckets.__getitem__, set((text or "").split())))], "i4")


@dataclass
class FactorizationMachine:
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Probability between 0 and 1 that a document with these terms is toxic."""
        vectors = self.factors[terms]
        pairs = 0.5 * (vectors.sum(0) ** 2 - (vectors ** 2).sum(0)).sum()
        return float(_probability(self.weights[terms].sum() + pairs))


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def paired_terms(documents: list[np.ndarray], labels: np.ndarray, held: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """The frequent terms that say more about the label together with another than both do alone."""
    frequent = np.argsort(-held[1:], kind="stable")[:PAIR_TERMS] + 1
    place = np.full(BUCKETS, -1)
    place[frequent] = np.arange(len(frequent))
    present = np.zeros((len(documents), len(frequent)), "f4")
    for row, terms in zip(present, documents):
        found = place[terms]
        row[found[found >= 0]] = 1
    both = present.T @ present
    toxic_both = present.T @ (present * labels[:, None].astype("f4"))
    alone = toxic[frequent] / np.maximum(held[frequent], 1) - share
    expected = np.clip(share + alone[:, None] + alone, 0, 1)
    spread = np.maximum(expected * (1 - expected), share * (1 - share))
    telling = np.abs(toxic_both - both * expected) >= LEAST_PAIR_DEVIATION * np.sqrt(np.maximum(both, 1) * spread)
    np.fill_diagonal(telling, False)
    return frequent[telling.any(1)]


def fit_factorization_machine(documents: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> FactorizationMachine:
    """Fit by adaptive gradient steps on small batches; the same input gives the same model.

    Terms that say nothing about the label, alone or in a pair, keep zero weight and factors, else
    the many rare words would be learned by heart. Without rows of both classes
    the model is constant.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(BUCKETS, "f4")
    factors = np.zeros((BUCKETS, FACTORS), "f4")
    share = (labels.sum() + 0.5) / (len(labels) + 2)
    held, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for terms, label in zip(documents, labels):
        held[terms] += 1
        toxic[terms] += label
    known = np.abs(toxic - held * share) >= LEAST_DEVIATION * np.sqrt(np.maximum(held, 1) * share * (1 - share))
    known[paired_terms(documents, labels, held, toxic, share)] = True
    known[0] = True
    documents = [terms[known[terms]] for terms in documents]
    factors[known] = rng.normal(0, 0.01, (known.sum(), FACTORS))
    factors[0] = 0
    weights[0] = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        return FactorizationMachine(weights, np.zeros_like(factors))
    weight_steps, factor_steps = np.full(BUCKETS, 1e-2, "f4"), np.full((BUCKETS, FACTORS), 1e-2, "f4")
    for _ in range(EPOCHS):
        order = rng.permutation(len(documents))
        for start in range(0, len(order), BATCH):
            batch = [documents[i] for i in order[start:start + BATCH]]
            terms = np.concatenate(batch)
            sizes = np.array([len(d) for d in batch])
            first = np.cumsum(sizes) - sizes
            vectors = factors[terms]
            sums = np.add.reduceat(vectors, first)
            pairs = 0.5 * (sums ** 2 - np.add.reduceat(vectors ** 2, first)).sum(1)
            error = _probability(np.add.reduceat(weights[terms], first) + pairs) - labels[order[start:start + BATCH]]
            own = np.repeat(error, sizes)
            touched, place = np.unique(terms, return_inverse=True)
            slope = np.bincount(place, own) + 1e-3 * weights[touched]
            weight_steps[touched] += slope ** 2
            weights[touched] -= RATE * slope / np.sqrt(weight_steps[touched])
            pull = own[:, None] * (np.repeat(sums, sizes, 0) - vectors)
            slopes = np.stack([np.bincount(place, pull[:, k]) for k in range(FACTORS)], 1) + 1e-3 * factors[touched]
            factor_steps[touched] += slopes ** 2
            factors[touched] -= RATE * 0.3 * slopes / np.sqrt(factor_steps[touched])
    return FactorizationMachine(weights, factors)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buckets = TermBuckets()
    for batch in batches:
        terms = [document_terms(text.as_py(), buckets) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.int32())), batch.column(1)], ["terms", "label"])


def held_out(doc_id: str = "doc_id"):
    """Whether a document is left out of fitting: every fifth by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on labelled documents that are not held out, at most ``sample`` of them.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; rows with another value
    or no id are left out). The sample is the same in every run.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).where(~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
            .mapInArrow(_terms, "terms array<int>, label int").toPandas())
    rows = rows.assign(key=[zlib.crc32(np.sort(t).tobytes()) for t in rows["terms"]]).sort_values(["key", "label"])
    return fit_factorization_machine([np.asarray(t) for t in rows["terms"]], rows["label"].to_numpy("f8"))


def _scorer(docs: DataFrame, model: FactorizationMachine):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = TermBuckets()
        for texts in batches:
            yield pd.Series([shared.value.score(document_terms(text, buckets)) for text in texts], dtype="f8")

    return score("text")


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """All rows of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Only the text counts. Null and empty texts get the score of a document
    without words. Input columns named like a result column are replaced.
    """
    score, predicted = fresh(docs, "score", "predicted")
    marked = docs.withColumn(score, _scorer(docs, model))
    marked = marked.withColumn(predicted, (F.col(score) >= 0.5).cast("int"))
    return with_results(marked, docs, {score: "score", predicted: "predicted"})


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The documents that the model doesn't call toxic, with the columns of ``docs``."""
    return docs.where(_scorer(docs, model) < 0.5)
