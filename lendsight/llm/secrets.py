"""Secret scans: known patterns, and random strings told apart by character statistics.

Two Markov models give the probability of a string's characters, each after the
one before it: one for random strings such as keys, one for ordinary
identifiers. A long string that the first explains much better counts as a
secret even where no pattern knows it.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.llm.frames import fresh, with_results

KINDS = ("assign", "access", "hex", "random")
# A value after a name that suggests a secret; only values of 12 characters or more count.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
LEAST_VALUE = 12
# The other patterns match within a word of at least LEAST_WORD characters.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_WORD = 16
STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# The models see small letters only, so names in any style look like their words.
SEPARATORS = "+/_=-"
SYMBOLS = string.ascii_lowercase + string.digits + SEPARATORS
CODES = np.full(128, -1, "i8")
CODES[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
# They are fitted on the strings of at most this many documents, shorter ones too.
SAMPLE = 5_000
SAMPLE_STRING = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
# Natural log of the least likelihood ratio for a secret.
LEAST_RATIO = 12.0

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans of the known patterns, and where long strings lie that could be secrets."""
    spans, strings = [], []
    if "=" in text or ":" in text:
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    at = 0
    for word in text.split():
        if len(word) >= LEAST_WORD:
            at = text.index(word, at)
            spans += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(word)]
            spans += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(word)]
            strings += [(at + m.start(), at + m.end()) for m in STRING.finditer(word)]
            at += len(word)
    return spans, strings


def _overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(start < other_end and other_start < end for other_start, _, other_end in spans)


def _codes(text: str) -> np.ndarray:
    return CODES[np.frombuffer(text.lower().encode("ascii"), "u1")]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character pairs in strings: of those in known secrets and of all others."""
    n = len(SYMBOLS)
    pairs = np.zeros((2, n * n), "i8")
    for batch in batches:
        for text in batch.column(0).to_pylist():
            spans, _ = pattern_spans(text or "")
            for match in SAMPLE_STRING.finditer(text or ""):
                codes = _codes(match[0])
                np.add.at(pairs[int(_overlaps(*match.span(), spans))], codes[:-1] * n + codes[1:], 1)
    secret, pair = np.nonzero(pairs)
    yield pa.RecordBatch.from_arrays([pa.array(secret), pa.array(pair), pa.array(pairs[secret, pair])],
                                     ["secret", "pair", "n"])


def fit_string_models(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of each character after each other one.

    The labelled samples are the strings of at most ``sample`` documents: those
    within known secrets are random, the rest ordinary. Where the sample says
    little, any character may follow any other in a random string, and in an
    ordinary one characters keep their overall shares.
    """
    chosen, = fresh(docs, "chosen_id")
    ids = (docs.select(F.col("doc_id").alias(chosen)).where(F.col(chosen).isNotNull())
           .orderBy(F.xxhash64(chosen), chosen).limit(sample))
    texts = docs.join(F.broadcast(ids), F.col("doc_id") == F.col(chosen), "left_semi").select("text")
    counts = (texts.mapInArrow(_count_pairs, "secret long, pair long, n long")
              .groupBy("secret", "pair").agg(F.sum("n").alias("n")))  # at most two rows per pair of symbols
    n = len(SYMBOLS)
    pairs = np.zeros((2, n * n))
    for row in counts.collect():
        pairs[row["secret"], row["pair"]] = row["n"]
    ordinary, random = pairs.reshape(2, n, n)
    overall = (ordinary.sum(0) + 1) / (ordinary.sum() + n)
    ordinary = (ordinary + 10 * overall) / (ordinary.sum(1, keepdims=True) + 10)
    random = (random / np.maximum(random.sum(1, keepdims=True), 1) + 1 / n) / (1 + (random.sum(1, keepdims=True) > 0))
    ratios = np.log(random) - np.log(ordinary)
    # How often names are joined by separators differs by project, not by secrecy.
    ratios[-len(SEPARATORS):] = ratios[:, -len(SEPARATORS):] = 0
    return ratios


def find_secrets(text: str | None, ratios: np.ndarray) -> list[Span]:
    """All spans in a whole text, by start and then kind; none in a null text."""
    spans, strings = pattern_spans(text or "")
    known = list(spans)
    for start, end in strings:
        if not _overlaps(start, end, known):
            codes = _codes(text[start:end])
            if ratios[codes[:-1], codes[1:]].sum() >= LEAST_RATIO:
                spans.append((start, 3, end))
    return sorted(spans)


def spans_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined; positions count code points, the end is exclusive."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def mark_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """All rows of ``docs`` with the secrets of their whole texts.

    ``n_assign``, ``n_access`` and ``n_hex`` count the matches of each pattern,
    ``base_sha256`` is a digest of these matches, ``n_random`` counts the strings
    that only the models found, and ``spans`` lists all. Null and empty texts
    have none. Input columns named like a result column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    found, = fresh(docs, "secrets_found")
    schema = "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"

    @F.pandas_udf(schema)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text, shared.value)
            base = spans_text([s for s in spans if s[1] < 3])
            rows.append([sum(s[1] == kind for s in spans) for kind in range(4)]
                        + [hashlib.sha256(base.encode()).hexdigest(), spans_text(spans)])
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    names = ["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"]
    return with_results(docs.withColumn(found, scan("text")), docs, {f"{found}.{name}": name for name in names})
