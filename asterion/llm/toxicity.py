"""Score texts for toxicity with averaged subword vectors and a linear softmax.

A text is the mean of the vectors of its distinct character n-grams (a line repeated a
thousand times weighs no more than once), so a misspelling that
was never seen still shares most of its vectors with the word it hides. Vectors and
softmax are trained together in numpy, on a bounded sample of labelled documents.

After training, a text's score depends on one number per n-gram only: its vector times
the difference of the two softmax columns. The workers receive this table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 18
THRESHOLD = 0.3
#: At most so many labelled documents of each class are learned from: clean, toxic.
SAMPLE = (3000, 1500)
DECAY = 1e-6
#: Bytes of a text that are looked at in one go.
CHUNK = 1 << 20

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def subwords(text: str) -> np.ndarray:
    """Buckets of the distinct n-grams inside words and their bounds; other signs than letters part words."""
    letters = _LETTER[np.frombuffer(f" {text.lower()} ".encode(errors="replace"), np.uint8)]
    overlap = max(LENGTHS) - 1
    seen = np.zeros(BUCKETS, bool)
    for at in range(0, max(1, len(letters) - overlap), CHUNK):
        part = letters[at : at + CHUNK + overlap].astype(np.uint32)
        spaces = np.concatenate([[0], np.cumsum(part == 32)])
        for n in LENGTHS:
            size = min(CHUNK, len(part) - n + 1)
            if size <= 0:
                continue
            value = np.full(size, n, np.uint32)
            for k in range(n):
                value = value * np.uint32(16777619) ^ part[k : k + size]
            value ^= value >> np.uint32(15)
            value *= np.uint32(2246822519)
            inside = spaces[n - 1 : n - 1 + size] == spaces[1 : 1 + size]
            seen[(value >> np.uint32(14))[inside]] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class Model:
    """Weight of each n-gram for the toxic class, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability that a text is toxic; a text without words gets that of the bias alone."""
        found = subwords(text)
        total = float(self.weights[found].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(1, len(found)), -50, 50))))


def train(texts: list[str], labels: np.ndarray, dim: int = 4, steps: int = 740, batch: int = 64, rate: float = 0.5, seed: int = 0) -> Model:
    """Fit n-gram vectors and the softmax together with Adam on mini-batches."""
    rng = np.random.default_rng(seed)
    # Texts without words count as clean, which keeps the bias from deciding alone.
    texts = [*texts, *[""] * (len(texts) // 20)]
    labels = np.concatenate([labels, np.zeros(len(texts) - len(labels), int)])
    bags = [subwords(text) for text in texts]
    vectors = rng.normal(0, 0.1, (dim, BUCKETS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (dim, 2))
    bias = np.log(np.bincount(labels, minlength=2) + 1.0)
    bias -= bias.mean()
    params = [vectors, softmax, bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, epochs = 0, -(-steps * batch // len(bags))
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            size = np.array([len(bags[i]) for i in chosen])
            doc = np.repeat(np.arange(len(chosen)), size)
            bucket = np.concatenate([bags[i] for i in chosen])
            share = (1 / np.maximum(size, 1)).astype(np.float32)[doc]
            mean = np.stack([np.bincount(doc, v[bucket] * share, len(chosen)) for v in vectors], 1)
            logits = mean @ softmax + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(chosen)), labels[chosen]] -= 1
            p /= len(chosen)
            back = p @ softmax.T
            grads = [
                np.stack([np.bincount(bucket, back[doc, d] * share, BUCKETS) for d in range(dim)]).astype(np.float32) + np.float32(DECAY) * vectors,
                mean.T @ p,
                p.sum(0),
            ]
            step += 1
            pace = rate * (1 - epoch / epochs)
            for value, grad, m, v, scale in zip(params, grads, first, second, (1, 0.1, 0.1), strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                value -= pace * scale * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
    difference = softmax[:, 1] - softmax[:, 0]
    return Model((difference @ vectors).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: tuple[int, int] = SAMPLE) -> Model:
    """Train on at most ``sample`` labelled documents of the clean and the toxic class, none of them held out."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col("toxic")).where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    by_chance = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(by_chance, "doc_id").limit(most) for c, most in enumerate(sample)]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    if not len(rows):
        return Model(np.zeros(BUCKETS, np.float32), 0.0)
    return train([t or "" for t in rows["text"].to_pylist()], rows["toxic"].to_numpy().astype(int))


def score_toxicity(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Whole texts are scored and nothing else is looked at. Null and empty texts get the
    score of a text without words. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = pa.array([model.score(text.as_py() or "") for text in batch[1]], pa.float64())
            yield pa.record_batch([batch[0], scores], names=["doc_id", "score"])

    scored = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model fitted on ``labels`` doesn't reject."""
    model = fit(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            clean = [model.score(text.as_py() or "") < THRESHOLD for text in batch[text_at]]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
