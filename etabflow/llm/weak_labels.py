"""Classify text quality without labels.

Simple labellers look for one fault or merit each and vote or keep silent. They
overlap, and none is always right. Expectation-maximisation estimates how often
each one is, from how they agree over all documents; this gives every document
a probability of being good. Those probabilities train a linear scorer on
hashed character n-grams and measures, which also judges documents on which
the labellers are silent or split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etabflow.llm import quality_rules
from etabflow.llm.ngrams import bag, mean_weights
from etabflow.llm.rows import settled
from etabflow.llm.words import blocks

#: What each labeller calls bad; it is silent otherwise.
FAULTS = {
    "symbols": "n_symbols > 0.03 * word_chars",
    "repeats": "n_repeat_words > 0.3 * n_words",
    "lines": "n_dup_lines >= 5 and n_dup_lines > 0.02 * n_words",
    "capitals": "n_capitals > 0.3 * word_chars",
    "long_words": "word_chars > 12 * n_words",
}
#: What two more labellers call good: one looks at words, one at layout.
MERITS = {
    "plain_words": "n_symbols < 0.01 * word_chars and n_capitals < 0.25 * word_chars",
    "fresh_lines": "n_repeat_words <= 0.2 * n_words and n_dup_lines < 3",
}
#: What the scorer sees beside the n-grams.
MEASURES = [
    "n_symbols / greatest(word_chars, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "n_dup_lines / greatest(n_words, 1)",
    "word_chars / greatest(n_words, 1)",
    "n_capitals / greatest(word_chars, 1)",
]
LENGTHS, BITS = (1, 2, 3), 14
#: Documents that the scorer learns from, at most.
TRAINING_ROWS = 3_000
EPOCHS, RATE = 300, 3.0


def _votes() -> Column:
    """Each labeller's vote: 1 good, 0 bad, -1 none."""
    faults = [F.when(F.expr(bad), 0).otherwise(-1) for bad in FAULTS.values()]
    return F.array(*faults, *[F.when(F.expr(good), 1).otherwise(-1) for good in MERITS.values()])


def posterior_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that documents with each vote pattern are good.

    ``votes`` has a row per pattern and ``counts`` its documents. Each labeller
    speaks up at one rate on good and at another on bad documents; how far the
    rates differ is its accuracy. Starts from the belief that a document with a
    fault is bad."""
    speaks = votes >= 0
    good = np.where((votes == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        belief = np.stack([1 - good, good]) * counts
        total = belief.sum(axis=1, keepdims=True)
        rates = (belief @ speaks + 0.5) / (total + 1)
        odds = np.log(total[:, 0] + 1) + speaks @ np.log(rates).T + ~speaks @ np.log(1 - rates).T
        good = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -50, 50)))
    return good


@dataclass
class HashedScorer:
    """Weights of hashed n-grams and of the measures, and the bias."""

    grams: np.ndarray
    measures: np.ndarray
    bias: float

    def scores(self, texts: list[str | None], measures: np.ndarray) -> np.ndarray:
        logits = self.bias + mean_weights(texts, self.grams, LENGTHS, BITS) + np.minimum(measures, 20) @ self.measures
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], measures: np.ndarray, good: np.ndarray) -> HashedScorer:
    """Logistic regression on soft labels (Adagrad on all rows at once)."""
    owner = np.repeat(np.arange(len(bags), dtype=np.int32), [len(b[0]) for b in bags])
    grams = np.concatenate([b[0] for b in bags]) if bags else np.zeros(0, int)
    shares = np.concatenate([b[1] for b in bags]) if bags else np.zeros(0)
    measures = np.minimum(measures, 20)
    weights, seen = [np.zeros(1 << BITS), np.zeros(measures.shape[1]), np.zeros(1)], [1e-10, 1e-10, 1e-10]
    for _ in range(EPOCHS if bags else 0):
        logits = np.bincount(owner, weights[0][grams] * shares, len(bags)) + measures @ weights[1] + weights[2]
        error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - good) / len(bags)
        steps = (np.bincount(grams, error[owner] * shares, 1 << BITS), error @ measures, error.sum(keepdims=True))
        for i, step in enumerate(steps):
            seen[i] = seen[i] + np.square(step)
            weights[i] = weights[i] - RATE * step / np.sqrt(seen[i])
    return HashedScorer(weights[0].astype(np.float32), weights[1], float(weights[2][0]))


def drawn(hashed: Column, rows: int) -> Column:
    """Whether the scorer learns from a document with this 64-bit hash; true for
    about TRAINING_ROWS of ``rows`` documents, however many there are."""
    share = min(1.0, TRAINING_ROWS / max(1, rows))
    return hashed <= F.lit(int(share * 2**64) - 2**63 - 1).cast("long")


def classify_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Score each document's quality from 0 to 1.

    One row per input row: ``doc_id``, ``label`` (the probability of being good
    by the labellers' votes), ``score`` (by the trained scorer) and ``kept``
    (a score of 0.5 or more). Vote patterns are counted over all documents;
    the scorer learns from TRAINING_ROWS of them, drawn by a hash of their id
    and content. The labellers are silent on null and empty texts. A very long text
    takes a few times its size in memory. Repeated rows score alike. An empty table
    gives an empty result.
    """

    def measured(rows: DataFrame) -> DataFrame:
        counts = quality_rules.text_counts(rows, keep=("doc_id", "text")).select("*", "row.*")
        counts = counts.withColumn("n_capitals", F.coalesce(F.regexp_count("text", F.lit("[A-Z]")), F.lit(0)))
        return counts.select("doc_id", "text", _votes().alias("votes"), F.array(*map(F.expr, MEASURES)).alias("measures"))

    rows = docs.select("doc_id", F.col(f"`{text}`").alias("text"))
    counted = measured(rows)
    patterns = settled(counted.groupBy("votes").agg(F.count(F.lit(1)).alias("n"))).collect()
    votes = np.array([p.votes for p in patterns], int).reshape(-1, len(FAULTS) + len(MERITS))
    good = posterior_labels(votes, np.array([p.n for p in patterns], float))
    labels = {tuple(v): float(g) for v, g in zip(votes.tolist(), good)}

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [bag(t, LENGTHS, BITS) for t in block["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "votes": block["votes"],
                    "measures": block["measures"],
                    "grams": pa.array([b[0].tobytes() for b in found], pa.binary()),
                    "shares": pa.array([b[1].tobytes() for b in found], pa.binary()),
                }
            )

    learnt = rows.where(drawn(F.xxhash64("doc_id", "text"), sum(p.n for p in patterns)))
    sample = measured(learnt).mapInArrow(bags, "votes array<int>, measures array<double>, grams binary, shares binary")
    sample = sample.limit(2 * TRAINING_ROWS).collect()
    scorer = docs.sparkSession.sparkContext.broadcast(
        fit(
            [(np.frombuffer(r.grams, np.int32), np.frombuffer(r.shares, np.float32)) for r in sample],
            np.array([r.measures for r in sample], float).reshape(-1, len(MEASURES)),
            np.array([labels[tuple(r.votes)] for r in sample], float),
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            measures = np.array(block["measures"].to_pylist(), float).reshape(-1, len(MEASURES))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "label": pa.array([labels.get(tuple(v), 0.5) for v in block["votes"].to_pylist()], pa.float64()),
                    "score": scorer.value.scores(block["text"].to_pylist(), measures),
                }
            )

    return counted.mapInArrow(run, "doc_id long, label double, score double").withColumn("kept", F.col("score") >= 0.5)
