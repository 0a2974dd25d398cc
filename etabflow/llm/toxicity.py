"""Score texts for toxicity with averaged subword embeddings.

A text is the bag of its words' character n-grams, word edges included. Their
embeddings are averaged and feed a linear softmax; both are trained together.
A misspelt word shares most n-grams with the word it hides, and so its
vectors. After training, the softmax folds into one number per n-gram, so
scoring a text is a table lookup and a mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow.llm.ngrams import bag, mean_weights
from etabflow.llm.rows import settled
from etabflow.llm.words import blocks

#: Lengths of n-grams in bytes, edges included.
LENGTHS = (3, 4, 5, 6)
#: n-grams are hashed into 2**BITS embeddings of DIMENSIONS numbers.
BITS, DIMENSIONS = 18, 8
#: Labelled texts that the model learns from, at most, of each class.
TRAINING_ROWS = {1: 2_500, 0: 5_000}
EPOCHS, BATCH, RATE = 40, 256, 2.0
#: Standard deviations by which an n-gram's frequency must differ between toxic
#: and other texts for its embedding to be trained.
LEAST_DEVIATIONS = 4

@dataclass
class SubwordModel:
    """What each n-gram adds to the log-odds of a toxic text, and their base."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        logits = self.bias + mean_weights(texts, self.weights, LENGTHS, BITS)
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def telling_ngrams(texts_with: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which n-grams are clearly more frequent in one class than in the other.

    ``texts_with`` counts the texts of each class that hold an n-gram, ``texts``
    all texts of each class. Other n-grams would only help to learn single
    texts by heart."""
    texts = np.maximum(texts, 1)[:, None]
    mean = texts_with.sum(axis=0) / texts.sum()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 0) * (1 / texts).sum()) + 1e-9
    return np.abs(texts_with[1] / texts[1] - texts_with[0] / texts[0]) > LEAST_DEVIATIONS * spread


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 1) -> SubwordModel:
    """Train embeddings and softmax together, in mini-batches. n-grams that no
    bag holds get no weight."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    softmax = draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.maximum(np.bincount(labels, minlength=2), 1) / max(1, len(labels))).astype(np.float32)
    held = np.zeros(1 << BITS, bool)
    for grams, _ in bags:
        held[grams] = True
    vectors[~held] = 0
    largest, seen_softmax, seen_bias = 0.0, np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)

    batches = []
    order = draw.permutation(len(bags))
    for at in range(0, len(bags), BATCH):
        rows = order[at : at + BATCH]
        grams = np.concatenate([bags[i][0] for i in rows])
        shares = np.concatenate([bags[i][1] for i in rows])
        owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(bags[i][0]) for i in rows])
        by_gram = np.argsort(grams, kind="stable").astype(np.int32)
        distinct, firsts = np.unique(grams[by_gram], return_index=True)
        batches.append((labels[rows], grams, shares[:, None], owner, by_gram, distinct, firsts))

    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in draw.permutation(len(batches)):
            wanted, grams, shares, owner, by_gram, distinct, firsts = batches[i]
            mean = np.stack([np.bincount(owner, vectors[grams, d] * shares[:, 0], len(wanted)) for d in range(DIMENSIONS)], axis=1)
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(wanted)), wanted] -= 1
            back = error @ softmax.T
            step = np.add.reduceat((back[owner] * shares)[by_gram], firsts)
            # One step size for all embeddings: what many texts agree on grows
            # fastest, and n-grams of single texts stay small.
            largest = max(largest * 0.9, float(np.abs(step).max()), 1e-12)
            vectors[distinct] -= rate * step / largest
            step = mean.T @ error / len(wanted)
            seen_softmax += np.square(step)
            softmax -= (rate * 0.1 * step / np.sqrt(seen_softmax)).astype(np.float32)
            step = error.mean(axis=0)
            seen_bias += np.square(step)
            bias -= (rate * 0.1 * step / np.sqrt(seen_bias)).astype(np.float32)
    toxic = softmax[:, 1] - softmax[:, 0]
    return SubwordModel((vectors @ toxic).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, text: str = "text") -> SubwordModel:
    """Train on labelled documents: ``labels`` has ``doc_id`` and ``toxic``
    (1 or 0; other values are left out).

    Of each class the model sees TRAINING_ROWS documents at most, drawn by a
    hash of their id; its base rate is that of all labels. Tasks count the n-grams of their whole texts; the driver
    gets those counts summed up, and then each text's telling n-grams only.
    Without labelled documents the model gives every text the same score.
    """
    labelled = labels.where(F.col("toxic").isin(0, 1)).groupBy("toxic").agg(F.count_distinct("doc_id").alias("texts")).collect()
    drawn_share = {0: 1.0, 1: 1.0} | {int(r.toxic): min(1.0, TRAINING_ROWS[int(r.toxic)] / max(1, r.texts)) for r in labelled}
    drawn = [
        labels.where(F.col("toxic") == label)
        .select("doc_id", "toxic")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        for label, rows in TRAINING_ROWS.items()
    ]
    drawn = drawn[0].unionByName(drawn[1]).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", F.col(f"`{text}`").alias("text"))
    sample = settled(texts.join(F.broadcast(drawn), "doc_id").select("toxic", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_with = np.zeros((2, 1 << BITS), np.int64)
        for block in blocks(batches):
            for label, part in zip(block["toxic"].to_pylist(), block["text"].to_pylist()):
                texts_with[label, bag(part, LENGTHS, BITS)[0]] += 1
        toxic, grams = np.nonzero(texts_with)
        yield pa.record_batch({"toxic": toxic.astype(np.int32), "gram": grams.astype(np.int32), "texts": texts_with[toxic, grams]})

    counts = sample.mapInArrow(count, "toxic int, gram int, texts long").groupBy("toxic", "gram").agg(F.sum("texts").alias("texts"))
    counts = counts.toArrow()
    texts_with = np.zeros((2, 1 << BITS))
    texts_with[counts["toxic"].to_numpy(), counts["gram"].to_numpy()] = counts["texts"].to_numpy()
    per_class = np.zeros(2)
    for row in sample.groupBy("toxic").count().collect():
        per_class[row.toxic] = row["count"]
    telling = telling_ngrams(texts_with, per_class)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [bag(t, LENGTHS, BITS) for t in block["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "toxic": block["toxic"],
                    "grams": pa.array([g[telling[g]].tobytes() for g, _ in found], pa.binary()),
                    "shares": pa.array([s[telling[g]].tobytes() for g, s in found], pa.binary()),
                }
            )

    # A repeated doc_id must not widen the sample beyond its bound.
    rows = sample.mapInArrow(pick, "toxic int, grams binary, shares binary").limit(sum(TRAINING_ROWS.values())).collect()
    bags = [(np.frombuffer(r.grams, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows]
    model = fit(bags, np.array([r.toxic for r in rows], int))
    # The bounds thin out one class more than the other.
    model.bias -= float(np.log(drawn_share[1] / drawn_share[0]))
    return model


def score_texts(docs: DataFrame, model: SubwordModel, text: str = "text") -> DataFrame:
    """Score the whole text of each row from 0 to 1 (higher: likelier toxic).

    One row per input row: ``document`` (all its columns, so that no name can
    clash) and ``score``. Null and empty texts get the model's base rate. A very
    long text takes a few times its size in memory. Repeated rows score alike. An
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.record_batch({"document": block["document"], "score": shared.value.scores(block["text"].to_pylist())})

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), docs[f"`{text}`"].alias("text"))
    return rows.mapInArrow(run, rows.select("document", F.lit(0.0).alias("score")).schema)
