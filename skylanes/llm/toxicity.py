"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, the machine learns a short vector per term; the
product of two vectors is the weight of the pair. So it can learn that two
terms are toxic together though neither is alone, which additive weights miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylanes.llm.languages import bounded_sample
from skylanes.llm.text import utf8_values, word_list

# Expected number of labelled documents that a model is learned from, at most.
TRAINING_DOCS = 12_000
# Terms are hashed into so many slots.
SLOTS = 1 << 18
# Slots with weights: those with the clearest link to the label, and the most frequent ones, which may
# matter in pairs only.
LINKED, FREQUENT = 1024, 256
FACTORS = 4
STEPS = 300
# Score from which a document counts as toxic.
THRESHOLD = 0.7


def term_slots(text: bytes) -> np.ndarray:
    """The slots of a text's distinct words, ascending."""
    return np.unique(np.fromiter((crc32(w) % SLOTS for w in set(word_list(text))), np.int32))


@dataclass
class FactorizationMachine:
    """Weights of the chosen slots; ``feature`` maps a slot to its row or to -1."""

    feature: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, slots: np.ndarray) -> float:
        """Probability of the label for a document with these slots."""
        used = self.feature[slots]
        used = used[used >= 0]
        own = self.factors[used]
        pairs = (own.sum(axis=0) ** 2 - (own**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[used].sum() + pairs, -30, 30))))


def choose_features(slots: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Frequent slots, and those whose presence differs most between the labels in standard errors."""
    seen = np.bincount(slots, minlength=SLOTS)
    hits = np.bincount(slots, weights=labels[rows], minlength=SLOTS)
    rate = labels.mean()
    gap = np.abs(hits - seen * rate) / np.sqrt(np.maximum(seen, 1) * max(rate * (1 - rate), 1e-9) + 1)
    best = np.argsort(-gap, kind="stable")[:LINKED]
    frequent = np.argsort(-seen, kind="stable")[:FREQUENT]
    return np.union1d(best[(seen[best] >= 3) & (gap[best] > 1)], frequent[seen[frequent] >= 3])


def fit_machine(documents: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit by Adam on the log loss of all documents at once, with a small penalty on all weights."""
    rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    slots = np.concatenate([*documents, np.empty(0, np.int32)]).astype(np.int64)
    feature = np.full(SLOTS, -1, np.int32)
    chosen = choose_features(slots, rows, labels) if len(documents) else slots
    feature[chosen] = np.arange(len(chosen))
    kept = feature[slots] >= 0
    rows, used = rows[kept], feature[slots[kept]]
    n, width = max(1, len(documents)), len(chosen)
    state = np.random.default_rng(seed).normal(0, 0.05, (width + 1, FACTORS + 1))
    state[:, 0] = 0
    rate = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    state[width, 0] = np.log(rate / (1 - rate))
    moment, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1 if width else 1):
        own = state[used]
        sums = np.stack([np.bincount(rows, own[:, f], n) for f in range(FACTORS + 1)], axis=1)
        squares = np.bincount(rows, (own[:, 1:] ** 2).sum(axis=1), n)
        z = state[width, 0] + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / n
        slope = np.zeros_like(state)
        at = error[rows]
        slope[:width, 0] = np.bincount(used, at, width)
        for f in range(1, FACTORS + 1):
            slope[:width, f] = np.bincount(used, at * (sums[rows, f] - own[:, f]), width)
        slope[:width] += 1e-5 * state[:width]
        slope[width, 0] = error.sum()
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        state -= 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return FactorizationMachine(feature, float(state[width, 0]), state[:width, 0].copy(), state[:width, 1:].copy())


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", text: str = "text") -> FactorizationMachine:
    """Learn from the documents that ``labels`` marks, or from about ``TRAINING_DOCS`` of them.

    Rows of ``labels`` with a null key or label teach nothing.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    sample = bounded_sample(marked, key, TRAINING_DOCS)

    @F.arrow_udf("array<int>")
    def slots(column: pa.Array) -> pa.Array:
        return pa.array([term_slots(t) for t in utf8_values(column)], pa.list_(pa.int32()))

    rows = (
        docs.select(key, text)
        .join(F.broadcast(sample), key)
        .select("_label", slots(F.col(text)).alias("slots"))
        .toArrow()
    )
    documents = [np.asarray(x.values, np.int32) for x in rows["slots"]]
    return fit_machine(documents, np.asarray(rows["_label"], np.float64))


def toxicity_column(df: DataFrame, machine: FactorizationMachine, text: str = "text") -> Column:
    """Each text's probability of being toxic; empty and null texts get the score of no terms."""
    shared = df.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.score(term_slots(t)) for t in utf8_values(batch)], pa.float64())

    return score(F.col(text))
