"""Hard negatives for contrastive training: rows of other labels that score almost as well as a positive.

Each vector is cut into segments, of which only the mean and the deviation are
looked at first: the product of two segments lies between the product of their
means less and plus the product of their deviations (times their length). The
sums of these bounds rule out most pairs. What remains is bounded again by
shorter segments, then scored exactly. No bound ever drops a row that belongs
to the result.

Anchors are searched in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylanes.llm.text import stage
from skylanes.llm.vectors import as_matrix
from skylanes.session import work_dir

# Entries of a segment, from coarse to fine.
SEGMENTS = (8, 2)
# Anchors that travel to all tasks at once, and how many of them a task compares with how many rows in one step.
ANCHORS_AT_ONCE = 20_000
ANCHORS_IN_STEP, ROWS_IN_STEP = 1_024, 2_048
# Rows that one task searches at least, as each task returns the best rows of every anchor.
ROWS_IN_TASK = 200_000
# Share of open pairs below which pairs are looked at one by one.
FEW = 0.05
ANY_SCORE = 2**62
# Scores up to here are exact as floating-point numbers.
_EXACT = 2.0**53


class Summaries:
    """Vectors with the means and deviations of their segments, scaled by the root of the segment's length."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors.astype(float)
        self.levels = []
        for size in SEGMENTS:
            starts = np.arange(0, vectors.shape[1], size)
            lengths = np.diff(np.append(starts, vectors.shape[1]))
            means = np.add.reduceat(self.vectors, starts, axis=1) / np.sqrt(lengths)
            squares = np.add.reduceat(self.vectors**2, starts, axis=1)
            self.levels.append((means, np.sqrt(np.maximum(squares - means**2, 0))))

    def take(self, rows: np.ndarray | slice) -> Summaries:
        part = object.__new__(Summaries)
        part.vectors = self.vectors[rows]
        part.levels = [(means[rows], deviations[rows]) for means, deviations in self.levels]
        return part


def pair_products(a: np.ndarray, b: np.ndarray, pairs: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """Inner products of the given pairs, or of all pairs as a matrix."""
    return a @ b.T if pairs is None else np.einsum("ij,ij->i", a[pairs[0]], b[pairs[1]])


def scores_in_range(a: Summaries, b: Summaries, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (i, j) with ``least[i] <= a_i . b_j <= most[i]``, and their scores."""
    pairs = None
    for level, other in zip(a.levels, b.levels):
        means = pair_products(level[0], other[0], pairs)
        apart = pair_products(level[1], other[1], pairs)
        slack = 0.5 + 1e-9 * (np.abs(means) + apart)  # scores are whole numbers; this is more than rounding can take
        low, high = (least[:, None], most[:, None]) if pairs is None else (least[pairs[0]], most[pairs[0]])
        still = (means + apart + slack >= low) & (means - apart - slack <= high)
        if pairs is not None:
            pairs = pairs[0][still], pairs[1][still]
        elif np.count_nonzero(still) < FEW * still.size:
            pairs = np.nonzero(still)
    scores = pair_products(a.vectors, b.vectors, pairs)
    if pairs is None:
        i, j = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
        return i, j, scores[i, j]
    fits = (scores >= least[pairs[0]]) & (scores <= most[pairs[0]])
    return pairs[0][fits], pairs[1][fits], scores[fits]


@dataclass
class Searches:
    """A block of anchors with one or more ranges of scores each, in which the best rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class BestRows:
    """The best rows found so far in each range: higher scores first, smaller ids among equals."""

    def __init__(self, searches: Searches, wanted: int) -> None:
        self.searches, self.wanted = searches, wanted
        self.least = searches.lows.astype(float)  # rises to the worst score that can still enter
        self.found = np.zeros((0, 3), np.int64)  # range, row id, score

    def add(self, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        new = []
        for k in range(self.least.shape[1]):
            fits = (scores >= self.least[anchors, k]) & (scores <= self.searches.highs[anchors, k])
            new.append(np.column_stack([anchors[fits] * self.least.shape[1] + k, rows[fits], scores[fits].astype(np.int64)]))
        found = np.concatenate([self.found, *new])
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        starts = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
        place = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
        self.found = found[place < self.wanted]
        last = found[place == self.wanted - 1]
        self.least.flat[last[:, 0]] = np.maximum(self.least.flat[last[:, 0]], last[:, 2])


def best_rows(rows: DataFrame, searches: Searches, wanted: int, same_label: bool) -> DataFrame:
    """The ``wanted`` best rows of the anchor's label, or of all others, in each range of each anchor.

    ``rows`` has columns ``id, label, vector``. An anchor never finds itself.
    Returns ``anchor_id, range, id, score, rank``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(searches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        best, anchors = BestRows(s, wanted), Summaries(s.vectors)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            some = Summaries(as_matrix(batch.column(2)))
            largest = np.abs(some.vectors).max() * np.abs(s.vectors).max(initial=0) * some.vectors.shape[1]
            if largest >= _EXACT:
                raise ValueError("scores of these vectors are too large to be exact")
            for label in np.unique(labels):
                own = np.flatnonzero(labels == label)
                facing = np.flatnonzero((s.labels == label) == same_label)
                for a in range(0, len(facing), ANCHORS_IN_STEP):
                    who = facing[a : a + ANCHORS_IN_STEP]
                    near = anchors.take(who)
                    for b in range(0, len(own), ROWS_IN_STEP):
                        which = own[b : b + ROWS_IN_STEP]
                        i, j, scores = scores_in_range(near, some.take(which), best.least[who].min(axis=1), s.highs[who].max(axis=1))
                        other = s.ids[who[i]] != ids[which[j]]
                        best.add(who[i[other]], ids[which[j[other]]], scores[other])
        found, ranges = best.found, best.least.shape[1]
        columns = [s.ids[found[:, 0] // ranges], (found[:, 0] % ranges).astype(np.int32), found[:, 1], found[:, 2]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "range", "id", "score"])

    first = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(search, "anchor_id bigint, range int, id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    df: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_share: int = 80,
    key: str = "id",
    label: str = "label",
    vector: str = "vector",
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score no higher.

    ``df`` holds whole-number vectors of one length, see ``usable_vectors``;
    rows without a label take no part. ``anchors`` has a column ``key`` with
    ids of rows of ``df``. Scores are inner products; ties go to the smaller
    id. An anchor's positives are its best other rows of the same label. A
    negative scores at least ``least_share`` hundredths of the positive and at
    most as much, so a positive with a negative score has none.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; anchors without positives or negatives have no row.
    """
    spark = df.sparkSession
    kind = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    columns = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    rows = stage(df.select(columns).dropna(), "labelled-vectors")
    wanted = stage(rows.join(anchors.select(F.col(key).alias("id")).distinct(), "id", "left_semi"), "anchors")
    tasks = max(spark.sparkContext.defaultParallelism, ceil(rows.count() / ROWS_IN_TASK))
    blocks = ceil(wanted.count() / ANCHORS_AT_ONCE)
    found = work_dir(spark, "hard-negatives")
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        ids, labels = (part[name].to_numpy() for name in ("id", "label"))
        vectors = as_matrix(part["vector"].combine_chunks())
        anywhere = np.full((len(ids), 1), ANY_SCORE)
        searches = Searches(ids, labels, vectors, -anywhere, anywhere)
        nearest = stage(best_rows(rows.coalesce(tasks), searches, positives, same_label=True), "positives")
        # An anchor's ranges, one below each positive; a range from 1 to 0 finds nothing.
        lows, highs = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        place = {anchor: i for i, anchor in enumerate(ids.tolist())}
        for row in nearest.collect():
            at = place[row.anchor_id], row["rank"] - 1
            lows[at], highs[at] = -(-least_share * row.score // 100), row.score
        searches = Searches(ids, labels, vectors, lows, highs)
        hard = best_rows(rows.coalesce(tasks), searches, negatives, same_label=False)
        named = nearest.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        hard.join(named, ["anchor_id", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(found)
    return spark.read.schema(kind).parquet(found) if blocks else spark.createDataFrame([], kind)
