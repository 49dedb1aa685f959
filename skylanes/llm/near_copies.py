"""Near-duplicate texts by ProbMinHash, banding and exact verification.

Texts are compared as weighted sets of five-word shingles, a shingle's weight
being its number of occurrences. The likeness of two texts is their probability
Jaccard: how often a random draw by weight, made alike for both, gives the same
shingle. In scripts without spaces each letter is a word. Signatures estimate it, texts with an equal band of their signatures
are candidates, and candidates are verified on their whole texts.

Equal texts are merged first. Then each candidate is compared with the smallest
id of its band, which joins large groups with one comparison per text. Only
bands that still hold several groups are compared further, in blocks of bounded
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.llm.text import letters_apart, stage, utf8_values, word_list
from skylanes.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Two texts at the threshold have an equal band with a probability of 1 - (1 - 0.8^5)^25 = 0.99995.
BANDS, ROWS = 25, 5
# Places of a signature; those beyond the bands only sharpen the estimate.
SIZE = 256
# Share of equal signature places below which two texts are taken as clearly under the threshold:
# for texts at the threshold it lies over four standard deviations lower, so that fewer are lost than by the bands.
CLEARLY_LESS = 0.68
# Texts compared with each other in one task, and their bytes.
BLOCK, BLOCK_BYTES = 1_000, 4 << 20
# Texts that are signed together at most, and their shingles before no further text joins them.
TOGETHER, SHINGLES_TOGETHER = 500, 100_000
# Ids or groups of equal texts that are broadcast at most; more are joined by a shuffle.
BROADCAST_ROWS = 3_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes of all shingles of a text from one running polynomial over its bytes."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = 1 << size.bit_length()
            self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _BASE)]))
            self.inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _INVERSE)]))

    def shingles(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingle hashes, ascending, and their counts; a shorter text is one shingle."""
        line = np.frombuffer(b" ".join(word_list(letters_apart(text))), np.uint8)
        if not len(line):
            return np.empty(0, np.uint64), np.empty(0)
        self.grow(len(line) + 1)
        running = np.zeros(len(line) + 1, np.uint64)
        np.cumsum((line.astype(np.uint64) + np.uint64(1)) * self.powers[: len(line)], out=running[1:])
        gaps = np.flatnonzero(line == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(line)]])
        n = min(SHINGLE_WORDS, len(starts))
        starts, ends = starts[: len(starts) - n + 1], ends[n - 1 :]
        hashes, counts = np.unique(mix((running[ends] - running[starts]) * self.inverses[starts]), return_counts=True)
        return hashes, counts.astype(np.float64)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """ProbMinHash signatures of non-empty weighted sets, a row each.

    Every element sends arrivals of a Poisson process whose rate is its
    weight, each to a random signature place. A place keeps the element that
    arrives first. An element stops as soon as its next arrival is later than
    all places' first ones.
    """
    row = np.repeat(np.arange(len(sets)), [len(h) for h, _ in sets])
    element = np.concatenate([h for h, _ in sets])
    weight = np.concatenate([w for _, w in sets])
    first = np.full((len(sets), SIZE), np.inf)
    winner = np.zeros((len(sets), SIZE), np.uint64)
    time = np.zeros(len(row))
    arrival = 0
    while len(row):
        arrival += 1
        draw = mix(element + np.uint64(arrival * int(_BASE) % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        live = time < first.max(axis=1)[row]
        row, element, weight, time = row[live], element[live], weight[live], time[live]
        place = (mix(draw[live]) % np.uint64(SIZE)).astype(np.int64)
        late_first = np.argsort(-time, kind="stable")
        r, p, t, e = row[late_first], place[late_first], time[late_first], element[late_first]
        earlier = t < first[r, p]
        r, p, t, e = r[earlier], p[earlier], t[earlier], e[earlier]
        first[r, p], winner[r, p] = t, e  # of several writes to a place the last, earliest one stays
    return winner


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard of two weighted sets; 0 if one is empty."""
    elements = np.union1d(a[0], b[0])
    x, y = np.zeros(len(elements)), np.zeros(len(elements))
    x[np.searchsorted(elements, a[0])] = a[1]
    y[np.searchsorted(elements, b[0])] = b[1]
    if not x.any() or not y.any():
        return 0.0
    # For a common element d the other elements weigh max(x_i / x_d, y_i / y_d); in order of x / y the first
    # is larger from d on and the second before d.
    order = np.argsort(np.divide(x, y, out=np.full(len(x), np.inf), where=y > 0), kind="stable")
    x, y = x[order], y[order]
    from_here = np.cumsum(x[::-1])[::-1]
    before = np.cumsum(y) - y
    both = (x > 0) & (y > 0)
    return float((1 / (from_here[both] / x[both] + before[both] / y[both])).sum())


def sign(texts: DataFrame) -> DataFrame:
    """``id, length, signature, bands`` of the texts that have words; ``texts`` has ``id`` and ``text``."""

    def signed(ids: list, lengths: list, sets: list) -> pa.RecordBatch:
        places = signatures(sets)
        bands = np.zeros((len(sets), BANDS), np.uint64)
        for i in range(ROWS):
            bands = mix(bands + places[:, i * BANDS : (i + 1) * BANDS] + _BASE)
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        short = (places >> np.uint64(48)).astype("<u2")
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array([s.tobytes() for s in short], pa.binary()), pa.array(list(bands.astype(np.int64)), pa.list_(pa.int64()))],
            ["id", "length", "signature", "bands"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        ids, lengths, sets, waiting = [], [], [], 0
        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), utf8_values(batch["text"])):
                own = shingler.shingles(text)
                if len(own[0]):
                    ids.append(i)
                    lengths.append(len(text))
                    sets.append(own)
                    waiting += len(own[0])
                if len(ids) == TOGETHER or waiting >= SHINGLES_TOGETHER:
                    yield signed(ids, lengths, sets)
                    ids, lengths, sets, waiting = [], [], [], 0
        if ids:
            yield signed(ids, lengths, sets)

    return texts.select("id", "text").mapInArrow(run, "id bigint, length bigint, signature binary, bands array<bigint>")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of ids whose texts reach the threshold."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = stage(texts.join(bounded_broadcast(ids, BROADCAST_ROWS), "id"), "candidates")

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        shingler, last, result = Shingler(), (None, None), []
        for a, b in zip(utf8_values(left), utf8_values(right)):
            if a != last[0]:
                last = (a, shingler.shingles(a))
            result.append(likeness(last[1], shingler.shingles(b)))
        return pa.array(result, pa.float64())

    both = pairs.join(needed.select(F.col("id").alias("b"), F.col("text").alias("_b")), "b").join(
        needed.select(F.col("id").alias("a"), F.col("text").alias("_a")), "a"
    )
    return both.select("a", "b", compare("_a", "_b").alias("_likeness")).where(F.col("_likeness") >= THRESHOLD).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``links`` (``a, b``) but the roots themselves; a root is its group's smallest id.

    Each round hangs the neighbours of every id below the smallest of them,
    first the larger ones, then the smaller ones, until nothing changes. The
    number of rounds grows with the logarithm of a group's size.
    """

    def measure(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first())

    stars = stage(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = None
    while (now := measure(stars)) != seen:
        seen = now
        both = stars.union(stars.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least(F.min("root"), F.first("id")).alias("least"))
        larger = both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        larger = stage(larger, "links")
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        stars = stage(smaller.union(least.select("id", F.col("least").alias("root"))).distinct(), "links")
    return stars


def open_links(members: DataFrame, sketches: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Links ``a, b`` between texts that share a band but no group yet.

    The texts of a band are compared in blocks of bounded number and length,
    every block with every other. Pairs with like signatures are verified on
    the spot, likeliest first, and only links that join two groups leave the
    task, so it returns fewer rows than it reads. A pair that shares several
    bands is looked at in the first of them only.
    """
    grouped = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    several = grouped.groupBy("band").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.greatest(F.count("*") / BLOCK, F.sum("length") / BLOCK_BYTES).alias("size")
    )
    several = stage(several.where("low < high").select("band", F.ceil("size").cast("int").alias("blocks")), "open")
    placed = stage(grouped.join(several, "band").select("id", "root", "band", "blocks"), "open")
    needed = bounded_broadcast(placed.select("id").distinct(), BROADCAST_ROWS)
    known = sketches.select("id", "signature", "bands").join(texts.join(needed, "id"), "id")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    spread = placed.join(known, "id").withColumn("own", own).withColumn("task", F.explode(tasks))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        places = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(len(rows), SIZE)
        bands, band = np.stack(rows["bands"]), rows["band"].iloc[0]
        ids, groups, block = rows["id"].to_numpy(), rows["root"].to_numpy().copy(), rows["own"].to_numpy()
        apart = rows["x"].iloc[0] != rows["y"].iloc[0]
        shingler, text = Shingler(), rows["text"].to_numpy()
        shingles = cache(lambda i: shingler.shingles(text[i].encode()))
        found = []
        for i in range(len(rows)):
            others = (groups != groups[i]) & ((block != block[i]) if apart else (ids > ids[i]))
            others = np.flatnonzero(others)
            first = (bands[others] == bands[i]).argmax(axis=1)
            others = others[bands[i][first] == band]
            equal = np.count_nonzero(places[others] == places[i], axis=1)
            others, equal = others[equal >= CLEARLY_LESS * SIZE], equal[equal >= CLEARLY_LESS * SIZE]
            for j in others[np.argsort(-equal, kind="stable")]:
                if groups[i] != groups[j] and likeness(shingles(i), shingles(j)) >= THRESHOLD:
                    found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    groups[groups == groups[j]] = groups[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    compared = spread.select("band", "task.x", "task.y", "own", "id", "root", "signature", "bands", "text")
    return compared.groupBy("band", "x", "y").applyInPandas(compare, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, group_id`` for every document; the group's smallest key names it.

    Two documents are in one group if a chain of texts joins them, each equal
    to the next or at least ``THRESHOLD`` alike. Null counts as an empty text;
    texts without words only join equal ones. A null key has no group.
    """
    digested = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.md5(F.col("text").cast("binary")))
    )
    equal = digested.groupBy("digest").agg(F.min("id").alias("stands"), F.count("*").alias("copies"))
    equal = stage(equal.where("copies > 1 AND stands IS NOT NULL").drop("copies"), "equal")
    marked = digested.join(bounded_broadcast(equal, BROADCAST_ROWS), "digest", "left").withColumn("stands", F.coalesce("stands", "id"))
    texts = marked.where("id = stands").select("id", "text")
    sketches = stage(sign(texts), "sketches")
    bands = sketches.select("id", "length", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    members = stage(bands.join(shared.select("band", "least"), "band"), "members")
    pairs = members.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    links = stage(verified(stage(pairs, "pairs"), texts), "verified")
    links = links.union(stage(open_links(members, sketches, texts, components(links)), "verified"))
    roots = components(links).select(F.col("id").alias("stands"), "root")
    return marked.select("id", "stands").join(bounded_broadcast(roots, BROADCAST_ROWS), "stands", "left").select(
        F.col("id").alias(key), F.coalesce("root", "stands").alias("group_id")
    )


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of each group, with all its columns.

    Rows that repeat a key stay or go together, and rows with a null key stay.
    """
    groups = near_copy_groups(docs, key, text)
    repeated = stage(groups.where(F.col(key) != F.col("group_id")).select(key).distinct(), "repeated")
    return docs.join(bounded_broadcast(repeated, BROADCAST_ROWS), key, "left_anti")
