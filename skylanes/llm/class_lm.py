"""Class-based bigram language model with classes from exchange clustering.

A word's probability is that of its class after the class of the word before,
times that of the word within its class. Exchange clustering runs twice:

1. The most frequent words, and the endings of all others, are clustered one by
   one. These are the classes of words as history, so every word has one.
2. Every training word then gets a class as the word to predict: from what it
   follows, words move in sweeps to the class that makes the corpus likeliest.
   One pass over the texts counts what each word follows; the sweeps read only
   those counts.

Counts cover the whole corpus: those of frequent words travel to the tasks,
those of the many rare ones are joined in by Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylanes.llm.text import stage, utf8_values

# The token after a text's last word.
END = b""
# Words whose counts every task holds, at most.
FREQUENT_WORDS = 200_000
# Words that are clustered one by one, kinds of endings for all others, and classes.
OWN_WORDS, ENDINGS, CLASSES = 600, 128, 32
ENDING_BYTES = 3
SWEEPS = 12
# Sweeps over the whole vocabulary.
WORD_SWEEPS = 4
# Added to every count.
SMOOTHING = 0.1
# Distinct words that a task counts before it passes them on, and that it remembers.
HELD_WORDS = 500_000
# Distinct words whose predecessors a task counts before it passes them on.
HELD_PROFILES = 250_000


def tokens(text: bytes) -> list[bytes]:
    """Words between white space with A-Z lower-cased, then the end token."""
    return [*text.lower().split(), END]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all texts; the end token is empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            done = pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"]
            )
            seen.clear()
            return done

        for batch in batches:
            for value in utf8_values(batch.column(0)):
                seen.update(tokens(value))
                if len(seen) >= HELD_WORDS:
                    yield flush()
        yield flush()

    return docs.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Items(dict):
    """The clustering item of a word: its own, or that of its last bytes."""

    def __init__(self, own: list[bytes]) -> None:
        super().__init__({word: i for i, word in enumerate(own)})
        self.own = own

    def __missing__(self, word: bytes) -> int:
        item = len(self.own) + crc32(word[-ENDING_BYTES:]) % ENDINGS
        if len(self) < HELD_WORDS:
            self[word] = item
        return item


def item_pairs(docs: DataFrame, own: list[bytes], text: str = "text") -> np.ndarray:
    """How often each item follows each item; a text starts after an end token."""
    size = len(own) + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = Items(own)
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for value in utf8_values(batch.column(0)):
                at = np.fromiter(map(item.__getitem__, [END, *tokens(value)]), np.int64)
                np.add.at(total, at[:-1] * size + at[1:], 1)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    rows = docs.select(text).mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size)
    matrix[np.asarray(rows["pair"], np.int64)] = np.asarray(rows["n"], np.float64)
    return matrix.reshape(size, size)


def _spread(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1e-300))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each item: items move one at a time to the class that raises the bigram likelihood most."""
    size = len(pairs)
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-weight, kind="stable")
    own = np.empty(size, np.int64)
    own[order] = np.arange(size) % classes
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in order:
            if not weight[w]:
                continue
            out, into, loop = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            a = own[w]
            out[a] -= loop
            into[a] -= loop
            table[a] -= out
            table[:, a] -= into
            table[a, a] -= loop
            # Gain in sum n log n of the class table, less that of its margins, for joining each class.
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (_spread(table + out) - _spread(table)).sum(axis=1) + (_spread(table + into[:, None]) - _spread(table)).sum(axis=0)
            corner = np.diag(table)
            gain += _spread(corner + out + into + loop) - _spread(corner + out) - _spread(corner + into) + _spread(corner)
            gain -= _spread(rows + out.sum() + loop) - _spread(rows) + _spread(columns + into.sum() + loop) - _spread(columns)
            b = int(gain.argmax()) if gain.max() > gain[a] + 1e-9 else a
            table[b] += out
            table[:, b] += into
            table[b, b] += loop
            if a != b:
                own[w] = b
                member[w] = 0
                member[w, b] = 1
                moved += 1
        if not moved:
            break
    return own


class Seen(dict):
    """Numbers for words in order of appearance, and each word's class as history."""

    def __init__(self, items: Items, classes: np.ndarray) -> None:
        super().__init__()
        self.items, self.classes = items, classes.tolist()
        self.history: list[int] = []

    def __missing__(self, word: bytes) -> int:
        self.history.append(self.classes[self.items[word]])
        self[word] = number = len(self)
        return number


def profile_batch(words: list[bytes], before: np.ndarray) -> pa.RecordBatch:
    """Rows ``word, before``; a count of ``n`` after class ``h`` is kept as ``n * CLASSES + h``."""
    at, history = np.nonzero(before)
    starts = np.searchsorted(at, np.arange(len(words) + 1)).astype(np.int32)
    codes = pa.array(before[at, history].astype(np.int64) * CLASSES + history)
    return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.ListArray.from_arrays(starts, codes)], ["word", "before"])


def read_profiles(column: pa.ListArray, row: np.ndarray, rows: int) -> np.ndarray:
    """Counts by history class, a line for each of ``rows``; ``row`` says which line a list adds to."""
    codes = column.flatten().to_numpy()
    at = np.repeat(row, column.value_lengths().to_numpy())
    total = np.bincount(at * CLASSES + codes % CLASSES, codes // CLASSES, rows * CLASSES)
    return total.astype(np.int64).reshape(rows, CLASSES)


def word_profiles(docs: DataFrame, own: list[bytes], classes: np.ndarray, text: str = "text") -> DataFrame:
    """``word, before`` for every distinct word: how often it follows each history class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(own)
        seen, before = Seen(items, classes), np.zeros((HELD_PROFILES, CLASSES), np.int32)
        first = int(classes[items[END]])
        for batch in batches:
            for value in utf8_values(batch.column(0)):
                words = tokens(value)
                for start in range(0, len(words), HELD_PROFILES // 2):
                    part = words[start : start + HELD_PROFILES // 2]
                    if len(seen) + len(part) > HELD_PROFILES:
                        yield profile_batch(list(seen), before[: len(seen)])
                        seen, before[:] = Seen(items, classes), 0
                    at = np.fromiter(map(seen.__getitem__, part), np.int64, len(part))
                    follows = np.fromiter(map(seen.history.__getitem__, at.tolist()), np.int64, len(at))
                    last = first if start == 0 else int(classes[items[words[start - 1]]])
                    np.add.at(before.reshape(-1), at * CLASSES + np.concatenate([[last], follows[:-1]]), 1)
        yield profile_batch(list(seen), before[: len(seen)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by word; the last word of a batch may go on in the next.
        held, held_before = None, np.zeros(CLASSES, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column(0).dictionary_encode()
            words = column.dictionary.to_pylist()
            before = read_profiles(batch.column(1), column.indices.to_numpy().astype(np.int64), len(words))
            if held == words[0]:
                before[0] += held_before
            elif held is not None:
                yield profile_batch([held], held_before[None])
            held, held_before = words[-1], before[-1]
            yield profile_batch(words[:-1], before[:-1])
        if held is not None:
            yield profile_batch([held], held_before[None])

    schema = "word binary, before array<bigint>"
    return docs.select(text).mapInArrow(count, schema).repartition("word").sortWithinPartitions("word").mapInArrow(merge, schema)


def best_classes(before: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each word the class under which what it follows is likeliest; ``table`` counts history by class."""
    table = table + SMOOTHING
    return (before @ np.log(table / table.sum(axis=0))).argmax(axis=1)


def exchange_words(profiles: DataFrame, table: np.ndarray, sweeps: int = WORD_SWEEPS) -> tuple[np.ndarray, DataFrame]:
    """Let every word move to its best class, ``sweeps`` times.

    ``table[h, k]`` counts words of class ``k`` after history class ``h`` at the
    start. In a sweep all words choose by the same table, so Spark can take them
    in any order, and no sweep makes the corpus less likely. Returns the last
    table and ``word, n, class``.
    """

    def choose(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            before = read_profiles(batch.column("before"), np.arange(batch.num_rows), batch.num_rows)
            yield batch.column("word"), before, best_classes(before, table)

    def moved(table: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES, CLASSES), np.int64)
            for _, before, to in choose(batches, table):
                np.add.at(total.T, to, before)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

        new = np.zeros(CLASSES * CLASSES)
        for row in profiles.mapInArrow(add, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
            new[row.cell] = row.n
        return new.reshape(CLASSES, CLASSES)

    for _ in range(sweeps - 1):
        table = moved(table)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, before, to in choose(batches, table):
            yield pa.RecordBatch.from_arrays([word, pa.array(before.sum(axis=1)), pa.array(to.astype(np.int32))], ["word", "n", "class"])

    return moved(table), profiles.mapInArrow(assign, "word binary, n bigint, class int")


@dataclass
class ClassModel:
    """What a task needs to score texts; the table of all words goes with it.

    ``places`` numbers the frequent words. ``history``, ``classes`` and ``counts``
    have an entry for each, then one for each kind of ending, for all other words.
    ``steps[h, k]`` is the log10 probability of class ``k`` after history class
    ``h``, less the log10 size of class ``k``.
    """

    places: dict[bytes, int]
    history: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    steps: np.ndarray
    total: int
    distinct: int


def least_count(counts: DataFrame, words: int) -> int:
    """A count that at most ``words`` words reach."""
    sizes = counts.groupBy(F.floor(F.log2("n") * 16).alias("size")).agg(F.count("*").alias("words"), F.min("n").alias("least")).collect()
    least, held = 1 << 62, 0
    for row in sorted(sizes, key=lambda r: -r.size):
        held += row.words
        if held > words:
            break
        least = row.least
    return least


def learn_class_model(docs: DataFrame, text: str = "text") -> tuple[ClassModel, DataFrame]:
    """Learn from all texts; returns the model and the staged ``word, n, class`` of all words."""
    own = [bytes(r.word) for r in word_counts(docs, text).orderBy(F.desc("n"), "word").limit(OWN_WORDS).collect()]
    pairs = item_pairs(docs, own, text)
    items, classes = Items(own), exchange_clusters(pairs)
    member = np.eye(CLASSES)[classes]
    table, vocabulary = exchange_words(stage(word_profiles(docs, own, classes, text), "profiles"), member.T @ pairs @ member)
    vocabulary = stage(vocabulary, "words")

    # An unseen word joins the class that most words with its ending are in.
    sizes, endings = np.zeros((CLASSES, 2)), np.zeros((ENDINGS, CLASSES))
    for row in vocabulary.groupBy("class", ending_column("word").alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[row["class"]] += (row.n, row.words)
        endings[row.ending, row["class"]] += row.words
    held = (F.col("n") >= least_count(vocabulary, FREQUENT_WORDS)) | F.col("word").isin(own)
    frequent = vocabulary.where(held).toArrow()
    words = frequent["word"].to_pylist()
    table = table + SMOOTHING
    n, distinct = sizes.T
    model = ClassModel(
        {word: i for i, word in enumerate(words)},
        np.array([classes[items[word]] for word in words] + classes[len(own) :].tolist(), np.int64),
        np.concatenate([frequent["class"].to_numpy(), endings.argmax(axis=1)]).astype(np.int64),
        np.concatenate([frequent["n"].to_numpy(), np.zeros(ENDINGS)]),
        np.log10(table / table.sum(axis=1, keepdims=True)) - np.log10(n + SMOOTHING * (distinct + 1)),
        int(n.sum()),
        int(distinct.sum()),
    )
    return model, vocabulary


def ending_column(word: str) -> Column:
    """The kind of ending of a word, as in ``Items``."""
    return (F.crc32(F.substring(word, -ENDING_BYTES, ENDING_BYTES)) % ENDINGS).cast("int")


class Places(dict):
    """Numbers of frequent words, and after them those of the endings of all others."""

    def __init__(self, places: dict[bytes, int]) -> None:
        super().__init__(places)
        self.frequent = len(places)

    def __missing__(self, word: bytes) -> int:
        return self.frequent + crc32(word[-ENDING_BYTES:]) % ENDINGS


def score_texts(docs: DataFrame, model: ClassModel, vocabulary: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text ``n_tokens``, ``n_known``, ``log10_counts`` and ``log10_probability``.

    ``log10_counts`` is the sum of log10(count + 0.1) over the tokens, from
    which unigram scores follow. Keys are taken as unique and not null. Null
    texts are empty and score as one end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rare_type = pa.list_(pa.struct([("word", pa.binary()), ("after", pa.int32()), ("times", pa.int64())]))

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,counts:double,classes:double,rare:array<struct<word:binary,after:int,times:bigint>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        places = Places(m.places)
        in_log = np.log10(m.counts + SMOOTHING)
        first = m.history[places[END]]
        for batch in batches:
            n_tokens, n_known, in_counts, in_classes, rare = [], [], [], [], []
            for value in utf8_values(batch):
                words = tokens(value)
                at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                after = np.concatenate([[first], m.history[at[:-1]]])
                known = at < places.frequent
                found = at[known]
                others = np.flatnonzero(~known)
                pairs = Counter(zip([words[i] for i in others.tolist()], after[others].tolist()))
                n_tokens.append(len(words))
                n_known.append(len(found))
                in_counts.append(in_log[found].sum())
                in_classes.append(m.steps[after[known], m.classes[found]].sum())
                rare.append([{"word": w, "after": h, "times": t} for (w, h), t in pairs.items()])
            columns = [pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(in_counts, pa.float64()), pa.array(in_classes, pa.float64()), pa.array(rare, rare_type)]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "counts", "classes", "rare"])

    scored = stage(docs.select(key, score(F.col(text)).alias("_part")), "scores").select(key, "_part.*")
    unseen = F.get(F.lit(model.classes[len(model.places) :]), ending_column("word"))
    step = F.get(F.lit(model.steps.ravel()), (F.col("after") * CLASSES + F.coalesce("class", unseen)).cast("int"))
    found = (
        scored.select(key, F.explode("rare").alias("_rare"))
        .select(key, "_rare.*")
        .join(vocabulary, "word", "left")
        .groupBy(key)
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_counts"),
            F.sum(F.col("times") * step).alias("_classes"),
        )
    )
    in_counts = F.col("counts") + F.coalesce("_counts", F.lit(0.0))
    return scored.drop("rare").join(found, key, "left").select(
        key,
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        in_counts.alias("log10_counts"),
        (F.col("classes") + F.coalesce("_classes", F.lit(0.0)) + in_counts).alias("log10_probability"),
    )
