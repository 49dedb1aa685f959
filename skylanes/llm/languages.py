"""Language identification by words first, character n-grams second.

A known word adds its log frequency in each language. An unknown word is looked
up by its longest character n-grams, then by shorter and shorter ones, until
some are known. The language with the largest mean wins.

A model holds sorted hashes and one table of numbers, so that every task can
have its own without much memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylanes.llm.text import ascii_lower, utf8_values, word_list, words_column

UNKNOWN = "und"
# Expected number of labelled documents that a model is learned from, at most.
TRAINING_DOCS = 20_000
# Longest character n-gram, with a space before and after the word.
LONGEST_GRAM = 5
# Words whose scores a Python worker remembers, and bytes of text whose new words are looked up together.
CACHED_WORDS = 100_000
TEXT_BYTES = 500_000
_LETTER = regex.compile(r"\p{L}")
_SPACE = 0x20
_FACTOR = 0x9E3779B97F4A7C15


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, chosen by a hash of the key."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * size / total))


class SpacedWords:
    """Words in one row of characters with a space around each, and hashes of their parts."""

    def __init__(self, words: list[bytes]) -> None:
        row = b" ".join([b"", *words, b""]).decode("utf-8", "replace") if words else ""
        codes = np.frombuffer(row.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        self.spaces = np.flatnonzero(codes == _SPACE)
        self.owner = np.repeat(np.arange(len(words)), np.diff(self.spaces))  # of each place but the last
        mixed = (codes + np.uint64(1)) * np.uint64(_FACTOR)
        self.mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(_FACTOR)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.owner):
            return np.zeros(0, np.uint64)
        place = np.arange(len(self.owner)) - self.spaces[self.owner]
        powers = np.cumprod(np.full(place.max() + 1, _FACTOR, np.uint64))
        return np.add.reduceat(self.mixed[:-1] * powers[place], self.spaces[:-1])

    def gram_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of each n-gram of ``size`` characters, and the word that holds it; one space is no n-gram."""
        start = np.arange(len(self.owner))
        fits = start + size - 1 <= self.spaces[self.owner + 1]
        if size == 1:
            fits &= start != self.spaces[self.owner]
        start = start[fits]
        total = np.zeros(len(start), np.uint64)
        for i in range(size):
            total = (total + self.mixed[start + i]) * np.uint64(_FACTOR)
        return total ^ (total >> np.uint64(31)), self.owner[fits]


class Frequencies:
    """Log frequency in each language of words or n-grams, found by their hashes."""

    def __init__(self, hashes: np.ndarray, langs: np.ndarray, counts: np.ndarray, languages: int) -> None:
        self.hashes, row = np.unique(hashes, return_inverse=True)
        table = np.bincount(row * languages + langs, counts, len(self.hashes) * languages).reshape(len(self.hashes), languages) + 0.5
        self.logs = np.log(table / table.sum(axis=0)).astype(np.float32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def word_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and n-grams by their hashes: ``lang, size, hash, n`` from ``lang, word, n``; words have size 0."""
    for batch in batches:
        for lang in batch["lang"].unique():
            own = batch.filter(pc.equal(batch["lang"], lang))
            spaced, uses = SpacedWords(list(utf8_values(own["word"]))), own["n"].to_numpy()
            for size in range(LONGEST_GRAM + 1):
                hashes, owner = spaced.gram_hashes(size) if size else (spaced.word_hashes(), np.arange(len(uses)))
                hashes, at = np.unique(hashes, return_inverse=True)
                columns = [pa.repeat(lang, len(hashes)), pa.repeat(pa.scalar(size, pa.int32()), len(hashes)), hashes.view(np.int64), np.bincount(at, uses[owner]).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "size", "hash", "n"])


class WordFirstModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, parts: pa.Table) -> None:
        """``parts``: counts as ``word_parts`` gives them; equal ones add up."""
        self.languages = sorted(parts["lang"].unique().to_pylist())
        lang = pc.index_in(parts["lang"], pa.array(self.languages, parts["lang"].type)).to_numpy()
        size, hashes, n = (parts[name].to_numpy() for name in ("size", "hash", "n"))
        tables = []
        for i in range(LONGEST_GRAM + 1):
            own = size == i
            tables.append(Frequencies(hashes[own].view(np.uint64), lang[own], n[own], len(self.languages)))
        self.words, *self.grams = tables

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log frequencies of each word or, where it is unknown, means over its longest known n-grams."""
        spaced = SpacedWords(words)
        row = self.words.find(spaced.word_hashes())
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        scores[row >= 0] = self.words.logs[row[row >= 0]]
        unknown = row < 0
        for size in range(LONGEST_GRAM, 0, -1):
            if not unknown.any():
                break
            hashes, owner = spaced.gram_hashes(size)
            hashes, owner = hashes[unknown[owner]], owner[unknown[owner]]
            row = self.grams[size - 1].find(hashes)
            owner, logs = owner[row >= 0], self.grams[size - 1].logs[row[row >= 0]]
            found = np.bincount(owner, minlength=len(words))
            known = found > 0
            for i, log in enumerate(logs.T):
                scores[known, i] = np.bincount(owner, log, len(words))[known] / found[known]
            unknown &= ~known
        return scores


class Scorer:
    """Scores texts with one model and remembers the words it has seen."""

    def __init__(self, model: WordFirstModel) -> None:
        self.model = model
        self.place: dict[bytes, int] = {}
        self.table = np.zeros((CACHED_WORDS, max(1, len(model.languages))), np.float32)

    def learn(self, texts: list[list[bytes]]) -> None:
        """Put the scores of all words of some texts into the table."""
        new = set().union(*texts).difference(self.place)
        if len(self.place) + len(new) > len(self.table):
            self.place.clear()
            new = set().union(*texts)
            if len(new) > len(self.table):
                self.table = np.zeros((len(new), self.table.shape[1]), np.float32)
        start = len(self.place)
        self.table[start : start + len(new)] = self.model.word_scores(list(new))
        self.place.update(zip(new, range(start, start + len(new))))

    def predict(self, texts: Iterable[bytes]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its share of the likelihood; a text without letters is ``und``."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= TEXT_BYTES:
                yield from self.predict_together(some)
                some, size = [], 0
        yield from self.predict_together(some)

    def predict_together(self, texts: list[bytes]) -> Iterator[tuple[str, float]]:
        words = [[w for w in word_list(t) if not w.isdigit()] for t in texts]
        if self.model.languages:
            self.learn(words)
        return map(self.language, texts, words)

    def language(self, text: bytes, words: list[bytes]) -> tuple[str, float]:
        if not self.model.languages or not _LETTER.search(text.decode("utf-8", "replace")):
            return UNKNOWN, 0.0
        total = self.table[[self.place[w] for w in words]].sum(axis=0, dtype=np.float64)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.model.languages[best], float(share[best] / share.sum())


def learn_languages(docs: DataFrame, key: str = "doc_id", lang: str = "lang", text: str = "text") -> WordFirstModel:
    """Learn from all rows with a language, or from a sample of about ``TRAINING_DOCS`` of them."""
    rows = bounded_sample(docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()), key, TRAINING_DOCS)
    words = rows.select(F.col(lang).alias("lang"), F.explode(words_column(F.col(text))).alias("word"))
    counts = words.groupBy("lang", ascii_lower(F.col("word")).alias("word")).agg(F.count("*").alias("n"))
    parts = counts.mapInArrow(word_parts, "lang string, size int, hash bigint, n bigint")
    return WordFirstModel(parts.groupBy("lang", "size", "hash").agg(F.sum("n").alias("n")).toArrow())


def language_column(df: DataFrame, model: WordFirstModel, text: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = scorer.predict(utf8_values(batch))
            yield pa.array([{"lang_pred": lang, "score": score} for lang, score in found], kind)

    return predict(F.col(text))
