"""Byte-level BPE encoding and decoding from a tokenizer's published merges.

New text pieces of a batch are encoded together. An index maps each merge rank
to all positions where its pair stands; the active ranks are applied in
ascending order, and each merge enters the pairs it creates into the index.
The cost follows the merges that happen, not the ranks or passes there could
be, so one very long word is no special case. Pieces seen before come from a
bounded cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.llm.text import utf8_values

# How byte-level BPE cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces remembered per Python worker; beyond that the cache starts anew.
CACHED_PIECES = 250_000
# New pieces that are merged together; more make larger arrays, not other results.
NEW_PIECES = 100_000
_GAP, _MERGED = -1, -2
# White space next to white space, where cutting at each space would be wrong.
_WIDE_SPACE = re.compile(r"\s\s")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others, in order, for the
    characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class PairIndexCodec:
    """Encodes and decodes with the vocabulary and merges of one tokenizer file's JSON."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        byte_of = printable_bytes()
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.first = np.zeros(256, np.int64)
        for character, byte in byte_of.items():
            self.first[byte] = vocab[character]
        self.merges: list[tuple[int, int, int]] = []
        for pair in spec["model"]["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.append((vocab[left], vocab[right], vocab[left + right]))
        keys = np.array([(left << 32) | right for left, right, _ in self.merges], np.int64)
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self.words = regex.compile(SPLIT_PATTERN).findall
        self.cache: dict[str, bytes] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of neighbours, or -1."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], -1)

    def merge_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word, all words merged through one pair index."""
        joined = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ends = np.cumsum([0] + [len(w) + 1 for w in words])
        symbols = self.first[joined]
        symbols[ends] = _GAP
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(ranks: np.ndarray, positions: np.ndarray) -> None:
            """Add the positions of mergeable pairs to the index, by rank."""
            known = ranks >= 0
            ranks, positions = ranks[known], positions[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for r, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if r in index:
                    index[r].append(positions[a:b])
                else:
                    index[r] = [positions[a:b]]
                    heappush(active, r)

        enter(self.ranks_of(symbols[:-1], symbols[1:]), np.arange(len(symbols) - 1))
        while active:
            r = heappop(active)
            left, right, merged = self.merges[r]
            found = index.pop(r)
            i = found[0] if len(found) == 1 else np.concatenate(found)
            if left == right:
                i = np.sort(i)
            j = after[i]
            here = (symbols[i] == left) & (symbols[j] == right)  # else an earlier merge used one of the two
            i, j = i[here], j[here]
            if left == right and len(i) > 1:  # in a run of equal symbols every second pair merges
                step = np.arange(len(i))
                chained = np.concatenate([[False], i[1:] == j[:-1]])
                kept = (step - np.maximum.accumulate(np.where(chained, 0, step))) % 2 == 0
                i, j = i[kept], j[kept]
            if not len(i):
                continue
            k = after[j]
            symbols[i], symbols[j] = merged, _MERGED
            after[i], before[k] = k, i
            h = before[i]
            h = h[symbols[h] != merged]  # those pairs are entered from their left symbol
            made = np.full(len(i) + len(h), merged)
            enter(
                self.ranks_of(np.concatenate([made[: len(i)], symbols[h]]), np.concatenate([symbols[k], made[len(i) :]])),
                np.concatenate([i, h]),
            )
        kept = symbols[symbols != _MERGED]
        gaps = np.flatnonzero(kept == _GAP).tolist()
        ids = kept.astype("<u4").tobytes()
        return [ids[4 * a + 4 : 4 * b] for a, b in zip(gaps, gaps[1:])]

    def learn(self, pieces: set[str]) -> None:
        """Put the packed ids of new pieces into the cache."""
        parts = [(piece, self.words(piece)) for piece in pieces]
        words = list(dict.fromkeys(chain.from_iterable(own for _, own in parts)))
        ids = dict(zip(words, self.merge_words([w.encode() for w in words])))
        for piece, own in parts:
            self.cache[piece] = ids[own[0]] if len(own) == 1 else b"".join([ids[w] for w in own])

    def pieces(self, text: str) -> list[str]:
        """Cut a text where no token crosses, mostly before each space and line end."""
        if "\0" in text or _WIDE_SPACE.search(text):
            return self.words(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit numbers."""
        waiting: list[str] = []
        new: set[str] = set()
        for text in texts:
            if self.special_pattern and self.special_pattern.search(text):
                yield from self.encode_known(waiting, new)
                yield self.encode_special(text)
                waiting, new = [], set()
                continue
            waiting.append(text)
            new.update(set(self.pieces(text)).difference(self.cache))
            if len(new) >= NEW_PIECES:
                yield from self.encode_known(waiting, new)
                waiting, new = [], set()
        yield from self.encode_known(waiting, new)

    def encode_known(self, texts: list[str], new: set[str]) -> Iterator[bytes]:
        """Learn the new pieces of some texts, then look up all their pieces."""
        if new:
            self.learn(new)
        known = self.cache.__getitem__
        for text in texts:
            yield b"".join(map(known, self.pieces(text)))
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()

    def encode_special(self, text: str) -> bytes:
        """Encode a text that holds special tokens: they keep their ids, the text between is merged."""
        parts = self.special_pattern.split(text)
        between = iter([x for part in parts[::2] for x in self.encode([part])])
        return b"".join(
            np.array([self.special[p]], "<u4").tobytes() if i % 2 else next(between) for i, p in enumerate(parts)
        )

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        known = self.token_bytes.__getitem__
        return b"".join(map(known, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def encode_text(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the text's token ids, packed as little-endian unsigned 32-bit numbers.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Null
    and empty texts have no ids. All other columns stay; one already named
    ``ids`` is replaced.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PairIndexCodec(tokenizer_json)
        for batch in batches:
            texts = (x.decode("utf-8", "replace") for x in utf8_values(batch))
            yield pa.array(codec.encode(texts), pa.binary())

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add column ``text``: the text that packed token ids stand for, special tokens included.

    Null ids give an empty text. A column already named ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PairIndexCodec(tokenizer_json)
        for batch in batches:
            yield pa.array([codec.decode(x or b"") for x in batch.to_pylist()], pa.string())

    return docs.withColumn(text, decode(F.col(ids)))
