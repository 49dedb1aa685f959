"""Byte-level BPE encoding and decoding through the tiktoken library and a local rank file.

Long texts are cut before they reach the library, at places where one match of
the split pattern always ends and the next begins. The pieces thus have the
same tokens as the whole text, while the library never holds more than one.
Very long gaps of white space, on which the library's pattern search runs out
of stack, are encoded without it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.llm.text import utf8_values

# How the published rank files expect a text to be cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 100_000
# White space as the split pattern means it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space after anything else, and CJK punctuation after a CJK letter: no match of the pattern spans these.
_SAFE_PLACE = regex.compile(rf"(?<=[^{_WHITE}\x1c-\x1f])(?=[ \t\r\n])|(?<=[ぁ-ゖァ-ヺ一-龥])(?=[、。！，？])")
# One match of the pattern: a gap without its last character, unless the text ends with it.
_LONG_GAP = regex.compile(rf"[{_WHITE}]{{1000,}}(?![^{_WHITE}])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of the tokens in a file whose lines hold a token in base 64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of at least ``size`` characters, each up to the next safe place."""
    start = 0
    while len(text) - start > size:
        found = _SAFE_PLACE.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


class RankCodec:
    """Encodes and decodes with one set of ranks; special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """Takes a text as one match; few texts need it, and it is as large as ``encoding``."""
        return tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def tokens(self, text: str) -> Iterator[list[int]]:
        """The text's ids, piece by piece."""
        start = 0
        for gap in _LONG_GAP.finditer(text) if len(text) > PIECE_CHARS else ():
            yield from map(self.encoding.encode_ordinary, safe_pieces(text[start : gap.start()]))
            yield self.unsplit.encode_ordinary(gap[0])
            start = gap.end()
        yield from map(self.encoding.encode_ordinary, safe_pieces(text[start:]))

    def encode(self, text: str) -> bytes:
        """Ids of the text, packed as little-endian unsigned 32-bit numbers."""
        return b"".join([np.array(ids, "<u4").tobytes() for ids in self.tokens(text)])

    def decode(self, packed: bytes) -> bytes:
        """The raw bytes that the ids stand for, which need not be whole characters."""
        return self.encoding.decode_bytes(np.frombuffer(packed, "<u4").tolist())


def encode_by_rank(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the text's token ids, packed as little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids. All other columns stay; one already
    named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = RankCodec(shared.value)
        for batch in batches:
            yield pa.array([codec.encode(x.decode("utf-8", "replace")) for x in utf8_values(batch)], pa.binary())

    return docs.withColumn(ids, encode(F.col(text)))


def decode_by_rank(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``: the bytes that packed token ids stand for; null ids stand for none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = RankCodec(shared.value)
        for batch in batches:
            yield pa.array([codec.decode(x or b"") for x in batch.to_pylist()], pa.binary())

    return docs.withColumn(decoded, decode(F.col(ids)))
