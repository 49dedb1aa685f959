"""Tokens by rank, round trips and cuts of long texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from skylanes.llm import rank_bpe
from skylanes.llm.text import tokenizer_file
from tests.llm.support import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return rank_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_pieces_have_the_tokens_of_the_whole_text(ranks, monkeypatch):
    monkeypatch.setattr(rank_bpe.safe_pieces, "__defaults__", (7,))
    codec = rank_bpe.RankCodec(ranks)
    draw = random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "é", "中文", "。", "1", "'s", "'", "!", "😀", "the", "\x00", "カー"]
    cut = 0
    for text in ["".join(draw.choices(parts, k=draw.randint(0, 80))) for _ in range(3000)]:
        cut += len(list(rank_bpe.safe_pieces(text))) > 2
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == codec.encoding.encode_ordinary(text)
        assert codec.decode(packed).decode() == text
    assert cut > 1000


def test_very_long_texts(ranks):
    codec = rank_bpe.RankCodec(ranks)
    for text in ("a" * 1_000_000, " " * 1_000_000 + "x", "long words\n" * 100_000, "長い文章。" * 100_000):
        assert codec.decode(codec.encode(text)).decode() == text
    for gap in (" " * 60_000, "\n " * 30_000, "\t" * 60_001):
        for text in (gap + "x" * 50_000, "x" * 50_000 + gap, f"a{gap}b {gap}é{gap}"):
            assert np.frombuffer(codec.encode(text), "<u4").tolist() == codec.encoding.encode_ordinary(text)


def test_documents_round_trip_in_spark(spark, ranks):
    docs = documents(spark)
    found = rank_bpe.decode_by_rank(rank_bpe.encode_by_rank(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [r.decoded.decode() for r in found] == [t or "" for t in ODD_TEXTS]
    assert {r.score for r in found} == {"kept"}
    assert rank_bpe.encode_by_rank(docs.limit(0), ranks).count() == 0
