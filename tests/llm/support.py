"""Small made-up tables with odd rows for the text operators."""

from __future__ import annotations

import re

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    """Words by the library's definition, the plain way."""
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


# Null, empty, without words, without Latin letters, repeated, and long texts; ``score`` and ``text2`` only clash or ride along.
ODD_TEXTS = [None, "", "!!! ...", "日本語 テキスト", "İstanbul ÉCOLE école", "same text here", "same text here", "a" * 5000, "one\n\n two  three\t", "x " * 3000]


def documents(spark, texts: list[str | None] = ODD_TEXTS):
    rows = [(i, t, None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
