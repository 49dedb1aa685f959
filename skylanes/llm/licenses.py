"""Fuzzy search for short license notices.

A notice with at most k edits, cut into k + 1 parts, holds one part unchanged.
These exact seeds are searched first, which is cheap; only around a seed does
the regular expression with bounded errors check the edits. Spans of equal
wording have zero errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.llm.text import utf8_values, word_list

# Names of licenses, and their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# All wordings that are searched for: names, and opening words of license texts.
NOTICES = NAMES | {
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc",
}
# Letters of a word per edit that it may hold; shorter words must be exact.
LETTERS_PER_EDIT = 6

SPAN_TYPE = pa.struct(
    [("notice", pa.string()), ("label", pa.string()), ("word", pa.int64()), ("text", pa.string()), ("errors", pa.int32())]
)
SCAN_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN_TYPE))])


@dataclass
class NoticeSearch:
    """One notice's seeds and its pattern with bounded errors."""

    notice: str
    label: str

    def __post_init__(self) -> None:
        words = self.notice.split(" ")
        edits = [len(w) // LETTERS_PER_EDIT for w in words]
        self.edits = sum(edits)
        cuts = [len(self.notice) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.seeds = [self.notice[a:b].encode() for a, b in zip(cuts, cuts[1:])]
        parts = [f"(?:{regex.escape(w)}){{e<={e}:[^ ]}}" if e else regex.escape(w) for w, e in zip(words, edits)]
        self.pattern = regex.compile(f"(?e)(?<= )(?:{' '.join(parts)})(?= )".encode())

    def regions(self, line: bytes) -> list[tuple[int, int]]:
        """Merged stretches around the seeds that can hold the whole notice."""
        reach = len(self.notice) + self.edits + 1
        hits = []
        for seed in self.seeds:
            at = line.find(seed)
            while at >= 0:
                hits.append((max(0, at - reach), at + len(seed) + reach))
                at = line.find(seed, at + 1)
        merged: list[tuple[int, int]] = []
        for a, b in sorted(hits):
            if merged and a <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
            else:
                merged.append((a, b))
        return merged

    def spans(self, line: bytes) -> Iterator[dict]:
        """The notice's places in a line of words with a space before and after each."""
        counted = spaces = 0
        for a, b in self.regions(line):
            for m in self.pattern.finditer(line, a, b, overlapped=True):
                spaces += line.count(b" ", counted, m.start())
                counted = m.start()
                yield {
                    "notice": self.notice,
                    "label": self.label,
                    "word": spaces - 1,
                    "text": m[0].decode("utf-8", "replace"),
                    "errors": sum(m.fuzzy_counts),
                }


def scan_text(text: bytes, searches: list[NoticeSearch]) -> dict:
    """Number of words and all notice spans of one text."""
    words = word_list(text)
    line = b" " + b" ".join(words) + b" "
    return {"n_words": len(words), "spans": [s for search in searches for s in search.spans(line)]}


def license_spans(docs: DataFrame, notices: dict[str, str] | None = None, text: str = "text", out: str = "licenses") -> DataFrame:
    """Add column ``out``: the text's number of words and the spans of its license notices.

    A span names the notice, its label, the place of its first word counted
    from 0, the text found and its number of edits. Null and empty texts have
    no words and no spans. All other columns stay; one named ``out`` is replaced.
    """
    chosen = notices or NOTICES

    @F.arrow_udf("struct<n_words:bigint,spans:array<struct<notice:string,label:string,word:bigint,text:string,errors:int>>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searches = [NoticeSearch(notice, label) for notice, label in chosen.items()]
        for batch in batches:
            yield pa.array([scan_text(t, searches) for t in utf8_values(batch)], SCAN_TYPE)

    return docs.withColumn(out, scan(F.col(text)))
