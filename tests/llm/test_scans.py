"""Word scans, fingerprints and tokens against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylanes.llm import bpe, contamination, fingerprints, licenses, neighbours
from skylanes.llm.text import tokenizer_file
from tests.llm.support import ODD_TEXTS, documents, words


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_tokens_equal_those_of_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer

    known = Tokenizer.from_str(tokenizer)
    draw = random.Random(3)
    pieces = ["a", "b", " ", "  ", "\n", "\t", "é", "中", "1", "'s", "<|endoftext|>", "!", "😀", "the", "\x00", "aaaa"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(2000)] + [t or "" for t in ODD_TEXTS]
    codec = bpe.PairIndexCodec(tokenizer)
    for text, packed in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
        assert codec.decode(packed) == text


def test_tokens_round_trip_in_spark(spark, tokenizer):
    docs = documents(spark)
    back = bpe.decode_ids(bpe.encode_text(docs, tokenizer), tokenizer, text="back").orderBy("doc_id").collect()
    assert [r.back for r in back] == [t or "" for t in ODD_TEXTS]
    assert {r.score for r in back} == {"kept"}
    assert bpe.encode_text(docs.limit(0), tokenizer).count() == 0


def test_license_spans_against_plain_search(spark):
    texts = [*ODD_TEXTS, "MIT-License and mit license", "Apache Licence, GENERAL public license", "submit license", "mit", "emit license"]
    found = licenses.license_spans(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        own = words(text)
        expected = sorted(
            (i, label)
            for notice, label in licenses.NAMES.items()
            for i in range(len(own))
            if own[i : i + len(notice.split())] == notice.split()
        )
        exact = sorted((s.word, s.label) for s in row.licenses.spans if s.errors == 0)
        assert row.licenses.n_words == len(own)
        assert exact == expected
    misspelt = [s for s in found[11].licenses.spans if s.errors]
    assert [(s.label, s.text) for s in misspelt] == [("apache", "apache licence")]


def test_many_notices_in_one_text_take_time_in_proportion():
    searches = [licenses.NoticeSearch("mit license", "mit")]
    started = time.process_time()
    spans = licenses.scan_text(b"mit license " * 80_000, searches)["spans"]
    assert [s["word"] for s in spans] == list(range(0, 160_000, 2))
    assert time.process_time() - started < 20  # counting words anew for each would take minutes


def test_contamination_against_brute_force(spark):
    draw = random.Random(5)
    vocabulary = ["the", "of", "Élan", "élan", "x1", "word", "other", "K"]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    items = [text(14), text(14), "the of the", "", None, text(10)]
    texts = [*ODD_TEXTS, *[text(draw.randint(0, 40)) for _ in range(60)], items[0] + " and " + items[5], "THE. of, the"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = contamination.contamination(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    windows = [(i, w[s : s + 10]) for i, t in enumerate(items) if (w := words(t)) for s in range(max(1, len(w) - 9))]
    for row, text in zip(found, texts, strict=True):
        own, hit, names = words(text), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(item)
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(own), len(hit), names)
    kept = contamination.without_contaminated(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if not r.n_hit}
    assert contamination.contamination(documents(spark), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_fingerprints_follow_common_text(spark):
    draw = random.Random(7)
    base = [f"w{draw.randint(0, 500)}" for _ in range(400)]
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base[:300] + ["new"] * 100), " ".join(f"v{i}" for i in range(400))]
    prints = {r.doc_id: r.fingerprint for r in fingerprints.with_fingerprint(documents(spark, texts)).collect()}
    assert prints[5] == prints[6] and prints[0] == prints[1]
    assert all(prints.values())
    pairs = spark.createDataFrame([(prints[10], prints[11], prints[12])], "a array<bigint>, b array<bigint>, c array<bigint>")
    near, far = pairs.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.5 and far == 0


def test_long_texts_keep_every_anchor(spark):
    base = [f"w{i}" for i in range(6000)]
    edited = [*base[:3000], "new", *base[3001:]]
    other = [*(f"v{i}" for i in range(3000)), *base[100:160], *(f"u{i}" for i in range(3000))]
    swapped = [*base[3000:], *base[:3000]]
    texts = [" ".join(x) for x in (base, base, edited, other, swapped, ["same"] * 50, ["same"] * 100)]
    prints = fingerprints.with_fingerprint(documents(spark, texts))
    pairs = prints.alias("x").join(prints.alias("y"), F.expr("x.doc_id <= y.doc_id"))
    x, y = F.col("x.fingerprint"), F.col("y.fingerprint")
    rows = pairs.select(F.col("x.doc_id").alias("i"), F.col("y.doc_id").alias("j"), fingerprints.likeness(x, y).alias("like"), fingerprints.common_places(x, y).alias("at"))
    found = {(r.i, r.j): r for r in rows.collect()}
    assert found[0, 1].like == 1
    assert 0.99 < found[0, 2].like < 1
    assert 0 < found[0, 3].like < 0.02
    assert all(100 <= m.a < 160 and m.b - m.a == 2900 for m in found[0, 3]["at"])
    assert 0.99 < found[0, 4].like < 1
    assert found[5, 6].like == 47 / 97


def test_anchors_keep_their_hash_when_text_moves(spark):
    text = " ".join(f"w{i * i % 97}" for i in range(80))
    rows = fingerprints.anchors(documents(spark, [text, "some words before " + text])).orderBy("doc_id").collect()
    first, moved = [{(a.place + shift, a.hash) for a in r.anchors} for r, shift in zip(rows, (3, 0))]
    assert first <= moved and len(first) > 10


@pytest.mark.parametrize("ids", [[5], [3, 1, 2], list(range(0, 9000, 3)), [1, 10**12, 7, -5, None]])
def test_next_row_over_the_whole_table(spark, ids):
    spread, window = neighbours.in_descending_ranges(spark.createDataFrame([(i,) for i in ids], "id bigint"), "id")
    found = spread.withColumn("next", F.lead("id").over(window)).where("NOT _guest").collect()
    order = sorted((i for i in ids if i is not None), reverse=True)
    expected = dict(zip(order, order[1:] + order[:1]))
    if None in ids:
        expected[order[-1]] = None
    assert {r.id: r.next for r in found if r.id is not None} == expected
