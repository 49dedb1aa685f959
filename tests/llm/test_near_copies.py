"""Near copies against the likeness of all pairs of made-up texts."""

from __future__ import annotations

import random
from itertools import combinations
from math import ceil, comb

import numpy as np

from pyspark.sql import functions as F

from skylanes.llm import fingerprints, near_copies
from skylanes.llm.text import letters_apart, letters_apart_column
from tests.llm.support import ODD_TEXTS, documents


def test_likeness_is_the_probability_jaccard():
    draw = np.random.default_rng(1)
    for _ in range(50):
        x, y = draw.integers(0, 4, (2, 12)).astype(float)
        if not x.any() or not y.any():
            continue
        plain = sum(1 / max(sum(max(x[i] / x[d], y[i] / y[d]) for i in range(12)), 1e-9) for d in range(12) if x[d] and y[d])
        sets = [(np.flatnonzero(v).astype(np.uint64), v[v > 0]) for v in (x, y)]
        assert abs(near_copies.likeness(*sets) - plain) < 1e-9


def test_signatures_estimate_the_likeness():
    draw = np.random.default_rng(2)
    a = near_copies.mix(np.arange(400, dtype=np.uint64))
    first = (np.sort(a[:300]), draw.integers(1, 5, 300).astype(float))
    second = (np.sort(a[40:340]), draw.integers(1, 5, 300).astype(float))
    one, other = near_copies.signatures([first, second])
    assert abs((one == other).mean() - near_copies.likeness(first, second)) < 0.12


def test_signatures_lose_no_more_pairs_than_bands_do():
    like, size = near_copies.THRESHOLD, near_copies.SIZE
    by_bands = (1 - like**near_copies.ROWS) ** near_copies.BANDS
    under = range(ceil(near_copies.CLEARLY_LESS * size))
    assert sum(comb(size, k) * like**k * (1 - like) ** (size - k) for k in under) <= by_bands


def test_groups_against_all_pairs(spark):
    draw = random.Random(3)
    texts = [*ODD_TEXTS]
    for _ in range(12):
        words = [f"w{draw.randint(0, 3000)}" for _ in range(draw.choice([8, 150, 400]))]
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 6)):
            edited = list(words)
            for _ in range(draw.choice([0, 1, 2, 6])):
                edited[draw.randrange(len(edited))] = f"new{draw.randint(0, 99)}"
            texts.append(" ".join(edited))
    shingler = near_copies.Shingler()
    sets = [shingler.shingles((t or "").encode()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (texts[a] or "") == (texts[b] or "") or near_copies.likeness(sets[a], sets[b]) >= near_copies.THRESHOLD:
                root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root):
            break
    docs = documents(spark, texts)
    assert {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs).collect()} == dict(enumerate(root))
    kept = near_copies.without_near_copies(docs)
    assert {r.doc_id for r in kept.collect()} == set(root)
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_small_edits_of_texts_without_spaces(spark):
    draw = random.Random(8)
    text = "".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(700))
    other = "".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(700))
    texts = [text, text[:350] + "字" + text[351:], other, "ไทย" + text]
    groups = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(documents(spark, texts)).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 0}
    prints = [r.fingerprint for r in fingerprints.with_fingerprint(documents(spark, texts)).orderBy("doc_id").collect()]
    pair = spark.createDataFrame([(prints[0], prints[1], prints[2])], "a array<bigint>, b array<bigint>, c array<bigint>")
    near, far = pair.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.8 and far == 0


def test_letters_stand_apart_alike_in_bytes_and_columns(spark):
    texts = [*ODD_TEXTS, "a中b “quoted” – café ありがとう ไทย 한국어 ꀀ 😀"]
    found = documents(spark, texts).orderBy("doc_id").select(letters_apart_column(F.col("text"))).collect()
    assert [r[0] for r in found] == [t if t is None else letters_apart(t.encode()).decode() for t in texts]
    assert letters_apart("中文".encode()).decode().split() == ["中", "文"]
