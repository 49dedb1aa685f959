"""Learned operators on made-up texts: held-out accuracy, counts and clusters against plain code."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from skylanes.llm import class_lm, languages, toxicity
from tests.llm.support import ODD_TEXTS, documents


def test_languages_by_words_then_by_grams(spark):
    draw = random.Random(1)
    # Made-up words of two made-up languages.
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["zu", "krx", "ta"]}
    word = lambda lang: "".join(draw.choices(parts[lang], k=draw.randint(1, 5)))
    rows = [(i, " ".join(word(lang) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id < 80"))
    found = docs.select("lang", languages.language_column(docs, model).alias("f")).collect()
    assert sum(r.lang == r.f.lang_pred for r in found) >= 0.99 * len(found)
    odd = documents(spark)
    preds = {r.doc_id: r.f.lang_pred for r in odd.select("doc_id", languages.language_column(odd, model).alias("f")).collect()}
    assert [preds[i] for i in (0, 1, 2)] == ["und"] * 3 and preds[3] != "und"
    assert languages.learn_languages(docs.limit(0)).languages == []


def test_every_word_of_every_language_is_known(spark):
    # Made-up words: many frequent ones of one language, few of another.
    rows = [(i, " ".join(f"often{k}" for k in range(300)), "aa") for i in range(5)] + [(9, " ".join(f"rare{k}é" for k in range(80)), "bb")]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    words = [*(f"often{k}".encode() for k in range(300)), *(f"rare{k}é".encode() for k in range(80))]
    assert sorted(model.words.find(languages.SpacedWords(words).word_hashes())) == list(range(380))


def word_model(rows):
    """A model of made-up words: language, word, uses."""
    batches = [pa.RecordBatch.from_pylist([{"lang": lang, "word": w, "n": n} for lang, w, n in part]) for part in (rows[::2], rows[1::2]) if part]
    return languages.WordFirstModel(pa.Table.from_batches(languages.word_parts(iter(batches))))


def test_word_scores_against_plain_counting():
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcé中", k=draw.randint(1, 7)))
    counts = {(draw.choice(["x", "y", "z"]), word()): draw.randint(1, 9) for _ in range(300)}
    model = word_model([(*k, n) for k, n in counts.items()])
    tables = [{} for _ in range(6)]  # words, then n-grams by size: counts per language
    for (lang, w), n in counts.items():
        padded = f" {w} "
        grams = [(s, padded[i : i + s]) for s in range(1, 6) for i in range(len(padded) - s + 1)]
        for size, part in [(0, w), *(g for g in grams if g[1] != " ")]:
            tables[size].setdefault(part, dict.fromkeys("xyz", 0))[lang] += n
    total = [{lang: sum(row[lang] + 0.5 for row in t.values()) for lang in "xyz"} for t in tables]
    log = lambda size, part, lang: math.log((tables[size][part][lang] + 0.5) / total[size][lang])
    words = [word() for _ in range(300)] + ["q", "qa", "qqqqqqabc"]
    backed_off = 0
    for w, found in zip(words, model.word_scores([w.encode() for w in words]), strict=True):
        padded, parts = f" {w} ", [(0, w)] if w in tables[0] else []
        for size in range(5, 0, -1):
            parts = parts or [(size, g) for i in range(len(padded) - size + 1) if (g := padded[i : i + size]) in tables[size]]
        backed_off += w not in tables[0]
        expected = [sum(log(s, p, lang) for s, p in parts) / max(1, len(parts)) for lang in "xyz"]
        assert np.allclose(found, expected, atol=1e-4)
    assert backed_off > 100


def test_numbers_like_letters_are_no_letters():
    scorer = languages.Scorer(word_model([("aa", "word", 1)]))
    assert [lang for lang, _ in scorer.predict(["½ ² Ⅷ".encode(), b"x", b"", b"12"])] == ["und", "aa", "und", "und"]


def test_machine_learns_a_pair_that_no_term_shows_alone():
    draw = random.Random(2)
    texts, labels = [], []
    for _ in range(1200):  # made-up rule that no sum of weights can tell: toxic with exactly one of two terms
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        filler = [f"w{draw.randint(0, 40)}" for _ in range(6)]
        texts.append(" ".join(filler + ["insult"] * insult + ["group"] * group).encode())
        labels.append(float(insult != group))
    slots = [toxicity.term_slots(t) for t in texts]
    machine = toxicity.fit_machine(slots[:900], np.array(labels[:900]))
    right = sum((machine.score(s) >= 0.5) == bool(y) for s, y in zip(slots[900:], labels[900:]))
    assert right >= 270


def test_toxicity_with_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, *["a fine day", "a nasty day"] * 30])
    labels = spark.createDataFrame([(i, int(i % 2)) for i in range(10, 70)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    machine = toxicity.learn_toxicity(docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity_column(docs, machine)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[11] > 0.7 > 0.3 > scores[10]
    assert toxicity.learn_toxicity(docs, labels.limit(0)).score(toxicity.term_slots(b"nasty")) < 0.5


def test_class_model_counts_and_probabilities(spark):
    draw = random.Random(4)
    texts = [*ODD_TEXTS, *[" ".join(draw.choices(["The", "cat", "dog", "runs", "sits"], k=30)) for _ in range(40)]]
    docs = documents(spark, texts)
    model, counts = class_lm.learn_class_model(docs)
    assert class_lm.learn_class_model(docs.limit(0))[0].total == 0
    plain = Counter(w for t in texts for w in class_lm.tokens((t or "").encode()))
    assert {bytes(r.word): r.n for r in counts.collect()} == plain
    assert (model.total, model.distinct) == (plain.total(), len(plain))
    new = documents(spark, ["the unseen cat", None])
    rows = class_lm.score_texts(new, model, counts).orderBy("doc_id").collect()
    expected = sum(math.log10(plain[w] + 0.1) for w in [b"the", b"unseen", b"cat", b""])
    assert (rows[0].n_tokens, rows[0].n_known, rows[1].n_tokens) == (4, 3, 1)
    assert abs(rows[0].log10_counts - expected) < 1e-9
    assert all(r.log10_probability < 0 for r in rows)


def test_exchange_finds_planted_classes():
    size, draw = 24, np.random.default_rng(6)
    kind = np.arange(size) % 3
    pairs = np.where((kind[:, None] + 1) % 3 == kind[None, :], draw.integers(20, 40, (size, size)), 0).astype(float)
    found = class_lm.exchange_clusters(pairs, classes=3, sweeps=50)
    assert len({(a, b) for a, b in zip(kind, found)}) == 3


def test_every_word_gets_its_class_by_what_it_follows(spark):
    # Made-up words of four kinds that follow each other in a fixed order; far more words than are clustered one by one.
    draw = random.Random(8)
    kinds = [[f"{draw.randrange(10**9):x}" for _ in range(700)] for _ in range(4)]
    docs = documents(spark, [" ".join(draw.choice(kinds[i % 4]) for i in range(400)) for _ in range(400)])
    model, vocabulary = class_lm.learn_class_model(docs)
    kind_of = {w.encode(): k for k, words in enumerate(kinds) for w in words}
    members = {}
    for row in vocabulary.where("n > 20").collect():
        if row.word:
            members.setdefault(row["class"], Counter())[kind_of[bytes(row.word)]] += 1
    assert sum(c.total() for c in members.values()) > 2500
    assert sum(max(c.values()) for c in members.values()) > 0.95 * sum(c.total() for c in members.values())


def test_profiles_and_scores_against_plain_counting(spark, monkeypatch):
    draw = random.Random(5)
    texts = [*ODD_TEXTS, *[" ".join(draw.choices([f"w{i}" for i in range(900)], k=draw.randint(0, 90))) for _ in range(60)]]
    docs = documents(spark, texts).repartition(3)
    monkeypatch.setattr(class_lm, "FREQUENT_WORDS", 100)  # so that some words are joined in
    model, vocabulary = class_lm.learn_class_model(docs)
    words = {bytes(r.word): (r.n, r["class"]) for r in vocabulary.collect()}
    assert class_lm.OWN_WORDS <= len(model.places) < len(words)
    assert {w: n for w, (n, _) in words.items()} == Counter(w for t in texts for w in class_lm.tokens((t or "").encode()))
    own = [w for w, _ in sorted(words.items(), key=lambda p: (-p[1][0], p[0]))][: class_lm.OWN_WORDS]
    classes = class_lm.exchange_clusters(class_lm.item_pairs(docs, own))
    history = lambda w: classes[class_lm.Items(own)[w]]
    spoken = [[b"", *class_lm.tokens((t or "").encode())] for t in texts]
    follows = Counter((history(a), words[b][1]) for s in spoken for a, b in zip(s, s[1:]))
    after, size = Counter(), Counter()
    for (h, k), n in follows.items():
        after[h] += n
        size[k] += n
    kinds = Counter(k for _, k in words.values())

    def plain(text):
        total, before = 0.0, b""
        for w in class_lm.tokens((text or "").encode()):
            n, k = words[w]
            h = history(before)
            total += math.log10((follows[h, k] + 0.1) / (after[h] + 0.1 * class_lm.CLASSES))
            total += math.log10((n + 0.1) / (size[k] + 0.1 * (kinds[k] + 1)))
            before = w
        return total

    scores = {r.doc_id: r.log10_probability for r in class_lm.score_texts(docs, model, vocabulary).collect()}
    assert all(abs(scores[i] - plain(t)) < 1e-6 * (1 + abs(scores[i])) for i, t in enumerate(texts))


def test_sweeps_never_make_the_words_less_likely(spark):
    draw = np.random.default_rng(3)
    before = draw.poisson(draw.gamma(0.3, 4, (500, class_lm.CLASSES)))
    profiles = spark.createDataFrame(pa.Table.from_batches([class_lm.profile_batch([b"%d" % i for i in range(500)], before)]))
    start = np.zeros((class_lm.CLASSES, class_lm.CLASSES))
    np.add.at(start.T, np.arange(500) % class_lm.CLASSES, before)
    likely = lambda t: (t * np.log(np.maximum(t, 1e-9) / np.maximum(t.sum(axis=0), 1e-9))).sum()
    reached = [likely(start), *(likely(class_lm.exchange_words(profiles, start, n)[0]) for n in (1, 3))]
    assert reached[0] < reached[1] < reached[2]
