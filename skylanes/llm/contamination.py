"""Benchmark passages in training texts, found through a hash table of benchmark windows.

A window is ``window`` consecutive words of a benchmark item; a shorter item is
one window. The table of windows is broadcast, keyed by each window's longest
word, which few text positions share. Every document word is looked up in it,
and a window counts only if all its words follow in the document. Everything
runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylanes.llm.text import ascii_lower, stage, words_column
from skylanes.operators.joins import bounded_broadcast

WINDOW = 10
# Windows that are broadcast at most; more are joined by a shuffle instead.
BROADCAST_WINDOWS = 2_000_000


def benchmark_windows(items: DataFrame, window: int = WINDOW, key: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows: ``words``, the place and text of the ``anchor``, and the ``items`` that hold them."""
    words = items.select(F.col(key).alias("item"), words_column(ascii_lower(F.col(text))).alias("all")).where(
        F.size("all") > 0
    )
    last = F.greatest(F.size("all") - window, F.lit(0))
    windows = words.select("item", "all", F.explode(F.sequence(F.lit(0), last)).alias("start")).select(
        "item", F.slice("all", F.col("start") + 1, window).alias("words")
    )
    longest = F.array_max(F.transform("words", lambda w: F.char_length(w)))
    anchor = F.element_at(F.filter("words", lambda w: F.char_length(w) == longest), 1)
    return (
        windows.groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("anchor", anchor)
        .withColumn("offset", (F.array_position("words", F.col("anchor")) - 1).cast("int"))
    )


def window_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and window that occurs in it: ``key, start, length, items``."""
    table = bounded_broadcast(benchmark_windows(items, window), BROADCAST_WINDOWS)
    placed = docs.select(F.col(key), words_column(F.col(text)).alias("_words")).select(
        key, "_words", F.posexplode_outer("_words").alias("_at", "_word")
    )
    start = F.col("_at") - F.col("offset")
    length = F.size("words")
    # The words are joined before comparing, since code generation covers no function over array elements
    # and each lookup would copy the document's words without it.
    found = ascii_lower(F.array_join(F.slice("_words", start + 1, length), " "))
    return (
        placed.join(table, F.lower("_word") == F.lower("anchor"))
        .where(start >= 0)
        .where(found == F.array_join("words", " "))
        .select(key, start.alias("start"), length.alias("length"), "items")
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside benchmark windows, and the ``items`` they come from.

    Null and empty texts have no words and no hits. Keys are taken as unique;
    rows with a null key are never hit. Other columns are left out.
    """
    hits = window_hits(docs, items, window, key, text)
    covered = F.transform("_spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    per_document = (
        hits.groupBy(key)
        .agg(F.collect_set(F.struct("start", "length")).alias("_spans"), F.collect_set("items").alias("_items"))
        .select(
            key,
            F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"),
            F.array_distinct(F.flatten("_items")).alias("items"),
        )
    )
    counted = docs.select(key, F.size(words_column(F.col(text))).cast("long").alias("n_words"))
    return counted.join(per_document, key, "left").select(
        key,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(per_document.schema["items"].dataType)).alias("items"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with all their columns; a null key is never hit."""
    hit = stage(window_hits(docs, items, window, key, text).select(key).distinct(), "contaminated")
    return docs.join(bounded_broadcast(hit, BROADCAST_WINDOWS), key, "left_anti")
