"""Clean a corpus for training, stage by stage, and encode it.

Each stage works on the documents that the one before it kept. ``run`` writes
every stage's documents below the session's shared folder and reads them back,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.llm import bpe, contamination, languages, near_copies, toxicity
from skylanes.llm.text import few_texts_at_once, stage, tokenizer_file
from skylanes.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a single letter; give the others without a language the predicted one.

    Where no document has a language to learn from, theirs stays null.
    """
    few_texts_at_once(spark)
    model = languages.learn_languages(docs)
    kept = docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = F.nullif(languages.language_column(kept, model)["lang_pred"], F.lit(languages.UNKNOWN))
    return kept.withColumn("_found", predicted).withColumn("lang", F.coalesce("lang", "_found")).drop("_found")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model marks."""
    few_texts_at_once(spark)
    machine = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.withColumn("_toxicity", toxicity.toxicity_column(docs, machine))
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    few_texts_at_once(spark)
    return near_copies.without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, their number, and whether decoding them gives the text again."""
    few_texts_at_once(spark)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    decoded = bpe.decode_ids(bpe.encode_text(docs, tokenizer), tokenizer, text="_decoded")
    return decoded.withColumns(
        {
            "n_tokens": (F.length("ids") / 4).cast("long"),
            "restored": F.col("_decoded") == F.coalesce("text", F.lit("")),
        }
    ).drop("_decoded")


STAGES = [
    ("languages", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
