"""Jobs ``f(spark, data_dir)`` that apply the text operators to whole tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylanes.llm import bpe, class_lm, contamination, fingerprints, languages, licenses, main_text, near_copies as near_copies_of, neighbours, rank_bpe, toxicity, warc
from skylanes.llm.text import few_texts_at_once, in_fold, tokenizer_file
from skylanes.session import work_dir
from skylanes.sources.tables import read_table

# Rows of one of three folds by document id are held out from learning.
FOLDS, HELD_OUT = 3, 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the documents teaches nothing and can test the model."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT))
    machine = toxicity.learn_toxicity(docs, labels)
    return docs.select(
        "doc_id",
        in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"),
        toxicity.toxicity_column(docs, machine).alias("score"),
    ).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the number of tokens and digests of ids and text."""
    few_texts_at_once(spark)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    ids = bpe.encode_text(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return bpe.decode_ids(ids, tokenizer).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def rank_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document by token ranks; return the number of tokens and digests of ids and bytes."""
    few_texts_at_once(spark)
    ranks = rank_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = rank_bpe.encode_by_rank(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return rank_bpe.decode_by_rank(ids, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in every document, exact and misspelt ones."""
    found = licenses.license_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("licenses.spans")
    exact = F.filter(spans, lambda s: (s["errors"] == 0) & s["notice"].isin(*licenses.NAMES))
    starts = F.transform(exact, lambda s: s["word"])

    def joined(some):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(some, lambda s: s["label"]))))

    likeness = F.transform(spans, lambda s: 1 - s["errors"] / F.length(s["notice"]))
    return found.select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(spans).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents teaches nothing and can test the model."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    few_texts_at_once(spark)
    model = languages.learn_languages(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), languages.language_column(docs, model).alias("_language")
    ).select("doc_id", "held_out", "_language.lang_pred", "_language.score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of every document that repeat benchmark passages, and name the items."""
    found = contamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose last third comes from the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spread, following = neighbours.in_descending_ranges(docs, "doc_id")
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(
        F.substr("text", F.lit(1), F.char_length("text") - third), F.substr("_next_text", F.lit(1), third)
    )
    paired = (
        fingerprints.with_fingerprint(spread, "text", "_print")
        .withColumns({"_next_text": F.lead("text").over(following), "_next_print": F.lead("_print").over(following)})
        .where(~F.col("_guest"))
        .withColumn("_edited", edited)
    )
    return fingerprints.with_fingerprint(paired, "_edited", "_edited_print").select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.digest(F.col("_print")).alias("fingerprint"),
        fingerprints.digest(F.col("_edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("_print"), F.col("_edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("_print"), F.col("_next_print")).alias("near_next"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and report what the archives hold."""
    folder = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    headers = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes bigint"
    records = spark.read.format("warc").schema(headers).load(folder)

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based and a unigram model; a tenth of the documents teaches nothing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    few_texts_at_once(spark)
    model, words = class_lm.learn_class_model(docs.where(~held_out))
    unigram = math.log10(model.total + class_lm.SMOOTHING * (model.distinct + 1))
    return class_lm.score_texts(docs, model, words).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("log10_counts") - F.col("n_tokens") * unigram).alias("base_score"),
        F.col("log10_probability").alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text.with_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the group of near copies of every document, and the one document of it to keep."""
    groups = near_copies_of.near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))
