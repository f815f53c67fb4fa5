"""The text operators applied to the tables of a folder, each as a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipmetrics.llm import copies, decontaminate, language, licenses, minhash, packing, pages, repeats, scoring, whitening
from clipmetrics.llm.page_samples import labelled_pages


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document by the checksum of its id, the same for every run; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document; a third of them, ``held_out``, is not learned from."""
    docs = table(spark, root, "documents").withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    book = language.train(docs.filter(~F.col("held_out")))
    told = docs.select("doc_id", "held_out", language.language(F.col("text"), book).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score", "told.ambiguous")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document has in common with benchmark items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, table(spark, root, "benchmark")).select("doc_id", "contamination.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document by a model that a seventh of them, ``held_out``, is kept from."""
    docs = table(spark, root, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 7) == 2).alias("held"))
    return scoring.score_texts(docs, "held")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 4096 tokens from all documents."""
    return packing.pack(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    model = pages.ContentModel(labelled_pages())
    read = table(spark, root, "pages").select("page_id", "url", pages.main_text(F.col("html"), model).alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    found = table(spark, root, "documents").select("doc_id", licenses.detections(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.withColumn("base_labels", F.array_join("base_labels", ",")).withColumn("labels", F.array_join("labels", ","))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return minhash.near_duplicates(table(spark, root, "documents")).select("doc_id", "class_id", "class_size")


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    found = repeats.remove_repeats(table(spark, root, "documents"), with_text=False)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def group_equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text but for the case of A-Z, and which one of them stays."""
    docs = table(spark, root, "documents").select("doc_id", "text", F.sha2(copies.normalised(F.col("text")), 256).alias("text_sha256"))
    return copies.equal_texts(docs, keep=["text_sha256"]).select("doc_id", "copies.*", "text_sha256")


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of each embedding, one row for each."""
    found = whitening.whiten(table(spark, root, "embeddings").select("vec_id", "embedding"), count=32)
    rows = found.select("vec_id", "white", F.posexplode(F.arrays_zip("white.whitened", "white.explained")))
    return rows.select(
        "vec_id", (F.col("pos") + 1).alias("component"), "white.n", "white.deviation", "col.whitened", "col.explained", "white.identity_error",
    )
