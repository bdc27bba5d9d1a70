"""The corpus operators over the tables of one data folder, with the settings used in production.

Each function takes a session and a folder with ``<table>.parquet`` and returns one row per document
or page, with digests in place of long values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm import (exact_dedup, html_text, language_id, license_scan, mixing, near_dedup, packing,
                         quality, storage, token_files, tokens, vector_codes)

SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
LANGUAGE_PIECES = "piece_bpe_32k.model"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens, and their checksums."""
    pieces = packing.token_pieces(documents(spark, root), tokens.tokenizer_file(VOCABULARY), SEQUENCE_TOKENS, end_id=0)
    pieces = storage.cut(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.pack(pieces, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, by source weights 3, 1, 2."""
    mixed = mixing.mix(documents(spark, root), weights=(3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of 3-word shingles, and the documents connected by at most 2 differing bits."""
    found = near_dedup.near_duplicates(documents(spark, root), words=3, radius=2)
    return found.withColumn("fingerprint", near_dedup.fingerprint_text())


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return exact_dedup.exact_duplicates(documents(spark, root), carried={"text_sha256": digest})


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds of them that are not held out."""
    rows = documents(spark, root).select("doc_id", "text", "lang", (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    model = language_id.train(rows.where("not held_out"), tokens.tokenizer_file(LANGUAGE_PIECES))
    found = rows.select("doc_id", "held_out", language_id.predicted(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as files of 2048-token sequences, and read every document's ids back from them."""
    rows = documents(spark, root)
    folder = token_files.new_folder(rows)
    files = token_files.write(rows, folder, tokens.tokenizer_file(VOCABULARY), SEQUENCE_TOKENS, end_id=2)
    return token_files.read(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the corpus that states a licence, and the licence's family."""
    return license_scan.notices(documents(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    storage.prepare(spark)
    return (pages.select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Codes of 16 parts for all embeddings, and how much of the vectors they lose, by vector and by label."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    found, books = vector_codes.codes(vectors, parts=16, entries=64, rounds=2, scale=256, carried=("label",))
    found = vector_codes.group_sums(found, "label", "error", "label_error")
    return found.select("vec_id", "code", "error", "label_error",
                        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled three quarters that are not held out."""
    rows = documents(spark, root).select("doc_id", "text", (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(rows.where("not held_out").join(labels, "doc_id"))
    found = rows.select("doc_id", "held_out", quality.score(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
