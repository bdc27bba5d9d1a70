"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes the session, the documents that the stage before it kept
and the folder of the input tables, and returns a frame; ``run`` writes each result to the shared
folder and reads it again for the next stage. All stages but the last return the columns of
``documents``; the last returns the training sequences' pieces.

Defined for odd input: a null text is a text without letters, so the first stage drops it. Rows that
repeat a doc_id are one document. An empty table gives empty results. Columns other than those of
``documents`` are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm import exact_dedup, language_id, mixing, near_dedup, packing, storage, tokens

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SEQUENCE_TOKENS = 2048


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or that are likelier not in the language found than in it."""
    docs = docs.select(*COLUMNS)
    model = language_id.train(docs, tokens.tokenizer_file("piece_bpe_32k.model"))
    found = docs.withColumn("found", language_id.predicted(F.col("text"), model))
    return found.where((F.col("found.lang_pred") != language_id.UNKNOWN) & (F.col("found.score") >= 0.5)).select(*COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest doc_id."""
    copies = exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by fingerprints within 2 bits, keep the one with the smallest doc_id."""
    copies = (near_dedup.near_duplicates(docs, words=3, radius=2)
              .where("doc_id != component_id").select("doc_id"))
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 3, 1, 2 in a mix of 1.5 times the words."""
    mixed = mixing.mix(docs, weights=(3, 1, 2), share=1.5, most=2).where("copies > 0").select("doc_id", "copies")
    return (docs.select(*COLUMNS).join(mixed, "doc_id")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (2 bytes each) of all documents, each at its place in a training sequence of 2048 tokens."""
    pieces = packing.token_pieces(docs, tokens.tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0,
                                  id_bytes=2)
    return packing.pack(storage.cut(pieces), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of the ``documents`` table, one row per piece."""
    folder = f"{storage.shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
