"""Corpus jobs over the tables of a data folder, each a short use of one operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm import language, mixing, near_copies, packing, personal, quality, repeats, secret_scan, spelling, token_files, vector_codes, warc
from vigilo.llm.tables import documents, run_dir


def tokenizer_file() -> str:
    """The tokenizer that the jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.packed_documents(documents(spark, data_dir), tokenizer_file())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and repetition counts of each document, and whether the quality rules keep it."""
    docs = documents(spark, data_dir)
    model = quality.train(docs, documents(spark, data_dir, "labels"))
    return quality.judge(docs.select("doc_id", "text"), model).drop("text")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as token-id files, read them back, and list what they hold."""
    files = token_files.write_tokens(documents(spark, data_dir), run_dir(spark, "tokens"), tokenizer_file())
    return token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from a model that never sees a fixed quarter of them."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read the archives back, and list their records."""
    files = warc.write_archives(documents(spark, data_dir, "pages"), run_dir(spark, "warc"))
    return warc.read_archives(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal.personal_data(documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture of all sources at their target weights takes of each document."""
    return mixing.taken_words(documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return secret_scan.secrets(documents(spark, data_dir))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies.near_copies(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to passages of earlier ones, and a digest of the others."""
    found = repeats.without_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with their near words and most common forms."""
    return spelling.spelling_variants(documents(spark, data_dir))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short codes of all embeddings, with their errors."""
    return vector_codes.codes_and_errors(documents(spark, data_dir, "embeddings"))
