"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilo.llm import mixing, near_copies, packing, quality, secret_scan
from vigilo.llm.jobs import tokenizer_file
from vigilo.llm.tables import documents, materialize, quote


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality.train(documents(spark, data_dir), documents(spark, data_dir, "labels"))
    return quality.judge(docs, model).where("kept").select(*map(quote, docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.without_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 4096 tokens."""
    return packing.packed_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("secrets", hide_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; return the packed sequences."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
