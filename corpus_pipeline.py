"""From raw documents to training tokens, in stages that each store their result.

Every stage is a function of (spark, docs, tables_dir): ``docs`` is what the stage
before it has kept and ``tables_dir`` the folder with the other tables. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm import quality_rules, repeated_passages, simhash_groups, source_mix, token_codec
from deskmetrics.llm.words import word_count
from deskmetrics.operators.materialize import computed_once


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the base filter and the learned quality rules keep."""
    return quality_rules.kept_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_groups.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages of 50 bytes and more that an earlier document has."""
    cut = repeated_passages.without_repeats(docs, readable=True).withColumn("text", F.col("kept"))
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mixture of sources takes it."""
    return source_mix.mixture(docs, word_count(F.col("text")))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text."""
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    encoded = docs.withColumn("_encoded", token_codec.encode_checked(F.col("text"), definition))
    return encoded.select("doc_id", "lang", "source", F.size("_encoded.ids").alias("n_tokens"), "_encoded.ids", "_encoded.decodes")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = computed_once(stage(spark, docs, tables_dir))
    return docs
