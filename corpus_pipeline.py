"""From raw documents to training ids, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before it kept; its result is written and read again before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionframe.config import fresh_dir
from optionframe.llm import byte_bpe, minhash, mixing, secrets, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the lexicon learned from all labels finds toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    lexicon = toxicity.learn_terms(toxicity.labelled_sample(docs, labels))
    return docs.where(toxicity.toxicity_of("text", lexicon) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id; documents without words stay.

    A row is known by its doc_id and text together, so documents that share an id are told apart,
    and rows that repeat both count once.
    """
    key = max(docs.columns, key=len) + "_"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = minhash.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    first = F.min_by(key, F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = groups.join(keyed.select(key, "doc_id").distinct(), key).groupBy("component_id").agg(first.alias(key)).select(key)
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn each text into token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(docs, ranks).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the results lie under the checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
