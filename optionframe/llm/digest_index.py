"""Exact deduplication of texts against a lasting index of their digests.

The index is a table with one row per distinct text, bucketed and sorted by the text's
digest.  New documents meet it in a sort-merge join that reads the index bucket by
bucket without shuffling it; texts that it doesn't know are appended.  So a corpus can
grow batch by batch, and no batch reads earlier texts again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optionframe.llm.hot_groups import join_groups


def create_index(spark: SparkSession, name: str, path: str, buckets: int = 200) -> str:
    """Create the index table `name` over the folder `path`, or attach a folder that holds one.

    An index keeps the number of buckets it was made with; a folder attached in a new
    session needs the same number again.  Choose it so that a bucket's digests, about 80 bytes
    a text, suit one task.  Returns the name.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased, in hex; a null text counts as empty."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(plain, 256)


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Find the documents whose text is new, and add those texts to the index.

    Reads `doc_id` (long) and `text`; other columns are ignored.  Texts are equal when they differ
    at most in the case of A-Z.  Returns one row per input row: doc_id, keep_id (the
    document that stands for the text: the one in the index, or else the largest doc_id of
    this batch), group_size (rows of this batch with the text), kept (doc_id = keep_id) and
    text_sha256.  Rows that repeat a doc_id and its text are kept or dropped together,
    and so are rows without a doc_id; a null doc_id stands for a text only if no other can.
    An empty table gives an empty result.  Running a batch again changes nothing.
    """
    spark = docs.sparkSession
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")).checkpoint()
    groups = (digests.groupBy("digest").agg(F.max("doc_id").alias("largest"), F.count("*").alias("group_size"))
              .repartition(buckets, "digest").checkpoint())

    unknown = groups.hint("merge").join(spark.table(index), "digest", "left_anti")
    (unknown.select("digest", F.col("largest").alias("keep_id")).repartition(buckets, "digest")
     .write.insertInto(index))

    known = groups.hint("merge").join(spark.table(index), "digest").select("digest", "keep_id", "group_size").checkpoint()
    return (join_groups(digests, known, ["digest"], "group_size")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))
