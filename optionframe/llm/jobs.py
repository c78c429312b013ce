"""Corpus jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds `documents`,
`labels` and `embeddings`, applies one operator of this package to the whole
table and returns the result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optionframe.config import fresh_dir
from optionframe.llm import byte_bpe, cap_filters, digest_index, languages, minhash, mixing, secrets, suffix_tree, token_counts, toxicity, vector_search


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def top_vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches among all embeddings for each one whose id is divisible by 100."""
    return vector_search.top_matches(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; one document in four is held out of the fit."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(toxicity.fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = languages.learn_languages(docs.where(~held_out))
    return languages.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    return byte_bpe.digest_documents(_documents(spark, data_dir), _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of each document; one document in seven is held out of the fit."""
    return suffix_tree.score_texts(_documents(spark, data_dir), toxicity.fold(F.col("doc_id"), 7) != 2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of one and a half times all words takes."""
    return (mixing.mix_sources(_documents(spark, data_dir))
            .select("doc_id", "size", "source_size", "target", "taken", "copies", "source"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of each document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in each document."""
    return secrets.secret_report(_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; one labelled document in five is held out of the fit."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(toxicity.fold(F.col("doc_id"), 5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    lexicon = toxicity.learn_terms(toxicity.labelled_sample(docs, labels))
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return cap_filters.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z, by way of a new digest index."""
    index = digest_index.create_index(spark, f"text_digests_{uuid.uuid4().hex}", fresh_dir(spark, "text-digests"))
    return digest_index.deduplicate(_documents(spark, data_dir), index)
