"""The corpus operators applied to whole tables: each job takes (spark, sf_dir).

sf_dir holds the tables as Parquet. Each job adds to its operator only the columns of a short
digest of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    ngram_join,
    pieces,
    resampling,
    secrets,
    text_rules,
    text_scoring,
    token_files,
    vector_codes,
    vector_search,
)
from gridlake.session import scratch_path, write_once


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def equal_document_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, which one of those with an equal text stays."""
    return exact_dedup.find_equal_texts(_read(spark, sf_dir, "documents"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mixture of all sources takes."""
    return mixing.mix_sources(_read(spark, sf_dir, "documents"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files and list what the files hold for each document."""
    path = scratch_path(spark, "token-files")
    tokenizer = token_files.tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(_read(spark, sf_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_index(spark, path)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; one fold of five is held out of the training."""
    documents = _read(spark, sf_dir, "documents")
    held_out = language_id.fold(F.col("doc_id"), 5) == 0
    model = language_id.train(documents.where(~held_out))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, decode them, and list a digest of both."""
    model = token_files.tokenizer_file("piece_bpe_32k.model")
    encoded = write_once(pieces.encode_texts(_read(spark, sf_dir, "documents"), model), "piece-ids")
    return pieces.digest(encoded, model)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the component of documents that share most of its word 5-grams."""
    return ngram_join.link_similar(_read(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector by whole inner product."""
    return vector_search.top_k(_read(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a language model; one fold of seven is held out of the training."""
    held_out = language_id.fold(F.col("doc_id"), 7) == 2
    scored = text_scoring.score_texts(_read(spark, sf_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and list the secrets of every document."""
    documents = _read(spark, sf_dir, "documents")
    found = secrets.find_secrets(documents, secrets.learn_randomness(secrets.labelled_strings(documents)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.listed(known), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def document_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without runs of lines that occur earlier."""
    return line_dedup.drop_repeated_lines(_read(spark, sf_dir, "documents")).select("doc_id", "text", "n_deleted")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each document's words, symbols and repetitions, and whether it is good enough to keep."""
    return text_rules.judge(_read(spark, sf_dir, "documents"))


def vector_code_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A short code for every vector, with the error it makes."""
    return vector_codes.compress(_read(spark, sf_dir, "embeddings"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw five percent of the documents, those like the benchmark texts with a higher chance."""
    return resampling.resample(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))
