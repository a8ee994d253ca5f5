"""The operators applied to whole tables of a folder, with the figures that describe their results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    bin_completion, filter_audit, forced_boundaries, near_duplicates, packing, repeated_phrases, repetition, token_counts, token_files, top_k,
    toxicity, url_filter,
)
from ledgerflow.session import scratch_path
from ledgerflow.sources.tables import read_table

URL_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
]

TOXIC_SCORE = 0.7


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to files of directly addressable codes, and describe what the files hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), 2, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    rows = forced_boundaries.encode_and_decode(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
    return rows.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens: one row for each piece."""
    pieces = packing.pack(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whole_documents_packed(spark: SparkSession, root: str) -> DataFrame:
    """All documents in as few sequences of at most 2048 tokens as a search finds, cut only where they are longer: one row for each piece."""
    pieces = bin_completion.pack_whole(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, in every order in which they can run."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of every document, and whether it is kept."""
    return repetition.judge_repetition(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every 50th embedding with all others, in steps of 1/256."""
    table = read_table(spark, root, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_k.search(table.where(finite).select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' URLs the host and path rules allow or block."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read_table(spark, root, "pages"), rules)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates.find_near_duplicates(read_table(spark, root, "documents"), shingle=3, threshold=0.85)


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur again."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return repeated_phrases.remove_repeated_passages(documents).select(
        "document.doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def _held_out() -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents that are not held out."""
    return toxicity.fit(read_table(spark, root, "documents"), read_table(spark, root, "labels").where(~_held_out()))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, and whether it reaches the bar."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, root))
    return scored.select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
