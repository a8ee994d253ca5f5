"""Turn raw documents into packed training sequences, one stage after the other.

Every stage takes what the one before it kept, and its result is written and read
again before the next begins. So a stage never runs twice, and a restarted job can
look at what each of them did.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import near_duplicates, packing, queries, repeated_phrases, repetition, toxicity
from ledgerflow.session import scratch_path
from ledgerflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model is sure about."""
    name = "_toxicity"
    scored = toxicity.score(docs, queries.toxicity_model(spark, sf_dir), name)
    return scored.where(F.col(name) < queries.TOXIC_SCORE).drop(name)


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are too short or repeat themselves."""
    return repetition.keep_unrepetitive(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that several documents share; the others' texts stay as they are."""
    cut = repeated_phrases.remove_repeated_passages(docs, keep_unchanged=True)
    columns = [F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns]
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))
        columns[docs.columns.index("n_chars")] = length.alias("n_chars")
    return cut.select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return packing.pack(docs, queries.tokenizer_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_repetitive),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
