"""How filters interact: what each of them removes, in every order in which they can run.

Five conditions are judged on every document. Which documents fail which of them is
all that the order of filters depends on, so documents are counted once by the
combination they fail. Every order is then worked out from at most 32 counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import Words, sliced, split_words
from ledgerflow.session import scratch_path

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DIFFERENT = 65  # percent of the words
MOST_CAPITALS = 5  # percent of the characters
MARKS = r"[#$%&*|]"
#: Copies of one text that are compared in the same task.
COPIES_TOGETHER = 10_000
_COPY = 1 << FILTERS.index("E")


def _different_words(words: Words) -> np.ndarray:
    """How many different words each text has: those places that were the last to write down their word."""
    places, last = np.arange(len(words.codes)), np.empty(len(words.distinct), np.int64)
    out = np.zeros(len(words.counts), np.int64)
    for i, (start, end) in enumerate(zip(words.starts[:-1].tolist(), words.starts[1:].tolist())):
        codes, own = words.codes[start:end], places[start:end]
        last[codes] = own
        out[i] = np.count_nonzero(last[codes] == own)
    return out


def text_failures(texts: pa.Array) -> np.ndarray:
    """Which conditions each text fails by itself, one bit each: few words (A), repeated words (B), capitals (C), marks (D)."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    fails = [
        words.counts < LEAST_WORDS,
        100 * _different_words(words) < LEAST_DIFFERENT * words.counts,
        100 * np.asarray(pc.count_substring_regex(texts, "[A-Z]"), np.int64) > MOST_CAPITALS * np.asarray(pc.utf8_length(texts), np.int64),
        np.asarray(pc.match_substring_regex(texts, MARKS)),
    ]
    return sum(fail.astype(np.int32) << i for i, fail in enumerate(fails))


def _judged(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the conditions that the text fails by itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            fails = pa.array(text_failures(batch.column("text")), pa.int32())
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), fails], ["doc_id", "part", "fails"])

    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(run, "doc_id long, part string, fails int")


def later_copies(documents: DataFrame) -> DataFrame:
    """``doc_id`` of every document whose text a smaller ``doc_id`` has too.

    A semi join on the text's hash, the text itself and a smaller id. Only texts whose hash
    occurs again take part, and only their smallest id stands on the other side. Both
    sides of a text with many copies are spread over several tasks.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "text-hashes")
    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    texts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").write.parquet(path)
    repeated = spark.read.schema("hash long, n long").parquet(path)
    parts = F.ceil(F.col("n") / COPIES_TOGETHER)
    copies = texts.join(repeated, "hash").select("doc_id", "text", "hash", parts.alias("parts"))
    smallest = copies.groupBy("hash", "text", "parts").agg(F.min("doc_id").alias("smallest_id"))
    smallest = smallest.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    copies = copies.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    same = [copies[c] == smallest[c] for c in ("hash", "part", "text")]
    return copies.join(smallest, [*same, smallest["smallest_id"] < copies["doc_id"]], "left_semi").select("doc_id")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their source) and ``fails`` (bits of the conditions), with those of good quality and toxic ones.

    Null sources and texts count as empty. Rows with the same ``doc_id`` are one document, which fails what any
    of them fails and has the smallest of their sources; rows without one are documents of their own and no copies.
    """
    none = F.lit(0)
    # A row without an id is a group of its own.
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("own")
    judged = _judged(documents).select("*", own, none.alias("good"), none.alias("toxic"))
    no_part, not_alone = F.lit(None).cast("string").alias("part"), F.lit(None).cast("long").alias("own")
    copied = later_copies(documents).select("doc_id", no_part, F.lit(_COPY).alias("fails"), not_alone, none.alias("good"), none.alias("toxic"))
    labelled = labels.select("doc_id", no_part, none.alias("fails"), not_alone, *(
        F.coalesce((F.col(c) == 1).cast("int"), none).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))
    ))
    known = judged.unionByName(copied).unionByName(labelled).groupBy("doc_id", "own").agg(
        F.min("part").alias("part"), F.bit_or("fails").alias("fails"), F.max("good").alias("good"), F.max("toxic").alias("toxic")
    )
    # Labels without a document have no part.
    return known.where("part is not null").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.sum("good").cast("long").alias("good"), F.sum("toxic").cast("long").alias("toxic")
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each source, order of the five filters and step in it; no rows without documents.

    ``kept`` after the step, ``removed`` in it, ``redundant`` (fail its filter, but an earlier one removed them),
    ``unique_fails`` (fail only its filter), ``good_lost`` and ``toxic_lost`` (removed here, by label), and
    ``shapley``: what its filter removes, summed over all orders.
    """
    counts = failure_counts(documents, labels)
    orders = ["".join(order) for order in permutations(FILTERS)]
    fails = F.concat(*(F.when(F.col("fails").bitwiseAND(1 << i) != 0, letter).otherwise("") for i, letter in enumerate(FILTERS)))
    steps = counts.select(
        "part", "n", "good", "toxic", fails.alias("fails"), F.explode(F.split(F.lit(" ".join(orders)), " ")).alias("filter_order")
    ).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    own, earlier = F.expr("substring(filter_order, step, 1)"), F.expr("substring(filter_order, 1, step - 1)")
    fails_own, still_there = F.contains(F.col("fails"), own), F.call_function("translate", earlier, F.col("fails"), F.lit("")) == earlier
    # A document that fails k filters is removed by each of them in the k-th part of all orders.
    share = F.floor(F.lit(len(orders)) / F.length("fails"))

    def total(condition: Column, what: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(what) if isinstance(what, str) else what).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(still_there & ~fails_own).alias("kept"), total(still_there & fails_own).alias("removed"),
        total(~still_there & fails_own).alias("redundant"), total(F.col("fails") == own).alias("unique_fails"),
        total(still_there & fails_own, "good").alias("good_lost"), total(still_there & fails_own, "toxic").alias("toxic_lost"),
        total(fails_own, F.col("n") * share).alias("shapley"),
    )
