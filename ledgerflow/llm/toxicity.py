"""Score texts for toxicity with two Kneser-Ney language models, one for each class.

Both models estimate how likely a word is after the one before it. Pairs of words
that a class has not shown back off to the word, and words to their first letters,
by counts that the classes share: a rare expression then says little about either.
A text's score compares its log-likelihoods under the two models, per word, over the
whole text and over its most toxic passages, so length alone changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import Words, mixed, sliced, split_words
from ledgerflow.session import scratch_path

DISCOUNT = 0.75
STEM = 5
PASSAGE = 12
#: Pairs seen less often than this are left to their words.
LEAST_PAIR = 3
#: A model holds at most so many expressions, of 16 bytes each: those that change scores most. The rest is stored and joined with the texts.
MOST_ENTRIES = 1 << 22
#: Up to so many labels go to every task, which saves sorting all texts by their ids.
SENT_LABELS = 1_000_000
#: Bytes of text scored at a time, beside a task's copy of the model.
SCORED_BYTES = 2 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_COUNTS = ["c0", "c1", "u0", "u1"]
_STORED = "array<struct<level: int, key: long, ratio: float>>"
_Table = tuple[np.ndarray, np.ndarray]
_NO_TABLE = np.empty(0, np.uint64), np.empty(0, np.float32)


def _hashes(words: Words) -> np.ndarray:
    """Hashes of the distinct words, without case and marks at the ends; the upper half is that of a word's stem."""
    plain = [w.strip(".,;:!?\"'()").lower() for w in words.distinct.to_pylist()]
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in plain), np.uint64, len(plain))
    stems = np.fromiter((xxhash.xxh3_64_intdigest(w[:STEM], 1) for w in plain), np.uint64, len(plain))
    return stems >> _HALF << _HALF | own >> _HALF


def _before(words: Words, own: np.ndarray) -> np.ndarray:
    """32 bits of the hash before each word's, which keeps counts of pairs small; a text's first word follows nothing."""
    before = np.concatenate([[np.uint64(0)], mixed(own[:-1]) >> _HALF]) if len(own) else own
    before[words.starts[:-1][words.counts > 0]] = 0
    return before


def _pairs(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    return mixed(before * _FACTOR + own)


def _found(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    keys, values = table
    if not len(keys):
        return otherwise
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios, toxic over ordinary, by hash; and weights that turn them into a score."""

    pairs: tuple[np.ndarray, np.ndarray]
    words: tuple[np.ndarray, np.ndarray]
    stems: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray
    #: Where the expressions are stored that the tables have no room for; None if they hold all.
    rest: str | None = None

    def ratios(self, words: Words, stored: tuple[_Table, ...] = (_NO_TABLE,) * 3) -> np.ndarray:
        """Each word's ratio by the longest expression that the model knows; ``stored`` has stems, words and pairs from the rest."""
        distinct = _hashes(words)
        single = np.zeros(len(distinct))
        for own, more, keys in ((self.stems, stored[0], distinct >> _HALF), (self.words, stored[1], distinct)):
            single = _found(own, keys, _found(more, keys, single))
        own = distinct[words.codes]
        pairs = _pairs(_before(words, own), own)
        return _found(self.pairs, pairs, _found(stored[2], pairs, single[words.codes]))

    def not_held(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By level, the expressions that the tables lack, each once for every text that has it."""
        own = _hashes(words)[words.codes]
        text = words.text_of_word()
        for level, (table, keys) in enumerate(((self.stems, own >> _HALF), (self.words, own), (self.pairs, _pairs(_before(words, own), own)))):
            lacking = np.flatnonzero(np.isnan(_found((table[0], np.zeros(len(table[0]))), keys, np.full(len(keys), np.nan))))
            lacking = lacking[np.lexsort((keys[lacking], text[lacking]))]
            new = np.ones(len(lacking), bool)
            new[1:] = (np.diff(text[lacking]) != 0) | (np.diff(keys[lacking]) != 0)
            yield level, text[lacking[new]], keys[lacking[new]]

    def features(self, texts: pa.Array, stored: tuple[_Table, ...] = (_NO_TABLE,) * 3) -> np.ndarray:
        """Per text: the mean ratio, that of its most toxic passage, and the share of strongly toxic words."""
        words = split_words(texts)
        ratios = self.ratios(words, stored)
        sums = np.concatenate([[0.0], np.cumsum(ratios)])
        count = np.maximum(words.counts, 1)
        mean = (sums[words.starts[1:]] - sums[words.starts[:-1]]) / count
        end = np.minimum(np.arange(len(ratios)) + PASSAGE, np.repeat(words.starts[1:], words.counts))
        passages = (sums[end] - sums[:-1]) / PASSAGE
        strongest = np.zeros(len(mean))
        single = np.zeros(len(mean))
        if len(filled := np.flatnonzero(words.counts)):
            strongest[filled] = np.maximum.reduceat(passages, words.starts[filled])
            single[filled] = np.maximum.reduceat(ratios, words.starts[filled])
        return np.column_stack([np.ones(len(mean)), np.clip(mean, -1, 1), np.clip(strongest, 0, 2), np.clip(single, 0, 6)])

    def scores(self, texts: pa.Array, stored: tuple[_Table, ...] = (_NO_TABLE,) * 3) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts, stored) @ self.weights, -30, 30)))


def _with_stored(rows: DataFrame, text: Column, model: ToxicityModel) -> DataFrame:
    """``rows`` with a column ``stored``: what the model's rest has of each text's expressions; null if the tables hold all."""
    if model.rest is None:
        return rows.withColumn("stored", F.lit(None).cast(_STORED))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SCORED_BYTES):
            names = np.asarray(batch.column("of"))
            for level, place, keys in model.not_held(split_words(batch.column("text"))):
                columns = [pa.array(names[place]), pa.array(np.full(len(keys), level, np.int32)), pa.array(keys.view(np.int64))]
                yield pa.record_batch(columns, ["of", "level", "key"])

    # Texts whose hashes are equal get the expressions of both, which changes nothing.
    of = F.xxhash64(text)
    asked = rows.where(text.isNotNull()).select(of.alias("of"), text.alias("text")).mapInArrow(ask, "of long, level int, key long").distinct()
    rest = rows.sparkSession.read.schema("level int, key long, ratio float").parquet(model.rest)
    found = asked.join(rest, ["level", "key"]).groupBy("of").agg(F.collect_list(F.struct("level", "key", "ratio")).cast(_STORED).alias("stored"))
    return rows.withColumn("of", of).join(found, "of", "left").drop("of")


def _stored_tables(column: pa.Array) -> tuple[_Table, ...]:
    """Sorted tables of what a column ``stored`` holds, one for each level."""
    level, keys, ratios = (np.asarray(c) for c in column.flatten().flatten())
    keys, first = np.unique(np.stack([level.astype(np.uint64), keys.view(np.uint64)]), axis=1, return_index=True) if len(level) else (np.empty((2, 0), np.uint64), level)
    return tuple((keys[1][keys[0] == n], ratios[first][keys[0] == n]) for n in range(3))


def _smoothed(count: Column, seen: Column | int, total: Column | int, lower: Column) -> Column:
    """Interpolated Kneser-Ney: what the discount takes from ``seen`` expressions goes to the ``lower`` estimate."""
    return (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * seen * lower) / total


def _ratios(counts: DataFrame, kind: str) -> DataFrame:
    """Log ratios of all stems, words and pairs by the counts ``kind``, and how much each changes scores (``gain``)."""
    both = [F.col(f"{kind}{c}").alias(f"n{c}") for c in (0, 1)]
    words = counts.where("level = 0").select("word", F.shiftrightunsigned("word", 32).alias("stem"), *both, "contexts").where("n0 + n1 > 0")
    stems = words.groupBy("stem").agg(*(F.sum(c).alias(c) for c in ("n0", "n1")), F.sum("contexts").alias("stem_contexts"))
    seen = [F.count_if(F.col(f"n{c}") > 0) for c in (0, 1)]
    n_words = [max(1, n) for n in words.agg(*seen).first()]
    *n_stems, total_0, total_1, contexts = [max(1, n or 0) for n in stems.agg(*seen, F.sum("n0"), F.sum("n1"), F.sum("stem_contexts")).first()]
    total = total_0, total_1

    def finished(table: DataFrame, level: int, before: Column, word: str, name: str, lower: Column) -> DataFrame:
        ratio = F.log(F.col(f"{name}1") / F.col(f"{name}0"))
        gain = F.abs(ratio - lower) * (F.col("n0") / total_0 + F.col("n1") / total_1)
        return table.select(F.lit(level).alias("level"), before.alias("before"), F.col(word).alias("word"), ratio.alias("ratio"), gain.alias("gain"))

    shared = F.col("stem_contexts") / contexts
    stems = stems.select("*", *(_smoothed(F.col(f"n{c}"), n_stems[c], total[c], shared).alias(f"stem{c}") for c in (0, 1)))
    within = F.col("contexts") / F.col("stem_contexts")
    words = words.join(stems.drop("n0", "n1"), "stem").select(
        "*", *(_smoothed(F.col(f"n{c}"), n_words[c], total[c], F.col(f"stem{c}") * within).alias(f"word{c}") for c in (0, 1))
    )
    # After a given word: how many words, and how many different ones, followed it.
    after = counts.where("level = 1").select("before", *(F.col(f"{x}{kind}{c}").alias(f"{y}{c}") for c in (0, 1) for x, y in (("", "sum"), ("seen_", "seen"))))
    pairs = counts.where("level = 2").select("before", "word", *both).where("n0 + n1 > 0")
    pairs = pairs.join(words.select("word", "word0", "word1"), "word").join(after, "before")
    pairs = pairs.select("*", *(
        F.when(F.col(f"sum{c}") > 0, _smoothed(F.col(f"n{c}"), F.col(f"seen{c}"), F.col(f"sum{c}"), F.col(f"word{c}")))
        .otherwise(F.col(f"word{c}")).alias(f"pair{c}") for c in (0, 1)
    ))
    nothing = F.lit(0).cast("long")
    by_stem, by_word = F.log(F.col("stem1") / F.col("stem0")), F.log(F.col("word1") / F.col("word0"))
    return (
        finished(stems, 0, nothing, "stem", "stem", F.lit(0.0))
        .unionByName(finished(words.where("n0 + n1 > 1"), 1, nothing, "word", "word", by_stem))
        .unionByName(finished(pairs, 2, F.col("before"), "word", "pair", by_word))
    )


def _tables(ratios: DataFrame, most: int) -> dict[str, _Table | str | None]:
    """At most ``most`` of the ratios, those of the largest gain, as sorted tables; and where the others are stored."""
    step = F.floor(F.log2(F.greatest("gain", F.lit(1e-30))) * 16)
    ratios = ratios.select("level", "before", "word", "ratio", step.alias("step")).persist()
    # A few thousand steps at most.
    steps = sorted(ratios.groupBy("step").count().collect(), reverse=True)
    taken = np.cumsum([n for _, n in steps]) <= most
    least = min((r.step for r, fits in zip(steps, taken) if fits), default=None)
    fits = F.lit(False) if least is None else F.col("step") >= least
    found = ratios.where(fits)
    tables = {"rest": None}
    if not taken.all():
        tables["rest"] = scratch_path(ratios.sparkSession, "toxicity-rest")
        for level, keyed in enumerate((_keyed, _keyed, _keyed_pairs)):
            own = ratios.where(~fits & (F.col("level") == level)).select("before", "word", "ratio").mapInArrow(keyed, "key long, ratio float")
            own.select(F.lit(level).alias("level"), "key", "ratio").write.mode("append").parquet(tables["rest"])
    for level, name in enumerate(("stems", "words", "pairs")):
        # One level at a time, and only what the tables hold: the driver has no room for more.
        own = found.where(F.col("level") == level).select("before", "word", "ratio").mapInArrow(_keyed_pairs if name == "pairs" else _keyed, "key long, ratio float")
        own = own.toArrow()
        keys = own.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        tables[name] = keys[order], own.column("ratio").to_numpy()[order]
    ratios.unpersist()
    return tables


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([batch.column("word"), batch.column("ratio").cast(pa.float32())], ["key", "ratio"])


def _keyed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before, word = (np.asarray(batch.column(c)).view(np.uint64) for c in ("before", "word"))
        yield pa.record_batch([pa.array(_pairs(before, word).view(np.int64)), batch.column("ratio").cast(pa.float32())], ["key", "ratio"])


def _fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty; both classes weigh the same."""
    weights = np.zeros(features.shape[1])
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (toxic - p)) - 1e-4 * weights
        curve = (features * (share * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of words occurs by class, in all texts (c) and in those that do not fit the weights (u)."""
    for batch in sliced(batches):
        words = split_words(batch.column("text"))
        own = _hashes(words)[words.codes]
        before = _before(words, own)
        kind = np.asarray(batch.column("toxic")) + 2 * np.asarray(batch.column("held").cast(pa.int8()))
        keys, first, place = np.unique(_pairs(before, own), return_index=True, return_inverse=True)
        n = np.bincount(place * 4 + np.repeat(kind, words.counts), minlength=4 * len(keys)).reshape(-1, 4)
        # Pairs that begin alike stay side by side, which lets the shuffle compress them better.
        order = np.lexsort((own[first], before[first]))
        first, n = first[order], n[order]
        columns = [before[first].view(np.int64), own[first].view(np.int64), n[:, 0] + n[:, 2], n[:, 1] + n[:, 3], n[:, 0].copy(), n[:, 1].copy()]
        yield pa.record_batch([pa.array(c) for c in columns], ["before", "word", *_COUNTS])


def fit(documents: DataFrame, labels: DataFrame, sample: int = 10_000, most: int = MOST_ENTRIES) -> ToxicityModel:
    """Learn from texts with a label: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    The language models count the words of all these texts. Only the weights of the
    score are fitted to a part of them: a quarter of each class, or about ``sample``
    documents if that is less. The model holds at most ``most`` expressions, so it fits
    into every task, and stores all others, which ``score`` looks up by a join. Labels that are null, or whose document is missing, are left out;
    unless both classes have two labels or more every text scores 0.5.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "toxicity")
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    usable.join(documents.select("doc_id"), "doc_id", "left_semi").write.parquet(f"{path}/labels")
    usable = spark.read.schema("doc_id long, toxic int").parquet(f"{path}/labels")

    # Hashes are spread evenly over all longs. The lowest of a class fit the weights, one at least, and never all.
    place = F.xxhash64("doc_id", F.lit("weights"))
    held = F.lit(False)
    classes = usable.groupBy("toxic").agg(F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high")).collect()
    for r in classes:
        bar = max(r.low, int((2 * min(0.25, sample / r.n) - 1) * 2**63))
        held |= (F.col("toxic") == r.toxic) & (place <= bar) & (place < r.high)
    usable = usable.withColumn("held", held)
    few = sum(r.n for r in classes) <= SENT_LABELS
    rows = documents.select("doc_id", "text").join(F.broadcast(usable) if few else usable, "doc_id")

    pairs = rows.select("text", "toxic", "held").mapInArrow(_count_pairs, ", ".join(f"{c} long" for c in ("before", "word", *_COUNTS)))
    # In this order the zeros of a context and of its counts lie side by side, which shuffles fewer bytes.
    pairs = pairs.groupBy("word", "before").agg(*(F.sum(c).alias(c) for c in _COUNTS))
    # Level 0 sums up each word, level 1 what follows each word, and level 2 has the pairs themselves, which are not shuffled again.
    seen = [f"seen_{c}" for c in _COUNTS]
    counts = pairs.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("level")).groupBy(
        "level", F.expr("if(level = 0, null, before)").alias("before"), F.expr("if(level = 1, null, word)").alias("word")
    ).agg(*(F.sum(c).alias(c) for c in _COUNTS), *(F.count_if(F.col(c) > 0).alias(s) for c, s in zip(_COUNTS, seen)), F.count("*").alias("contexts"))
    frequent = pairs.where(F.col("c0") + F.col("c1") >= LEAST_PAIR).withColumn("level", F.lit(2))
    counts = counts.unionByName(frequent, allowMissingColumns=True)
    # Words followed less often than that are in no pair of level 2.
    counts.where((F.col("level") != 1) | (F.col("c0") + F.col("c1") >= LEAST_PAIR)).write.parquet(f"{path}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{path}/counts")
    # The weights are fitted to texts that their language models have not seen; the final models know all texts.
    model = ToxicityModel(**_tables(_ratios(counts, "u"), most), weights=np.zeros(4))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=SCORED_BYTES):
            columns = [pa.array(c) for c in model.features(batch.column("text"), _stored_tables(batch.column("stored"))).T.copy()]
            yield pa.record_batch([*columns, batch.column("toxic")], ["one", "mean", "passage", "word", "toxic"])

    fitted = _with_stored(rows.where(F.col("held")).select("text", "toxic"), F.col("text"), model).mapInArrow(measure, "one double, mean double, passage double, word double, toxic int")
    fitted = fitted.toArrow().to_pandas()
    if fitted.toxic.nunique() < 2:
        return model
    del model, measure  # the driver does not hold two models at a time
    weights = _fit_weights(fitted[["one", "mean", "passage", "word"]].to_numpy(), fitted.toxic.to_numpy())
    return ToxicityModel(**_tables(_ratios(counts, "c"), most), weights=weights)


def score(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``documents`` with one more column ``name``: 0 to 1, higher where a text is likelier to be toxic.

    Null and empty texts get the score of a text that says nothing either way. All
    rows and columns are kept; a column that is called ``name`` already is replaced.
    """
    kept = documents.drop(name).select(F.struct("*").alias("document"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts are taken out of the rows here, so that they are sent to the task once.
        rows = (
            pa.record_batch([b.column("document"), pc.struct_field(b.column("document"), "text"), b.column("stored")], ["document", "text", "stored"])
            for b in batches
        )
        for batch in sliced(rows, size=SCORED_BYTES):
            scores = model.scores(batch.column("text"), _stored_tables(batch.column("stored")))
            yield pa.record_batch([batch.column("document"), pa.array(scores)], ["document", "score"])

    schema = kept.select("document", F.lit(0.0).alias("score")).schema
    return _with_stored(kept, F.col("document.text"), model).mapInArrow(run, schema).select("document.*", F.col("score").alias(name))
