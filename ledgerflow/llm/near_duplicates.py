"""Groups of near-duplicate texts, found with HyperMinHash sketches and confirmed on full shingle sets.

A sketch deals a text's shingle hashes to buckets by their first bits. Of the
smallest hash in each bucket it keeps how many zeros it starts with and the few bits
after them, so 16 bits stand for 57. Texts that agree in a band of registers become
candidates. Of each such group the text that meets most others is compared with all
members; members that this leaves apart meet in blocks of bounded size. There their
sketches are compared, allowing for registers that agree by chance, and pairs that may
reach the threshold get their full sets compared. Of the links found that way only those
come out that join texts not joined before, so their number grows with the group, not
with its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import mixed, run_hashes, sliced, split_words
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import scratch_path

REGISTERS = 256
_BUCKET_BITS, _MANTISSA_BITS = 8, 10
BAND_ROWS = 5
#: The chance that banding misses a pair which just reaches the threshold.
MISSED = 1e-6
#: Sketches may be off by so many standard deviations before a pair is given up.
DEVIATIONS = 4
#: Texts with fewer shingles are compared in full: their sketches repeat a few values.
SMALL_SET = 64
#: Members of a candidate group that one row holds, and about how many shingles of theirs.
BLOCK = 512
BLOCK_SHINGLES = 1_000_000
#: Bytes of text whose shingles a task holds at a time.
_SLICE = 2 << 20
#: Up to so many candidates' ids go to every task.
SENT_IDS = 2_000_000


def _probe_order() -> np.ndarray:
    """For every register, the order in which an empty one looks for a filled one."""
    order = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1)
    own = np.arange(REGISTERS)[:, None]
    return np.concatenate([own, order[order != own].reshape(REGISTERS, -1)], axis=1)


_PROBES = _probe_order()
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's different shingles of ``size`` words, A-Z in lower case."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        yield np.unique(run_hashes(hashes[start:end], min(size, end - start))) if end > start else np.empty(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set that is not empty."""
    first = np.searchsorted(shingles, _EDGES)
    filled = first < np.append(first[1:], len(shingles))
    source = _PROBES[np.arange(REGISTERS), filled[_PROBES].argmax(1)]
    rest = shingles[first[source]] << np.uint64(_BUCKET_BITS)
    # The exponent of a number in [1, 2) times a power of two tells its leading zeros.
    mantissa, exponent = np.frexp(rest.astype(np.float64) + 1.0)
    kept = ((mantissa * 2 - 1) * (1 << _MANTISSA_BITS)).astype(np.uint16)
    return ((64 - np.minimum(exponent, 64)).astype(np.uint16) << np.uint16(_MANTISSA_BITS)) | kept


def chance_agreement(n: np.ndarray | float, m: np.ndarray | float) -> np.ndarray | float:
    """How often registers of unrelated sets of ``n`` and ``m`` shingles agree."""
    a, b = np.maximum(n / REGISTERS, 1.0), np.maximum(m / REGISTERS, 1.0)
    total = 0.0
    for zeros in range(60):
        low, high = 2.0 ** -(zeros + 1), 2.0**-zeros
        # Both smallest values fall into one of the equal cells of this range.
        total += (high - low) / (1 << _MANTISSA_BITS) * a * b * (np.exp(-(a + b) * low) - np.exp(-(a + b) * high)) / (a + b)
    return np.minimum(total, 0.5)


def _may_be_similar(agreeing: np.ndarray, n: np.ndarray | int, sizes: np.ndarray, chance: np.ndarray | float, threshold: float) -> np.ndarray:
    similarity = (agreeing / REGISTERS - chance) / (1 - chance)
    slack = DEVIATIONS * math.sqrt(threshold * (1 - threshold) / REGISTERS)
    by_size = np.minimum(n, sizes) >= threshold * np.maximum(n, sizes)
    return by_size & ((similarity >= threshold - slack) | (np.minimum(n, sizes) < SMALL_SET))


def _reaches(left: bytes, right: bytes, percent: int) -> bool:
    """Whether two full sets have a Jaccard similarity of ``percent`` or more."""
    x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _joining_links(own: list[dict], other: list[dict] | None, threshold: float) -> Iterator[tuple[int, int]]:
    """Links within ``own``, or from it to ``other``, that join members not joined yet.

    Members with one label are joined from the start.
    """
    members = own + (other or [])
    registers = np.frombuffer(b"".join(m["registers"] for m in members), np.uint16).reshape(-1, REGISTERS)
    labels, sizes = np.array([m["label"] for m in members]), np.array([m["n"] for m in members])
    for i, member in enumerate(own):
        first = len(own) if other else i + 1
        rows = first + np.flatnonzero(labels[first:] != labels[i])
        if len(rows):
            agreeing = (registers[rows] == registers[i]).sum(1)
            chance = chance_agreement(member["n"], float(np.median(sizes[rows])))
            for j in rows[_may_be_similar(agreeing, member["n"], sizes[rows], chance, threshold)].tolist():
                if labels[i] != labels[j] and _reaches(member["shingles"], members[j]["shingles"], round(threshold * 100)):
                    labels[labels == labels[j]] = labels[i]
                    yield member["id"], members[j]["id"]


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets reach the threshold."""
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist())
            good = [_reaches(left, right, percent) for left, right in sets]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    rows = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    rows = rows.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    return rows.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def find_near_duplicates(documents: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts whose sets of ``shingle``-word shingles have a Jaccard similarity of
    ``threshold`` (in whole percents) or more are linked. ``component_id`` is the
    smallest ``doc_id`` that links lead to, and the row with that id is ``kept``.

    A text with fewer words is one shingle. Null texts and texts without words have
    no shingles, are linked with nothing and are kept. Rows without a ``doc_id``
    link nothing either and are kept; rows that repeat a ``doc_id`` and its text are
    all kept or not. Other columns are not read.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "near-duplicates")
    bands = min(REGISTERS // BAND_ROWS, math.ceil(math.log(MISSED) / math.log(1 - threshold**BAND_ROWS)))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "set_1", "set_2", "registers"]
        for batch in sliced(batches, size=_SLICE):
            sets = list(shingle_sets(batch.column("text"), shingle))
            sums = np.array([[own.sum(), mixed(own).sum()] for own in sets], np.uint64).view(np.int64)
            registers = pa.array([sketch(own).tobytes() if len(own) else None for own in sets], pa.binary())
            columns = [batch.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()), *map(pa.array, sums.T.copy()), registers]
            yield pa.record_batch(columns, names)

    schema = "doc_id long, n long, set_1 long, set_2 long, registers binary"
    documents.select("doc_id", "text").mapInArrow(signatures, schema).write.parquet(f"{path}/signatures")
    rows = spark.read.schema(schema).parquet(f"{path}/signatures")

    # Equal sets are one class, which its smallest doc_id stands for.
    classes = rows.where("doc_id is not null and n > 0").groupBy("set_1", "set_2").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers")
    )
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            ids, sizes = batch.column("id"), batch.column("n")
            for band in range(bands):
                own = registers[:, band * BAND_ROWS : (band + 1) * BAND_ROWS].astype(np.uint64)
                flat = np.concatenate([np.full((len(own), 1), band, np.uint64), own], axis=1).reshape(-1)
                keys = run_hashes(flat, BAND_ROWS + 1)[:: BAND_ROWS + 1]
                yield pa.record_batch([pa.array(keys.view(np.int64)), ids, sizes], ["band", "id", "n"])

    banded = classes.select("id", "n", "registers").mapInArrow(band_keys, "band long, id long, n long")
    shared = banded.groupBy("band").agg(F.count("*").alias("members"), F.sum("n").alias("shingles")).where("members > 1")
    parts = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    banded.join(shared, "band").select("band", "id", "members", parts.alias("parts")).write.parquet(f"{path}/groups")
    groups = spark.read.schema("band long, id long, members long, parts long").parquet(f"{path}/groups")

    def shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=_SLICE):
            own = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), shingle)], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), own], ["id", "shingles"])

    groups.groupBy("id").agg(F.sum("members").alias("met")).write.parquet(f"{path}/popular")
    popular = spark.read.schema("id long, met long").parquet(f"{path}/popular")
    wanted = popular.select(F.col("id").alias("doc_id"))
    # Texts are many times larger than ids, so they stay where they are while the ids fit into every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted, "doc_id")
    texts.mapInArrow(shingles_of, "id long, shingles binary").write.parquet(f"{path}/sets")
    # Rows that repeat a doc_id would repeat its pairs.
    sets = spark.read.schema("id long, shingles binary").parquet(f"{path}/sets")

    leaders = groups.join(popular, "id").groupBy("band").agg(F.max(F.struct("met", (-F.col("id")).alias("id"))).alias("top"))
    pairs = groups.join(leaders.select("band", (-F.col("top.id")).alias("leader"), F.col("top.met").alias("met")), "band")
    tested = pairs.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    _confirmed(tested, sets, threshold).write.parquet(f"{path}/led")
    led = spark.read.schema("a long, b long").parquet(f"{path}/led")

    # Members linked to the same leader are connected already. The others meet in blocks of bounded size.
    label = led.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("leader"))
    labelled = groups.join(label, "id", "left").select("band", "id", "members", "parts", F.coalesce("leader", "id").alias("label"))
    apart = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max("members").alias("size"))
    apart = apart.where("low != high and size > 2").select("band")
    members = labelled.join(apart, "band").join(classes.select("id", "n", "registers"), "id").join(sets, "id")
    part = F.pmod(F.xxhash64("id"), "parts")
    member = F.struct("id", "label", "n", "registers", "shingles")
    blocks = members.groupBy("band", part.alias("part")).agg(F.collect_list(member).alias("own"))
    blocks.write.parquet(f"{path}/blocks")
    blocks = spark.read.schema(blocks.schema).parquet(f"{path}/blocks")
    both = blocks.join(blocks.select("band", F.col("part").alias("part_2"), F.col("own").alias("other")), "band")
    both = both.where("part <= part_2").select("own", F.when(F.col("part") < F.col("part_2"), F.col("other")).alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for own, other in zip(batch.column("own"), batch.column("other")):
                found.update(_joining_links(own.as_py(), other.as_py(), threshold))
            yield pa.record_batch([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    both.mapInArrow(compare, "a long, b long").write.parquet(f"{path}/further")
    links = led.unionByName(spark.read.schema("a long, b long").parquet(f"{path}/further"))

    components = connected_components(links, "a", "b").select(F.col("vertex").alias("id"), "component")
    named = classes.join(components, "id", "left").select("set_1", "set_2", F.coalesce("component", "id").alias("component"))
    joined = rows.drop("registers").join(named, ["set_1", "set_2"], "left")
    component = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``documents``, with all their columns, of which one of each group of near-duplicates is left.

    Of rows with equal texts one is left even if they repeat a ``doc_id`` or have none.
    Texts without words are no copies of each other; only rows that also share their
    ``doc_id`` are.
    """
    found = find_near_duplicates(documents, shingle, threshold)
    kept = documents.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
    # Two independent hashes stand for a text, so that long texts are not sorted.
    texts = [F.xxhash64("text").alias("hash_1"), F.xxhash64(F.lit(1), "text").alias("hash_2")]
    wordless = ~F.coalesce(F.col("text").rlike(r"[^ \x09-\x0d]"), F.lit(False))
    own = F.when(wordless, F.col("doc_id")).alias("own")
    # A row with a doc_id goes before one without.
    row = F.max_by(F.struct("*"), F.col("doc_id").isNotNull()).alias("row")
    return kept.groupBy(*texts, own).agg(row).select("row.*")
