"""Files of token ids in which any token can be read without decoding the ones before it.

A block holds whole documents in order. The lowest byte of every id lies in one
array; a bitmap marks the ids that continue, whose next bytes lie in a second
array, and so on. To find an id's place in the next array, count the marks before
it: a directory holds the count at every 512th bit, and the rest is counted in the
bitmap. Frequent tokens have low ids, so short codes.

A block in a file, all numbers little-endian:

    8 bytes   magic "TOKBLK01"
    8 x 5     partition, number in the partition, documents, tokens, levels
    documents x 8  doc_id; documents x 1  whether it is set; documents x 8  tokens up to its end
    then for each level: 8 bytes count of codes, the codes, the bitmap, the directory (4 bytes each)
    1 byte    newline

Spark's own writer commits the files, one block each, so they may lie in any store
and a lost task leaves no half-written block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.forced_boundaries import encoder
from ledgerflow.llm.words import sliced

MAGIC = b"TOKBLK01"
RANK_BITS = 512
#: Tokens after which a block is closed.
BLOCK_TOKENS = 4_000_000
#: Bytes of text encoded at a time, and documents read at a time: both bound a task's memory.
ENCODED_BYTES = 4 << 20
READ_DOCUMENTS = 500


@dataclass(frozen=True)
class Level:
    codes: np.ndarray  # uint8
    bitmap: np.ndarray  # uint8, lowest bit first
    ranks: np.ndarray  # uint32, marks before every RANK_BITS-th bit

    @classmethod
    def of(cls, codes: np.ndarray, continues: np.ndarray) -> Level:
        bitmap = np.packbits(continues, bitorder="little")
        # Marks are counted in the bitmap's bytes, which take an eighth of the room.
        sums = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), RANK_BITS // 8), dtype=np.int64) if len(codes) else []
        return cls(codes, bitmap, (np.cumsum(sums) - sums).astype("<u4"))

    def continues(self, i: int) -> bool:
        return bool(self.bitmap[i >> 3] >> (i & 7) & 1)

    def rank(self, i: int) -> int:
        """How many codes before ``i`` continue."""
        block = i // RANK_BITS
        bits = np.unpackbits(self.bitmap[block * RANK_BITS // 8 : (i >> 3) + 1], bitorder="little")
        return int(self.ranks[block]) + int(bits[: i - block * RANK_BITS].sum())


@dataclass(frozen=True)
class Block:
    place: tuple[int, int]
    doc_ids: np.ndarray
    has_id: np.ndarray
    ends: np.ndarray
    levels: list[Level]

    @classmethod
    def of(cls, place: tuple[int, int], doc_ids: list[int | None], ids: list[bytes]) -> Block:
        ends = np.cumsum([len(x) // 4 for x in ids], dtype="<i8")
        rest, levels = np.frombuffer(b"".join(ids), "<u4"), []
        while len(rest):
            more = rest > 255
            levels.append(Level.of(rest.astype(np.uint8), more))
            rest = rest[more]
            rest >>= 8
        has_id = np.array([d is not None for d in doc_ids], np.uint8)
        return cls(place, np.array([d or 0 for d in doc_ids], "<i8"), has_id, ends, levels)

    def to_bytes(self) -> bytes:
        head = np.array([*self.place, len(self.ends), self.ends[-1] if len(self.ends) else 0, len(self.levels)], "<i8")
        parts = [MAGIC, head, self.doc_ids, self.has_id, self.ends]
        for level in self.levels:
            parts += [np.array([len(level.codes)], "<i8"), level.codes, level.bitmap, level.ranks]
        return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> Block:
        if data[:8] != MAGIC:
            raise ValueError("not a block of token ids")
        at = 8

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        partition, number, documents, _, n_levels = take("<i8", 5).tolist()
        doc_ids, has_id, ends = take("<i8", documents), take("u1", documents), take("<i8", documents)
        levels = []
        for _ in range(n_levels):
            count = int(take("<i8", 1)[0])
            levels.append(Level(take("u1", count), take("u1", -(-count // 8)), take("<u4", -(-count // RANK_BITS))))
        return cls((partition, number), doc_ids, has_id, ends, levels)

    def token(self, i: int) -> int:
        """The id at place ``i`` of the block, read from a few bytes."""
        value = 0
        for shift, level in enumerate(self.levels):
            value |= int(level.codes[i]) << (8 * shift)
            if not level.continues(i):
                break
            i = level.rank(i)
        return value

    def tokens(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from place ``start`` to before ``end``, read without the others; all ids unless given."""
        end = (int(self.ends[-1]) if len(self.ends) else 0) if end is None else end
        out = np.zeros(end - start, "<u4")
        places = np.arange(len(out))
        for shift, level in enumerate(self.levels):
            if not len(places):
                break
            out[places] |= level.codes[start:end].astype("<u4") << np.uint32(8 * shift)
            bits = np.unpackbits(level.bitmap[start >> 3 : -(-end // 8)], bitorder="little")
            places = places[bits[start & 7 :][: end - start].astype(bool)]
            start = level.rank(start)
            end = start + len(places)
        return out


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write every document's ids, ended by ``end_id``, in ascending ``doc_id`` order to a new folder ``path``.

    Null and empty texts have ``end_id`` alone. Rows without a ``doc_id`` come
    first; rows with the same one keep no order of their own. Other columns are
    not read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, partition, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = 0
        for batch in sliced(batches, size=ENCODED_BYTES):
            new = [x + end for x in own.encode(batch.column("text")).to_pylist()]
            doc_ids += batch.column("doc_id").to_pylist()
            ids += new
            held += sum(map(len, new)) // 4
            pa.default_memory_pool().release_unused()  # encoding takes many times the room of the ids
            if held >= block_tokens:
                yield pa.record_batch([pa.array([Block.of((partition, number), doc_ids, ids).to_bytes()])], ["value"])
                doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield pa.record_batch([pa.array([Block.of((partition, number), doc_ids, ids).to_bytes()])], ["value"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(run, "value binary")
    # The text writer puts out a string's bytes as they are, and a newline.
    blocks.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document in the files of ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [np.frombuffer(h, "<i8", 5, 8).tolist() for h in batch.column("head").to_pylist()]
            yield pa.RecordBatch.from_pylist(
                [{"partition": n[0], "number": n[1], "tokens": n[3]} for n in numbers],
                pa.schema([("partition", pa.int64()), ("number", pa.int64()), ("tokens", pa.int64())]),
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # a worker that wrote files before keeps free memory
        names = ["partition", "number", "doc_id", "in_block", "ids"]
        for batch in batches:
            for content in batch.column("content"):
                block = Block.from_bytes(content.as_py())
                ends = block.ends.tolist()
                starts = [0, *ends[:-1]]
                for i in range(0, len(ends), READ_DOCUMENTS):
                    part = list(zip(starts[i : i + READ_DOCUMENTS], ends[i : i + READ_DOCUMENTS]))
                    first, last = part[0][0], part[-1][1]
                    data = block.tokens(first, last).tobytes()
                    yield pa.record_batch(
                        [
                            pa.array([block.place[0]] * len(part)), pa.array([block.place[1]] * len(part)),
                            pa.array(block.doc_ids[i : i + READ_DOCUMENTS], mask=block.has_id[i : i + READ_DOCUMENTS] == 0),
                            pa.array([s for s, _ in part], pa.int64()),
                            pa.array([data[4 * (s - first) : 4 * (e - first)] for s, e in part], pa.binary()),
                        ],
                        names,
                    )

    sizes = files.select(F.substring("content", 1, 48).alias("head")).mapInArrow(heads, "partition long, number long, tokens long")
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each file.
    first = sizes.select("partition", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    rows = files.select("content").mapInArrow(run, "partition long, number long, doc_id long, in_block long, ids binary")
    joined = rows.join(F.broadcast(first), ["partition", "number"])
    return joined.select("doc_id", (F.col("before") + F.col("in_block")).alias("start"), "ids")
