"""Token operators give what the tokenizers library gives, and their files and sequences hold every id."""

import gc
import os
import random
import weakref

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import byte_level, forced_boundaries, packing, token_counts, token_files
from ledgerflow.llm.memo import Memo
from ledgerflow.session import scratch_path

PARTS = [" ", "  ", "\n", "\t", "a", "The", "don't", "É", "ΟΔΟΣ ", "<|endoftext|>", "...", "b.\nC", "!'s", "12", " ", "😀", "qxj", "İ", "\x1c", "日本"]


@pytest.fixture(scope="module")
def texts():
    """Random strings of parts that tokenizers treat in special ways."""
    rng = random.Random(2)
    return [None, "", *("".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(800)), "word " * 3000, "x" * 3000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, texts):
    return [e.ids for e in Tokenizer.from_file(path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_in_small_chunks(documents, texts):
    expected = [len(ids) for ids in library_ids("byte_bpe_50k.json", texts)]
    out = token_counts.count_tokens(documents, path("byte_bpe_50k.json"), chunk=40, overlap=4).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in out} == {i: (len((t or "").encode()), expected[i]) for i, t in enumerate(texts)}


def test_encode_and_decode(documents, texts):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = library_ids("word_bpe_49k.json", texts)
    for row in forced_boundaries.encode_and_decode(documents, path("word_bpe_49k.json")).where("doc_id is not null").collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        assert row.decoded == library.decode(expected[row.doc_id], skip_special_tokens=False)


def test_token_files(spark, documents, texts):
    folder = scratch_path(spark, "test-token-files")
    token_files.write_token_files(documents, path("word_bpe_49k.json"), 2, folder, block_tokens=500)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(texts))]
    expected, start = library_ids("word_bpe_49k.json", ["no id", *texts]), 0
    for row, ids in zip(rows, expected):
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
        start += len(ids) + 1


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).choice([3, 200, 256, 40_000, 70_000, 2**31], 3000).astype("<u4")
    block = token_files.Block.from_bytes(token_files.Block.of((0, 0), [1, 2], [ids[:1000].tobytes(), ids[1000:].tobytes()]).to_bytes() + b"\n")
    assert block.tokens().tolist() == ids.tolist()
    assert [block.token(i) for i in range(0, 3000, 7)] == ids[::7].tolist()
    for start, end in ((0, 0), (0, 3000), (511, 513), (1023, 2999), (3000, 3000)):
        assert block.tokens(start, end).tolist() == ids[start:end].tolist()


def test_packing(documents, texts):
    expected = library_ids("byte_bpe_50k.json", texts)
    rows = packing.pack(documents, path("byte_bpe_50k.json"), end_id=0, window=64, open_windows=4).collect()
    found, sequences = {}, {}
    for row in rows:
        found.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, ids in enumerate(expected):
        pieces = sorted(found[i])
        assert [x for _, piece in pieces for x in piece] == [*ids, 0]
        assert [s for s, _ in pieces] == np.cumsum([0, *(len(p) for _, p in pieces)])[:-1].tolist()
    for pieces in sequences.values():
        offset = 0
        for start, length in sorted(pieces):
            assert start == offset and length > 0
            offset += length
        assert offset <= 64
    total = sum(length for pieces in sequences.values() for _, length in pieces)
    assert total > 0.9 * 64 * len(sequences)


def test_a_full_store_keeps_frequent_words():
    asked = []

    def encoded(words):
        asked.extend(words.to_pylist())
        return pa.array([w.encode() * 2 for w in words.to_pylist()], pa.binary())

    memo = Memo(encoded, size=10)
    for i in range(50):
        words = ["the", f"rare{i}", "of", f"once{i}"]
        assert memo.get(pa.array(words)).to_pylist() == [w.encode() * 2 for w in words]
        assert len(memo.keys) == len(memo.values) <= 10
    assert memo.get(pa.array([], pa.string())).to_pylist() == []
    assert asked.count("the") == asked.count("of") == 1 and len(asked) == 102


@pytest.mark.parametrize(("module", "name"), [(forced_boundaries, "word_bpe_49k.json"), (byte_level, "byte_bpe_50k.json")])
def test_a_dropped_encoder_is_freed_at_once(module, name):
    module.encoder.cache_clear()
    gc.disable()
    try:
        encoder = weakref.ref(module.encoder(path(name)))
        encoder().encode(pa.array(["Some words, and a few more.", None]))
        module.encoder.cache_clear()
        assert encoder() is None
    finally:
        gc.enable()
