"""BPE encoding and decoding for vocabularies that mark word ends, cut where no merge can reach.

Every merge makes a token of the vocabulary. Two neighbouring bytes that occur
inside no token are therefore never joined, and a text may be cut between them
without changing its ids. White space is cut off that way everywhere, and long
runs of letters fall into short fragments. Fragments repeat far more often than
texts do, so each worker encodes most of them once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerflow.llm.byte_level import BYTE_CHARACTER, END_MARKS, end_marks, in_places, looked_up, model_ids, whole_ids, written
from ledgerflow.llm.memo import Memo
from ledgerflow.llm.words import sliced

WHITE_SPACE = b" \t\n\v\f\r"

#: Words of common Latin letters, each of which has one lower-case form.
LATIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{END_MARKS}]*$"


def _fragment_ids(tokenizer: Tokenizer, fragments: pa.Array) -> pa.Array:
    return model_ids(tokenizer, (f if f.isascii() else written(f) for f in fragments.to_pylist()))


def _letter_ids(joined: np.ndarray, inner_fragments: Memo, last_fragments: Memo, words: pa.Array) -> pa.Array:
    """Encode words of lower-case letters by their fragments."""
    ends = np.cumsum(np.asarray(pc.binary_length(words)), dtype=np.int32)
    data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "")[0].as_py().encode(), np.uint8)
    # No cut inside a character: its later bytes are 10xxxxxx.
    cut = np.append(~joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80), True)
    cut[ends - 1] = True
    stops = np.flatnonzero(cut).astype(np.int32) + 1
    buffers = [None, pa.py_buffer(np.append(np.int32(0), stops)), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.string(), len(stops), buffers)
    is_last = np.isin(stops, ends, assume_unique=True)
    inner, last = np.flatnonzero(~is_last), np.flatnonzero(is_last)
    ids = in_places([
        (inner, looked_up(inner_fragments, fragments.take(pa.array(inner)))),
        (last, looked_up(last_fragments, fragments.take(pa.array(last)))),
    ])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, last + 1), pa.int32()), ids), b"")


def _mixed_ids(tokenizer: Tokenizer, letter_ids: Callable[[pa.Array], pa.Array], words: pa.Array) -> pa.Array:
    """Encode words, each first cut at its forced boundaries.

    Runs of Latin letters are cut, and the marks that end a sentence taken
    off: there the tokenizer's own normalisation and word splitting change
    nothing, wherever a cut falls. Other words go to the tokenizer whole.
    """
    latin, bodies, marks, other = [], [], [], []
    for i, word in enumerate(words.to_pylist()):
        body = word.rstrip(END_MARKS)
        lower = body.lower()
        if lower.isalpha() and max(lower) < "ɐ":
            latin.append(i)
            bodies.append(lower)
            marks.append(word[len(body) :])
        else:
            other.append(i)
    whole = whole_ids(tokenizer, words.take(pa.array(other, pa.int64())))
    if not latin:
        return whole
    ends = pa.array(marks).dictionary_encode()
    mark_ids = whole_ids(tokenizer, ends.dictionary).take(ends.indices)
    ids = pc.binary_join_element_wise(letter_ids(pa.array(bodies)), mark_ids, b"")
    return in_places([(np.array(latin), ids), (np.array(other, np.int64), whole)])


class ForcedBoundaryEncoder:
    """Ids and texts as the tokenizer in ``path`` gives them, without added begin or end tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        spec |= {"truncation": None, "padding": None}
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.whole = Tokenizer.from_str(json.dumps(spec))
        spec["model"]["end_of_word_suffix"] = None
        inner = Tokenizer.from_str(json.dumps(spec))
        self.joined = self._byte_pairs(spec["model"]["vocab"])
        if self.joined[list(WHITE_SPACE)].any() or self.joined[:, list(WHITE_SPACE)].any():
            raise ValueError(f"tokens of {path} span white space, which this encoder cuts at")
        size = self.whole.get_vocab_size()
        self.tokens = pa.array([self.whole.id_to_token(i) or "" for i in range(size)])
        # The stores hold no method of this encoder, so that its memory is free as soon as it is dropped.
        letter_ids = partial(_letter_ids, self.joined, Memo(partial(_fragment_ids, inner)), Memo(partial(_fragment_ids, self.whole)))
        self.words = Memo(partial(_mixed_ids, self.whole, letter_ids))
        self.latin = Memo(letter_ids)

    def _byte_pairs(self, vocab: Iterable[str]) -> np.ndarray:
        """Which pairs of neighbouring bytes occur inside some token."""
        value = {c: b for b, c in BYTE_CHARACTER.items()}
        joined = np.zeros((256, 256), bool)
        for token in vocab:
            own = [value.get(c, 0) for c in token.removesuffix(self.suffix)]
            joined[own[:-1], own[1:]] = True
        return joined

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of different words. Latin letters and the marks behind them are looked up apart, without a loop."""
        simple = np.asarray(pc.match_substring_regex(words, LATIN_WORD))
        plain, other = np.flatnonzero(simple), np.flatnonzero(~simple)
        latin = words.take(pa.array(plain))
        marks = end_marks(latin)
        mark_ids = self.words.get(marks.dictionary).take(marks.indices)
        ids = pc.binary_join_element_wise(looked_up(self.latin, pc.utf8_lower(pc.utf8_rtrim(latin, END_MARKS))), mark_ids, b"")
        return in_places([(plain, ids), (other, self.words.get(words.take(pa.array(other))))])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as little-endian unsigned 32-bit integers; none for null."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = lists.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary)
        starts = np.asarray(lists.offsets)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts - starts[0]), ids.take(words.indices)), b"")

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each row of ids, special tokens included."""
        flat = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
        ends = np.cumsum(np.asarray(pc.binary_length(ids), dtype=np.int64) // 4)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), self.tokens.take(pa.array(flat)))
        return pc.binary_join(lists, " ")


@lru_cache(maxsize=1)
def encoder(path: str) -> ForcedBoundaryEncoder:
    """The worker's encoder for ``path``, kept from task to task."""
    return ForcedBoundaryEncoder(path)


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, unsigned 32-bit little-endian) and the text ``decoded`` from them.

    Null and empty texts have no ids and decode to an empty text. Rows are kept
    as they are, repeated ones and those without a ``doc_id`` included; other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer)
        for batch in sliced(batches):
            ids = codec.encode(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), ids, codec.decode(ids)], ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
