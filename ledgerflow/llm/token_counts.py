"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A tokenizer's memory grows with the text it is given. Texts longer than a chunk
are therefore encoded in chunks that overlap, each token with its offsets. Two
neighbouring chunks are spliced where both start a token at the same white space
after a visible character: byte-level vocabularies split there whatever comes
before or after, so the ids on either side are those of the whole text. Where an
overlap has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from ledgerflow.llm.byte_level import encoder
from ledgerflow.llm.words import sliced

CHUNK = 32_768
OVERLAP = 256


def _token_starts(encoding: Encoding, offset: int) -> np.ndarray:
    return np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding)) + offset


def _splice(text: str, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int | None:
    """The first place in the overlap from ``start`` to ``end`` where both encodings surely split."""
    for place in np.intersect1d(left[left > start], right[right < end - 1]).tolist():
        if text[place].isspace() and not text[place - 1].isspace():
            return place
    return None


def count_by_chunks(text: str, tokenizer: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """How many tokens ``text`` has, without encoding it in one piece."""
    total, start, done = 0, 0, 0  # tokens before ``done`` are counted
    end = min(chunk, len(text))
    left = _token_starts(tokenizer.encode(text[start:end], add_special_tokens=False), start)
    while end < len(text):
        width = overlap
        while True:
            start = max(done, end - width)
            stop = min(len(text), end - width + max(chunk, 2 * width))
            right = _token_starts(tokenizer.encode(text[start:stop], add_special_tokens=False), start)
            if start == done:  # the overlap reaches back to the last splice, so nothing is left to align
                place = done
                break
            if (place := _splice(text, left, right, start, end)) is not None:
                break
            width *= 4
        total += int(np.sum((left >= done) & (left < place)))
        done, left, end = place, right, stop
    return total + int(np.sum(left >= done))


def count_tokens(documents: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` of UTF-8 and ``n_tokens`` of every whole text.

    Null and empty texts have no bytes and no tokens. Rows are kept as they are,
    repeated ones and those without a ``doc_id`` included; other columns are not
    read. ``tokenizer`` is the path of a byte-level BPE tokenizer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in sliced(batches):
            texts = pc.fill_null(batch.column("text"), "")
            huge = np.asarray(pc.greater(pc.utf8_length(texts), chunk))
            counts = np.zeros(len(texts), np.int64)
            usual = np.flatnonzero(~huge)
            counts[usual] = np.asarray(pc.binary_length(own.encode(texts.take(pa.array(usual))))) // 4
            for i in np.flatnonzero(huge).tolist():
                counts[i] = count_by_chunks(texts[i].as_py(), own.tokenizer, chunk, overlap)
            lengths = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.record_batch([batch.column("doc_id"), lengths, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
