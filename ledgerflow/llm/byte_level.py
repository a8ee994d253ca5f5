"""Ids of byte-level BPE vocabularies, one encoding per different piece of text.

These tokenizers join a space to the word that follows it. A text may be cut in
front of a space that follows a visible character: no token spans that place.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerflow.llm.memo import Memo

#: White space before a space and after it: here a cut at the space could change the ids.
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SPACE_RUN = rf"(^|{_SPACE}) ({_SPACE}|$)|{_SPACE} $"
CUT = re.compile(r"(?<=\S)(?= )")
#: A line break that is not between two visible characters.
BREAK_RUN = rf"(^|{_SPACE})\n|\n({_SPACE}|$)"
#: Marks that end words; they are words of their own to the tokenizer.
END_MARKS = ".,;:!?"


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(moved)}


BYTE_CHARACTER = _byte_characters()
_SPACE_BYTE = BYTE_CHARACTER[ord(" ")]


def written(text: str) -> str:
    return text.encode().decode("latin-1").translate(BYTE_CHARACTER)


def end_marks(texts: pa.Array) -> pa.DictionaryArray:
    """The marks that each text ends with, if any."""
    return pc.struct_field(pc.extract_regex(texts, f"(?P<marks>[{END_MARKS}]*)$"), "marks").dictionary_encode()


def id_rows(rows: Iterable[list[int]]) -> pa.Array:
    """Each row's ids as little-endian unsigned 32-bit integers."""
    ids: list[int] = []
    ends = [0]
    for row in rows:
        ids += row
        ends.append(len(ids))
    buffers = [None, pa.py_buffer(4 * np.array(ends, np.int32)), pa.py_buffer(np.array(ids, "<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)


def model_ids(tokenizer: Tokenizer, words: Iterable[str]) -> pa.Array:
    """The ids of single words already written in byte characters."""
    tokenize = tokenizer.model.tokenize
    return id_rows([token.id for token in tokenize(word)] for word in words)


def body_ids(tokenizer: Tokenizer, bodies: pa.Array) -> pa.Array:
    """The ids of letters with or without a space before them."""
    # ASCII letters stand for themselves, so only the space before them is written anew.
    return model_ids(tokenizer, ((_SPACE_BYTE + b[1:] if b[0] == " " else b) if b.isascii() else written(b) for b in bodies.to_pylist()))


def whole_ids(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """The ids of texts that the tokenizer takes as they are."""
    return id_rows(e.ids for e in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False))


def looked_up(memo: Memo, keys: pa.Array) -> pa.Array:
    """The values of ``keys``, which may repeat."""
    different = keys.dictionary_encode()
    return memo.get(different.dictionary).take(different.indices)


def in_places(parts: list[tuple[np.ndarray, pa.Array]]) -> pa.Array:
    """One array of parts, each given with the places of its values."""
    return pa.concat_arrays([values for _, values in parts]).take(pa.array(np.argsort(np.concatenate([places for places, _ in parts]))))


class ByteLevelEncoder:
    """Ids as the tokenizer in ``path`` gives them, without added begin or end tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_str(json.dumps(spec | {"truncation": None, "padding": None}))
        self.newline = id_rows([self.tokenizer.encode("\n", add_special_tokens=False).ids])[0]
        self.pieces = Memo(partial(whole_ids, self.tokenizer))
        self.bodies = Memo(partial(body_ids, self.tokenizer))

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        lists = pc.split_pattern(texts, " ")
        starts = np.asarray(lists.offsets)
        starts = starts - starts[0]
        pieces = lists.flatten().dictionary_encode()
        first = pieces.take(pa.array(starts[:-1])).dictionary_decode().dictionary_encode()
        keys = pc.binary_join_element_wise("", pieces.dictionary, " ")
        ids = pa.concat_arrays([self._piece_ids(keys), self._piece_ids(first.dictionary)])
        place = np.array(pieces.indices)
        place[starts[:-1]] = len(keys) + np.asarray(first.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), ids.take(pa.array(place))), b"")

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of pieces, cut at single line breaks between visible characters: each is a word of its own."""
        broken = np.asarray(pc.match_substring(pieces, "\n"))
        if not broken.any():
            return self._line_ids(pieces)
        places = np.flatnonzero(broken)
        clean = ~np.asarray(pc.match_substring_regex(pieces.take(pa.array(places)), BREAK_RUN))
        broken[places[~clean]] = False
        one, several = np.flatnonzero(~broken), places[clean]
        lines = pc.split_pattern(pieces.take(pa.array(several)), "\n")
        ids = self._line_ids(pa.concat_arrays([pieces.take(pa.array(one)), lines.flatten()]))
        offsets = np.asarray(lines.offsets)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), ids[len(one) :]), self.newline)
        return in_places([(one, ids[: len(one)]), (several, joined)])

    def _line_ids(self, lines: pa.Array) -> pa.Array:
        """The ids of pieces. A space and letters are one word to the tokenizer, and the marks behind them another."""
        bodies = pc.utf8_rtrim(lines, END_MARKS)
        simple = np.asarray(pc.utf8_is_alpha(pc.utf8_ltrim(bodies, " "))) & ~np.asarray(pc.starts_with(bodies, "  "))
        plain, other = np.flatnonzero(simple), np.flatnonzero(~simple)
        marks = end_marks(lines.take(pa.array(plain)))
        mark_ids = self.pieces.get(marks.dictionary).take(marks.indices)
        ids = pc.binary_join_element_wise(looked_up(self.bodies, bodies.take(pa.array(plain))), mark_ids, b"")
        return in_places([(plain, ids), (other, looked_up(self.pieces, lines.take(pa.array(other))))])

    def _encode_with_runs(self, text: str) -> bytes:
        return b"".join(self._piece_ids(pa.array(CUT.split(text))).to_pylist())

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as little-endian unsigned 32-bit integers; none for null."""
        texts = pc.fill_null(texts, "")
        runs = np.asarray(pc.match_substring_regex(texts, SPACE_RUN))
        plain, other = np.flatnonzero(~runs), np.flatnonzero(runs)
        parts = []
        if len(plain):
            parts.append(self._encode_by_word(texts.take(pa.array(plain))))
        if len(other):
            parts.append(pa.array([self._encode_with_runs(t) for t in texts.take(pa.array(other)).to_pylist()], pa.binary()))
        if len(parts) < 2:
            return parts[0] if parts else pa.array([], pa.binary())
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate([plain, other]))))


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteLevelEncoder:
    """The worker's encoder for ``path``, kept from task to task."""
    return ByteLevelEncoder(path)
