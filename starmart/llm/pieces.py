"""SentencePiece encoding and decoding of whole texts.

The last token of each prefix of a text is unique: every token that ends there
is a candidate, and only one fits the last token before it, that is, the two
together are encoded as just these two. An automaton lists the candidates, the
fits are computed once per pair, and the ids follow backwards from the end of
the text. Time grows with the length of the text, however long its words are.
"""

from __future__ import annotations

import codecs
import re
from array import array
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
START = -1
# What a Python worker remembers at most: encoded words, and pairs of tokens.
KNOWN_WORDS = 700_000
KNOWN_PAIRS = 2_000_000
LONGEST_KNOWN = 40


# Broken bytes are replaced one by one.
codecs.register_error("each-byte", lambda error: ("\ufffd", error.start + 1))


def _rules(model: bytes) -> bytes:
    """Character rules of a model file: field 2 of its field 3, in protocol-buffer form."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if message[at - 1] < 128:
                return value, at

    message = model
    for wanted in (3, 2):
        at, found = 0, b""
        while at < len(message):
            key, at = number(at)
            size = {1: 8, 5: 4}.get(key & 7, 0)
            if key & 7 in (0, 2):
                value, at = number(at)
                size = value if key & 7 == 2 else 0
            if key >> 3 == wanted:
                found = message[at : at + size]
            at += size
        message = found
    return message


class _Fits(dict):
    """Whether token ``b`` follows token ``a`` in an encoding, by ``a * size + b``; START stands before a text."""

    def __init__(self, pieces: list[str], scores: dict[str, float]):
        self.pieces, self.scores = pieces, scores

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored neighbours merge first, from the left among equals."""
        parts = list(text)
        while len(parts) > 1:
            scored = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scored)
            if best == -np.inf:
                break
            at = scored.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def __missing__(self, pair: int) -> bool:
        before, after = divmod(pair, len(self.pieces))
        expected = [self.pieces[i] for i in (before, after) if i != START]
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        self[pair] = fits = self.merged("".join(expected)) == expected
        return fits


class _Words(dict):
    """Token ids of the parts that texts are encoded in, as the bytes of 32-bit numbers."""

    def __init__(self, codec: Codec):
        self.codec = codec

    def __missing__(self, part: str) -> bytes:
        ids = array("i", self.codec.part_ids(part.replace(" ", SPACE))).tobytes()
        if len(part) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[part] = ids
        return ids


class Codec:
    """Encoder and decoder of a merge-type model with byte tokens for unknown characters."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        every = range(processor.get_piece_size())
        special = {i for i in every if processor.is_control(i) or processor.is_unknown(i)}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(processor.is_byte(i) for i in self.byte_ids):
            raise ValueError("the model has no byte tokens")
        plain = [i for i in every if i not in special and not processor.is_byte(i)]
        pieces = {processor.id_to_piece(i): i for i in plain}
        scores = {piece: processor.get_score(i) for piece, i in pieces.items()}
        # Characters that only occur inside longer pieces take part in merges too.
        inner = sorted({c for piece in pieces for c in piece} - set(pieces))
        self.pieces = [*pieces, *inner]
        self.ids = [*pieces.values(), *[None] * len(inner)]
        self.fits = _Fits(self.pieces, scores)
        self.lengths = [len(piece) for piece in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for token, piece in enumerate(self.pieces):
            self.automaton.add_word(piece, token)
        self.automaton.make_automaton()
        # Texts are encoded in parts that no token reaches over: words, and the letters of a word before
        # other characters. A model with pieces of several words gets whole texts.
        joined = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        followed = {c for piece in pieces for c in re.findall(r"(?s)\w(?=\W)", piece)}
        letters = rf"[^\W\d_{''.join(sorted(followed))}]"
        words = rf"[ {SPACE}]*{letters}+(?!\w)|[ {SPACE}]+[^ {SPACE}]*|[^ {SPACE}]+"
        self.parts = re.compile("(?s).+" if joined else words)
        # Without rules for characters, a text only gets a space before it.
        self.plain = not _rules(model) and processor.normalize("  a  ") == SPACE * 3 + "a" + SPACE * 2
        self.words = _Words(self)
        self.surfaces = [b"" if i in special else processor.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        for byte, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([byte])
        self.surfaces[processor.unk_id()] = " ⁇ ".encode()
        self.controls = {i for i in special if i != processor.unk_id()}
        self.spaced = {i for i in plain if processor.id_to_piece(i).startswith(SPACE)}

    def part_ids(self, part: str) -> list[int]:
        """Ids of a normalized part of a text."""
        size, fits, lengths = len(self.pieces), self.fits, self.lengths
        # Last token of the part before each position, times ``size``. Characters that no piece has
        # keep START: after them, encoding starts anew.
        last, done = [START * size] * (len(part) + 1), None
        for end, token in self.automaton.iter(part):
            if end != done and fits[last[end + 1 - lengths[token]] + token]:
                last[end + 1], done = token * size, end
        ids, end = [], len(part)
        while end:
            token = last[end] // size
            if token == START or self.ids[token] is None:
                end -= 1
                ids += [self.byte_ids[b] for b in reversed(part[end].encode())]
            else:
                ids.append(self.ids[token])
                end -= lengths[token]
        return ids[::-1]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of ``text``, none for None."""
        normal = f" {text}" if self.plain else self.processor.normalize(text)
        parts = self.parts.findall(normal) if text else []
        return np.frombuffer(b"".join(map(self.words.__getitem__, parts)), np.int32)

    def decode(self, ids: list[int] | None) -> str:
        """Text of token ids; broken byte sequences give one replacement character per byte."""
        ids = ids or []
        surfaces = map(self.surfaces.__getitem__, ids)
        if self.controls.isdisjoint(ids):
            text = b"".join(surfaces).decode("utf-8", "each-byte")
        else:
            # Bytes on both sides of a control token do not form one character.
            runs = groupby(zip(ids, surfaces), lambda token: token[0] in self.controls)
            text = "".join(b"".join(part for _, part in run).decode("utf-8", "each-byte") for _, run in runs)
        first = next((i for i in ids if i not in self.controls), None)
        return text[1:] if first in self.spaced else text


@lru_cache(maxsize=4)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(path: str) -> bytes:
    """Contents of a SentencePiece ``.model`` file that the driver can open."""
    with open(path, "rb") as file:
        return file.read()


def encode_text(text: Column, model: bytes) -> Column:
    """Token ids of each text, without begin or end ids; empty for NULL and empty texts.

    The ids are those of the SentencePiece library for merge-type (BPE) models
    with byte tokens and without user-defined symbols.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        ids = [codec.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """Text of each list of token ids, as the library decodes it; empty for NULL and empty lists."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.decode(ids.as_py()) for ids in lists], pa.string())

    return decode(ids)
